"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillroll.llm.worker import per_process

KEPT_WORDS = 1_500_000

#: Characters that Python or the tokenizer takes for white space, but for space and line feed.
_RARE_SPACE = re.compile("[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

#: Places inside a word where a new token starts in any case: after a letter before a mark, and before a line feed.
_SURE_CUT = re.compile(r"(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[!-/:-@[-`{-~])|(?<=\S)(?=\n\S)")

#: So many new words are encoded as one text, which takes less time than one by one or all at once.
_TOGETHER = 32


class WordEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    Such a tokenizer starts a new token wherever a space follows a word, so a text's ids are
    those of its words in a row, each with the space before it. The ids of up to
    ``KEPT_WORDS`` words are kept. Texts with wide or rare white space or with special tokens
    are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.words: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, text: str) -> bool:
        wide = "  " in text or "\n " in text or " \n" in text or any(s in text for s in self.special)
        return not wide and not _RARE_SPACE.search(text)

    def _ids_after_space(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it; only the first one starts with a space."""
        joined = [" " + " ".join(words[i : i + _TOGETHER]) for i in range(0, len(words), _TOGETHER)]
        data = b"".join(self._ids(joined))
        starts = (np.flatnonzero(self.spaced[np.frombuffer(data, np.uint32)]) * 4).tolist()
        return [data[i:j] for i, j in pairwise([*starts, len(data)])]

    def _learn(self, new: set[str]) -> None:
        """Keep the ids of ``new`` words, which stand for themselves with a space before them."""
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words.clear()
            self.tails.clear()
        # Most words are letters only, which is faster to see than that they have no cut.
        cut = {word: parts for word in new if not word.isalpha() and len(parts := _SURE_CUT.split(word)) > 1}
        stems = list(new.difference(cut).union(parts[0] for parts in cut.values()).difference(self.words))
        self.words.update(zip(stems, self._ids_after_space(stems), strict=True))
        tails = list({part for parts in cut.values() for part in parts[1:]}.difference(self.tails))
        self.tails.update(zip(tails, self._ids(tails), strict=True))
        for word, (stem, *rest) in cut.items():
            self.words[word] = self.words[stem] + b"".join([self.tails[part] for part in rest])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; a null text has none."""
        rest = [text.split(" ") if text and self._plain(text) else [] for text in texts]
        first = self._ids([words[0] if words else text or "" for words, text in zip(rest, texts, strict=True)])
        for words in rest:
            del words[:1]
        # Each word is looked up once, and only those not known before a second time.
        found = [list(map(self.words.get, words)) for words in rest]
        gaps = [[i for i, ids in enumerate(known) if ids is None] if None in known else [] for known in found]
        self._learn({words[i] for words, missing in zip(rest, gaps, strict=True) for i in missing})
        for words, known, missing in zip(rest, found, gaps, strict=True):
            for i in missing:
                known[i] = self.words[words[i]]
        return [np.frombuffer(ids + b"".join(known), np.uint32) for ids, known in zip(first, found, strict=True)]


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    return per_process(("word encoder", path), lambda: WordEncoder(path))


def encode_column(texts: pa.Array, path: str) -> list[np.ndarray]:
    """The ids of each text of an Arrow column."""
    return encoder(path).encode(texts.to_pylist())
