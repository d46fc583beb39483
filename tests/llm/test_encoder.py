"""Texts encoded word by word have the same ids as whole texts."""

import os
import random

import pytest

from tillroll.llm import encoder


@pytest.mark.parametrize("kept", [10, 10**6])
def test_words_equal_whole_texts(monkeypatch, kept):
    """Made-up texts of words, digits, marks and all kinds of white space, with few and with many words kept."""
    monkeypatch.setattr(encoder, "KEPT_WORDS", kept)
    words = encoder.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(4)
    parts = ["a", "Word", "don't", "é", "日本", "12", "3.5", "x,y", "end.", "end.\nNext", "(", "<|endoftext|>", "🙂", "_", "'s"]
    gaps = [" "] * 12 + ["  ", "\n", "\t", " ", "\r\n", " \n", ""]
    texts = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randrange(12))) for _ in range(4000)]
    found = [ids.tolist() for start in range(0, 4000, 100) for ids in words.encode(texts[start : start + 100])]
    assert found == [words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert words.encode([None])[0].tolist() == []


def test_new_words_are_encoded_together(monkeypatch):
    """Made-up words that end in marks, quotes or a line feed cost no call of the tokenizer each."""
    words = encoder.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ends = ["", ".", "$$$", "'s", "''s", "_x", ",%%%", "!\nNext", "é#", "×.", "9.", "²", "\nÉté", "-é-"]
    texts = [" ".join(f"{'abcdeé'[i % 6]}{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}{ends[i % 14]}" for i in range(n, n + 300)) for n in (0, 200)]
    texts += [f"{texts[0]} ", f"{texts[1]} new\n", f"{texts[1]} newer\n\n"]
    given, single = [], words._ids
    monkeypatch.setattr(words, "_ids", lambda some: given.extend(some) or single(some))
    found = [ids.tolist() for ids in words.encode(texts)]
    assert found == [words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert len(given) < 60
