"""Exact token counts of texts of any length with a sentencepiece model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.worker import per_process, text_slices
from tillroll.runtime import ship_package_code

SPACE_MARK = "▁"


def load_pieces(path: str):
    """The model's processor, once a check has shown that no token runs from a word into the next space.

    Splicing relies on that. A model with such a token is an error.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    crossing = next((p for p in pieces if SPACE_MARK in p.lstrip(SPACE_MARK)), None)
    if crossing:
        raise ValueError(f"{path}: token {crossing!r} crosses a word boundary, so long texts can't be spliced")
    return model


def _starts(model, data: bytes, at: int, stop: int) -> np.ndarray:
    """Where the tokens of ``data[at:stop]`` (UTF-8) begin, as places in ``data``."""
    pieces = model.encode(data[at:stop].decode(), return_type="proto").pieces
    return np.fromiter((p.begin for p in pieces), np.int64) + at


def _character(data: bytes, at: int) -> int:
    """The start of the character that holds byte ``at``."""
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return max(0, min(at, len(data)))


def _between_words(data: bytes, at: int) -> bool:
    """Whether a space between two ASCII letters or digits stands at ``at``."""
    return data[at : at + 1] == b" " and data[at - 1 : at].isalnum() and data[at + 1 : at + 2].isalnum()


def count_long(model, text: str, chunk: int, overlap: int) -> int:
    """The number of tokens of ``text``, found from overlapping chunks of about ``chunk`` bytes.

    Neighbouring chunks are joined at a space between two words where both have a token
    boundary. No token and so no merge crosses such a place, hence what lies behind it is
    encoded as in the whole text, whatever stands before. If the overlap holds no such place,
    it is widened, in the end to the whole chunk before, which then grows.
    """
    data = text.encode()
    total, joined, first, end = 0, 0, 0, _character(data, max(chunk, 4))
    starts = _starts(model, data, 0, end)
    while end < len(data):
        stop, width, place = _character(data, end + max(chunk, 4)), overlap, None
        while place is None and end - width > first:
            at = _character(data, end - width)
            following = _starts(model, data, at, stop)
            common = np.intersect1d(starts[starts > max(joined, at)], following)
            place = next((int(c) for c in common[::-1] if _between_words(data, int(c))), None)
            width *= 4
        if place is None:
            starts, end = _starts(model, data, first, stop), stop
        else:
            total += int(((starts >= joined) & (starts < place)).sum())
            starts, joined, first, end = following, place, at, stop
    return total + int((starts >= joined).sum())


def count_tokens(docs: DataFrame, model_path: str, limit: int, chunk: int = 65_536, overlap: int = 256) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Counts equal those of encoding each whole text at once, without begin or end tokens. Texts
    of over ``chunk`` characters go through ``count_long``, so the encoder never holds more than
    a few chunks. A null text counts as empty. Repeated rows stay, and other columns are ignored.
    """
    ship_package_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = per_process(("sentencepiece", model_path), lambda: load_pieces(model_path))
        for batch in batches:
            ids, texts = batch.columns
            counts = []
            for start, stop in text_slices(texts, 1 << 20):
                some = [t or "" for t in texts[start:stop].to_pylist()]
                short = iter(model.encode([t for t in some if len(t) <= chunk], num_threads=1))
                counts += [len(next(short)) if len(t) <= chunk else count_long(model, t, chunk, overlap) for t in some]
            tokens = np.array(counts, np.int64)
            sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, sizes, pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
