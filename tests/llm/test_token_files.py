"""Token files: every document comes back, however many files a task writes. All texts are made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize(("chunk", "lines"), [(1 << 16, 1 << 10), (8, 5), (4, 3)])
def test_documents_come_back_from_files_of_bounded_length(spark, tmp_path, monkeypatch, chunk, lines):
    monkeypatch.setattr(token_files, "CHUNK", chunk)
    monkeypatch.setattr(token_files, "LINES", lines)
    # Texts of no word, of a few, and of more than a small file holds; ids out of order.
    texts = {(i * 37) % 101: "brown foxes jump over it. " * (i % 5 if i % 20 else 40) for i in range(101)} | {500: None, 501: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    path = str(tmp_path / "files")
    token_files.write_token_files(docs, path, TOKENIZER, 2)
    encode, start, expected = Tokenizer.from_file(TOKENIZER).encode, 0, []
    for doc_id, text in sorted(texts.items()):
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, path).collect())) == expected
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert (len(files) > 20) == (lines < 10)
