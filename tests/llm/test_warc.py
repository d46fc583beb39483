import base64
import hashlib
import random

import pytest

from tillroll.llm import warc

SCHEMA = "page_id long, url string, html string, record_type string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("size", [3, 7, 100])
def test_chunked_framing_is_undone_and_never_looks_like_a_record(size):
    rng = random.Random(2)
    for _ in range(2000):
        payload = "".join(rng.choice(["WARC/1.1\r\n", "WA", "\r\n", "é", "RC/1.1\r\n", "WARC/1.1"]) for _ in range(8)).encode()
        framed = warc.chunked(payload, size)
        assert warc.unchunked(framed) == payload
        assert warc.OPENING.encode() not in framed


def test_damaged_records_are_errors():
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")
    with pytest.raises(ValueError):
        warc.parse_record(b"WARC-Type: response\r\nContent-Length: 9\r\n\r\nshort")


def test_pages_survive_archives(spark, tmp_path):
    long = "<p>WARC/1.1\r\n" + "größer\r\n\r\n" * 900
    rows = [
        (3, "http://a/WARC/1.1", long, "x"),
        (1, None, long, "x"),
        (2, "http://b", None, "x"),
        (7, "http://c\r\nWARC-Type: fake", "", "x"),
        (None, "http://d", "only", "x"),
        (9, "http://e", "twice", "x"),
        (9, "http://e", "twice", "x"),
    ]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), path, segment_bytes=500)
    got = warc.read_archives(spark, path).collect()
    first = {long: 1, None: 2, "": 2, "only": None, "twice": 9}
    expected = []
    for page_id, _, html, _ in rows:
        refers_to = first[html] if first[html] != page_id else None
        kind = "revisit" if refers_to else "response"
        payload = None if refers_to else (html or "").encode()
        expected.append((page_id, kind, refers_to, len((html or "").encode()), digest(html), payload))
    seen = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload)) for r in got]
    assert sorted(map(repr, seen)) == sorted(map(repr, expected))
    assert next(r.url for r in got if r.page_id == 3) == "http://a/WARC/1.1"


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert warc.read_archives(spark, path).count() == 0
