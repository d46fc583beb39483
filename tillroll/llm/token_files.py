"""Files of token ids, stored as compressed byte planes with an index of their chunks.

One file holds, in this order: the chunks, the index, and a footer, each followed by a line
feed. A task starts a new file after ``LINES`` of them, filling up with empty lines before the
index, so files stay small however much a task writes. A document is never split. A chunk has the ids of ``CHUNK`` places in a row (the last one fewer), whatever documents
they belong to. Its ids are transposed: all lowest bytes first, then all second bytes, and so
on up to the highest byte in use. Each such plane is compressed on its own with zstandard,
which does better on bytes of one kind. The index is compressed JSON: the file's number, for
every chunk its offset, its number of ids and the sizes of its planes, and for every document
its id and number of ids. The footer gives the length of the index.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.encoder import encode_column
from tillroll.llm.worker import text_slices
from tillroll.runtime import ship_package_code
from tillroll.storage import stage

CHUNK = 1 << 16
LINES = 1 << 10
FOOTER = "<8sQ"
MAGIC = b"IDPLANES"


def pack_planes(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """The compressed byte planes of unsigned 32-bit ``ids``, lowest byte first, without empty high ones."""
    import zstandard

    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    used = max((i + 1 for i in range(4) if planes[i].any()), default=1)
    squeeze = zstandard.ZstdCompressor(level=level).compress
    return [squeeze(planes[i].tobytes()) for i in range(used)]


def unpack_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ids that ``pack_planes`` stored."""
    import zstandard

    out = np.zeros((count, 4), np.uint8)
    for i, plane in enumerate(planes):
        out[:, i] = np.frombuffer(zstandard.ZstdDecompressor().decompress(plane), np.uint8)
    return out.view("<u4").ravel()


class FileParts:
    """Builds one file: ``add`` and ``close`` return the parts that are ready, in order."""

    def __init__(self, number: int):
        self.index = {"file": number, "chunks": [], "docs": []}
        self.waiting: list[np.ndarray] = []
        self.count = self.size = 0

    def _chunk(self, ids: np.ndarray) -> bytes:
        planes = pack_planes(ids)
        self.index["chunks"].append([self.size, len(ids), *map(len, planes)])
        part = b"".join(planes)
        self.size += len(part) + 1
        return part

    def fits(self, length: int) -> bool:
        """Whether ``length`` more ids leave room for the index and the footer."""
        return len(self.index["chunks"]) - (-(self.count + length) // CHUNK) <= LINES - 2

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[bytes]:
        self.index["docs"].append([doc_id, len(ids)])
        self.waiting.append(ids)
        self.count += len(ids)
        if self.count >= CHUNK:
            joined = np.concatenate(self.waiting)
            # A document too long for a file of its own gets longer chunks.
            step = max(CHUNK, -(-len(joined) // (LINES - 2)))
            full = len(joined) // step * step
            yield from (self._chunk(joined[i : i + step]) for i in range(0, full, step))
            self.waiting, self.count = [joined[full:]], len(joined) - full

    def close(self, fill: bool = False) -> Iterator[bytes]:
        """The last parts; with ``fill`` the file gets all its lines, as another one follows."""
        import zstandard

        if self.count:
            yield self._chunk(np.concatenate(self.waiting))
        if fill:
            yield from [b""] * (LINES - 2 - len(self.index["chunks"]))
        index = zstandard.ZstdCompressor().compress(json.dumps(self.index).encode())
        yield index
        yield struct.pack(FOOTER, MAGIC, len(index))


def read_index(data: memoryview) -> dict:
    """The index of a whole file's bytes; an error if they are no such file or cut off."""
    import zstandard

    at = len(data) - struct.calcsize(FOOTER) - 1
    magic, size = struct.unpack(FOOTER, data[at:-1]) if at >= 0 else (b"", 0)
    if magic != MAGIC:
        raise ValueError("not a complete token file")
    return json.loads(zstandard.ZstdDecompressor().decompress(bytes(data[at - 1 - size : at - 1])))


def read_documents(data: memoryview, index: dict) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, decoding one chunk at a time."""
    chunks = iter(index["chunks"])
    ready = np.zeros(0, np.uint32)
    for doc_id, length in index["docs"]:
        parts, missing = [ready[:length]], length - len(ready)
        ready = ready[length:]
        while missing > 0:
            at, count, *sizes = next(chunks)
            ends = np.cumsum([at, *sizes])
            ids = unpack_planes([bytes(data[a:b]) for a, b in zip(ends, ends[1:], strict=False)], count)
            parts.append(ids[:missing])
            ready = ids[missing:]
            missing -= count
        yield doc_id, np.concatenate(parts)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of every ``text``, each followed by ``end_id``, in ascending ``doc_id`` order.

    Spark's text writer stores the parts, so any file system that Spark knows will do and a
    retried task leaves no half file. A null text counts as empty, null ids come first, and
    rows with one id are ordered by a hash of the text. Other columns are ignored.
    """
    ship_package_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = FileParts(TaskContext.get().partitionId() << 32)
        started = False
        for batch in batches:
            for start, stop in text_slices(batch.column(1), 1 << 21):
                some = batch.slice(start, stop - start)
                encoded = encode_column(some.column(1), tokenizer_path)
                started = True
                for doc_id, ids in zip(some.column(0).to_pylist(), encoded, strict=True):
                    ready = []
                    if parts.index["docs"] and not parts.fits(len(ids) + 1):
                        ready += parts.close(fill=True)
                        parts = FileParts(parts.index["file"] + 1)
                    ready += parts.add(doc_id, np.append(ids, np.uint32(end_id)))
                    if ready:
                        yield pa.RecordBatch.from_arrays([pa.array(ready, pa.binary())], ["value"])
        if started:
            yield pa.RecordBatch.from_arrays([pa.array(list(parts.close()), pa.binary())], ["value"])

    order = ["doc_id", F.xxhash64("text")]  # Spark samples these on its driver, so no whole texts
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    lines = ordered.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    lines.write.option("maxRecordsPerFile", LINES).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files at ``path``: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the checksum of the
    document's ids as little-endian unsigned 32-bit integers.
    """
    ship_package_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = memoryview(content.as_buffer())
                if not len(data):
                    continue
                index = read_index(data)
                sums = [zlib.crc32(ids.astype("<u4")) for _, ids in read_documents(data, index)]
                lengths = np.array([n for _, n in index["docs"]], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([index["file"]] * len(sums), pa.int64()),
                        pa.array([d for d, _ in index["docs"]], pa.int64()),
                        pa.array(np.cumsum(lengths) - lengths),
                        pa.array(lengths),
                        pa.array(sums, pa.int64()),
                    ],
                    ["file", "doc_id", "within", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").load(path).select("content")
    rows = stage(files.mapInArrow(run, "file long, doc_id long, within long, n_tokens long, ids_crc32 long"), "token-rows")
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    placed = rows.join(F.broadcast(offsets), "file")  # as many rows as files
    return placed.select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
