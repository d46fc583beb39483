"""Finds rows with the same text, letter case A to Z aside.

Each partition counts the fingerprints of its texts in a counting quotient filter. The filters of
one range of fingerprints are merged in one task, and lose nothing by it. Only texts whose
fingerprint was counted more than once are looked at again, and those are grouped by all their
bytes, so two different texts with one fingerprint stay apart. Copies within a task are counted
there before anything is moved, however large their group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import quotient_filter
from tillroll.llm.worker import text_slices
from tillroll.runtime import ship_package_code
from tillroll.storage import stage

#: One merging task gets about so many fingerprints.
RANGE_SIZE = 1 << 20
#: Bytes of text that are handled in one go.
SLICE = 1 << 24
#: A fast 64-bit hash of a buffer.
fingerprint = xxhash.xxh3_64_intdigest


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
    """Ids, texts with A to Z in lower case, and their fingerprints, in slices of bounded size."""
    for batch in batches:
        for start, stop in text_slices(batch.column(1), SLICE):
            texts = pc.ascii_lower(pc.fill_null(batch.column(1)[start:stop], "")).cast(pa.binary())
            prints = np.array([fingerprint(t.as_buffer()) for t in texts], np.uint64)
            yield batch.column(0)[start:stop], texts, pa.array(prints.view(np.int64))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts, prints in _normalised(batches):
        digests = pa.array([hashlib.sha256(t.as_buffer()).digest() for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([ids, prints, digests], ["doc_id", "print", "sha256"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts, prints in _normalised(batches):
        yield pa.RecordBatch.from_arrays([ids, prints, texts], ["doc_id", "print", "bytes"])


def repeated_prints(prints: DataFrame) -> DataFrame:
    """The values of the column ``print`` that occur more than once in it, as one column."""
    bits = max(prints.count() // RANGE_SIZE, 1).bit_length() - 1

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = [batch.column(0).to_numpy().view(np.uint64) for batch in batches]
        found, times = quotient_filter.count(np.concatenate([np.zeros(0, np.uint64), *prints]))
        ranges = found >> np.uint64(64 - bits) if bits else np.zeros_like(found)
        cuts = np.flatnonzero(np.diff(ranges, prepend=~ranges[:1])).tolist()
        packed = [quotient_filter.pack(found[a:b], times[a:b]) for a, b in zip(cuts, [*cuts[1:], len(found)], strict=False)]
        places = pa.array(ranges[cuts].astype(np.int64))
        yield pa.RecordBatch.from_arrays([places, pa.array(packed, pa.binary())], ["range", "filter"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, merger = None, quotient_filter.Merger()
        for batch in batches:
            for place, data in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place != at:
                    yield from repeated(merger)
                    at, merger = place, quotient_filter.Merger()
                merger.add(data)
        yield from repeated(merger)

    def repeated(merger: quotient_filter.Merger) -> Iterator[pa.RecordBatch]:
        found, times = merger.total()
        yield pa.RecordBatch.from_arrays([pa.array(found[times > 1].view(np.int64))], ["print"])

    packed = prints.select("print").mapInArrow(filters, "range long, filter binary")
    return packed.repartition("range").sortWithinPartitions("range").mapInArrow(merged, "print long")


def mark_copies(docs: DataFrame) -> DataFrame:
    """Say for each row of ``docs`` (``doc_id``, ``text``) which row of those with its text stays.

    Texts are the same if all their bytes are, after A to Z became a to z; a null text counts as
    empty. The row with the largest ``doc_id`` stays, one with an id before one without, and of
    several with that id a single one. Returns ``doc_id``, ``keep_id`` (the id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (of the changed text, in hexadecimal) for
    every row. Other columns are ignored.
    """
    ship_package_code()
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    digests = docs.mapInArrow(_digests, f"doc_id {id_type}, print long, sha256 binary")
    rows = stage(digests.withColumn("row", F.monotonically_increasing_id()), "text-digests")
    repeated = stage(repeated_prints(rows), "repeated-fingerprints")

    # The stored table tells Spark its size, so a small one is broadcast and a large one is not.
    suspects = docs.mapInArrow(_texts, f"doc_id {id_type}, print long, bytes binary").join(repeated, "print", "left_semi")
    equal = suspects.groupBy("bytes").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    copies = equal.where("group_size > 1").select(F.unhex(F.sha2("bytes", 256)).alias("sha256"), "group_size", "keep_id")
    groups = stage(copies, "equal-texts")
    highest = rows.join(groups, "sha256").where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    stays = stage(highest.groupBy("sha256").agg(F.min("row").alias("keep_row")), "rows-that-stay")

    found = rows.join(groups.join(stays, "sha256"), "sha256", "left")
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )

