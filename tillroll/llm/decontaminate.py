"""Finds benchmark items inside documents, so that test questions don't end up in training data.

Words are compared in lower case and without punctuation. A document is cut into windows as
long as a benchmark item, wherever it shares a shingle of words with that item, since a window
without one can't be similar. Each window and each item gets a 64-bit SimHash. Fingerprints
are cut into ``RADIUS + 1`` blocks: two that differ in up to ``RADIUS`` bits agree in one block
at least, so a join on blocks finds all of them. The similarity of the candidates' shingles
then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.worker import unused_name
from tillroll.storage import stage

SHINGLE = 5
RADIUS = 20
BLOCK_BITS = 3


def _words(text: Column) -> Column:
    """A hash of every word of a text, in order."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.xxhash64(w))


def _shingles(words: Column, width: Column | int) -> Column:
    """A hash of every run of ``width`` words; of a shorter text there are none."""
    last = F.size(words) - width + 1
    runs = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, width)))
    return F.when(last >= 1, runs).otherwise(F.array().cast("array<bigint>"))


def _placed_shingles(words: Column, width: int) -> Column:
    """The shingles of ``width`` words with their places."""
    placed = lambda shingle, i: F.struct(F.lit(width).alias("width"), i.alias("at"), shingle.alias("shingle"))
    return F.transform(_shingles(words, width), placed)


def simhash(hashes: Column) -> Column:
    """The 64-bit SimHash of an array of 64-bit hashes: each bit is that of the majority."""
    bit = lambda h, b: F.call_function("shiftright", h, b).bitwiseAND(F.lit(1)) * 2 - 1
    votes = lambda b: F.aggregate(hashes, F.lit(0).cast("long"), lambda n, h: n + bit(h, b))
    add = lambda out, b: out.bitwiseOR(F.when(votes(b) > 0, F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)


def _blocks(fingerprint: Column) -> Column:
    """The numbered blocks of a fingerprint; the last one has the bits that are left."""
    cut = lambda i: F.call_function("shiftrightunsigned", fingerprint, i * BLOCK_BITS)
    value = lambda i: F.when(i < RADIUS, cut(i).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))).otherwise(cut(i))
    return F.transform(F.sequence(F.lit(0), F.lit(RADIUS)), lambda i: F.struct(i.alias("block"), value(i).alias("value")))


def _similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays of shingles, each weighted by how often it occurs."""
    times = lambda array, x: F.size(F.filter(array, lambda y: y == x))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The benchmark items that documents hold: ``doc_id``, ``text_hash``, ``item_id``, ``similarity``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. One row per document and item, with the similarity of the best window,
    if that is ``least`` or more. Equal rows count once. ``text_hash`` is ``xxhash64(text)``, which
    tells documents with one id apart. Items of fewer than five words are one shingle. Texts and
    items without words match nothing.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).withColumn("n", F.size("words")).where("n > 0")
    items = items.withColumn("width", F.least(F.col("n"), F.lit(SHINGLE)))
    items = items.withColumn("shingles", _shingles(F.col("words"), F.col("width"))).distinct()
    items = stage(items.withColumn("fingerprint", simhash(F.col("shingles"))), "benchmark-items")
    places = stage(items.select("n", "width", F.posexplode("shingles").alias("at", "shingle")).distinct(), "benchmark-shingles")
    widths = [r.width for r in items.select("width").distinct().collect()]  # five values at most

    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    runs = F.concat(
        F.array().cast("array<struct<width:int,at:int,shingle:bigint>>"),
        *(_placed_shingles(F.col("words"), w) for w in widths),
    )
    met = hashed.select("doc_id", "text_hash", F.explode(runs).alias("run")).select(
        "doc_id", "text_hash", F.col("run.width"), F.col("run.at").alias("doc_at"), F.col("run.shingle")
    )
    starts = met.join(places, ["width", "shingle"]).select(
        "doc_id", "text_hash", F.struct((F.col("doc_at") - F.col("at")).alias("start"), "n", "width").alias("window")
    )
    wanted = starts.distinct().select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "window")
    wanted = stage(wanted, "decontamination-windows")

    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    marked = wanted.groupBy("id", "hash").agg(F.collect_set("window").alias("windows"))
    cut = found.join(marked, same).select("doc_id", "text_hash", _words(F.col("text")).alias("words"), "windows")
    cut = cut.select("doc_id", "text_hash", "words", F.explode("windows").alias("window"))
    first = F.greatest(F.col("window.start"), F.lit(0))
    inside = F.slice("words", first + 1, F.col("window.start") + F.col("window.n") - first)
    windows = cut.select("doc_id", "text_hash", "window.n", "window.width", inside.alias("words"))
    windows = windows.withColumn("found", _shingles(F.col("words"), F.col("width"))).drop("words").distinct()
    windows = windows.withColumn("print", simhash(F.col("found")))

    blocked = windows.select("*", F.inline(_blocks(F.col("print"))))
    index = items.select("item_id", "n", "shingles", "fingerprint", F.inline(_blocks(F.col("fingerprint"))))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("fingerprint"))) <= RADIUS
    pairs = blocked.join(index, ["n", "block", "value"]).where(near)
    scored = pairs.withColumn("similarity", _similarity(F.col("found"), F.col("shingles"))).where(F.col("similarity") >= least)
    return scored.groupBy("doc_id", "text_hash", "item_id").agg(F.max("similarity").alias("similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged."""
    found = stage(find_items(docs, benchmark, least), "contaminated").select("doc_id", "text_hash").distinct()
    own = {c: unused_name(f"_{c}", docs.columns) for c in found.columns}
    found = found.select(*(F.col(c).alias(n) for c, n in own.items()))
    same = F.col("doc_id").eqNullSafe(F.col(own["doc_id"])) & (F.xxhash64("text") == F.col(own["text_hash"]))
    return docs.join(found, same, "left_anti")
