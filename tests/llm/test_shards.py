"""Rows dealt into shards keep all their columns, whatever these are called."""

from pyspark.sql import functions as F

from tillroll.llm import shards


def test_shards_are_even_and_keep_columns(spark):
    rows = spark.range(103).select("id", *(F.col("id").alias(c) for c in ("_tie", "_at", "_part", "_before")))
    found = shards.shard_rows(rows.repartition(5), [F.col("id")], 4).collect()
    assert sorted(r.id for r in found) == list(range(103))
    assert all(r._tie == r._at == r._part == r._before == r.id for r in found)
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [25, 26, 26, 26]
    assert all(s == list(range(len(s))) for s in slots.values())
