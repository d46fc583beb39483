"""The size-checked join broadcasts a small side and falls back to a shuffle join beyond the limit."""

from tillroll.operators.joins import join_checked


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_small_side_is_broadcast_and_large_is_not(spark):
    big = spark.range(10_000).selectExpr("id % 100 AS k", "id")
    small = spark.range(50).selectExpr("id AS k", "id * 2 AS v")
    broadcast = join_checked(big, small, on="k")
    shuffled = join_checked(big, small, on="k", max_rows=10)
    assert "BroadcastHashJoin" in plan(broadcast) and hinted(broadcast)
    # Over the limit no broadcast is requested; Spark may still choose one from its own statistics.
    assert not hinted(shuffled)
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())
    assert broadcast.count() == 5000


def test_anti_join_keeps_unmatched_rows(spark):
    big = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "f string, n int")
    small = spark.createDataFrame([("b",)], "f string")
    assert sorted(r.n for r in join_checked(big, small, on="f", how="left_anti").collect()) == [1, 3]
