"""The distributed running count equals row_number over a window, for any partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.running import running_total

groups = st.sampled_from(["UK", "UK", "UK", "FR", None])


@settings(max_examples=6, deadline=None)
@given(
    rows=st.lists(st.tuples(groups, st.integers(0, 30), st.integers(0, 5)), min_size=1, max_size=200),
    parts=st.integers(1, 9),
)
def test_running_count_matches_window(spark, rows, parts):
    data = [(g, f"c{i}", float(v)) for i, (g, v, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "country string, cust string, rev double")
    order = [F.col("rev").desc_nulls_last(), F.col("cust").asc_nulls_first()]
    got = running_total(df, ["country"], order, "rank", num_partitions=parts)
    expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("country").orderBy(*order)).cast("long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_running_sum_without_groups(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(300)], "id int, v long")
    got = running_total(df, [], [F.col("id")], "cum", value_col="v", num_partitions=5)
    expected = {i: sum(j % 7 for j in range(i + 1)) for i in range(300)}
    assert {r.id: r.cum for r in got.collect()} == expected
