"""Stages of the corpus pipeline on rows without an id or with the same one."""

import corpus_pipeline


def test_toxic_rows_go_alone(spark, tmp_path):
    """Made-up texts; those with the word "badword" count as toxic."""
    clean = [" ".join(f"w{(i * 7 + k * k) % 60}" for k in range(40)) for i in range(100)]
    toxic = [text.replace(" ", " badword ", 3) for text in clean]
    rows = [*enumerate(clean + toxic), (None, clean[0]), (None, toxic[0]), (500, clean[1]), (500, toxic[1]), (501, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 100)) for i in range(200)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()
    wanted = [*enumerate(clean), (None, clean[0]), (500, clean[1]), (501, None)]
    assert sorted(map(tuple, kept), key=str) == sorted(wanted, key=str)


def test_one_row_of_each_group_stays(spark, tmp_path):
    """Made-up texts: copies with the same id and without one, and different texts with the same id."""
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(7, one), (7, one), (None, one), (None, two), (None, two), (8, three), (8, four), (3, f"{four} more"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, one), (None, two), (8, three), (3, f"{four} more"), (9, None)], key=str)


def test_texts_are_not_shuffled_to_leave_out_copies(spark, tmp_path):
    """Made-up texts. Joins are broadcast only where the code asks for it, as with large tables."""
    texts = [" ".join(f"w{(i * 7 + k * k) % 60}" for k in range(40)) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts + texts)), "doc_id long, text string")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    try:
        kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan
        assert sorted(map(tuple, kept.collect())) == list(enumerate(texts))
    finally:
        spark.conf.set(name, before)
