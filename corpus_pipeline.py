"""From raw documents to packed training sequences, in five stored stages.

Each stage is a function of (spark, docs, tables folder) that works on all rows its predecessor
kept. Its result is written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, near_join, packing, quality, toxicity
from tillroll.llm.worker import unused_name
from tillroll.operators.joins import join_checked
from tillroll.storage import stage


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model learned from the labelled ones finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row, that with the lowest id, of each group of near-identical ones.

    Rows are told apart by a key of their own, so those without an id or with the same one count
    singly. Texts without words are in no group.
    """
    key = unused_name("row_key", docs.columns)
    keyed = stage(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-rows")
    groups = near_join.link_documents(keyed.select(F.col(key).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(key), F.col("component_id").alias("group"))
    rows = keyed.select(key, F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), key).alias("order"))
    first = rows.join(groups, key).groupBy("group").agg(F.min("order")[key].alias("first"))
    copies = stage(groups.join(first, "group").where(F.col(key) != F.col("first")).select(key), "dropped-rows")
    # Copies are few beside the texts, which needn't be shuffled to leave them out.
    return join_checked(keyed, copies, key, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of the remaining documents into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the places of the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
