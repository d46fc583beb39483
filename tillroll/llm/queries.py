"""Ready-made jobs over stored tables: each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, exact_copies, near_join, packing, quality, shards, token_counts, token_files, toxicity, warc
from tillroll.storage import stage, work_dir


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), 0, 2048)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and list what the files hold."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), 2)
    return token_files.read_token_files(spark, path)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records that the archives hold."""
    path = work_dir(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
    return warc.read_archives(spark, path).select(*columns)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 40 shuffled shards of equal row counts."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    slim = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32")
    )
    dealt = shards.shard_rows(slim, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], 40)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those of over 4,096."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"), 4096)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document, and whether the quality rules keep it."""
    documents = _table(spark, tables_dir, "documents")
    counted = quality.count_words(documents.select("doc_id", "lang", "source", "text"), "counts").drop("text")
    judged = quality.judge(stage(counted, "quality-counts"), "counts", "kept")
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"counts.{c}" for c in shown), quality.base_failed("counts").alias("base_failed"), "kept")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents hold, with their similarity."""
    found = decontaminate.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "similarity")


def _held_out() -> Column:
    """Whether a document is kept from training, to measure a model on it."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learned from the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    model = toxicity.fit(documents, _table(spark, tables_dir, "labels").where(~_held_out()))
    scored = toxicity.score_documents(documents, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted", "spans")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that have 85 % of their four-word shingles in common."""
    return near_join.link_documents(_table(spark, tables_dir, "documents"), width=4, percent=85)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row stays of each group of documents with the same text, letter case aside."""
    return exact_copies.mark_copies(_table(spark, tables_dir, "documents"))
