"""Incremental maintenance of stored tables as invoice files arrive.

Two patterns, both built on Spark's file sources and dynamic partition overwrite:

* **Keyed upsert** (:class:`KeyedTable`): an aggregate table keyed by a report key
  (month, customer, product code) is stored as Parquet partitioned into hash buckets of
  the key. Merging new files aggregates only their lines, reads only the buckets those
  keys fall into, combines old and new values per key, and overwrites just those
  buckets. The names of merged files are kept in a ledger beside the data, so merging
  the same files again changes nothing, and each merge is staged and marked ready
  before it touches the table, so a stopped merge is finished (or discarded) by the next.
  A table can keep a second one that is derived from it, bucket by bucket: the dated history
  of customers' countries follows from one stored country per customer and moment.
* **Replace by file** (:func:`load_files`): the clean fact table is partitioned by
  ``source_file``; loading a file overwrites that file's partition only, so a reload
  after a stop leaves no duplicates.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import exact_sum
from tillroll.operators.cleaning import clean_lines, sales
from tillroll.operators.ranking import order_desc
from tillroll.schema import CLEAN_SCHEMA
from tillroll.storage import small_reads

DEFAULT_BUCKETS = 64


def files_arrived(manifest: DataFrame, before=None, since=None) -> DataFrame:
    """Names (as ``source_file``) of manifest files with ``since <= arrived_at < before``."""
    cond = F.lit(True)
    if before is not None:
        cond = cond & (F.col("arrived_at") < F.lit(before).cast("timestamp_ntz"))
    if since is not None:
        cond = cond & (F.col("arrived_at") >= F.lit(since).cast("timestamp_ntz"))
    return manifest.where(cond).select(F.col("file_name").alias("source_file"))


def lines_of_files(raw: DataFrame, files: DataFrame, keep: bool = True) -> DataFrame:
    """Raw lines of the listed files (``keep``) or of all other files (``not keep``)."""
    return raw.join(files, on="source_file", how="left_semi" if keep else "left_anti")


class KeyedTable:
    """A stored aggregate table, upserted by key as files are merged into it.

    ``aggregate`` turns clean lines (with ``source_file``) into one row per key with
    the stored value columns; ``combine`` maps (old, new) value columns of one key to the
    merged value columns. Rows are dealt to buckets by ``bucket_keys``, by default all keys.
    ``derive`` maps whole buckets to the rows of a second table, which is kept in step with the
    first one; see :meth:`read_derived`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        values: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
        combine: Callable[[Column, Column, str], Column],
        n_buckets: int = DEFAULT_BUCKETS,
        bucket_keys: Sequence[str] | None = None,
        derive: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.values = list(values)
        self.aggregate = aggregate
        self.combine = combine
        self.n_buckets = n_buckets
        self.bucket_keys = list(bucket_keys or keys)
        self.derive = derive

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def derived_path(self) -> str:
        return f"{self.path}/derived"

    @property
    def ledger_path(self) -> str:
        # Spark ignores folders starting with '_' when reading the data folder.
        return f"{self.path}/_merged_files"

    @property
    def pending_path(self) -> str:
        return f"{self.path}/_pending"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def _exists(self, path: str) -> bool:
        fs, jpath = self._fs_path(path)
        return fs.exists(jpath)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.bucket_keys]), F.lit(self.n_buckets)).cast("int")

    def read(self) -> DataFrame:
        """The stored rows (key and value columns)."""
        return self.spark.read.parquet(self.data_path).select(*self.keys, *self.values)

    def read_derived(self) -> DataFrame:
        """The rows of the table derived from this one."""
        return self.spark.read.parquet(self.derived_path).drop("_bucket")

    def merged_files(self) -> DataFrame:
        if self._exists(self.ledger_path):
            return self.spark.read.parquet(self.ledger_path)
        return self.spark.createDataFrame([], "source_file string")

    def _apply(self, pending: str) -> None:
        """Overwrite the buckets staged in ``pending`` and record its files in the ledger.

        Both steps can be repeated with the same result, which is what makes recovery safe.
        """
        staged = self.spark.read.parquet(f"{pending}/data")
        tables = [(staged, self.data_path)]
        if self.derive:
            tables.append((self.derive(staged), self.derived_path))
        for rows, path in tables:
            writer = rows.repartition("_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("_bucket").parquet(path)
        # A file recorded twice after a replay is harmless: the ledger is used as a set.
        self.spark.read.parquet(f"{pending}/files").write.mode("append").parquet(self.ledger_path)

    def recover(self) -> None:
        """Finish merges that were staged and marked ready but stopped before being recorded.

        A staged merge without its ready marker was interrupted before anything in the
        table changed, so it is discarded and its files are merged again later.
        """
        fs, root = self._fs_path(self.pending_path)
        if not fs.exists(root):
            return
        for status in sorted(fs.listStatus(root), key=lambda st: st.getPath().getName()):
            pending = status.getPath().toString()
            ready_fs, ready = self._fs_path(f"{pending}/_READY")
            if ready_fs.exists(ready):
                self._apply(pending)
            fs.delete(status.getPath(), True)

    def merge(self, lines: DataFrame) -> None:
        """Merge clean lines (with ``source_file``) of files not merged before.

        The merge is staged under ``_pending`` (new buckets and file names), marked ready,
        applied, and only then removed; a merge that stops after the marker is finished by
        :meth:`recover`, which every merge runs first. So a stop at any point never counts
        a file twice or loses it.
        """
        self.recover()
        pending = f"{self.pending_path}/{uuid.uuid4().hex}"
        new_lines = lines.join(self.merged_files(), on="source_file", how="left_anti")
        new_lines.select("source_file").distinct().write.mode("overwrite").parquet(f"{pending}/files")
        new_files = self.spark.read.parquet(f"{pending}/files")
        fs, pending_path = self._fs_path(pending)
        if new_files.isEmpty():
            fs.delete(pending_path, True)
            return
        new_lines = lines.join(new_files, on="source_file", how="left_semi")
        delta = self.aggregate(new_lines).withColumn("_bucket", self._bucket())
        if self._exists(self.data_path):
            stored = self.spark.read.parquet(self.data_path)
            touched = delta.select("_bucket").distinct()
            old = stored.join(touched, on="_bucket", how="left_semi")
            cond = None
            for k in self.keys:
                c = old[k].eqNullSafe(delta[k])
                cond = c if cond is None else cond & c
            joined = old.alias("o").join(delta.alias("n"), on=cond, how="full_outer")
            merged = joined.select(
                *[F.coalesce(F.col(f"o.{k}"), F.col(f"n.{k}")).alias(k) for k in self.keys],
                *[self.combine(F.col(f"o.{v}"), F.col(f"n.{v}"), v).alias(v) for v in self.values],
                F.coalesce(F.col("o._bucket"), F.col("n._bucket")).alias("_bucket"),
            )
        else:
            merged = delta
        # Staged first: the touched buckets are read from the folder they will replace.
        merged.write.mode("overwrite").parquet(f"{pending}/data")
        ready_fs, ready = self._fs_path(f"{pending}/_READY")
        ready_fs.create(ready, True).close()
        self._apply(pending)
        fs.delete(pending_path, True)


def _sum_values(old: Column, new: Column, name: str) -> Column:
    return F.when(old.isNull(), new).when(new.isNull(), old).otherwise(old + new)


def _smallest_text(old: Column, new: Column, name: str) -> Column:
    return F.when(old.isNull(), new).when(new.isNull(), old).otherwise(F.least(old, new))


def monthly_revenue_table(spark: SparkSession, path: str, n_buckets: int = 8) -> KeyedTable:
    """Stored sales revenue per month (exact decimal), upserted by year_month."""

    def aggregate(lines: DataFrame) -> DataFrame:
        return sales(lines).groupBy("year_month").agg(exact_sum("amount").cast("decimal(38,2)").alias("revenue"))

    return KeyedTable(spark, path, ["year_month"], ["revenue"], aggregate, _sum_values, n_buckets)


def customer_spend_table(spark: SparkSession, path: str, n_buckets: int = DEFAULT_BUCKETS) -> KeyedTable:
    """Stored sales revenue per known customer (exact decimal), upserted by customer_id."""

    def aggregate(lines: DataFrame) -> DataFrame:
        return (
            sales(lines)
            .where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(exact_sum("amount").cast("decimal(38,2)").alias("revenue"))
        )

    return KeyedTable(spark, path, ["customer_id"], ["revenue"], aggregate, _sum_values, n_buckets)


def product_dimension_table(spark: SparkSession, path: str, n_buckets: int = DEFAULT_BUCKETS) -> KeyedTable:
    """Stored smallest description per product code, upserted by stock_code."""

    def aggregate(lines: DataFrame) -> DataFrame:
        pairs = lines.select("stock_code", "description").distinct()
        # min_by(x, x) equals min(x); it keeps the optimizer from dropping the distinct.
        return pairs.groupBy("stock_code").agg(F.min_by("description", "description").alias("description"))

    return KeyedTable(spark, path, ["stock_code"], ["description"], aggregate, _smallest_text, n_buckets)


def country_periods(moments: DataFrame) -> DataFrame:
    """Periods in which a customer kept one country, from its country at each moment.

    Going back to an earlier country starts a new period. ``valid_to`` is where the next one
    starts, NULL for the last. Other columns of ``moments`` are kept as they are at the start.
    """
    by_time = Window.partitionBy("customer_id").orderBy("invoice_ts")
    changed = ~F.col("country").eqNullSafe(F.lag("country").over(by_time))
    starts = moments.withColumn("starts", changed).where("starts").drop("starts")
    return starts.withColumnRenamed("invoice_ts", "valid_from").withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    )


def country_history_table(spark: SparkSession, path: str, n_buckets: int = DEFAULT_BUCKETS) -> KeyedTable:
    """Stored dated history of each known customer's country, in any order of arrival.

    The table holds one country per customer and moment, the first by code point if lines
    disagree. The periods are derived anew for the buckets of customers with new lines, so late
    lines can split, join or move earlier periods.
    """

    def aggregate(lines: DataFrame) -> DataFrame:
        known = lines.where("customer_id is not null and invoice_ts is not null and country is not null")
        tidy = known.select("customer_id", "invoice_ts", F.upper(F.trim("country")).alias("country"))
        return tidy.groupBy("customer_id", "invoice_ts").agg(F.min("country").alias("country"))

    keys = ["customer_id", "invoice_ts"]
    return KeyedTable(spark, path, keys, ["country"], aggregate, _smallest_text, n_buckets, ["customer_id"], country_periods)


def build_and_merge(table: KeyedTable, raw: DataFrame, manifest: DataFrame, cutoff, repeat: bool = True) -> None:
    """Fill ``table`` from files that arrived before ``cutoff``, then merge all other lines.

    With ``repeat`` the second merge is run twice, as after a rerun; the ledger makes the
    repeat a no-op.
    """
    early = files_arrived(manifest, before=cutoff)
    table.merge(clean_lines(lines_of_files(raw, early, keep=True), keep=("source_file",)))
    later = clean_lines(lines_of_files(raw, early, keep=False), keep=("source_file",))
    table.merge(later)
    if repeat:
        table.merge(later)


def months_from_table(table: KeyedTable) -> DataFrame:
    """The stored monthly revenue in the order of the months ranking."""
    df = table.read().select("year_month", F.col("revenue").cast("double").alias("revenue"))
    return order_desc(df, "revenue", ["year_month"])


def customers_from_table(table: KeyedTable) -> DataFrame:
    """The stored customer spend in the order of the customer ranking."""
    df = table.read().select("customer_id", F.col("revenue").cast("double").alias("revenue"))
    return order_desc(df, "revenue", ["customer_id"])


# ---------------------------------------------------------------- replace by file


def load_files(spark: SparkSession, raw: DataFrame, files: DataFrame, table_path: str) -> None:
    """Clean the lines of ``files`` and replace those files' rows in the fact table.

    The fact table is partitioned by ``source_file`` and written with dynamic partition
    overwrite, so only the loaded files' partitions are replaced. Rows are not shuffled
    by file before writing: one large file would otherwise be written by one task. Each task
    sorts its rows by file, so it reads no more than it can sort in memory.

    Each file also gets one row without any value, not even a price. It makes Spark replace the
    rows of a file that has no clean line any more; :func:`read_fact_table` leaves it out.
    """
    lines = clean_lines(lines_of_files(raw, files, keep=True), keep=("source_file",))
    lines = lines.unionByName(files.select("source_file").distinct(), allowMissingColumns=True)
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file")
    with small_reads(spark):
        writer.parquet(table_path)


def read_fact_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The fact table written by :func:`load_files`, with ``source_file`` as the last column."""
    schema = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("source_file", T.StringType())])
    return spark.read.schema(schema).parquet(table_path).where(F.col("unit_price").isNotNull())


def earliest_files(manifest: DataFrame, n: int) -> DataFrame:
    """The ``n`` earliest-arriving manifest files (ties by name)."""
    return manifest.orderBy(F.col("arrived_at").asc_nulls_last(), "file_name").limit(n).select(
        F.col("file_name").alias("source_file")
    )
