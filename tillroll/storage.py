"""Locations for intermediate and job-owned tables.

Staged tables go under the session's checkpoint folder (``spark.checkpoint.dir``),
which a cluster points at shared storage that outlives any executor. Each run takes a
fresh sub-folder, so concurrent runs never collide.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Most bytes of a table's files that one task reads where it has to sort their rows.
SORTED_READ_BYTES = 16 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When the session names none and runs in local mode, a fresh local folder is made and
    registered; a cluster session without ``spark.checkpoint.dir`` is an error, because a
    machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for staged tables")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/tillroll/{name}/{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh work folder and return it read back.

    Used where several later steps read one intermediate result: it is computed by a
    single job, and the lineage is cut at durable shared storage, so a lost executor
    costs a re-read, not a recomputation. (A reliable ``checkpoint`` of an uncached
    DataFrame would compute it twice.)
    """
    return stage_at(df, work_dir(df.sparkSession, name))


def stage_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside read at most ``SORTED_READ_BYTES`` of a table's files in each task.

    Columns that repeat compress so well that a usual task gets millions of rows, too many to
    sort in memory. A smaller limit of the session stays.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)
    spark.conf.set(name, min(size, SORTED_READ_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library made earlier in the same run (never an input path)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(jpath, True)
