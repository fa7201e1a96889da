"""Writers, CSV exchange and the shared folder for written tables.

Jobs that must persist a table write it under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), which every executor can
reach and which outlives a lost executor.  Each run takes a fresh folder,
so nothing is ever deleted or overwritten by accident.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder (``spark.checkpoint.dir``), or else the warehouse.

    Executors can reach both, so what is written there outlives any of them.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, cutting its lineage.

    The data survives the loss of any executor, and later plans read it
    instead of recomputing (or re-reading tables that have since changed).
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for the tables one run of ``job`` writes."""
    return f"{shared_folder(spark)}/telemetry/{job}/{uuid.uuid4().hex}"


def numbered_rows(df: DataFrame, name: str = "_row") -> DataFrame:
    """``df`` stored as Parquet with a number of its own for each row, which stays the same however often it is read."""
    path = run_folder(df.sparkSession, "numbered_rows")
    numbered = df.withColumn(name, F.monotonically_increasing_id())
    numbered.write.parquet(path)
    return df.sparkSession.read.schema(numbered.schema).parquet(path)


def rows_apart(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` with a number of its own for each row as ``name``.

    This is the whole number in ``key``.  Only if keys repeat or are missing, all
    rows are stored once with other numbers.
    """
    if df.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1)).isEmpty():
        return df.withColumn(name, F.col(key).cast("bigint"))
    return numbered_rows(df, name)


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of one write, then restore them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# A partitioned write is rebalanced on its partition columns: adaptive
# execution then gives each partition value one task and splits a value
# too large for one task.  Small shuffle blocks are not merged into a
# single task, so a table with thousands of small partitions is still
# written in parallel.
PARTITIONED_WRITE = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
# Spark turns adaptive execution off for the batches of a stream and would then
# skip the rebalance: every task would add a file to every partition folder.
REBALANCED_WRITE = {**PARTITIONED_WRITE, "spark.sql.adaptive.enabled": "true"}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet, optionally partitioned by columns."""
    if not partition_by:
        # A round-robin rebalance lets adaptive execution size the output
        # files: small results become a few files, large ones are split.
        df.hint("rebalance").write.mode(mode).parquet(path)
        return
    with session_conf(df.sparkSession, REBALANCED_WRITE):
        df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to the Parquet table at ``path``."""
    write_table(df, path, partition_by, mode="append")


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for.

    This is the in-place merge primitive for plain Parquet tables: untouched
    partitions keep their files, touched ones are swapped at commit.
    ``df`` must not read ``path`` lazily; checkpoint it first.
    """
    settings = dict(REBALANCED_WRITE)
    settings["spark.sql.sources.partitionOverwriteMode"] = "dynamic"
    with session_conf(df.sparkSession, settings):
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def read_parquet_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a (possibly partitioned) Parquet table written by these helpers.

    Listing a table with thousands of partition folders runs as a Spark
    job; one listing task per core keeps that job from spawning a task per
    folder.  With a declared ``schema``, a table that holds no file yet reads as empty.
    """
    width = str(max(1, spark.sparkContext.defaultParallelism))
    with session_conf(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": width}):
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)


# Marker for null fields in exported CSV.  An empty field cannot be told
# apart from an empty string on the way back, so nulls get their own mark
# (the convention of database bulk loaders) and empty strings stay "".
CSV_NULL = "\\N"


def write_csv(df: DataFrame, path: str, null_value: str = CSV_NULL) -> None:
    """Export ``df`` as CSV files with a header row into a new folder.

    Timestamps are written with microseconds, nulls as ``null_value`` and
    empty strings as a quoted empty field, so a read with the declared
    schema gives back the same values.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("nullValue", null_value)
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType, null_value: str = CSV_NULL) -> DataFrame:
    """Read CSV files with a header row using a declared schema (no type guessing)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("nullValue", null_value)
        .csv(path)
    )
