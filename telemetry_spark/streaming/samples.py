"""Streaming loads and aggregates of readings.

Each stream reads new files of a landing folder, and every micro-batch is
merged into a partitioned Parquet table with an idempotent merge (see
``operators.merge``).  Progress lives in a checkpoint folder, so a stopped
or crashed query resumes where it left off; a batch that is replayed after
a failure merges to the same table, so nothing is lost or doubled.

Aggregating streams keep their groups in Spark's state store and emit, per
batch, the full current value of every group the batch changed
(``update`` mode); the sink replaces those keys.  No watermark is set, as
late readings must still revise their day; state therefore holds one
entry per output key, the size of the output table itself.  It is kept on
local disk (RocksDB) unless the session names another state store, as in
memory it would outgrow the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetry_spark.functions import nan_to_null, reading_totals, rounded_mean, rounded_total, time_bucket
from telemetry_spark.operators.catalog import catalog_points
from telemetry_spark.operators.ingest import SAMPLE_COLUMNS, classify_samples, good_samples, known_points
from telemetry_spark.operators.merge import (
    EXTENT_COLUMNS,
    append_new_rows,
    merge_daily_values,
    merge_partitioned,
    replace_by_key,
)
from telemetry_spark.operators.series import SERIES_COLUMNS, SUM_TYPES
from telemetry_spark.session import SETTINGS
from telemetry_spark.sources.files import checkpointed, session_conf, write_table
from telemetry_spark.sources.tables import SCHEMAS, Telemetry


def read_stream(spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``landing`` with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def start_batches(stream: DataFrame, sink, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    """Start ``sink`` on every batch of ``stream``.

    Sinks read a batch several times.  Updated groups are stored once for that,
    or each use would load and update the state again.
    """

    def stored_first(batch: DataFrame, batch_id: int) -> None:
        sink(checkpointed(batch), batch_id)

    each = stored_first if mode == "update" else sink
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(each)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    spark = stream.sparkSession
    with session_conf(spark, {STATE_STORE: spark.conf.get(STATE_STORE, None) or SETTINGS[STATE_STORE]}):
        return writer.start()


def ingest_batch(batch: DataFrame, batch_id: int, known: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Load one micro-batch; running it again with the same id changes nothing."""
    marked = classify_samples(batch, known).persist()
    write_table(
        marked.filter(F.col("reason").isNotNull()),
        f"{quarantine_path}/batch={batch_id}",
        mode="overwrite",
    )
    append_new_rows(good_samples(marked), clean_path, SAMPLE_COLUMNS, lambda: F.to_date("dt"))
    marked.unpersist()


def ingest_stream(
    stream: DataFrame,
    points: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Load streamed readings into the clean store, quarantining bad rows.

    Only clean rows the store lacks are appended to its day partitions, so
    exact repeats across batches collapse and a replayed batch adds
    nothing; each batch's quarantined rows go to a folder named by batch id
    and are overwritten if the batch is replayed.
    """
    known = checkpointed(known_points(points))

    def sink(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, known, clean_path, quarantine_path)

    return start_batches(stream, sink, checkpoint, "append", available_now)


def daily_series_stream(
    stream: DataFrame,
    telemetry: Telemetry,
    output_path: str,
    checkpoint: str,
    places: int = 3,
    available_now: bool = True,
    granularity: str = "day",
) -> StreamingQuery:
    """Keep the daily (site, type) series table current.

    Each batch rewrites the output partitions it touches, so partitions
    follow ``granularity`` (``day`` for a live feed whose batches touch a
    day or two; ``month`` when batches span long periods).

    The state store holds the exact totals and the count of
    valid readings per (point, day); each batch relabels the updated days
    with the static catalog and replaces them in the output table.
    """
    if granularity not in ("day", "month"):
        raise ValueError("granularity must be 'day' or 'month'")
    labels = checkpointed(catalog_points(telemetry).select("ext_site_id", "mtype", "point"))
    buckets = stream.groupBy("point", time_bucket("dt", "D").alias("date_time")).agg(
        *reading_totals("sample_value")
    )

    def partition():
        day = F.to_date("date_time")
        return day if granularity == "day" else F.trunc(day, "month")

    def sink(batch: DataFrame, batch_id: int) -> None:
        value = F.when(F.col("mtype").isin(list(SUM_TYPES)), rounded_total("total", places, "fine", "large")).otherwise(
            rounded_mean("total", "n_values", places, "fine", "large")
        )
        rows = batch.join(labels, "point", "inner").select(
            "ext_site_id", "mtype", "point", "date_time", value.alias("value")
        )
        merge_partitioned(
            rows,
            output_path,
            SERIES_COLUMNS,
            partition,
            replace_by_key(["ext_site_id", "point", "date_time"]),
        )

    return start_batches(buckets, sink, checkpoint, "update", available_now)


EXTENT_BUCKETS = 64


def point_extents_stream(stream: DataFrame, output_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-point first/last reading time and counts current."""
    extents = stream.groupBy("point").agg(
        F.min("dt").alias("from_date"),
        F.max("dt").alias("to_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(nan_to_null("sample_value")).alias("n_values"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_partitioned(
            batch,
            output_path,
            EXTENT_COLUMNS,
            lambda: F.pmod(F.xxhash64("point"), F.lit(EXTENT_BUCKETS)).cast("int"),
            replace_by_key(["point"]),
        )

    return start_batches(extents, sink, checkpoint, "update", available_now)


LATEST_COLUMNS = ["point", "last_dt", "last_value"]


def latest_readings_stream(stream: DataFrame, output_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest valid reading per point; a late row never wins over a later one."""
    valid = stream.select("point", "dt", nan_to_null("sample_value").alias("v")).filter(F.col("v").isNotNull())
    latest = valid.groupBy("point").agg(F.max(F.struct("dt", "v")).alias("last"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("point", F.col("last.dt").alias("last_dt"), F.col("last.v").alias("last_value"))
        merge_partitioned(
            rows,
            output_path,
            LATEST_COLUMNS,
            lambda: F.pmod(F.xxhash64("point"), F.lit(EXTENT_BUCKETS)).cast("int"),
            replace_by_key(["point"]),
        )

    return start_batches(latest, sink, checkpoint, "update", available_now)


def daily_values_stream(stream: DataFrame, output_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge streamed daily values and revisions into the current-revision table."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_daily_values(batch, output_path)

    return start_batches(stream, sink, checkpoint, "append", available_now)
