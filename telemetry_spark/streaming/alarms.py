"""Live alarms for sensors that fall silent or send only unusable values.

What is stored for each point are its runs: times from a valid reading to another without
an interruption between them.  New readings are merged into the runs they touch, so a
late one shortens, splits or removes an alarm, and one that arrives twice changes nothing.
The store grows with the number of interruptions, not with the readings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetry_spark.operators.hydrology import HOUR, MISSING, OUTAGE_HOURS, micros
from telemetry_spark.operators.merge import merge_partitioned, path_exists
from telemetry_spark.sources.files import checkpointed, read_parquet_table
from telemetry_spark.streaming.samples import EXTENT_BUCKETS, start_batches

RUN_COLUMNS = ["point", "first_dt", "last_dt"]


def merge_runs(runs: DataFrame, max_hours: int = OUTAGE_HOURS) -> DataFrame:
    """Join the runs of each point that overlap or lie up to ``max_hours`` apart."""
    order = Window.partitionBy("point").orderBy("first_dt", "last_dt")
    reached = F.max("last_dt").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("reached").isNull() | (micros("first_dt") - micros("reached") > max_hours * HOUR)
    begun = runs.withColumn("reached", reached).withColumn("begins", F.when(apart, 1).otherwise(0))
    numbered = begun.withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("point", "run").agg(F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt")).drop("run")


def outage_alarms(spark: SparkSession, store: str, max_hours: int = OUTAGE_HOURS) -> DataFrame:
    """``point``, ``last_dt``, ``cleared_dt`` and ``hours`` of every alarm, as far as the stream has come.

    ``cleared_dt`` is null while the alarm is open; ``hours`` then counts up to the latest reading of any point.
    """
    if not path_exists(spark, f"{store}/runs"):
        return spark.createDataFrame([], "point bigint, last_dt timestamp_ntz, cleared_dt timestamp_ntz, hours double")
    now = read_parquet_table(spark, f"{store}/clock").agg(F.max("now")).first()[0]
    after = Window.partitionBy("point").orderBy("first_dt")
    runs = read_parquet_table(spark, f"{store}/runs").select(*RUN_COLUMNS)
    ends = runs.select("point", "last_dt", F.lead("first_dt").over(after).alias("cleared_dt"))
    ends = ends.withColumn("until", F.coalesce("cleared_dt", F.lit(now).cast("timestamp_ntz")))
    hours = (micros("until") - micros("last_dt")) / HOUR
    return ends.withColumn("hours", hours).filter(F.col("hours") > max_hours).drop("until")


def outage_alarm_stream(
    stream: DataFrame,
    store: str,
    checkpoint: str,
    max_hours: int = OUTAGE_HOURS,
    notify: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the runs behind ``outage_alarms`` up to date while readings stream in.

    ``max_hours`` is 24 or more.  After each batch ``notify`` gets the open alarms and the
    batch's number; a batch that is repeated after a failure reports them again.
    """
    if max_hours < 24:
        raise ValueError("max_hours must be at least 24")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = F.when(~F.isnan("sample_value") & (F.col("sample_value") != MISSING), F.col("dt"))
        days = batch.groupBy("point", F.to_date("dt").alias("day")).agg(
            F.min(valid).alias("first_dt"), F.max(valid).alias("last_dt"), F.max("dt").alias("now")
        )
        days = checkpointed(days)
        merge_partitioned(
            days.filter("first_dt is not null and point is not null"),
            f"{store}/runs",
            RUN_COLUMNS,
            lambda: F.pmod(F.xxhash64("point"), F.lit(EXTENT_BUCKETS)).cast("int"),
            lambda current, new: merge_runs(current.unionByName(new), max_hours),
        )
        latest = F.max("now").alias("now")
        merge_partitioned(
            days.agg(latest).filter("now is not null"),
            f"{store}/clock",
            ["now"],
            lambda: F.lit(0),
            lambda current, new: current.unionByName(new).agg(latest),
        )
        if notify is not None:
            notify(outage_alarms(spark, store, max_hours).filter("cleared_dt is null"), batch_id)

    return start_batches(stream, sink, checkpoint, "append", available_now)
