"""Days on which a water-level sensor jumped to a new level, as after it was moved.

Readings are reduced to daily means first, so what is put in order for each point is
bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.operators.ratings import level_readings, level_series
from telemetry_spark.sources.tables import Telemetry

# Days compared on each side of a shift, and how many of them must have readings.
SIDE_DAYS, MIN_DAYS = 14, 7
# A shift is so many times the spread of the daily levels around it.
MIN_RATIO = 4.0
# Sensors are no more precise than this, in metres.
PRECISION = 0.002
# A river changes over days; a moved sensor makes this share of the change between the
# nearest days with readings before and after.
SUDDEN = 0.7
# On the day itself this share of the change must have happened.
STARTED = 0.1


def find_shifts(daily: DataFrame, side_days: int = SIDE_DAYS, min_ratio: float = MIN_RATIO, sudden: float = SUDDEN) -> DataFrame:
    """(point, day, level_before, level_after, shift, ratio) from one ``level`` for each ``point`` and ``day``.

    The mean levels of the days before and after are compared with the spread on both
    sides.  Floods and droughts rise or fall over days, or fall back soon, and don't count.
    Of several such days within ``side_days`` the clearest is kept, or else the first.
    """
    number = F.unix_date("day")
    along = Window.partitionBy("point").orderBy(number)
    before, after = along.rangeBetween(-side_days, -1), along.rangeBetween(1, side_days)
    sides = daily.select(
        "point",
        "day",
        "level",
        F.avg("level").over(before).alias("level_before"),
        F.avg("level").over(after).alias("level_after"),
        F.sqrt((F.var_pop("level").over(before) + F.var_pop("level").over(after)) / 2).alias("spread"),
        F.least(F.count("level").over(before), F.count("level").over(after)).alias("n_days"),
        (F.first("level").over(after) - F.last("level").over(before)).alias("step"),
    )
    shift = F.col("level_after") - F.col("level_before")
    ratio = F.abs("shift") / F.greatest("spread", F.lit(PRECISION))
    clear = sides.withColumn("shift", shift).withColumn("ratio", ratio).filter(
        (F.col("n_days") >= MIN_DAYS)
        & (F.col("ratio") >= min_ratio)
        & (F.col("ratio") < float("inf"))
        & (F.col("step") * F.signum("shift") >= sudden * F.abs("shift"))
        & ((F.col("level") - F.col("level_before")) * F.signum("shift") >= STARTED * F.abs("shift"))
    )
    clearest = F.max(F.struct("ratio", -number)).over(along.rangeBetween(-side_days, side_days))
    kept = clear.withColumn("clearest", clearest).filter(-F.col("clearest")["col2"] == number)
    return kept.select("point", "day", "level_before", "level_after", "shift", "ratio")


def level_shifts(telemetry: Telemetry) -> DataFrame:
    """The shifts of every water-level sensor of the catalog, one row for each of its sites' ids."""
    series = level_series(telemetry)
    days = level_readings(telemetry, series).groupBy("point", F.to_date("dt").alias("day")).agg(F.avg("level").alias("level"))
    named = series.select("ext_site_id", "point").distinct().join(find_shifts(days), "point")
    return named.select(
        "ext_site_id", "point", F.col("day").cast("timestamp_ntz").alias("date_time"), "level_before", "level_after", "shift", "ratio"
    )
