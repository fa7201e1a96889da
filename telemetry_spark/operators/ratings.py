"""Rating curves: the flow that belongs to each water level, learned from flows measured by hand.

A measured flow is matched with the level reading nearest in time.  Both sides are
dealt into half-hour slots of each point, so the match is a plain join on (point, slot)
and no point's readings have to be put in order.  The curve through the matched flows is
the closest one that never falls as the level rises.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.operators.catalog import catalog_points
from telemetry_spark.operators.hydrology import MISSING, micros, of_points
from telemetry_spark.operators.joins import bounded_broadcast
from telemetry_spark.sources.files import checkpointed
from telemetry_spark.sources.tables import Telemetry

LEVEL_TYPE = "water level"
# A level reading further from a gauging in time does not belong to it.
MAX_APART = 30 * 60 * 1_000_000


def level_series(telemetry: Telemetry) -> DataFrame:
    """(ext_site_id, mtype, site, point) of the catalog's water-level sensors."""
    found = catalog_points(telemetry, mtypes=[LEVEL_TYPE]).filter(F.col("mtype") == LEVEL_TYPE)
    return checkpointed(found.select("ext_site_id", "mtype", "site", "point").distinct())


def level_readings(telemetry: Telemetry, series: DataFrame) -> DataFrame:
    """(point, dt, level) of the usable readings of some series, repeated ones included."""
    usable = (F.abs("sample_value") < float("inf")) & (F.col("sample_value") != MISSING)
    return of_points(telemetry.samples.filter(usable), series).select("point", "dt", F.col("sample_value").alias("level"))


def matched_gaugings(telemetry: Telemetry, series: DataFrame, gaugings: DataFrame) -> DataFrame:
    """(point, level, total, n): the number and summed flow of the gaugings matched with each level of a point.

    Of two readings equally near the earlier one counts, and of several at one time the largest.
    """
    at, slot = micros("dt"), F.floor(micros("dt") / MAX_APART)
    measured = gaugings.filter((F.col("flow") >= 0) & (F.col("flow") < float("inf")))
    measured = measured.groupBy("site", "dt").agg(F.sum("flow").alias("total"), F.count("*").alias("n"))
    near = F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
    wanted = measured.join(series.select("site", "point").distinct(), "site").select("point", at.alias("measured"), "total", "n", near)
    small = bounded_broadcast(wanted)
    readings = level_readings(telemetry, series).withColumns({"at": at, "slot": slot})
    pairs = readings.join(wanted if small is None else small, ["point", "slot"])
    apart = F.abs(F.col("at") - F.col("measured"))
    nearest = F.min(F.struct(apart, F.col("at"), -F.col("level"))).alias("nearest")
    matched = pairs.filter(apart <= MAX_APART).groupBy("point", "measured", "total", "n").agg(nearest)
    return matched.groupBy("point", (-F.col("nearest")["col3"]).alias("level")).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def rising_curve(levels: pd.DataFrame) -> pd.DataFrame:
    """The ``flow`` at each level of one point: the least-squares fit that never falls.

    Neighbouring levels whose mean flows fall are pooled until the means rise.
    """
    levels = levels.sort_values("level", ignore_index=True)
    pools: list[list[float]] = []
    for total, n in zip(levels["total"], levels["n"]):
        pools.append([total, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    means = [total / n for total, n, _ in pools]
    return levels.assign(flow=np.maximum.accumulate(np.repeat(means, [int(size) for *_, size in pools])))[["point", "level", "flow", "n"]]


def point_ratings(telemetry: Telemetry, series: DataFrame, gaugings: DataFrame) -> DataFrame:
    """(point, level, flow, n) for each level of a point that a gauging was matched with.

    A point's curve is fitted in one task, over its distinct levels: a sensor's resolution
    and the visits of field crews bound their number.
    """
    levels = matched_gaugings(telemetry, series, gaugings)
    return checkpointed(levels.groupBy("point").applyInPandas(rising_curve, "point bigint, level double, flow double, n bigint"))


def flow_ratings(telemetry: Telemetry, gaugings: DataFrame) -> DataFrame:
    """The rating curve of every water-level sensor, one row for each level that a gauging was matched with."""
    series = level_series(telemetry)
    curves = point_ratings(telemetry, series, gaugings)
    return series.join(curves, "point").select(
        "ext_site_id", "point", F.col("level").alias("water_level"), "flow", F.col("n").alias("n_gaugings")
    )


def rated_daily_flow(telemetry: Telemetry, gaugings: DataFrame) -> DataFrame:
    """Daily mean flow of every rated water-level sensor, from all its level readings.

    Between two rated levels the flow lies on a straight line; outside the curve there is none.
    Each point's curve is cut into bins of equal height, about one for each of its levels, so that a level
    finds its part of the curve by a plain join.
    """
    series = level_series(telemetry)
    curves = point_ratings(telemetry, series, gaugings)
    ranges = curves.groupBy("point").agg(
        *(f(c).alias(f"{name}_{c}") for c in ("level", "flow") for f, name in ((F.min, "least"), (F.max, "most"))), F.count("*").alias("parts")
    )

    def bin_of(level: Column) -> Column:
        height = F.col("most_level") - F.col("least_level")
        return F.when(height > 0, F.floor((level - F.col("least_level")) / height * F.col("parts"))).otherwise(0)

    upward = Window.partitionBy("point").orderBy("level")
    parts = curves.select(
        "point",
        F.col("level").alias("low"),
        F.col("flow").alias("low_flow"),
        F.lead("level").over(upward).alias("high"),
        F.lead("flow").over(upward).alias("high_flow"),
    ).join(ranges, "point")
    bins = F.explode(F.sequence(bin_of(F.col("low")), bin_of(F.coalesce("high", "low"))))
    parts = parts.select(F.col("point").alias("curve"), "low", "low_flow", "high", "high_flow", bins.alias("part"))

    rated = series.join(ranges, "point", "left_semi")
    readings = level_readings(telemetry, rated).groupBy("point", "dt").agg(F.max("level").alias("level"))
    levels = readings.groupBy("point", F.to_date("dt").alias("day"), "level").agg(F.count("*").alias("n")).join(ranges, "point")
    inside = F.col("level").between(F.col("least_level"), F.col("most_level"))
    levels = levels.withColumn("bin", F.when(inside, bin_of(F.col("level"))))
    on_part = (F.col("level") >= F.col("low")) & ((F.col("level") < F.col("high")) | (F.col("level") == F.col("low")))
    same_bin = (F.col("point") == F.col("curve")) & (F.col("bin") == F.col("part"))
    found = levels.join(parts, same_bin & on_part, "left")
    share = (F.col("level") - F.col("low")) / (F.col("high") - F.col("low"))
    line = F.col("low_flow") * (1 - share) + F.col("high_flow") * share
    found = found.withColumn("flow", F.when(F.col("level") == F.col("low"), F.col("low_flow")).otherwise(line))
    n_rated = F.sum(F.when(F.col("flow").isNotNull(), F.col("n")).otherwise(0))
    mean = F.sum(F.col("flow") * F.col("n")) / F.nullif(n_rated, F.lit(0))
    daily = found.groupBy("point", "day").agg(
        F.greatest(F.max("least_flow"), F.least(F.max("most_flow"), mean)).alias("limited"),
        mean.alias("mean"),
        F.sum("n").alias("n_levels"),
        n_rated.alias("n_rated"),
    )
    return series.join(daily, "point").select(
        "ext_site_id",
        "mtype",
        "point",
        F.col("day").cast("timestamp_ntz").alias("date_time"),
        F.when(F.col("mean").isNotNull(), F.col("limited")).alias("flow"),
        "n_levels",
        "n_rated",
    )
