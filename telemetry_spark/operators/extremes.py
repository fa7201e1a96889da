"""Floods and cloudbursts to expect once in so many years, from the greatest value of each year.

The yearly peaks are described by their L-moments, and the generalised extreme-value
distribution with the same first three L-moments gives the values to expect.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.operators.hydrology import HOUR, micros, of_points, series_of_type
from telemetry_spark.sources.tables import Telemetry

RETURN_YEARS = (2, 5, 10, 20, 50, 100)
DURATION_HOURS = (1, 6, 24, 72)
# Peaks that must differ before a distribution is fitted.
MIN_PEAKS = 3
# Readings are summed within parts of so many days, each with the longest duration before it.
PART_DAYS = 16


def extreme_values(l1: np.ndarray, l2: np.ndarray, l3: np.ndarray, return_years: Iterable[int]) -> np.ndarray:
    """A row for each set of L-moments, with the value that is exceeded once in each number of years.

    The shape ``k`` solves ``l3 / l2 = 2 (1 - 3**-k) / (1 - 2**-k) - 3``, which falls as ``k`` rises.
    """
    skew = l3 / l2
    low, high = np.full(len(l1), -1.0), np.full(len(l1), 60.0)
    grown = lambda k, base: np.where(k == 0, math.log(base), -np.expm1(-k * math.log(base)) / np.where(k == 0, 1, k))
    for _ in range(100):
        k = (low + high) / 2
        above = 2 * grown(k, 3) / grown(k, 2) - 3 > skew
        low, high = np.where(above, k, low), np.where(above, high, k)
    k = (low + high) / 2
    k = np.where(np.abs(k) < 1e-9, 1e-9, k)
    gamma = np.array([math.gamma(max(1 + v, 1e-300)) for v in k])
    scale = l2 / (gamma * grown(k, 2))
    centre = l1 - scale * (1 - gamma) / k
    # The reduced variate of a year that stays below with probability 1 - 1/T.
    rare = np.array([math.log(-math.log1p(-1 / t)) for t in return_years])
    return centre[:, None] - scale[:, None] * np.expm1(k[:, None] * rare) / k[:, None]


def expected_peaks(peaks: DataFrame, key: list[str], name: str, return_years: Iterable[int] = RETURN_YEARS) -> DataFrame:
    """``key``, ``return_years``, the value ``name`` to expect and ``n_years``, from one ``peak`` a year.

    Keys with fewer than ``MIN_PEAKS`` different peaks are left out.
    """
    years = list(return_years)
    ranked = peaks.select(
        *key,
        "peak",
        (F.row_number().over(Window.partitionBy(*key).orderBy("peak")) - 1).alias("i"),
        F.count("*").over(Window.partitionBy(*key)).alias("n"),
    )
    one = F.col("i") / F.nullif(F.col("n") - 1, F.lit(0))
    two = one * (F.col("i") - 1) / F.nullif(F.col("n") - 2, F.lit(0))
    moments = ranked.groupBy(*key).agg(
        F.count("*").alias("n_years"),
        F.count_distinct("peak").alias("different"),
        F.avg("peak").alias("b0"),
        F.avg(F.col("peak") * one).alias("b1"),
        F.avg(F.col("peak") * two).alias("b2"),
    ).filter(F.col("different") >= MIN_PEAKS)

    @F.pandas_udf("array<double>")
    def fitted(b0: pd.Series, b1: pd.Series, b2: pd.Series) -> pd.Series:
        return pd.Series(list(extreme_values(*map(np.asarray, (b0, 2 * b1 - b0, 6 * b2 - 6 * b1 + b0)), years)))

    expected = F.arrays_zip(F.array(*map(F.lit, years)).alias("return_years"), fitted("b0", "b1", "b2").alias(name))
    each = moments.select(*key, "n_years", F.explode(expected).alias("at"))
    return each.select(*key, F.col("at")["return_years"].alias("return_years"), F.col("at")[name].alias(name), "n_years")


def _usable(telemetry: Telemetry, series: DataFrame) -> DataFrame:
    return of_points(telemetry.samples.filter((F.col("sample_value") >= 0) & (F.col("sample_value") < float("inf"))), series)


def flood_frequency(telemetry: Telemetry, return_years: Iterable[int] = RETURN_YEARS) -> DataFrame:
    """Flood flows to expect at every flow series."""
    series = series_of_type(telemetry, "flow")
    peaks = _usable(telemetry, series).groupBy("point", F.year("dt").alias("year")).agg(F.max("sample_value").alias("peak"))
    floods = expected_peaks(peaks, ["point"], "flow", return_years)
    return series.join(floods, "point").select("ext_site_id", "point", "return_years", "flow", "n_years")


def yearly_depths(readings: DataFrame, hours: Iterable[int] = DURATION_HOURS) -> DataFrame:
    """(point, duration_hours, year, peak): the greatest rainfall within a duration that ends at a reading of the year.

    Dry readings matter only while the year before is in reach.  All others are dropped before any are put
    in order, but each year with a reading keeps a peak of zero or more.  A point's readings are summed in parts.
    """
    hours = sorted(hours)
    reach = math.ceil(hours[-1] / 24)
    kept = readings.filter((F.col("sample_value") > 0) | (F.dayofyear("dt") <= reach + 1))
    part = F.floor(F.unix_date(F.to_date("dt")) / PART_DAYS)
    last = F.floor(F.unix_date(F.date_add(F.to_date("dt"), reach)) / PART_DAYS)
    placed = kept.select("point", "dt", "sample_value", part.alias("own"), F.explode(F.sequence(part, last)).alias("part"))
    order = Window.partitionBy("point", "part").orderBy("at")
    depths = placed.withColumn("at", micros("dt"))
    depths = depths.withColumns({f"h{h}": F.sum("sample_value").over(order.rangeBetween(1 - h * HOUR, 0)) for h in hours})
    year = F.year("dt").alias("year")
    peaks = depths.filter("own = part").groupBy("point", year).agg(*(F.max(f"h{h}").alias(f"h{h}") for h in hours))
    all_years = readings.groupBy("point", year).agg(F.lit(0.0).alias("none"))
    each = F.explode(F.array(*(F.struct(F.lit(h).alias("hours"), F.coalesce(f"h{h}", "none").alias("peak")) for h in hours)))
    found = all_years.join(peaks, ["point", "year"], "left").select("point", "year", each.alias("at"))
    return found.select("point", F.col("at.hours").alias("duration_hours"), "year", F.round("at.peak", 3).alias("peak"))


def rainfall_design_depths(
    telemetry: Telemetry, hours: Iterable[int] = DURATION_HOURS, return_years: Iterable[int] = RETURN_YEARS
) -> DataFrame:
    """Rainfall to expect within each duration at every rainfall series."""
    series = series_of_type(telemetry, "rainfall")
    peaks = yearly_depths(_usable(telemetry, series), hours)
    depths = expected_peaks(peaks, ["point", "duration_hours"], "depth", return_years)
    return series.join(depths, "point").select("ext_site_id", "point", "duration_hours", "return_years", "depth", "n_years")
