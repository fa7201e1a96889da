"""Resampling raw readings into per-site, per-type time series.

The plan is: scan samples (range pushed to Parquet), keep only points of
the selected catalog rows (a broadcast semi join when their number is
proven small), floor each reading to its bucket, aggregate per (point,
bucket) the exact total in millionths and the count of valid readings in
one pass, and only then attach the (ext_site_id, mtype) labels and turn
totals into rounded sums or means.  Labelling after the
aggregate keeps a point listed under two aliases from being counted twice
and means the shuffle carries one row per bucket, not per reading.  The
hot point of a skewed table spreads over its buckets and is combined
map-side before the shuffle.
"""

from __future__ import annotations

import calendar
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.functions import (
    bound_literal,
    double_total,
    exact_total,
    in_time_range,
    nan_to_null,
    reading_totals,
    round_half_up,
    rounded_mean,
    rounded_total,
    time_bucket,
)
from telemetry_spark.operators.catalog import catalog_points, point_extents, site_catalog
from telemetry_spark.operators.joins import bounded_broadcast, key_join
from telemetry_spark.sources.files import checkpointed
from telemetry_spark.sources.tables import Telemetry

# Measurement types whose buckets are totals rather than means (compared
# with the lower-cased type name exactly).
SUM_TYPES = ("rainfall",)

SERIES_COLUMNS = ["ext_site_id", "mtype", "point", "date_time", "value"]


def series_labels(
    telemetry: Telemetry,
    mtypes: Iterable[str] | str | None = None,
    sites: Iterable[str] | str | None = None,
    from_date=None,
    to_date=None,
    extents: DataFrame | None = None,
) -> DataFrame:
    """(ext_site_id, mtype, point) of the series to build.

    With a date range, only points whose recorded extent overlaps it stay:
    the last sample strictly after the start and the first strictly before
    the end.  Extents cover all history, so a bounded query needs them from
    unfiltered samples (or from a stored extents table).
    """
    lo, hi = bound_literal(from_date), bound_literal(to_date)
    if lo is None and hi is None:
        return catalog_points(telemetry, mtypes, sites).select("ext_site_id", "mtype", "point")
    cat = site_catalog(telemetry, mtypes, sites, extents=extents)
    if lo is not None:
        cat = cat.filter(F.col("to_date") > lo)
    if hi is not None:
        cat = cat.filter(F.col("from_date") < hi)
    return cat.select("ext_site_id", "mtype", "point")


def bucket_aggregates(
    samples: DataFrame,
    code: str = "D",
    period: int = 1,
    from_date=None,
    to_date=None,
    points: DataFrame | None = None,
) -> DataFrame:
    """Per (point, bucket): the ``reading_totals`` of its readings.

    ``points`` (a broadcastable one-column frame) restricts the scan to
    those points with a map-side semi join before anything is shuffled.
    """
    lo, hi = bound_literal(from_date), bound_literal(to_date)
    s = in_time_range(samples, lo, hi).select("point", "dt", "sample_value")
    if points is not None:
        s = s.join(points, "point", "left_semi")
    return s.groupBy("point", time_bucket("dt", code, period).alias("date_time")).agg(
        *reading_totals("sample_value")
    )


def resample(
    telemetry: Telemetry,
    code: str = "D",
    period: int = 1,
    mtypes: Iterable[str] | str | None = None,
    sites: Iterable[str] | str | None = None,
    from_date=None,
    to_date=None,
    places: int = 3,
    min_count: int | None = None,
    min_count_scope: str = "series",
    sum_types: Iterable[str] = SUM_TYPES,
    extents: DataFrame | None = None,
    keep_exact: bool = False,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Long series: one row per (ext_site_id, point, bucket) with samples.

    ``code``/``period`` choose the bucket (see ``functions.time``).  Types
    in ``sum_types`` are totalled, all others averaged; null and NaN are
    ignored and a bucket holding only such values is null.  Values are
    rounded to ``places`` with ties away from zero.  ``min_count`` keeps
    series with at least that many non-null buckets (scope ``series``) or
    buckets with at least that many valid readings (scope ``bucket``).
    ``keep_exact`` adds the unrounded decimal as ``exact_value``, and what readings too
    large for it add to the value as ``large_value``.
    ``labels`` may pass stored (ext_site_id, mtype, point) rows from
    ``series_labels`` so a caller that needs them too computes them once.
    """
    if min_count_scope not in ("series", "bucket"):
        raise ValueError("min_count_scope must be 'series' or 'bucket'")
    totals = [t.lower() for t in sum_types]
    # The labels are used three times below (size check, semi join, label
    # join) and, with a date range, depend on extents over all samples;
    # storing them once keeps the catalog joins from being recomputed.
    if labels is None:
        labels = checkpointed(series_labels(telemetry, mtypes, sites, from_date, to_date, extents))

    label_points = labels.select("point").distinct()
    small = bounded_broadcast(label_points)
    buckets = bucket_aggregates(telemetry.samples, code, period, from_date, to_date, points=small)

    if min_count is not None and min_count_scope == "bucket":
        buckets = buckets.filter(F.col("n_values") >= min_count)
    if min_count is not None and min_count_scope == "series":
        # Runs on bucket rows, so even the busiest point holds only as many
        # rows as it has buckets.
        per_point = Window.partitionBy("point")
        buckets = buckets.withColumn(
            "n_buckets", F.count(F.when(F.col("n_values") > 0, F.lit(1))).over(per_point)
        ).filter(F.col("n_buckets") >= min_count)

    # A point carries at most two labels (its object's own id, or the at
    # most two aliases of its site), so the labels are bounded whenever
    # their points are.
    label_side = F.broadcast(labels) if small is not None else labels
    joined = buckets.join(label_side, "point", "inner")
    is_total = F.col("mtype").isin(totals)
    value = F.when(is_total, rounded_total("total", places, "fine", "large")).otherwise(
        rounded_mean("total", "n_values", places, "fine", "large")
    )
    cols = ["ext_site_id", "mtype", "point", "date_time", value.alias("value")]
    if keep_exact:
        whole = exact_total("total", "fine")
        mean = F.when(F.col("n_values") > 0, whole / F.col("n_values"))
        cols.append(F.when(is_total, whole).otherwise(mean).alias("exact_value"))
        cols.append(F.when(is_total, F.col("large")).otherwise(F.col("large") / F.col("n_values")).alias("large_value"))
    return joined.select(*cols)


def series_wide(long: DataFrame, labels: DataFrame) -> DataFrame:
    """Pivot long series to one row per time and one column per series.

    Column names are ``<ext_site_id>__<mtype>``, with ``__<point>`` where several
    series would share a name; names that differ only in case count as shared,
    since stored tables cannot hold both.  ``labels`` are the series of a selection
    that the caller has named: the result has a column for each of them.
    """
    series = labels.select("ext_site_id", "mtype", "point").distinct().collect()
    plain = {r: "__".join((r.ext_site_id or "", r.mtype or "")) for r in series}
    shared = Counter(name.lower() for name in plain.values())
    names = {r: name if shared[name.lower()] == 1 else f"{name}__{r.point}" for r, name in plain.items()}
    again = Counter(name.lower() for name in names.values())
    rows, seen = [], Counter()
    for r in sorted(series, key=lambda r: (names[r].lower(), names[r], r.ext_site_id or "")):
        seen[names[r].lower()] += 1
        number = f"__{seen[names[r].lower()]}" if again[names[r].lower()] > 1 else ""
        rows.append((r.ext_site_id, r.point, names[r] + number))
    named = long.sparkSession.createDataFrame(rows, "site_key string, point_key bigint, column string")
    same = F.col("ext_site_id").eqNullSafe(F.col("site_key")) & (F.col("point") == F.col("point_key"))
    keyed = long.join(F.broadcast(named), same)
    return keyed.groupBy("date_time").pivot("column", sorted(c for *_, c in rows)).agg(F.first("value"))


def series_aligned(
    telemetry: Telemetry,
    a: tuple[str, str],
    b: tuple[str, str],
    code: str = "D",
    period: int = 1,
) -> DataFrame:
    """Two series side by side on their times, keeping times either has.

    Each side is an (ext_site_id, mtype) pair.  A pair served by two or
    more points is ambiguous and raises; the check reads only the catalog.
    """
    sides = []
    for name, (site, mtype) in (("a", a), ("b", b)):
        labels = catalog_points(telemetry, mtypes=[mtype], sites=[site])
        if labels.select("point").distinct().limit(2).count() > 1:
            raise ValueError(f"series {name} ({site}, {mtype}) is served by several points")
        part = resample(telemetry, code, period, mtypes=[mtype], sites=[site])
        sides.append(part.select("date_time", F.col("value").alias(name)))
    return sides[0].join(sides[1], "date_time", "full")


def rainfall_totals(telemetry: Telemetry, sum_types: Iterable[str] = SUM_TYPES, places: int = 3) -> DataFrame:
    """Whole-history total per cataloged rainfall series with samples.

    Totals are summed per (point, day) in 64-bit millionths, then per point
    as exact decimals, so a long history cannot overflow.
    """
    labels = catalog_points(telemetry).filter(F.col("mtype").isin([t.lower() for t in sum_types]))
    per_day = telemetry.samples.groupBy("point", time_bucket("dt", "D").alias("day")).agg(
        *reading_totals("sample_value"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    per_point = per_day.groupBy("point").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
        F.sum("fine").alias("fine"),
        F.sum("large").alias("large"),
        F.sum("n_values").alias("n_readings"),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
    )
    exact = round_half_up(F.coalesce(exact_total("total", "fine"), F.lit(0)), places)
    whole = F.when(F.col("large").isNull(), exact).otherwise(F.round(double_total(), places))
    return labels.join(per_point, "point", "inner").select(
        "ext_site_id",
        "point",
        whole.alias("total"),
        "n_readings",
        "first_dt",
        "last_dt",
    )


def site_totals(long_exact: DataFrame, places: int = 3) -> DataFrame:
    """Add all of a site's series per bucket (e.g. every rainfall channel)."""
    exact, large = F.sum("exact_value"), F.sum("large_value")
    whole = F.round(F.coalesce(exact.cast("double"), F.lit(0.0)) + large, places)
    return long_exact.groupBy("ext_site_id", "date_time").agg(
        F.when(large.isNull(), round_half_up(exact, places)).otherwise(whole).alias("total"),
        F.count(F.lit(1)).alias("n_points"),
    )


def latest_readings(samples: DataFrame) -> DataFrame:
    """Latest valid reading per point: greatest dt, largest value on ties.

    ``max`` over a (dt, value) struct is a partial/final aggregate, so a
    point with a third of all rows is reduced map-side.
    """
    valid = samples.select("point", "dt", nan_to_null("sample_value").alias("v")).filter(
        F.col("v").isNotNull()
    )
    return valid.groupBy("point").agg(F.max(F.struct("dt", "v")).alias("last")).select(
        "point", F.col("last.dt").alias("last_dt"), F.col("last.v").alias("last_value")
    )


def latest_catalog_readings(telemetry: Telemetry) -> DataFrame:
    """Latest valid reading of every catalog row; nulls when it has none."""
    labels = catalog_points(telemetry).select("ext_site_id", "mtype", "point")
    return labels.join(latest_readings(telemetry.samples), "point", "left").select(
        "ext_site_id", "mtype", "point", "last_dt", "last_value"
    )


def daily_coverage(telemetry: Telemetry, year: int) -> DataFrame:
    """Share of the year's days on which each catalog row has a valid value."""
    n_days = 366 if calendar.isleap(year) else 365
    lo = bound_literal(f"{year}-01-01")
    hi = bound_literal(f"{year + 1}-01-01")
    valid = in_time_range(telemetry.samples, lo, hi, upper_inclusive=False).filter(
        nan_to_null("sample_value").isNotNull()
    )
    days = (
        valid.select("point", time_bucket("dt", "D").alias("day"))
        .groupBy("point", "day")
        .agg(F.lit(1).alias("one"))
        .groupBy("point")
        .agg(F.count(F.lit(1)).alias("days_with_data"))
    )
    labels = catalog_points(telemetry).select("ext_site_id", "mtype", "point")
    joined = labels.join(days, "point", "left")
    filled = F.coalesce("days_with_data", F.lit(0).cast("long"))
    return joined.select(
        "ext_site_id",
        "mtype",
        "point",
        filled.alias("days_with_data"),
        (filled / F.lit(float(n_days))).alias("coverage"),
    )


def raw_series_range(telemetry: Telemetry, mtypes, from_date, to_date) -> DataFrame:
    """Raw readings of the selected catalog rows inside an inclusive range.

    Readings are not aggregated, so the label join runs on raw rows: the
    labels are broadcast when their size is proven small; otherwise both
    sides are shuffled and adaptive execution splits a hot point.
    """
    labels = checkpointed(catalog_points(telemetry, mtypes=mtypes).select("ext_site_id", "mtype", "point"))
    lo, hi = bound_literal(from_date), bound_literal(to_date)
    s = in_time_range(telemetry.samples, lo, hi).select(
        "point", "dt", nan_to_null("sample_value").alias("sample_value")
    )
    joined = key_join(s, labels, "point", "inner")
    return joined.select("ext_site_id", "mtype", "point", "dt", "sample_value")


def value_quantiles(
    telemetry: Telemetry, quantiles=(0.05, 0.5, 0.95), accuracy: int = 1_000
) -> DataFrame:
    """Approximate percentiles of every catalog row's valid readings.

    ``percentile_approx`` merges per-task sketches, so no group is ever
    gathered whole; with accuracy 1,000 the rank error is at most n/1,000,
    ten times inside a one-percent rank tolerance, while each sketch stays
    a few kilobytes.
    """
    valid = telemetry.samples.select("point", nan_to_null("sample_value").alias("v")).filter(
        F.col("v").isNotNull()
    )
    per_point = valid.groupBy("point").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", list(quantiles), accuracy).alias("q"),
    )
    labels = catalog_points(telemetry).select("ext_site_id", "mtype", "point")
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    return labels.join(per_point, "point", "inner").select(
        "ext_site_id", "mtype", "point", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_distinct_days(samples: DataFrame) -> DataFrame:
    """Distinct calendar days with readings per point.

    Each point and month keeps one number with a bit for each day, which is
    exact, small, and merged before anything is shuffled.
    """
    months = samples.groupBy("point", F.trunc("dt", "month").alias("month")).agg(
        F.bit_or(F.expr("shiftleft(1L, dayofmonth(dt))")).alias("days")
    )
    return months.groupBy("point").agg(F.sum(F.bit_count("days")).cast("long").alias("days"))


__all__ = [
    "SUM_TYPES",
    "SERIES_COLUMNS",
    "series_labels",
    "bucket_aggregates",
    "resample",
    "series_wide",
    "series_aligned",
    "rainfall_totals",
    "site_totals",
    "latest_readings",
    "latest_catalog_readings",
    "daily_coverage",
    "raw_series_range",
    "value_quantiles",
    "approx_distinct_days",
    "point_extents",
]
