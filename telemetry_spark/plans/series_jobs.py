"""Series jobs: resampled long and wide series and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark.operators import series as se
from telemetry_spark.plans.catalog_jobs import CATALOG_CTE_SQL as _CTE
from telemetry_spark.sources.files import read_parquet_table
from telemetry_spark.sources import checkpointed, load_telemetry, run_folder, write_table


def write_series(long: DataFrame, path: str) -> DataFrame:
    """Store a long series as Parquet partitioned by ``date`` and read it back.

    ``date`` is the calendar date of ``date_time``, so a range read by either
    finds the same rows.
    """
    dated = long.withColumn("date", F.to_date("date_time"))
    write_table(dated, path, partition_by=["date"])
    return read_parquet_table(long.sparkSession, path, dated.schema).select(*se.SERIES_COLUMNS)


def series_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily series of every catalog row, stored partitioned by date."""
    return write_series(se.resample(load_telemetry(spark, base), "D", 1), run_folder(spark, "series_daily"))


def series_15min(spark: SparkSession, base: str) -> DataFrame:
    """Fifteen-minute series of every catalog row."""
    return se.resample(load_telemetry(spark, base), "T", 15)


def series_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly series of every catalog row."""
    return se.resample(load_telemetry(spark, base), "H", 1)


def series_2day(spark: SparkSession, base: str) -> DataFrame:
    """Two-day series of every catalog row."""
    return se.resample(load_telemetry(spark, base), "D", 2)


def series_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly series (weeks from Monday) of every catalog row."""
    return se.resample(load_telemetry(spark, base), "W", 1)


def series_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly series of every catalog row."""
    return se.resample(load_telemetry(spark, base), "M", 1)


def series_quarterly(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly series (January, April, July, October starts) of every catalog row."""
    return se.resample(load_telemetry(spark, base), "Q", 1)


def series_yearly(spark: SparkSession, base: str) -> DataFrame:
    """Yearly series of every catalog row."""
    return se.resample(load_telemetry(spark, base), "A", 1)


RANGE_FROM, RANGE_TO = "2019-01-01", "2019-12-31"


def series_range(spark: SparkSession, base: str) -> DataFrame:
    """Daily series inside 2019, dropping series whose extent misses the range."""
    return se.resample(load_telemetry(spark, base), "D", 1, from_date=RANGE_FROM, to_date=RANGE_TO)


def series_min_count_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily series with at least 200 days of data."""
    return se.resample(load_telemetry(spark, base), "D", 1, min_count=200, min_count_scope="series")


def series_min_count_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Daily series keeping days with at least 24 valid readings."""
    return se.resample(load_telemetry(spark, base), "D", 1, min_count=24, min_count_scope="bucket")


# The selection the project's own tests ask for.
SELECTED_MTYPES = ["flow", "water level", "rainfall"]
SELECTED_SITES = ["168440", "100001", "100002", "K12/0345"]


def series_selected(spark: SparkSession, base: str) -> DataFrame:
    """Daily flow, level and rainfall of a handful of sites."""
    return se.resample(load_telemetry(spark, base), "D", 1, mtypes=SELECTED_MTYPES, sites=SELECTED_SITES)


BUSY_SITE, BUSY_TYPE = "168440", "Flow"


def series_15min_site(spark: SparkSession, base: str) -> DataFrame:
    """Fifteen-minute flow of one busy site over its whole history."""
    return se.resample(load_telemetry(spark, base), "T", 15, mtypes=[BUSY_TYPE], sites=[BUSY_SITE])


def series_wide_selected(spark: SparkSession, base: str) -> DataFrame:
    """Daily flow, level and rainfall of the chosen sites pivoted wide, one column per (site, type)."""
    tel = load_telemetry(spark, base)
    labels = checkpointed(se.series_labels(tel, SELECTED_MTYPES, SELECTED_SITES))
    return se.series_wide(se.resample(tel, "D", 1, labels=labels), labels)


ALIGN_A, ALIGN_B = ("168440", "flow"), ("168440", "water level")


def series_aligned(spark: SparkSession, base: str) -> DataFrame:
    """Daily flow and water level of one site side by side."""
    return se.series_aligned(load_telemetry(spark, base), ALIGN_A, ALIGN_B)


def rainfall_totals(spark: SparkSession, base: str) -> DataFrame:
    """Whole-history totals of every rainfall series."""
    return se.rainfall_totals(load_telemetry(spark, base))


def rainfall_monthly_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Monthly rainfall per site, adding all its rainfall channels."""
    long = se.resample(load_telemetry(spark, base), "M", 1, mtypes=["rainfall"], keep_exact=True)
    return se.site_totals(long.filter(F.col("mtype") == "rainfall"))


def latest_readings(spark: SparkSession, base: str) -> DataFrame:
    """Latest valid reading of every catalog row."""
    return se.latest_catalog_readings(load_telemetry(spark, base))


COVERAGE_YEAR = 2023


def daily_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of 2023's days with a valid value, per catalog row."""
    return se.daily_coverage(load_telemetry(spark, base), COVERAGE_YEAR)


RAW_MTYPE, RAW_FROM, RAW_TO = "flow", "2020-01-01", "2020-01-31"


def raw_series_range(spark: SparkSession, base: str) -> DataFrame:
    """Raw flow readings of January 2020, labelled with site and type."""
    return se.raw_series_range(load_telemetry(spark, base), [RAW_MTYPE], RAW_FROM, RAW_TO)


def approx_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per catalog row."""
    return se.value_quantiles(load_telemetry(spark, base))


def approx_distinct_days(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct days with readings per point."""
    return se.approx_distinct_days(load_telemetry(spark, base).samples)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the series jobs.  Readings become
# integers in millionths so sums and means are exact; rounding to three
# places with ties away from zero is then integer arithmetic.


def _series_sql(bucket: str, where: str = "", having: str = "", labels: str = "cpoints", extra: str = "") -> str:
    return _CTE + extra + f"""
, lab AS (SELECT DISTINCT ext_site_id, mtype, point FROM {labels})
, sv AS (
  SELECT point, dt,
         CASE WHEN isnan(sample_value) THEN NULL ELSE CAST(round(sample_value * 1000000) AS HUGEINT) END AS iv
  FROM samples {where}
)
, b AS (SELECT point, {bucket} AS date_time, sum(iv) AS s, count(iv) AS n FROM sv GROUP BY 1, 2 {having})
SELECT l.ext_site_id, l.mtype, l.point, b.date_time,
  CASE WHEN b.n = 0 THEN NULL
       WHEN l.mtype = 'rainfall' THEN CAST(sign(b.s) * ((2 * abs(b.s) + 1000) // 2000) AS DOUBLE) / 1000
       ELSE CAST(sign(b.s) * ((2 * abs(b.s) + 1000 * b.n) // (2000 * b.n)) AS DOUBLE) / 1000 END AS value
FROM b JOIN lab l ON b.point = l.point
"""


_ORIGIN = "TIMESTAMP '1900-01-01 00:00:00'"

SERIES_DAILY_SQL = _series_sql("date_trunc('day', dt)")
SERIES_15MIN_SQL = _series_sql(f"time_bucket(INTERVAL 15 MINUTE, dt, {_ORIGIN})")
SERIES_HOURLY_SQL = _series_sql("date_trunc('hour', dt)")
SERIES_2DAY_SQL = _series_sql(f"time_bucket(INTERVAL 2 DAY, dt, {_ORIGIN})")
SERIES_WEEKLY_SQL = _series_sql(f"time_bucket(INTERVAL 7 DAY, dt, {_ORIGIN})")
SERIES_MONTHLY_SQL = _series_sql("date_trunc('month', dt)")
MONTHLY_PRESENT_SQL = _series_sql("date_trunc('month', dt)", where="WHERE sample_value <> -9999 AND NOT isnan(sample_value)")
SERIES_YEARLY_SQL = _series_sql("date_trunc('year', dt)")
SERIES_QUARTERLY_SQL = _series_sql("date_trunc('quarter', dt)")
SERIES_MIN_COUNT_BUCKET_SQL = _series_sql("date_trunc('day', dt)", having="HAVING count(iv) >= 24")
SERIES_RANGE_SQL = _series_sql(
    "date_trunc('day', dt)",
    where="WHERE dt >= TIMESTAMP '2019-01-01 00:00:00' AND dt <= TIMESTAMP '2019-12-31 00:00:00'",
    labels="rng",
    extra="""
, rng AS (SELECT c.* FROM cpoints c JOIN ext e ON c.point = e.point
          WHERE e.to_date > TIMESTAMP '2019-01-01 00:00:00' AND e.from_date < TIMESTAMP '2019-12-31 00:00:00')
""",
)
SERIES_SELECTED_SQL = (
    "SELECT * FROM (" + SERIES_DAILY_SQL + ") x WHERE mtype IN ('flow', 'water level', 'rainfall') "
    "AND ext_site_id IN ('168440', '100001', '100002', 'K12/0345')"
)
SERIES_15MIN_SITE_SQL = (
    "SELECT * FROM (" + SERIES_15MIN_SQL + ") x WHERE mtype = 'flow' AND ext_site_id = '168440'"
)
SERIES_MIN_COUNT_SERIES_SQL = (
    "SELECT ext_site_id, mtype, point, date_time, value FROM (SELECT *, "
    "count(value) OVER (PARTITION BY ext_site_id, point) AS k FROM (" + SERIES_DAILY_SQL + ") d) x WHERE k >= 200"
)
RAINFALL_MONTHLY_BY_SITE_SQL = (
    _series_sql("date_trunc('month', dt)").split("SELECT l.ext_site_id")[0]
    + """
SELECT l.ext_site_id, b.date_time,
       CASE WHEN count(b.s) = 0 THEN NULL ELSE
         CAST(sign(sum(b.s)) * ((2 * abs(sum(b.s)) + 1000) // 2000) AS DOUBLE) / 1000 END AS total,
       count(*) AS n_points
FROM b JOIN lab l ON b.point = l.point
WHERE l.mtype = 'rainfall'
GROUP BY l.ext_site_id, b.date_time
"""
)
RAINFALL_TOTALS_SQL = _CTE + """
, sv AS (
  SELECT point, dt,
         CASE WHEN isnan(sample_value) THEN NULL ELSE CAST(round(sample_value * 1000000) AS HUGEINT) END AS iv
  FROM samples
)
, t AS (SELECT point, coalesce(sum(iv), 0) AS s, count(iv) AS n, min(dt) AS first_dt, max(dt) AS last_dt
        FROM sv GROUP BY point)
SELECT c.ext_site_id, c.point,
       CAST(sign(t.s) * ((2 * abs(t.s) + 1000) // 2000) AS DOUBLE) / 1000 AS total,
       t.n AS n_readings, t.first_dt, t.last_dt
FROM cpoints c JOIN t ON c.point = t.point WHERE c.mtype = 'rainfall'
"""
LATEST_READINGS_SQL = _CTE + """
, v AS (SELECT point, dt, sample_value FROM samples WHERE sample_value IS NOT NULL AND NOT isnan(sample_value))
, m AS (SELECT point, max(dt) AS last_dt FROM v GROUP BY point)
, lv AS (SELECT m.point, m.last_dt, max(v.sample_value) AS last_value
         FROM m JOIN v ON v.point = m.point AND v.dt = m.last_dt GROUP BY m.point, m.last_dt)
SELECT c.ext_site_id, c.mtype, c.point, lv.last_dt, lv.last_value
FROM cpoints c LEFT JOIN lv ON c.point = lv.point
"""
DAILY_COVERAGE_SQL = _CTE + """
, d AS (SELECT point, count(DISTINCT CAST(dt AS DATE)) AS k FROM samples
        WHERE dt >= TIMESTAMP '2023-01-01' AND dt < TIMESTAMP '2024-01-01'
          AND sample_value IS NOT NULL AND NOT isnan(sample_value) GROUP BY point)
SELECT c.ext_site_id, c.mtype, c.point, coalesce(d.k, 0) AS days_with_data,
       coalesce(d.k, 0) / 365.0 AS coverage
FROM cpoints c LEFT JOIN d ON c.point = d.point
"""
RAW_SERIES_RANGE_SQL = _CTE + """
SELECT c.ext_site_id, c.mtype, c.point, s.dt,
       CASE WHEN isnan(s.sample_value) THEN NULL ELSE s.sample_value END AS sample_value
FROM samples s JOIN (SELECT DISTINCT ext_site_id, mtype, point FROM cpoints WHERE mtype = 'flow') c
  ON s.point = c.point
WHERE s.dt >= TIMESTAMP '2020-01-01 00:00:00' AND s.dt <= TIMESTAMP '2020-01-31 00:00:00'
"""
SERIES_ALIGNED_SQL = (
    "WITH d AS (" + SERIES_DAILY_SQL + """)
SELECT coalesce(a.date_time, b.date_time) AS date_time, a.value AS a, b.value AS b
FROM (SELECT date_time, value FROM d WHERE ext_site_id = '168440' AND mtype = 'flow') a
FULL JOIN (SELECT date_time, value FROM d WHERE ext_site_id = '168440' AND mtype = 'water level') b
  ON a.date_time = b.date_time
"""
)
