"""Hydrological reports over the stored tables of a folder, with the SQL that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_spark.operators import hydrology
from telemetry_spark.plans.catalog_jobs import CATALOG_CTE_SQL
from telemetry_spark.plans.series_jobs import MONTHLY_PRESENT_SQL
from telemetry_spark.sources import load_telemetry

# A river site with a long, unbroken record.
INDEX_SITE = "168440"


def flow_annual_low(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day low flow of every flow series and year, on which minimum flows are based."""
    return hydrology.annual_low_flow(load_telemetry(spark, base))


def flow_record_extension(spark: SparkSession, base: str) -> DataFrame:
    """Short flow records extended over the span of the index site."""
    return hydrology.extended_flow(load_telemetry(spark, base), INDEX_SITE)


def monthly_status_report(spark: SparkSession, base: str) -> DataFrame:
    """How each month compares with the same month of other years."""
    return hydrology.monthly_status(load_telemetry(spark, base))


def rainfall_events(spark: SparkSession, base: str) -> DataFrame:
    """Storms of every rainfall series, for flood and drainage work."""
    return hydrology.rainfall_events(load_telemetry(spark, base))


def series_outages(spark: SparkSession, base: str) -> DataFrame:
    """Interruptions of every series, and whether its sensor was silent or sent unusable values."""
    return hydrology.series_outages(load_telemetry(spark, base))


_FLOW_SQL = CATALOG_CTE_SQL + """
, lab AS (SELECT DISTINCT ext_site_id, point FROM cpoints WHERE mtype = 'flow')
, d AS (SELECT point, date_trunc('day', dt)::TIMESTAMP AS day, avg(sample_value) AS v
        FROM samples WHERE sample_value >= 0 AND isfinite(sample_value) GROUP BY 1, 2)
"""

FLOW_ANNUAL_LOW_SQL = _FLOW_SQL + """
, w AS (SELECT *, avg(v) OVER r AS f, count(*) OVER r AS n FROM d
        WINDOW r AS (PARTITION BY point ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))
, y AS (SELECT point, year(day)::INT AS year, min(f) FILTER (WHERE n = 7) AS low_flow,
               arg_min(day, f) FILTER (WHERE n = 7) AS low_date, count(*) AS n_days FROM w GROUP BY 1, 2)
SELECT ext_site_id, point, year, low_flow, low_date, n_days,
       avg(low_flow) OVER (PARTITION BY ext_site_id, point) AS mean_low_flow
FROM y JOIN lab USING (point) WHERE low_flow IS NOT NULL
"""

FLOW_RECORD_EXTENSION_SQL = _FLOW_SQL + f"""
, ip AS (SELECT min(point) AS point FROM lab WHERE ext_site_id = '{INDEX_SITE}')
, r AS (SELECT point, day, round(v, 3) AS v FROM d WHERE point IN (SELECT point FROM lab))
, i AS (SELECT day, v AS x FROM r WHERE point = (SELECT point FROM ip))
, o AS (SELECT * FROM r WHERE point <> (SELECT point FROM ip))
, l AS (SELECT point, count(x) AS n_shared, min(x) < max(x) AS differs,
               regr_slope(v, x) AS a, regr_intercept(v, x) AS b FROM o LEFT JOIN i USING (day) GROUP BY point)
, e AS (SELECT point, day, b + a * x AS v FROM l, i
        WHERE n_shared >= 10 AND differs AND (point, day) NOT IN (SELECT (point, day) FROM o))
, a AS (SELECT *, false AS estimated FROM o UNION ALL SELECT *, true FROM e)
SELECT ext_site_id, point, day AS date_time, v AS value, estimated, n_shared
FROM a JOIN l USING (point) JOIN lab USING (point)
"""

MONTHLY_STATUS_REPORT_SQL = (
    "WITH m AS (SELECT * FROM (" + MONTHLY_PRESENT_SQL + """) x
WHERE value IS NOT NULL)
SELECT a.ext_site_id, a.mtype, a.point, a.date_time, a.value, count(*) AS n_years, avg(b.value) AS normal,
       100 * avg(CASE WHEN b.value < a.value THEN 1 WHEN b.value = a.value THEN 0.5 ELSE 0 END) AS percentile
FROM m a JOIN m b ON a.ext_site_id = b.ext_site_id AND a.point = b.point AND month(a.date_time) = month(b.date_time)
GROUP BY ALL
"""
)

RAINFALL_EVENTS_SQL = CATALOG_CTE_SQL + """
, w AS (SELECT point, dt, sample_value AS v FROM samples WHERE sample_value > 0 AND NOT isnan(sample_value))
, h AS (SELECT *, lag(dt) OVER (PARTITION BY point ORDER BY dt) AS p,
               sum(v) OVER (PARTITION BY point ORDER BY dt
                            RANGE BETWEEN INTERVAL 3599999999 MICROSECOND PRECEDING AND CURRENT ROW) AS hour FROM w)
, n AS (SELECT *, sum(CASE WHEN p IS NULL OR dt - p >= INTERVAL 6 HOUR THEN 1 ELSE 0 END)
                  OVER (PARTITION BY point ORDER BY dt ROWS UNBOUNDED PRECEDING) AS storm FROM h)
SELECT ext_site_id, point, min(dt) AS start_dt, max(dt) AS end_dt, sum(v) AS total,
       count(*) AS n_readings, max(hour) AS max_hour
FROM n JOIN (SELECT DISTINCT ext_site_id, point FROM cpoints WHERE mtype = 'rainfall') l USING (point)
GROUP BY ext_site_id, point, storm
"""

SERIES_OUTAGES_SQL = CATALOG_CTE_SQL + """
, s2 AS (SELECT point, dt, sample_value IS NOT NULL AND NOT isnan(sample_value) AND sample_value <> -9999 AS ok FROM samples)
, g AS (SELECT point, lag(dt) OVER (PARTITION BY point ORDER BY dt) AS last_dt, dt AS next_dt FROM s2 WHERE ok)
, o AS (SELECT * FROM g WHERE next_dt - last_dt > INTERVAL 36 HOUR)
, c AS (SELECT o.point, last_dt, next_dt, count(s2.dt) AS n_invalid
        FROM o LEFT JOIN s2 ON s2.point = o.point AND NOT ok AND s2.dt > last_dt AND s2.dt < next_dt GROUP BY ALL)
SELECT ext_site_id, mtype, point, last_dt, next_dt, date_diff('microsecond', last_dt, next_dt) / 3600000000 AS hours, n_invalid
FROM c JOIN (SELECT DISTINCT ext_site_id, mtype, point FROM cpoints) l USING (point)
"""
