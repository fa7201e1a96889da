"""Values estimated where nothing was measured: flows from water levels, rainfall from near gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_spark.operators import ratings, ungauged
from telemetry_spark.plans.catalog_jobs import CATALOG_CTE_SQL
from telemetry_spark.sources import load_telemetry, read_table


def flow_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Rating curve of every water-level sensor, from the flows that field crews measured."""
    return ratings.flow_ratings(load_telemetry(spark, base), read_table(spark, base, "gaugings"))


def rated_flow_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily flow at every rated water-level sensor, worked out from its levels."""
    return ratings.rated_daily_flow(load_telemetry(spark, base), read_table(spark, base, "gaugings"))


def rainfall_ungauged(spark: SparkSession, base: str) -> DataFrame:
    """Daily rainfall at every site without a gauge, for flood and irrigation models."""
    return ungauged.ungauged_rainfall(load_telemetry(spark, base), read_table(spark, base, "site_locations"))


# The rating at a level is the greatest, over all ranges that begin at or below it, of the least
# weighted mean of those that end at or above it.
_RATING_SQL = CATALOG_CTE_SQL + """
, lev AS (SELECT DISTINCT ext_site_id, mtype, site, point FROM cpoints WHERE mtype = 'water level')
, r AS (SELECT point, dt, max(sample_value) AS v FROM samples
        WHERE isfinite(sample_value) AND sample_value <> -9999 AND point IN (SELECT point FROM lev) GROUP BY 1, 2)
, m AS (SELECT g.gauging, r.point, g.flow, r.v, row_number() OVER (PARTITION BY g.gauging, r.point
               ORDER BY abs(epoch_us(r.dt) - epoch_us(g.dt)), r.dt) AS rn
        FROM gaugings g JOIN (SELECT DISTINCT site, point FROM lev) l USING (site) JOIN r ON r.point = l.point
             AND r.dt BETWEEN g.dt - INTERVAL 30 MINUTE AND g.dt + INTERVAL 30 MINUTE
        WHERE isfinite(g.flow) AND g.flow >= 0)
, y AS (SELECT point, v, sum(flow) AS f, count(*) AS n, row_number() OVER (PARTITION BY point ORDER BY v) AS i
        FROM m WHERE rn = 1 GROUP BY point, v)
, w AS (SELECT *, sum(f) OVER u AS cf, sum(n) OVER u AS cn FROM y WINDOW u AS (PARTITION BY point ORDER BY i))
, t AS (SELECT y.point, y.v, y.n, a.i, min((b.cf - a.cf + a.f) / (b.cn - a.cn + a.n)) AS least
        FROM y JOIN w a ON a.point = y.point AND a.i <= y.i JOIN w b ON b.point = y.point AND b.i >= y.i GROUP BY ALL)
, c AS (SELECT point, v, max(least) AS q, n FROM t GROUP BY point, v, n)
"""

FLOW_RATINGS_SQL = _RATING_SQL + """
SELECT ext_site_id, point, v AS water_level, q AS flow, n::BIGINT AS n_gaugings
FROM c JOIN (SELECT DISTINCT ext_site_id, point FROM lev) l USING (point)
"""

RATED_FLOW_DAILY_SQL = _RATING_SQL + """
, p AS (SELECT point, v AS lo, q, lead(v) OVER k AS hi, lead(q) OVER k AS hq FROM c WINDOW k AS (PARTITION BY point ORDER BY v))
, x AS (SELECT r.point, r.dt, CASE WHEN r.v = lo THEN q ELSE q + (hq - q) * (r.v - lo) / (hi - lo) END AS flow
        FROM r LEFT JOIN p ON p.point = r.point AND r.v >= lo AND (r.v < hi OR r.v = lo) WHERE r.point IN (SELECT point FROM c))
SELECT ext_site_id, mtype, point, date_trunc('day', dt)::TIMESTAMP AS date_time, avg(flow) AS flow,
       count(*) AS n_levels, count(flow) AS n_rated
FROM x JOIN (SELECT DISTINCT ext_site_id, mtype, point FROM lev) l USING (point) GROUP BY ALL
"""

RAINFALL_UNGAUGED_SQL = CATALOG_CTE_SQL + """
, g AS (SELECT DISTINCT site, point FROM cpoints WHERE mtype = 'rainfall')
, d AS (SELECT site, day, avg(t) AS rain FROM (
          SELECT point, date_trunc('day', dt)::TIMESTAMP AS day, sum(sample_value) AS t FROM samples
          WHERE sample_value >= 0 AND isfinite(sample_value) GROUP BY 1, 2) x JOIN g USING (point) GROUP BY 1, 2)
, l AS (SELECT site, radians(latitude) AS a, radians(longitude) AS o FROM site_locations WHERE isfinite(latitude) AND isfinite(longitude))
, k AS (SELECT t.site, n.site AS gauge,
               2 * 6371 * asin(sqrt(sin((t.a - n.a) / 2) ** 2 + cos(t.a) * cos(n.a) * sin((t.o - n.o) / 2) ** 2)) AS km
        FROM l t, l n WHERE t.site NOT IN (SELECT site FROM g) AND n.site IN (SELECT site FROM g))
, c AS (SELECT k.site, day, km, rain, row_number() OVER (PARTITION BY k.site, day ORDER BY km, gauge) AS rn
        FROM k JOIN d ON d.site = gauge WHERE km <= 50)
SELECT site, day AS date_time,
       coalesce(avg(rain) FILTER (WHERE km = 0), sum(rain / (km * km)) FILTER (WHERE km > 0) / sum(1 / (km * km)) FILTER (WHERE km > 0)) AS rainfall,
       count(*) AS n_gauges, min(km) AS nearest_km
FROM c WHERE rn <= 3 GROUP BY ALL
"""
