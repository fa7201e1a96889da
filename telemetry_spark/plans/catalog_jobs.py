"""Catalog jobs over the tables stored under ``base``.

Each job takes ``(spark, base)`` where ``base`` holds the tables as
``<base>/<name>.parquet`` and returns a lazy DataFrame (jobs that must
persist a table write it first and return the table read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_spark.operators import catalog as cat
from telemetry_spark.operators import sites as st
from telemetry_spark.sources import load_telemetry, read_table, run_folder, write_table


def mtype_counts(spark: SparkSession, base: str) -> DataFrame:
    """Objects per raw type name, most frequent first."""
    return cat.mtype_counts(read_table(spark, base, "objects"))


def site_aliases(spark: SparkSession, base: str) -> DataFrame:
    """Public external ids of every site (well numbers and numeric ids)."""
    return st.site_aliases(read_table(spark, base, "sites"))


def well_sites(spark: SparkSession, base: str) -> DataFrame:
    """Sites recognised as wells, with their well numbers."""
    return st.well_sites(read_table(spark, base, "sites"))


def site_id_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """External ids claimed by several sites."""
    return st.site_id_conflicts(read_table(spark, base, "sites"))


def site_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The full catalog, written as a table and read back."""
    catalog = cat.site_catalog(load_telemetry(spark, base))
    path = run_folder(spark, "site_catalog")
    write_table(catalog, path)
    return spark.read.parquet(path)


# The selection users typically ask for: three types and five sites.
FILTER_MTYPES = ["flow", "Water Level", "RAINFALL"]
FILTER_SITES = ["168440", "100001", "100002", "K12/0345", "2000003"]


def site_catalog_filtered(spark: SparkSession, base: str) -> DataFrame:
    """The catalog for chosen types (any case) and external site ids (exact)."""
    return cat.site_catalog(load_telemetry(spark, base), mtypes=FILTER_MTYPES, sites=FILTER_SITES)


def point_extents(spark: SparkSession, base: str) -> DataFrame:
    """First and last reading and counts per point over all history."""
    return cat.point_extents(read_table(spark, base, "samples"))


def unresolved_objects(spark: SparkSession, base: str) -> DataFrame:
    """Objects that never reach the catalog, with the reason."""
    return cat.unresolved_objects(read_table(spark, base, "sites"), read_table(spark, base, "objects"))


def catalog_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """(site, type) pairs served by several points."""
    return cat.catalog_duplicate_keys(cat.catalog_points(load_telemetry(spark, base)))


def objects_without_points(spark: SparkSession, base: str) -> DataFrame:
    """Objects with no recorded channel."""
    return cat.objects_without_points(read_table(spark, base, "objects"), read_table(spark, base, "points"))


def max_tree_index(spark: SparkSession, base: str) -> DataFrame:
    """Highest tree index and object count per internal site."""
    return cat.max_tree_index(read_table(spark, base, "objects"))


def catalog_mtype_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sites, points and points with data per lower-cased type."""
    return cat.catalog_mtype_counts(cat.site_catalog(load_telemetry(spark, base)))


def site_summary(spark: SparkSession, base: str) -> DataFrame:
    """Types, points and record span per external site."""
    return cat.site_summary(cat.site_catalog(load_telemetry(spark, base)))


STALE_CUTOFF = "2024-12-01 00:00:00"


def stale_series(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows silent since before the cut-off or never reporting."""
    return cat.stale_series(cat.site_catalog(load_telemetry(spark, base)), STALE_CUTOFF)


def orphan_samples(spark: SparkSession, base: str) -> DataFrame:
    """Readings of unknown points, per point."""
    return cat.orphan_samples(read_table(spark, base, "points"), read_table(spark, base, "samples"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the catalog jobs return, over
# the tables registered as views under their names.  Tests compare each job
# with its statement.

# One white-space character in DuckDB's regular expressions, including
# Unicode separators (no-break space and the like).
WS_CLASS_SQL = r"[\s\x{0B}\x{85}\p{Z}]"
_WS = WS_CLASS_SQL

CATALOG_CTE_SQL = rf"""
WITH s AS (
  SELECT site, name, regexp_replace(ext_sys_id, '^{_WS}+|{_WS}+$', '', 'g') AS sid FROM sites
),
usable AS (SELECT * FROM s WHERE sid IS NULL OR sid <> ''),
cand AS (
  SELECT regexp_extract(upper(name), '^[A-Z]+[0-9]+/[0-9]+', 0) AS ext_site_id, site
  FROM usable WHERE name IS NOT NULL AND regexp_matches(upper(name), '^[A-Z]+[0-9]+/[0-9]+')
  UNION
  SELECT sid AS ext_site_id, site FROM usable WHERE regexp_matches(sid, '^[0-9]')
),
aliases AS (SELECT ext_site_id, min(site) AS site FROM cand GROUP BY ext_site_id),
obj AS (
  SELECT object, site, object_variant, name, lower(name) AS mtype,
         nullif(regexp_replace(ext_sys_id, '^{_WS}+|{_WS}+$', '', 'g'), '') AS own_id
  FROM objects
),
robj AS (
  SELECT own_id AS ext_site_id, mtype, object, site, object_variant FROM obj WHERE own_id IS NOT NULL
  UNION ALL
  SELECT a.ext_site_id, o.mtype, o.object, o.site, o.object_variant
  FROM obj o JOIN aliases a ON o.site = a.site WHERE o.own_id IS NULL
),
cpoints AS (
  SELECT DISTINCT r.ext_site_id, r.mtype, r.object, r.site, r.object_variant, p.point
  FROM robj r JOIN points p ON r.object = p.object
),
ext AS (SELECT point, min(dt) AS from_date, max(dt) AS to_date FROM samples GROUP BY point),
catalog AS (
  SELECT c.ext_site_id, c.mtype, c.object, c.site, c.object_variant, c.point, e.from_date, e.to_date
  FROM cpoints c LEFT JOIN ext e ON c.point = e.point
)
"""

SITE_ALIASES_SQL = CATALOG_CTE_SQL + "SELECT ext_site_id, site FROM aliases"

WELL_SITES_SQL = CATALOG_CTE_SQL + """
SELECT site, name, regexp_extract(upper(name), '^[A-Z]+[0-9]+/[0-9]+', 0) AS well_id, sid AS ext_sys_id
FROM usable WHERE name IS NOT NULL AND regexp_matches(upper(name), '^[A-Z]+[0-9]+/[0-9]+')
"""

SITE_ID_CONFLICTS_SQL = CATALOG_CTE_SQL + """
, g AS (SELECT ext_site_id, min(site) AS winner, count(DISTINCT site) AS n_sites
        FROM cand GROUP BY ext_site_id HAVING count(DISTINCT site) >= 2)
SELECT g.ext_site_id, g.winner,
       list_sort(list(DISTINCT c.site) FILTER (WHERE c.site <> g.winner))::BIGINT[] AS losers, g.n_sites
FROM g JOIN cand c ON g.ext_site_id = c.ext_site_id
GROUP BY g.ext_site_id, g.winner, g.n_sites
"""

SITE_CATALOG_SQL = CATALOG_CTE_SQL + "SELECT * FROM catalog"

SITE_CATALOG_FILTERED_SQL = CATALOG_CTE_SQL + """
SELECT * FROM catalog
WHERE mtype IN ('flow', 'water level', 'rainfall')
  AND ext_site_id IN ('168440', '100001', '100002', 'K12/0345', '2000003')
"""

MTYPE_COUNTS_SQL = """
SELECT name AS mtype, count(site) AS count FROM objects WHERE name IS NOT NULL
GROUP BY name ORDER BY count DESC, mtype ASC
"""

POINT_EXTENTS_SQL = """
SELECT point, min(dt) AS from_date, max(dt) AS to_date, count(*) AS n_rows,
       count(CASE WHEN NOT isnan(sample_value) THEN 1 END) AS n_values
FROM samples GROUP BY point
"""

UNRESOLVED_OBJECTS_SQL = CATALOG_CTE_SQL + """
SELECT o.object, o.site, o.name,
       CASE WHEN NOT EXISTS (SELECT 1 FROM sites x WHERE x.site = o.site) THEN 'no_site'
            WHEN EXISTS (SELECT 1 FROM cand c WHERE c.site = o.site) THEN 'site_id_lost'
            ELSE 'no_site_id' END AS reason
FROM obj o
WHERE o.own_id IS NULL AND NOT EXISTS (SELECT 1 FROM aliases a WHERE a.site = o.site)
"""

CATALOG_DUPLICATE_KEYS_SQL = CATALOG_CTE_SQL + """
SELECT ext_site_id, mtype, list_sort(list(DISTINCT point))::BIGINT[] AS points, count(DISTINCT point) AS n_points
FROM catalog GROUP BY ext_site_id, mtype HAVING count(DISTINCT point) >= 2
"""

OBJECTS_WITHOUT_POINTS_SQL = """
SELECT object, site, name, tree_index FROM objects o
WHERE NOT EXISTS (SELECT 1 FROM points p WHERE p.object = o.object)
"""

MAX_TREE_INDEX_SQL = """
SELECT site, max(tree_index) AS max_tree_index, count(*) AS n_objects
FROM objects WHERE site IS NOT NULL GROUP BY site
"""

CATALOG_MTYPE_COUNTS_SQL = CATALOG_CTE_SQL + """
SELECT mtype, count(DISTINCT ext_site_id) AS n_sites, count(DISTINCT point) AS n_points,
       count(DISTINCT CASE WHEN from_date IS NOT NULL THEN point END) AS n_with_data
FROM catalog GROUP BY mtype
"""

SITE_SUMMARY_SQL = CATALOG_CTE_SQL + """
SELECT ext_site_id, count(DISTINCT mtype) AS n_mtypes, count(DISTINCT point) AS n_points,
       min(from_date) AS first_dt, max(to_date) AS last_dt
FROM catalog GROUP BY ext_site_id
"""

STALE_SERIES_SQL = CATALOG_CTE_SQL + """
SELECT ext_site_id, mtype, point, to_date, to_date IS NULL AS never_reported
FROM catalog WHERE to_date IS NULL OR to_date < TIMESTAMP '2024-12-01 00:00:00'
"""

ORPHAN_SAMPLES_SQL = """
SELECT point, count(*) AS n_rows, min(dt) AS first_dt, max(dt) AS last_dt
FROM samples s WHERE NOT EXISTS (SELECT 1 FROM points p WHERE p.point = s.point)
GROUP BY point
"""
