"""Registration jobs: decide a batch of type requests and append the new rows.

The job works on copies of ``objects`` and ``points`` in a run folder under
the shared checkpoint folder, so the source tables are never modified.  To
register against live tables, call ``plan_registration`` with
``materialize=True`` and append its new points, then its new objects, to
those tables with ``append_table``; no copy is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_spark.operators.registry import plan_registration, registered_catalog
from telemetry_spark.plans.catalog_jobs import CATALOG_CTE_SQL as _CTE
from telemetry_spark.plans.catalog_jobs import WS_CLASS_SQL as _WS
from telemetry_spark.sources import append_table, checkpointed, load_telemetry, read_table, run_folder, write_table
from telemetry_spark.sources.tables import SCHEMAS


def run_registration(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Decide the stored batch, write the rejects and append points then objects.

    Returns the decisions, the appended rows, the rejects and the catalog
    rows of the new types read back from the appended tables, plus a
    function that decides the same batch again on those tables.
    """
    root = run_folder(spark, "register_mtypes")
    tel = load_telemetry(spark, base)
    objects_path, points_path = f"{root}/objects", f"{root}/points"
    write_table(tel.objects, objects_path)
    write_table(tel.points, points_path)
    working = tel.with_tables(
        objects=spark.read.schema(SCHEMAS["objects"]).parquet(objects_path),
        points=spark.read.schema(SCHEMAS["points"]).parquet(points_path),
    )
    requests = read_table(spark, base, "type_requests")
    plan = plan_registration(working, requests, materialize=True)

    # The decided batch is stored; the row sets below are small and are
    # stored too, before the tables they were derived from change.
    new_objects = checkpointed(plan.new_objects)
    new_points = checkpointed(plan.new_points)
    write_table(plan.rejected, f"{root}/rejected")
    rejected = spark.read.parquet(f"{root}/rejected")

    append_table(new_points.drop("request_id"), points_path)
    append_table(new_objects.drop("request_id"), objects_path)
    appended = tel.with_tables(
        objects=spark.read.schema(SCHEMAS["objects"]).parquet(objects_path),
        points=spark.read.schema(SCHEMAS["points"]).parquet(points_path),
    )
    return {
        "decisions": plan.decisions,
        "new_objects": new_objects,
        "new_points": new_points,
        "rejected": rejected,
        "catalog": registered_catalog(appended, new_objects),
        "rerun": lambda: plan_registration(appended, requests).decisions,
    }


def register_mtypes(spark: SparkSession, base: str) -> DataFrame:
    """Decisions for every request of the stored batch."""
    return run_registration(spark, base)["decisions"]


def register_new_objects(spark: SparkSession, base: str) -> DataFrame:
    """Object rows the accepted requests append."""
    return run_registration(spark, base)["new_objects"]


def register_new_points(spark: SparkSession, base: str) -> DataFrame:
    """Point rows the accepted requests append."""
    return run_registration(spark, base)["new_points"]


def register_rejected(spark: SparkSession, base: str) -> DataFrame:
    """Refused requests with their reasons, as written by the batch."""
    return run_registration(spark, base)["rejected"]


def register_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows of the new types, read back after the append."""
    return run_registration(spark, base)["catalog"]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the registration jobs.


_DECISIONS_CTE = _CTE + rf"""
, req AS (SELECT request_id, ext_site_id, ref_point, new_mtype, lower(new_mtype) AS lname FROM type_requests)
, tmpl AS (SELECT DISTINCT ext_site_id, point AS ref_point, site AS t_site, object AS t_object FROM cpoints)
, chk AS (
  SELECT r.*, t.t_site, t.t_object,
    CASE WHEN r.new_mtype IS NULL OR regexp_replace(r.new_mtype, '^{_WS}+|{_WS}+$', '', 'g') = '' THEN 'bad_name'
         WHEN t.t_object IS NULL THEN 'template_not_at_site'
         WHEN EXISTS (SELECT 1 FROM objects o WHERE o.site = t.t_site AND lower(o.name) = r.lname)
           OR EXISTS (SELECT 1 FROM cpoints c WHERE c.ext_site_id = r.ext_site_id AND c.mtype = r.lname)
         THEN 'name_in_use' END AS reason0
  FROM req r LEFT JOIN tmpl t ON r.ext_site_id = t.ext_site_id AND r.ref_point = t.ref_point
)
, dec AS (
  SELECT *, CASE WHEN reason0 IS NULL AND row_number() OVER (
                   PARTITION BY t_site, lname, reason0 IS NULL ORDER BY request_id) > 1
                 THEN 'duplicate_in_batch' ELSE reason0 END AS reason
  FROM chk
)
, base AS (
  SELECT greatest((SELECT coalesce(max(object), 0) FROM objects), (SELECT coalesce(max(point), 0) FROM points),
                  (SELECT coalesce(max(point), 0) FROM samples)) AS k,
         (SELECT min(request_id) FROM type_requests) AS r0
)
, top AS (SELECT site, max(tree_index) AS top_tree FROM objects WHERE site IS NOT NULL GROUP BY site)
, num AS (
  SELECT d.request_id, d.t_site, d.t_object, d.ref_point, d.new_mtype,
         base.k + d.request_id - base.r0 + 1 AS new_key,
         CAST(coalesce(top.top_tree, 0) + row_number() OVER (PARTITION BY d.t_site ORDER BY d.request_id) AS INTEGER)
           AS tree_index
  FROM dec d CROSS JOIN base LEFT JOIN top ON top.site = d.t_site
  WHERE d.reason IS NULL
)
"""

REGISTER_MTYPES_SQL = _DECISIONS_CTE + """
SELECT d.request_id, d.reason IS NULL AS accepted, d.reason,
       CASE WHEN d.reason IS NULL THEN d.t_site END AS site,
       n.new_key AS object, n.new_key AS point, n.tree_index
FROM dec d LEFT JOIN num n ON n.request_id = d.request_id
"""

REGISTER_NEW_OBJECTS_SQL = _DECISIONS_CTE + """
SELECT n.request_id, n.new_key AS object, o.site, o.object_variant, n.new_mtype AS name, o.ext_sys_id, n.tree_index
FROM num n JOIN objects o ON o.object = n.t_object
"""

REGISTER_NEW_POINTS_SQL = _DECISIONS_CTE + """
SELECT n.request_id, n.new_key AS point, n.new_key AS object, n.new_mtype AS name
FROM num n JOIN points p ON p.point = n.ref_point
"""

REGISTER_REJECTED_SQL = _DECISIONS_CTE + """
SELECT d.request_id, d.ext_site_id, d.ref_point, d.new_mtype, d.reason FROM dec d WHERE d.reason IS NOT NULL
"""

REGISTER_CATALOG_SQL = _DECISIONS_CTE + """
SELECT DISTINCT n.request_id, x.ext_site_id, lower(n.new_mtype) AS mtype, n.new_key AS object, x.site,
       x.object_variant, n.new_key AS point, CAST(NULL AS TIMESTAMP) AS from_date, CAST(NULL AS TIMESTAMP) AS to_date
FROM num n JOIN robj x ON x.object = n.t_object
"""
