"""Batch registration of new measurement types by cloning a template point.

A request asks for a new type ``new_mtype`` at external site
``ext_site_id``, cloning the point ``ref_point`` of that site.  The plan
decides every request of a batch at once with joins and small windows:

1. ``bad_name``: the name is null or only white space;
2. ``template_not_at_site``: no catalog row has the request's site id and
   the template point;
3. ``name_in_use``: the lower-cased name is already the name of an object
   of the template's internal site (with or without points) or a catalog
   type under the request's site id;
4. ``duplicate_in_batch``: an earlier accepted request has the same
   internal site and lower-cased name.

Accepted requests get the next tree indexes of their site (in request
order) and new object and point keys above every existing key, derived
from the request id so no global numbering pass is needed.  Appending
points before objects keeps a half-finished batch invisible to the
catalog, and rerunning the same batch afterwards accepts nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.functions import strip_ws
from telemetry_spark.operators.catalog import catalog_points
from telemetry_spark.operators.joins import bounded_broadcast
from telemetry_spark.sources.files import checkpointed
from telemetry_spark.sources.tables import Telemetry


@dataclass(frozen=True)
class Registration:
    """The outcome of planning one batch."""

    decisions: DataFrame
    new_objects: DataFrame
    new_points: DataFrame
    rejected: DataFrame


def _key_base(telemetry: Telemetry, extents: DataFrame | None = None) -> int:
    """The largest object or point key in use (0 for empty tables).

    Samples count too: readings can name a point missing from the points
    table, and a new point must not adopt them.  One small job reads only
    the key columns; a stored per-point extents table, when given, stands
    in for the samples so the large table is not scanned.
    """
    sampled = extents if extents is not None else telemetry.samples
    keys = (
        telemetry.objects.select(F.max("object").alias("k"))
        .unionByName(telemetry.points.select(F.max("point").alias("k")))
        .unionByName(sampled.select(F.max("point").alias("k")))
    )
    return keys.agg(F.max("k")).first()[0] or 0


def plan_registration(
    telemetry: Telemetry,
    requests: DataFrame,
    materialize: bool = False,
    extents: DataFrame | None = None,
) -> Registration:
    """Decide a batch of type requests and build the rows it adds.

    With ``materialize`` the decided batch is checkpointed once, so every
    output is computed from the same stored decisions even after the
    tables they came from are appended to.  ``extents`` (a stored
    ``point_extents`` table) spares the scan of samples for key allocation.
    """
    cat = catalog_points(telemetry)
    req = requests.select(
        "request_id",
        "ext_site_id",
        "ref_point",
        "new_mtype",
        F.lower("new_mtype").alias("lname"),
    )
    # A batch names few sites: when that is proven, only their catalog rows
    # and objects are looked at, through broadcast filters, instead of
    # shuffling the whole catalog and objects tables.
    asked = bounded_broadcast(req.select("ext_site_id").distinct())
    if asked is not None:
        cat = cat.join(asked, "ext_site_id", "left_semi")
    template = cat.select(
        "ext_site_id",
        F.col("point").alias("ref_point"),
        F.col("site").alias("t_site"),
        F.col("object").alias("t_object"),
    )
    site_objects = telemetry.objects
    asked_sites = bounded_broadcast(cat.select("site").distinct()) if asked is not None else None
    if asked_sites is not None:
        site_objects = site_objects.join(asked_sites, "site", "left_semi")
    site_names = (
        site_objects.filter(F.col("site").isNotNull() & F.col("name").isNotNull())
        .select(F.col("site").alias("t_site"), F.lower("name").alias("lname"))
        .distinct()
        .withColumn("object_name_used", F.lit(True))
    )
    catalog_names = (
        cat.filter(F.col("mtype").isNotNull())
        .select("ext_site_id", F.col("mtype").alias("lname"))
        .distinct()
        .withColumn("catalog_name_used", F.lit(True))
    )
    checked = (
        req.join(template, ["ext_site_id", "ref_point"], "left")
        .join(site_names, ["t_site", "lname"], "left")
        .join(catalog_names, ["ext_site_id", "lname"], "left")
    )
    first_reason = (
        F.when(F.col("new_mtype").isNull() | (strip_ws("new_mtype") == ""), F.lit("bad_name"))
        .when(F.col("t_object").isNull(), F.lit("template_not_at_site"))
        .when(
            F.coalesce("object_name_used", F.lit(False)) | F.coalesce("catalog_name_used", F.lit(False)),
            F.lit("name_in_use"),
        )
    )
    checked = checked.withColumn("reason", first_reason)
    # Only requests that passed every other rule compete for a name.
    same_name = Window.partitionBy("t_site", "lname", F.col("reason").isNull()).orderBy("request_id")
    checked = checked.withColumn(
        "reason",
        F.when(
            F.col("reason").isNull() & (F.row_number().over(same_name) > 1), F.lit("duplicate_in_batch")
        ).otherwise(F.col("reason")),
    )

    accepted = checked.filter(F.col("reason").isNull())
    base = _key_base(telemetry, extents)
    first_id = requests.agg(F.min("request_id")).first()[0] or 0
    new_key = F.lit(base) + F.col("request_id") - F.lit(first_id) + F.lit(1)
    top_tree = (
        site_objects.filter(F.col("site").isNotNull())
        .groupBy(F.col("site").alias("t_site"))
        .agg(F.max("tree_index").alias("top_tree"))
    )
    per_site = Window.partitionBy("t_site").orderBy("request_id")
    numbered = accepted.join(top_tree, "t_site", "left").select(
        "request_id",
        "t_site",
        "t_object",
        "ref_point",
        "new_mtype",
        new_key.cast("long").alias("object"),
        new_key.cast("long").alias("point"),
        (F.coalesce("top_tree", F.lit(0)) + F.row_number().over(per_site)).cast("int").alias("tree_index"),
    )

    decided = checked.join(
        numbered.select("request_id", "object", "point", "tree_index"), "request_id", "left"
    ).select(
        "request_id",
        "ext_site_id",
        "ref_point",
        "new_mtype",
        "reason",
        "t_site",
        "t_object",
        "object",
        "point",
        "tree_index",
    )
    if materialize:
        decided = checkpointed(decided)
    decisions = decided.select(
        "request_id",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        F.when(F.col("reason").isNull(), F.col("t_site")).alias("site"),
        "object",
        "point",
        "tree_index",
    )
    numbered = decided.filter(F.col("reason").isNull())

    template_objects = telemetry.objects.withColumnRenamed("object", "t_object")
    obj_cols = [c for c in telemetry.objects.columns if c != "object"]
    new_objects = numbered.select(
        "request_id", "t_object", F.col("object").alias("new_object"), "new_mtype", F.col("tree_index").alias("new_tree")
    ).join(template_objects, "t_object", "inner")
    new_objects = new_objects.withColumns(
        {"object": F.col("new_object"), "name": F.col("new_mtype"), "tree_index": F.col("new_tree")}
    ).select("request_id", "object", *obj_cols)

    template_points = telemetry.points.withColumnRenamed("point", "ref_point").withColumnRenamed("object", "ref_object")
    pt_cols = [c for c in telemetry.points.columns if c not in ("point", "object")]
    new_points = numbered.select(
        "request_id", "ref_point", F.col("point").alias("new_point"), F.col("object").alias("new_object"), "new_mtype"
    ).join(template_points, "ref_point", "inner")
    new_points = new_points.withColumns(
        {"point": F.col("new_point"), "object": F.col("new_object"), "name": F.col("new_mtype")}
    ).select("request_id", "point", "object", *[c for c in pt_cols if c != "name"], "name")

    rejected = decided.filter(F.col("reason").isNotNull()).select(
        "request_id", "ext_site_id", "ref_point", "new_mtype", "reason"
    )

    return Registration(decisions, new_objects, new_points, rejected)


def registered_catalog(telemetry: Telemetry, new_objects: DataFrame) -> DataFrame:
    """Catalog rows of newly added objects, read from tables that hold them.

    New point keys lie above every point that samples name, so the new
    points have no readings and their extents are null without a scan.
    """
    rows = catalog_points(telemetry).join(
        new_objects.select("request_id", "object"), "object", "inner"
    )
    return rows.select(
        "request_id",
        "ext_site_id",
        "mtype",
        "object",
        "site",
        "object_variant",
        "point",
        F.lit(None).cast("timestamp_ntz").alias("from_date"),
        F.lit(None).cast("timestamp_ntz").alias("to_date"),
    )
