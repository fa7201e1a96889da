"""The site/type catalog and the reports built on it.

The catalog lists every (external site id, measurement type, point) with
its object and the first and last sample time of the point.  An object's
own stripped ``ext_sys_id`` wins; otherwise it is listed under each alias
of its site.  Objects without points vanish, as do points of missing
objects.  Extents come from one partial/final aggregate over all samples,
so even a point holding a third of all rows is combined map-side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_spark.operators.joins import bounded_broadcast
from telemetry_spark.functions import blank_to_null, bound_literal, nan_to_null
from telemetry_spark.operators.sites import alias_candidates, site_aliases
from telemetry_spark.sources.tables import Telemetry


def _as_list(values: str | Iterable[str] | None, what: str) -> list[str] | None:
    if values is None:
        return None
    if isinstance(values, str):
        return [values]
    try:
        items = list(values)
    except TypeError as exc:
        raise TypeError(f"{what} must be a string, a collection of strings or None") from exc
    for item in items:
        if not isinstance(item, str):
            raise TypeError(f"{what} must contain strings, got {item!r}")
    return items


def point_extents(samples: DataFrame) -> DataFrame:
    """First and last reading time and row/value counts per point, all history."""
    return samples.groupBy("point").agg(
        F.min("dt").alias("from_date"),
        F.max("dt").alias("to_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(nan_to_null("sample_value")).alias("n_values"),
    )


def resolved_objects(sites: DataFrame, objects: DataFrame, mtypes: Iterable[str] | str | None = None) -> DataFrame:
    """Objects with the external site id(s) they are listed under.

    Objects with their own id need no join; the rest take each alias of
    their site through an inner join, so an object at a two-alias site is
    listed twice and one with neither id is dropped.
    """
    wanted = _as_list(mtypes, "mtypes")
    obj = objects.select(
        "object",
        "site",
        "object_variant",
        F.lower("name").alias("mtype"),
        blank_to_null("ext_sys_id").alias("own_id"),
    )
    if wanted is not None:
        obj = obj.filter(F.col("mtype").isin([m.lower() for m in wanted]))
    own = obj.filter(F.col("own_id").isNotNull()).withColumn("ext_site_id", F.col("own_id"))
    inherited = obj.filter(F.col("own_id").isNull()).join(site_aliases(sites), "site", "inner")
    cols = ["ext_site_id", "mtype", "object", "site", "object_variant"]
    return own.select(*cols).unionByName(inherited.select(*cols))


def catalog_points(
    telemetry: Telemetry,
    mtypes: Iterable[str] | str | None = None,
    sites: Iterable[str] | str | None = None,
) -> DataFrame:
    """Catalog rows without extents: (ext_site_id, mtype, object, site, object_variant, point)."""
    wanted_sites = _as_list(sites, "sites")
    objs = resolved_objects(telemetry.sites, telemetry.objects, mtypes)
    if wanted_sites is not None:
        objs = objs.filter(F.col("ext_site_id").isin(wanted_sites))
    points = telemetry.points.select("point", "object").filter(F.col("point").isNotNull())
    return objs.join(points, "object", "inner").select(
        "ext_site_id", "mtype", "object", "site", "object_variant", "point"
    )


def site_catalog(
    telemetry: Telemetry,
    mtypes: Iterable[str] | str | None = None,
    sites: Iterable[str] | str | None = None,
    extents: DataFrame | None = None,
) -> DataFrame:
    """The catalog with first and last sample time of each point.

    ``extents`` may be a stored ``point_extents`` table; otherwise it is
    computed from all samples.  Filters on types and sites restrict the
    rows only: extents always cover all history.
    """
    rows = catalog_points(telemetry, mtypes, sites)
    if extents is None:
        samples = telemetry.samples
        if mtypes is not None or sites is not None:
            chosen = rows.select("point").distinct()
            small = bounded_broadcast(chosen)
            samples = samples.join(chosen if small is None else small, "point", "left_semi")
        extents = samples.groupBy("point").agg(
            F.min("dt").alias("from_date"), F.max("dt").alias("to_date")
        )
    else:
        extents = extents.select("point", "from_date", "to_date")
    return rows.join(extents, "point", "left").select(
        "ext_site_id", "mtype", "object", "site", "object_variant", "point", "from_date", "to_date"
    )


def mtype_counts(objects: DataFrame) -> DataFrame:
    """Objects per raw type name (site not null), most frequent first."""
    return (
        objects.filter(F.col("name").isNotNull())
        .groupBy(F.col("name").alias("mtype"))
        .agg(F.count("site").alias("count"))
        .orderBy(F.desc("count"), F.asc("mtype"))
    )


def max_tree_index(objects: DataFrame) -> DataFrame:
    """Highest tree index and object count per internal site."""
    return (
        objects.filter(F.col("site").isNotNull())
        .groupBy("site")
        .agg(F.max("tree_index").alias("max_tree_index"), F.count(F.lit(1)).alias("n_objects"))
    )


def objects_without_points(objects: DataFrame, points: DataFrame) -> DataFrame:
    """Objects that no point refers to."""
    return objects.join(points.select("object"), "object", "left_anti").select(
        "object", "site", "name", "tree_index"
    )


def unresolved_objects(sites: DataFrame, objects: DataFrame) -> DataFrame:
    """Objects that get no external site id, with the reason."""
    cand = alias_candidates(sites)
    claims = cand.groupBy("site").agg(F.count(F.lit(1)).alias("n_claims"))
    won = site_aliases(sites).groupBy("site").agg(F.count(F.lit(1)).alias("n_won"))
    known = sites.select("site").filter(F.col("site").isNotNull()).distinct()
    status = (
        known.join(claims, "site", "left")
        .join(won, "site", "left")
        .select("site", F.lit(True).alias("site_exists"), "n_claims", "n_won")
    )
    orphans = objects.filter(blank_to_null("ext_sys_id").isNull())
    joined = orphans.join(status, "site", "left")
    reason = (
        F.when(F.col("site_exists").isNull(), F.lit("no_site"))
        .when(F.col("n_won").isNotNull(), F.lit(None))
        .when(F.col("n_claims").isNotNull(), F.lit("site_id_lost"))
        .otherwise(F.lit("no_site_id"))
    )
    return joined.select("object", "site", "name", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def catalog_duplicate_keys(catalog: DataFrame) -> DataFrame:
    """(ext_site_id, mtype) pairs served by two or more points."""
    grouped = catalog.groupBy("ext_site_id", "mtype").agg(
        F.count_distinct("point").alias("n_points"),
        F.array_sort(F.collect_set("point")).alias("points"),
    )
    return grouped.filter(F.col("n_points") >= 2).select("ext_site_id", "mtype", "points", "n_points")


def catalog_mtype_counts(catalog: DataFrame) -> DataFrame:
    """Sites, points and points with data per lower-cased type."""
    return catalog.groupBy("mtype").agg(
        F.count_distinct("ext_site_id").alias("n_sites"),
        F.count_distinct("point").alias("n_points"),
        F.count_distinct(F.when(F.col("from_date").isNotNull(), F.col("point"))).alias("n_with_data"),
    )


def site_summary(catalog: DataFrame) -> DataFrame:
    """Types, points and record span per external site."""
    return catalog.groupBy("ext_site_id").agg(
        F.count_distinct("mtype").alias("n_mtypes"),
        F.count_distinct("point").alias("n_points"),
        F.min("from_date").alias("first_dt"),
        F.max("to_date").alias("last_dt"),
    )


def stale_series(catalog: DataFrame, cutoff) -> DataFrame:
    """Catalog rows whose last sample is before ``cutoff`` or that never reported."""
    cut = bound_literal(cutoff)
    return catalog.filter(F.col("to_date").isNull() | (F.col("to_date") < cut)).select(
        "ext_site_id",
        "mtype",
        "point",
        "to_date",
        F.col("to_date").isNull().alias("never_reported"),
    )


def orphan_samples(points: DataFrame, samples: DataFrame) -> DataFrame:
    """Samples of unknown points, grouped per point.

    Aggregating first shrinks the samples to one row per point map-side, so
    the anti join only sees per-point rows.
    """
    per_point = samples.groupBy("point").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )
    return per_point.join(points.select("point"), "point", "left_anti")
