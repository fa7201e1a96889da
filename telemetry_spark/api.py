"""The four user-facing calls of a telemetry client, over Spark tables.

Each call takes a :class:`Telemetry` (the four tables) where a client would
take a server and database name, and returns a DataFrame with key columns
instead of an index.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from telemetry_spark.operators import catalog as _catalog
from telemetry_spark.operators import registry as _registry
from telemetry_spark.operators import series as _series
from telemetry_spark.sources import append_table, checkpointed
from telemetry_spark.sources.tables import SCHEMAS, Telemetry


def get_mtypes(telemetry: Telemetry) -> DataFrame:
    """Measurement types with the number of objects of each, most frequent first."""
    return _catalog.mtype_counts(telemetry.objects)


def get_sites_mtypes(
    telemetry: Telemetry,
    mtypes: str | Iterable[str] | None = None,
    sites: str | Iterable[str] | None = None,
) -> DataFrame:
    """The catalog of (external site id, type, point) with first and last sample times."""
    return _catalog.site_catalog(telemetry, mtypes=mtypes, sites=sites)


def get_ts_data(
    telemetry: Telemetry,
    mtypes: str | Iterable[str] | None,
    sites: str | Iterable[str] | None,
    from_date=None,
    to_date=None,
    resample_code: str = "D",
    period: int = 1,
    val_round: int = 3,
    min_count: int | None = None,
    pivot: bool = False,
    min_count_scope: str = "series",
) -> DataFrame:
    """Resampled series, long (one row per site, point and time) or pivoted wide."""
    labels = checkpointed(_series.series_labels(telemetry, mtypes, sites, from_date, to_date))
    long = _series.resample(
        telemetry,
        resample_code,
        period,
        mtypes=mtypes,
        sites=sites,
        from_date=from_date,
        to_date=to_date,
        places=val_round,
        min_count=min_count,
        min_count_scope=min_count_scope,
        labels=labels,
    )
    if not pivot:
        return long
    return _series.series_wide(long, labels)


def create_site_mtypes(telemetry: Telemetry, requests: DataFrame) -> _registry.Registration:
    """Decide a batch of (ext_site_id, ref_point, new_mtype) requests; see ``operators.registry``."""
    return _registry.plan_registration(telemetry, requests)


def register_site_mtypes(telemetry: Telemetry, requests: DataFrame, objects_path: str, points_path: str) -> DataFrame:
    """Register a batch of types on the stored tables and return their catalog rows.

    ``telemetry`` reads ``objects`` and ``points`` from the two given paths.  Points
    are appended before objects, so a batch that was cut short can be run again;
    one that has run accepts nothing more.
    """
    spark = requests.sparkSession
    plan = _registry.plan_registration(telemetry, requests, materialize=True)
    new_objects, new_points = checkpointed(plan.new_objects), checkpointed(plan.new_points)
    append_table(new_points.drop("request_id"), points_path)
    append_table(new_objects.drop("request_id"), objects_path)
    appended = telemetry.with_tables(
        objects=spark.read.schema(SCHEMAS["objects"]).parquet(objects_path),
        points=spark.read.schema(SCHEMAS["points"]).parquet(points_path),
    )
    return _registry.registered_catalog(appended, new_objects)
