"""Declared schemas of the telemetry tables and a loader for them.

The tables are stored one folder (or file) per table under a base path,
``<base>/<name>.parquet``.  Every read uses a declared schema so that ids
that look numeric stay text and times stay ``timestamp_ntz``; columns are
selected lazily, so Parquet only reads the columns a plan needs and filters
on them are pushed to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "sites": _schema(("site", LongType()), ("name", StringType()), ("ext_sys_id", StringType())),
    "objects": _schema(
        ("object", LongType()),
        ("site", LongType()),
        ("object_variant", IntegerType()),
        ("name", StringType()),
        ("ext_sys_id", StringType()),
        ("tree_index", IntegerType()),
    ),
    "points": _schema(("point", LongType()), ("object", LongType()), ("name", StringType())),
    "samples": _schema(("point", LongType()), ("dt", TimestampNTZType()), ("sample_value", DoubleType())),
    "object_variants": _schema(("object_variant", IntegerType()), ("name", StringType())),
    "daily_values": _schema(
        ("ext_site_id", StringType()),
        ("dataset_type_id", IntegerType()),
        ("date_time", TimestampNTZType()),
        ("value", DoubleType()),
        ("quality_code", IntegerType()),
        ("mod_date", TimestampNTZType()),
    ),
    "type_requests": _schema(
        ("request_id", LongType()),
        ("ext_site_id", StringType()),
        ("ref_point", LongType()),
        ("new_mtype", StringType()),
    ),
    "site_locations": _schema(
        ("site", LongType()), ("latitude", DoubleType()), ("longitude", DoubleType()), ("elevation", DoubleType())
    ),
    "gaugings": _schema(("gauging", LongType()), ("site", LongType()), ("dt", TimestampNTZType()), ("flow", DoubleType())),
}

# Result schemas shared by several operators.
CATALOG_SCHEMA = _schema(
    ("ext_site_id", StringType()),
    ("mtype", StringType()),
    ("object", LongType()),
    ("site", LongType()),
    ("object_variant", IntegerType()),
    ("point", LongType()),
    ("from_date", TimestampNTZType()),
    ("to_date", TimestampNTZType()),
)

SERIES_SCHEMA = _schema(
    ("ext_site_id", StringType()),
    ("mtype", StringType()),
    ("point", LongType()),
    ("date_time", TimestampNTZType()),
    ("value", DoubleType()),
)

WEATHER_SCHEMA = _schema(
    ("ext_site_id", StringType()),
    ("date", TimestampNTZType()),
    ("t_max", DoubleType()),
    ("t_min", DoubleType()),
    ("r_s", DoubleType()),
    ("e_a", DoubleType()),
)

WEATHER_DATE_SCHEMA = StructType(WEATHER_SCHEMA.fields[1:])

REGISTRATION_SCHEMA = _schema(
    ("request_id", LongType()),
    ("accepted", BooleanType()),
    ("reason", StringType()),
    ("site", LongType()),
    ("object", LongType()),
    ("point", LongType()),
    ("tree_index", IntegerType()),
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one telemetry table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


@dataclass(frozen=True)
class Telemetry:
    """The four tables of a telemetry database, as lazy DataFrames."""

    sites: DataFrame
    objects: DataFrame
    points: DataFrame
    samples: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Telemetry":
        """A copy with some tables replaced, e.g. after new rows were appended."""
        current = {k: getattr(self, k) for k in ("sites", "objects", "points", "samples")}
        current.update(tables)
        return Telemetry(**current)


def load_telemetry(spark: SparkSession, base: str) -> Telemetry:
    """Lazily load sites, objects, points and samples stored under ``base``."""
    return Telemetry(
        sites=read_table(spark, base, "sites"),
        objects=read_table(spark, base, "objects"),
        points=read_table(spark, base, "points"),
        samples=read_table(spark, base, "samples"),
    )
