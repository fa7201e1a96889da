"""Reading the telemetry tables from a relational database over JDBC.

The four tables are read with column lists matching the declared schemas.
``samples`` is read in parallel slices of its point key (Spark issues one
range query per partition), optionally limited to a time range that the
database evaluates, so the large table never flows through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark.sources.tables import SCHEMAS, Telemetry

# Database column names of each table, in the order of the declared schema.
DATABASE_COLUMNS = {
    "sites": ["Site", "Name", "ExtSysId"],
    "objects": ["Object", "Site", "ObjectVariant", "Name", "ExtSysID", "TreeIndex"],
    "points": ["Point", "Object", "Name"],
    "samples": ["Point", "DT", "SampleValue"],
}
DATABASE_TABLES = {"sites": "Sites", "objects": "Objects", "points": "Points", "samples": "Samples"}


def _typed(df: DataFrame, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    return df.select(
        *[F.col(src).cast(field.dataType).alias(field.name) for src, field in zip(DATABASE_COLUMNS[name], schema.fields)]
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    partitions: int | None = None,
    bounds: tuple[int, int] | None = None,
    where: str | None = None,
) -> DataFrame:
    """Read one table; with ``partitions`` and ``bounds`` it is read in key slices."""
    cols = ", ".join(DATABASE_COLUMNS[name])
    query = f"(SELECT {cols} FROM {DATABASE_TABLES[name]}{' WHERE ' + where if where else ''}) t"
    if partitions and bounds:
        key = DATABASE_COLUMNS[name][0]
        df = spark.read.jdbc(
            url, query, column=key, lowerBound=bounds[0], upperBound=bounds[1], numPartitions=partitions,
            properties=properties,
        )
    else:
        df = spark.read.jdbc(url, query, properties=properties)
    return _typed(df, name)


def load_telemetry_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    sample_partitions: int,
    point_bounds: tuple[int, int],
    from_date: str | None = None,
    to_date: str | None = None,
) -> Telemetry:
    """The four tables from a database; samples sliced by point, optionally time-bounded."""
    where = []
    if from_date:
        where.append(f"DT >= '{from_date}'")
    if to_date:
        where.append(f"DT <= '{to_date}'")
    return Telemetry(
        sites=read_jdbc_table(spark, url, "sites", properties),
        objects=read_jdbc_table(spark, url, "objects", properties),
        points=read_jdbc_table(spark, url, "points", properties),
        samples=read_jdbc_table(
            spark, url, "samples", properties, sample_partitions, point_bounds, " AND ".join(where) or None
        ),
    )


def read_jdbc_statement(spark: SparkSession, url: str, statement: str, **options: str) -> DataFrame:
    """The result of one SELECT statement that the database runs."""
    return spark.read.format("jdbc").options(url=url, query=statement, **options).load()


def append_jdbc_table(df: DataFrame, url: str, table: str, **options: str) -> None:
    """Append rows to a database table whose columns have the same names."""
    df.write.format("jdbc").mode("append").options(url=url, dbtable=table, **options).save()
