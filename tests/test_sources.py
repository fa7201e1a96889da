"""Table readers: declared schemas and the database column mapping."""

from __future__ import annotations

import datetime as dt

from telemetry_spark.sources import load_telemetry, read_table
from telemetry_spark.sources.jdbc import DATABASE_COLUMNS, _typed
from telemetry_spark.sources.tables import SCHEMAS


def test_tables_load_with_declared_types(spark, small_tables):
    tel = load_telemetry(spark, small_tables)
    assert tel.samples.schema["dt"].dataType.typeName() == "timestamp_ntz"
    assert tel.sites.schema["ext_sys_id"].dataType.typeName() == "string"
    assert read_table(spark, small_tables, "type_requests").schema == SCHEMAS["type_requests"]


def test_database_columns_map_onto_declared_schemas(spark):
    rows = [(5000, "2024-03-01 10:00:00", "1.5")]
    raw = spark.createDataFrame(rows, "Point long, DT string, SampleValue string")
    typed = _typed(raw, "samples")
    assert typed.schema == SCHEMAS["samples"]
    assert typed.first() == (5000, dt.datetime(2024, 3, 1, 10), 1.5)
    for name, cols in DATABASE_COLUMNS.items():
        assert len(cols) == len(SCHEMAS[name].fields)
