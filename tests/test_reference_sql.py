"""Every job with reference SQL returns exactly what its DuckDB statement returns."""

from __future__ import annotations

import math

import duckdb
import pytest

from telemetry_spark.plans import catalog_jobs as cj

TABLES = ["sites", "objects", "points", "samples", "daily_values", "type_requests", "object_variants"]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    base = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return base, con


def test_mtype_counts_order_is_part_of_the_result(spark, tables):
    base, con = tables
    got = [tuple(r) for r in cj.mtype_counts(spark, base).collect()]
    assert got == [tuple(r) for r in con.sql(cj.MTYPE_COUNTS_SQL).fetchall()]
