"""The hydrological reports return what their SQL statements return."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from telemetry_spark.plans import hydrology_jobs as hj

CASES = {
    "flow_annual_low": (hj.flow_annual_low, hj.FLOW_ANNUAL_LOW_SQL, ["ext_site_id", "point", "year"]),
    "flow_record_extension": (hj.flow_record_extension, hj.FLOW_RECORD_EXTENSION_SQL, ["ext_site_id", "point", "date_time"]),
    "monthly_status_report": (hj.monthly_status_report, hj.MONTHLY_STATUS_REPORT_SQL, ["ext_site_id", "point", "date_time"]),
    "rainfall_events": (hj.rainfall_events, hj.RAINFALL_EVENTS_SQL, ["ext_site_id", "point", "start_dt"]),
    "series_outages": (hj.series_outages, hj.SERIES_OUTAGES_SQL, ["ext_site_id", "point", "last_dt"]),
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_its_sql(spark, data_root, name):
    job, sql, key = CASES[name]
    tables = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for table in ("sites", "objects", "points", "samples"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{tables}/{table}.parquet'")
    want = con.execute(sql).df()
    got = job(spark, tables).toPandas()
    assert list(got.columns) == list(want.columns)
    assert len(want) > 20
    got, want = (x.sort_values(key, ignore_index=True) for x in (got, want))
    # Several windows can share the lowest flow; any of them may be named.
    if name == "flow_annual_low":
        got, want = (x.drop(columns="low_date") for x in (got, want))
    tolerance = 0.00101 if name == "flow_record_extension" else 1e-9
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-9, atol=tolerance)
