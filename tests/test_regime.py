"""Baseflow, duration curves, trends and expected extremes: against their SQL, plain loops and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from telemetry_spark.operators import extremes
from telemetry_spark.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def con(tables):
    con = duckdb.connect()
    for table in ("sites", "objects", "points", "samples"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{tables}/{table}.parquet'")
    return con


def same_rows(got, want, key):
    assert list(got.columns) == list(want.columns) and len(want) > 4
    got, want = (x.sort_values(key, ignore_index=True) for x in (got, want))
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-9, atol=1e-9)


def test_depths_reach_into_the_year_before(spark):
    at = lambda *t: dt.datetime(*t)
    # Made-up rain on New Year's Eve, dry readings after it, and a dry year.
    rows = [(1, at(2020, 12, 31, 23), 5.0), (1, at(2020, 12, 31, 23), 5.0), (1, at(2021, 1, 1, 4), 0.0), (1, at(2021, 1, 3, 22), 0.0), (1, at(2022, 6, 1), 0.0)]
    got = extremes.yearly_depths(spark.createDataFrame(rows, SCHEMAS["samples"])).collect()
    want = {(y, h): 10.0 if y == 2020 or (y == 2021 and h > 1) else 0.0 for y in (2020, 2021, 2022) for h in (1, 6, 24, 72)}
    assert {(r.year, r.duration_hours): r.peak for r in got} == want


@pytest.mark.parametrize("peaks", [[1.0, 2.0, 4.0, 9.0, 30.0], [3.0, 5.0, 5.5, 5.9, 6.0], [0.0, 1e-3, 1.0], [1.0, 2.0, 3.0, 4.0]])
def test_fitted_distribution_has_the_moments_of_the_peaks(spark, peaks):
    """The moments of the fitted curve are found by summing it over a fine grid of probabilities."""
    n = len(peaks)
    b = [sum(math.comb(i, r) * x for i, x in enumerate(peaks)) / n / math.comb(n - 1, r) for r in range(3)]
    moments = [b[0], 2 * b[1] - b[0], 6 * b[2] - 6 * b[1] + b[0]]
    years = (2, 5, 10, 20, 50, 100)
    table = spark.createDataFrame([(7, x) for x in reversed(peaks)], "point long, peak double")
    got = extremes.expected_peaks(table, ["point"], "flow", years).orderBy("return_years").collect()
    assert [r.return_years for r in got] == list(years) and {r.n_years for r in got} == {n}
    flows = [r.flow for r in got]
    assert flows == sorted(flows)
    if peaks == [0.0, 1e-3, 1.0]:
        return  # its tail is too long to be summed
    # Even steps of u place the probabilities p densely at both ends.
    u = (np.arange(400_000) + 0.5) / 400_000
    p, weight = u**4 * (35 - 84 * u + 70 * u**2 - 20 * u**3), 140 * u**3 * (1 - u) ** 3
    p = np.clip(p, 1e-12, 1 - 1e-15)
    curve = extremes.extreme_values(*(np.array([m]) for m in moments), 1 / (1 - p))[0]
    shapes = [np.ones_like(p), 2 * p - 1, 6 * p**2 - 6 * p + 1]
    assert [float((curve * s * weight).mean()) for s in shapes] == pytest.approx(moments, rel=2e-3)
    assert flows == pytest.approx(extremes.extreme_values(*(np.array([m]) for m in moments), years)[0].tolist())


def test_series_with_few_different_peaks_expect_nothing(spark):
    rows = [(1, 2.0), (1, 3.0), (1, 3.0), (2, 1.0)]
    assert extremes.expected_peaks(spark.createDataFrame(rows, "point long, peak double"), ["point"], "flow").collect() == []
