"""Approximate statistics against brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from telemetry_spark.functions import nan_to_null, time_bucket
from telemetry_spark.plans import series_jobs as sj
from telemetry_spark.sources import load_telemetry


def test_distinct_days_within_error(spark, small_tables):
    samples = load_telemetry(spark, small_tables).samples
    exact = {
        r.point: r.d
        for r in samples.groupBy("point").agg(F.count_distinct(time_bucket("dt", "D")).alias("d")).collect()
    }
    approx = {r.point: r.days for r in sj.approx_distinct_days(spark, small_tables).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[p] - exact[p]) / exact[p] for p in exact]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert min(approx.values()) >= 1


def test_value_quantiles_have_ranks_within_bounds(spark, small_tables):
    tel = load_telemetry(spark, small_tables)
    got = sj.approx_value_quantiles(spark, small_tables).collect()
    assert got
    valid = tel.samples.select("point", nan_to_null("sample_value").alias("v")).filter(F.col("v").isNotNull())
    values = {}
    for r in valid.collect():
        values.setdefault(r.point, []).append(r.v)
    for r in got:
        vs = sorted(values[r.point])
        n = len(vs)
        assert r.n == n and r.p05 <= r.p50 <= r.p95
        for q, est in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert est in vs
            lo = vs.index(est) + 1
            hi = len(vs) - vs[::-1].index(est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.point, q)
            assert not math.isnan(est)
