"""Results are the same whether label sides are broadcast or shuffled."""

from __future__ import annotations

import math

import pytest

from telemetry_spark.operators import joins
from telemetry_spark.operators import series as se
from telemetry_spark.sources import load_telemetry


@pytest.fixture()
def shuffle_only(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def collect(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def test_series_without_broadcast(spark, small_tables, monkeypatch):
    tel = load_telemetry(spark, small_tables)
    broadcast = collect(se.resample(tel, "D", mtypes=["flow", "rainfall"]))
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = se.resample(tel, "D", mtypes=["flow", "rainfall"])
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in text
        assert collect(plan) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_key_join_without_a_broadcast_gives_the_same_rows(spark, small_tables, shuffle_only, how):
    tel = load_telemetry(spark, small_tables)
    points = tel.points.select("point").distinct()
    assert joins.key_join(tel.samples, points, "point", how).count() == tel.samples.join(points, "point", how).count()
