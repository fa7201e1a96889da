"""The client-style calls and session settings that must not change results."""

from __future__ import annotations

import pytest

from telemetry_spark import api
from telemetry_spark.operators import series as se
from telemetry_spark.sources import run_folder
from telemetry_spark.sources.tables import SCHEMAS


def test_client_calls(edge):
    assert api.get_mtypes(edge).first()["count"] == 3
    assert api.get_sites_mtypes(edge, mtypes="flow", sites="900").count() == 1
    long = api.get_ts_data(edge, ["flow", "rainfall"], ["501"])
    assert long.count() == 4
    wide = api.get_ts_data(edge, ["flow", "rainfall"], ["501"], pivot=True)
    assert sorted(wide.columns) == ["501__flow", "501__rainfall", "date_time"]
    assert api.get_ts_data(edge, "flow", ["501"], from_date="2030-01-01").count() == 0


def test_bad_mtypes_argument_raises(edge):
    with pytest.raises(TypeError):
        api.get_sites_mtypes(edge, mtypes=5)


def test_results_do_not_depend_on_session_time_zone(spark, edge):
    before = sorted(map(tuple, se.resample(edge, "W").collect()), key=str)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        after = sorted(map(tuple, se.resample(edge, "W").collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_session_settings_apply(spark):
    from telemetry_spark.session import SETTINGS, build_session

    session = build_session("telemetry-tests")
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == SETTINGS["spark.sql.adaptive.skewJoin.enabled"]


def test_empty_and_tuple_selections(edge):
    assert api.get_ts_data(edge, [], ["501"]).count() == 0
    assert api.get_sites_mtypes(edge, mtypes=(), sites=None).count() == 0
    assert api.get_sites_mtypes(edge, mtypes=None, sites=("501", "900")).count() == 3
    assert api.get_sites_mtypes(edge, mtypes={"FLOW"}, sites={"501"}).count() == 1


def test_types_are_registered_once_on_stored_tables(spark, edge):
    folder = run_folder(spark, "register_test")
    paths = f"{folder}/objects", f"{folder}/points"
    edge.objects.write.parquet(paths[0])
    edge.points.write.parquet(paths[1])
    stored = edge.with_tables(objects=spark.read.parquet(paths[0]), points=spark.read.parquet(paths[1]))
    requests = spark.createDataFrame([(1, "501", 100, "Flow (rated)")], SCHEMAS["type_requests"])
    new = api.register_site_mtypes(stored, requests, *paths).collect()
    assert [(r.ext_site_id, r.mtype) for r in new] == [("501", "flow (rated)")]
    again = edge.with_tables(objects=spark.read.parquet(paths[0]), points=spark.read.parquet(paths[1]))
    assert again.objects.count() == edge.objects.count() + 1
    assert api.register_site_mtypes(again, requests, *paths).isEmpty()
