"""Rating curves and ungauged rainfall: against their SQL, plain Python and made-up cases."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

import duckdb
import pandas as pd
import pytest

from telemetry_spark.operators import ratings, ungauged
from telemetry_spark.plans import estimate_jobs as ej
from telemetry_spark.sources.tables import SCHEMAS

CASES = {
    "flow_ratings": (ej.flow_ratings, ej.FLOW_RATINGS_SQL, ["ext_site_id", "point", "water_level"]),
    "rated_flow_daily": (ej.rated_flow_daily, ej.RATED_FLOW_DAILY_SQL, ["ext_site_id", "point", "date_time"]),
    "rainfall_ungauged": (ej.rainfall_ungauged, ej.RAINFALL_UNGAUGED_SQL, ["site", "date_time"]),
}


@pytest.mark.parametrize("name", CASES)
def test_estimate_matches_its_sql(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(ungauged, "FIRST_GAUGES", 4)
    job, sql, key = CASES[name]
    tables = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for table in ("sites", "objects", "points", "samples", "gaugings", "site_locations"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{tables}/{table}.parquet'")
    want = con.execute(sql).df()
    got = job(spark, tables).toPandas()
    assert list(got.columns) == list(want.columns)
    assert len(want) > 20
    got, want = (x.sort_values(key, ignore_index=True) for x in (got, want))
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-9, atol=1e-9)


def test_curve_pools_falling_flows():
    levels = pd.DataFrame({"point": 1, "level": [3.0, 1.0, 2.0, 4.0, 5.0], "total": [2.0, 5.0, 3.0, 20.0, 9.0], "n": [1, 1, 1, 2, 1]})
    curve = ratings.rising_curve(levels)
    assert curve["level"].tolist() == [1.0, 2.0, 3.0, 4.0, 5.0]
    assert curve["flow"].tolist() == pytest.approx([10 / 3] * 3 + [29 / 3] * 2)


def test_gaugings_take_the_nearest_level_in_time(spark, edge):
    at = dt.datetime(2024, 3, 1, 0, 10)
    minutes = lambda m: at + dt.timedelta(minutes=m)
    # Made-up level readings around midnight: two equally near, two at one time, and unusable ones nearer by.
    samples = [(1, minutes(-20), 1.0), (1, minutes(20), 2.0), (1, minutes(-20), 1.5), (1, at, float("nan")), (1, at, -9999.0), (1, minutes(90), 4.0)]
    gaugings = [(1, 1, at, 10.0), (2, 1, at, 30.0), (3, 1, minutes(60), 50.0), (4, 1, minutes(125), 7.0), (5, 1, at, -1.0), (6, 9, at, 3.0), (7, 1, at, None)]
    series = spark.createDataFrame([("501", "water level", 1, 1)], "ext_site_id string, mtype string, site long, point long")
    table = replace(edge, samples=spark.createDataFrame(samples, SCHEMAS["samples"]))
    got = ratings.matched_gaugings(table, series, spark.createDataFrame(gaugings, SCHEMAS["gaugings"])).collect()
    assert sorted((r.level, r.total, r.n) for r in got) == [(1.5, 40.0, 2), (4.0, 50.0, 1)]


def test_near_gauges_are_found_everywhere_on_the_globe(spark):
    rng = random.Random(8)
    corners = [(89.9, 10.0), (-45.0, 179.95), (0.0, 0.0), (60.0, -0.1)]
    spots = [(a + rng.uniform(-0.4, 0.1), o + rng.uniform(-0.4, 0.4)) for a, o in corners for _ in range(30)]
    spots += [spots[0], (None, 5.0)]
    places = spark.createDataFrame([(i, a, o if o < 180 else o - 360) for i, (a, o) in enumerate(spots)], "site long, latitude double, longitude double")
    gauges = spark.createDataFrame([(i,) for i in range(0, len(spots), 2)], "gauge long")
    got = {(r.site, r.gauge): r.km for r in ungauged.near_gauges(places, gauges).collect()}
    con = duckdb.connect()
    con.register("p", places.toPandas())
    want = con.sql("""
        SELECT a.site, b.site, 2 * 6371 * asin(sqrt(sin(radians(a.latitude - b.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2)) AS km
        FROM p a, p b WHERE a.site % 2 = 1 AND b.site % 2 = 0 AND km <= 50""").fetchall()
    assert got == {(a, b): pytest.approx(km, abs=1e-6) for a, b, km in want} and len(got) > 200


def test_a_dense_network_costs_no_more_than_its_rainfall(spark, edge, monkeypatch):
    """Only gauges with rainfall on a day are compared, and of equally near ones the smaller comes first."""
    monkeypatch.setattr(ungauged, "near_gauges", None)
    monkeypatch.setattr(ungauged, "SITES_TOGETHER", 2)
    day = dt.datetime(2024, 3, 1)
    # Made-up sites: 1 to 40 are gauges at one spot, 41 to 45 have none; gauge g has rainfall g on the first of March and from 39 on later.
    sites = [(i, f"S{i}", str(i)) for i in range(1, 46)]
    samples = [(g, day, float(g)) for g in range(5, 41)] + [(g, day + dt.timedelta(days=400), float(g)) for g in (39, 40)]
    table = replace(
        edge,
        sites=spark.createDataFrame(sites, SCHEMAS["sites"]),
        objects=spark.createDataFrame([(g, g, 1, "Rainfall", None, 1) for g in range(1, 41)], SCHEMAS["objects"]),
        points=spark.createDataFrame([(g, g, "p") for g in range(1, 41)], SCHEMAS["points"]),
        samples=spark.createDataFrame(samples, SCHEMAS["samples"]),
    )
    spots = [(i, -43.0, 171.0 if i < 44 else 171.1 if i == 44 else 175.0, 0.0) for i in range(1, 46)]
    got = ungauged.ungauged_rainfall(table, spark.createDataFrame(spots, SCHEMAS["site_locations"])).collect()
    found = {(r.site, r.date_time.year): (round(r.rainfall, 9), r.n_gauges) for r in got}
    assert found == {(s, y): (6.0, 3) if y == 2024 else (39.5, 2) for s in (41, 42, 43, 44) for y in (2024, 2025)}
    assert {round(r.nearest_km, 2) for r in got if r.site == 44} == {8.13}
