"""Resampling rules on the edge tables, odd readings and properties."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from telemetry_spark.operators import series as se
from telemetry_spark.operators.catalog import catalog_points
from telemetry_spark.plans.series_jobs import write_series
from telemetry_spark.sources import run_folder
from edge_telemetry import make_telemetry, ts, EDGE_SAMPLES


def long_rows(df):
    return sorted((r.ext_site_id, r.mtype, r.point, r.date_time, r.value) for r in df.collect())


def test_daily_series(edge):
    got = long_rows(se.resample(edge, "D"))
    d1, d2, d3 = ts("2024-03-01 00:00:00"), ts("2024-03-02 00:00:00"), ts("2024-03-03 00:00:00")
    assert got == sorted(
        [
            ("501", "flow", 100, d1, 1.5),
            ("501", "flow", 100, d2, 4.0),
            ("501", "rainfall", 110, d1, 2.0),
            ("501", "rainfall", 110, d3, None),
            ("M20/0100", "rainfall depth", 400, d1, 4.0),
            ("777", "rainfall depth", 400, d1, 4.0),
        ]
    )


def test_range_drops_series_ending_on_the_start(edge):
    got = long_rows(se.resample(edge, "D", from_date="2024-03-02"))
    assert got == [("501", "rainfall", 110, ts("2024-03-03 00:00:00"), None)]


def test_empty_range_keeps_columns(edge):
    df = se.resample(edge, "D", from_date="2030-01-01", to_date="2030-02-01")
    assert df.columns == se.SERIES_COLUMNS and df.count() == 0


def test_min_count_scopes(edge):
    series = long_rows(se.resample(edge, "D", min_count=2, min_count_scope="series"))
    assert [(r[2], r[4]) for r in series] == [(100, 1.5), (100, 4.0)]
    bucket = long_rows(se.resample(edge, "D", min_count=2, min_count_scope="bucket"))
    assert len(bucket) == 4 and all(r[3] == ts("2024-03-01 00:00:00") for r in bucket)


def test_selection_and_sum_types(edge):
    got = long_rows(se.resample(edge, "D", mtypes="Rainfall Depth", sum_types=("rainfall depth",), sites=["777"]))
    assert got == [("777", "rainfall depth", 400, ts("2024-03-01 00:00:00"), 8.0)]


def test_odd_readings(spark):
    # NaN, an exact repeat and two values at one time all count as stated.
    samples = EDGE_SAMPLES + [
        (100, ts("2024-03-02 00:00:00"), 4.0),
        (100, ts("2024-03-02 01:00:00"), float("nan")),
        (110, ts("2024-03-03 08:00:00"), float("nan")),
        (110, ts("2024-03-01 06:00:00"), 0.25),
    ]
    tel = make_telemetry(spark, samples=samples)
    got = {(r.point, r.date_time.day): r.value for r in se.resample(tel, "D").collect() if r.ext_site_id == "501"}
    assert got[(100, 2)] == 4.0
    assert got[(110, 1)] == 2.25
    assert got[(110, 3)] is None


def test_rounding_ties_go_away_from_zero(spark):
    samples = [(100, ts("2024-03-01 00:00:00"), 0.0005), (100, ts("2024-03-01 01:00:00"), 0.0005),
               (100, ts("2024-03-02 00:00:00"), -0.0015), (100, ts("2024-03-02 01:00:00"), -0.0015)]
    tel = make_telemetry(spark, samples=samples)
    got = {r.date_time.day: r.value for r in se.resample(tel, "D").collect()}
    assert got == {1: 0.001, 2: -0.002}


def test_results_do_not_depend_on_partitioning(spark, edge):
    shuffled = edge.with_tables(samples=edge.samples.repartition(7).orderBy(F.rand(3)))
    assert long_rows(se.resample(edge, "H")) == long_rows(se.resample(shuffled, "H"))


@pytest.mark.parametrize("code,period", [("T", 15), ("H", 1), ("D", 2), ("W", 1), ("M", 1), ("A", 1)])
def test_rainfall_totals_do_not_depend_on_bucket(edge, code, period):
    long = se.resample(edge, code, period, mtypes=["rainfall"], keep_exact=True)
    summed = {r.point: r.t for r in long.groupBy("point").agg(F.sum("exact_value").alias("t")).collect()}
    totals = {r.point: r.total for r in se.rainfall_totals(edge).collect()}
    assert {p: float(v) for p, v in summed.items()} == totals


def test_wide_unpivots_to_long(edge):
    long = se.resample(edge, "D")
    wide = se.series_wide(long, catalog_points(edge))
    value_cols = [c for c in wide.columns if c != "date_time"]
    assert sorted(value_cols) == sorted(
        ["501__flow", "501__rainfall", "777__rainfall depth", "M20/0100__rainfall depth",
         "600__flow", "900__flow", "88a__water level", "K12/0007__water level"]
    )
    stacked = set()
    for r in wide.collect():
        for c in value_cols:
            if r[c] is not None:
                stacked.add((c, r.date_time, r[c]))
    expected = {(f"{r.ext_site_id}__{r.mtype}", r.date_time, r.value) for r in long.collect() if r.value is not None}
    assert stacked == expected


def test_aligned_series(edge):
    got = sorted(tuple(r) for r in se.series_aligned(edge, ("501", "flow"), ("501", "rainfall")).collect())
    assert got == [
        (ts("2024-03-01 00:00:00"), 1.5, 2.0),
        (ts("2024-03-02 00:00:00"), 4.0, None),
        (ts("2024-03-03 00:00:00"), None, None),
    ]


def test_aligned_series_rejects_ambiguous_pairs(spark, edge):
    extra = edge.with_tables(
        points=edge.points.unionByName(spark.createDataFrame([(101, 10, "Flow b")], edge.points.schema)),
        samples=edge.samples.unionByName(spark.createDataFrame([(101, dt.datetime(2024, 3, 1), 1.0)], edge.samples.schema)),
    )
    with pytest.raises(ValueError):
        se.series_aligned(extra, ("501", "flow"), ("501", "rainfall"))


def test_latest_readings_prefer_largest_on_ties(spark, edge):
    extra = edge.samples.unionByName(
        spark.createDataFrame(
            [(400, dt.datetime(2024, 3, 1, 2), 7.0), (400, dt.datetime(2024, 3, 1, 3), float("nan"))], edge.samples.schema
        )
    )
    got = {r.point: (r.last_dt, r.last_value) for r in se.latest_readings(extra).collect()}
    assert got[400] == (dt.datetime(2024, 3, 1, 2), 7.0)
    assert got[110] == (dt.datetime(2024, 3, 1, 7), 1.5)


def test_daily_coverage(edge):
    got = {(r.ext_site_id, r.point): (r.days_with_data, r.coverage) for r in se.daily_coverage(edge, 2024).collect()}
    assert got[("501", 100)] == (2, 2 / 366)
    assert got[("K12/0007", 200)] == (0, 0.0)


def test_raw_series_range_repeats_per_alias(edge):
    got = se.raw_series_range(edge, ["rainfall depth"], "2024-03-01", "2024-03-01 01:00:00").collect()
    assert sorted((r.ext_site_id, r.sample_value) for r in got) == [("777", 2.0), ("M20/0100", 2.0)]


def test_wide_unpivots_to_long_on_stored_tables(spark, small_tables):
    from telemetry_spark.sources import load_telemetry

    tel = load_telemetry(spark, small_tables)
    long = se.resample(tel, "D")
    labels = catalog_points(tel)
    wide = se.series_wide(long, labels)
    cols = [c for c in wide.columns if c != "date_time"]
    stacked = {(c, r.date_time, r[c]) for r in wide.collect() for c in cols if r[c] is not None}
    pair_points = {}
    for r in labels.select("ext_site_id", "mtype", "point").distinct().collect():
        pair_points.setdefault((r.ext_site_id, r.mtype), set()).add(r.point)

    def name(r):
        key = f"{r.ext_site_id}__{r.mtype or ''}"
        return f"{key}__{r.point}" if len(pair_points[(r.ext_site_id, r.mtype)]) > 1 else key

    assert stacked == {(name(r), r.date_time, r.value) for r in long.collect() if r.value is not None}
    assert wide.count() == long.select("date_time").distinct().count()


def test_wide_selected_job_unpivots_to_selected_long(spark, small_tables):
    from telemetry_spark.plans import series_jobs as sj

    wide = sj.series_wide_selected(spark, small_tables)
    long = sj.series_selected(spark, small_tables)
    cols = [c for c in wide.columns if c != "date_time"]
    stacked = sorted((r.date_time, r[c]) for r in wide.collect() for c in cols if r[c] is not None)
    assert stacked == sorted((r.date_time, r.value) for r in long.collect() if r.value is not None)


def test_stored_series_is_partitioned_by_the_date_of_its_rows(spark, edge):
    path = run_folder(spark, "stored_series_test")
    assert long_rows(write_series(se.resample(edge, "D"), path)) == long_rows(se.resample(edge, "D"))
    stored = spark.read.parquet(path)
    assert stored.filter("date != to_date(date_time)").isEmpty()
    by_date, by_time = (stored.filter(f"{c} >= '2024-03-02'").count() for c in ("date", "date_time"))
    assert by_date == by_time > 0


def test_an_empty_series_can_be_stored(spark, edge):
    back = write_series(se.resample(edge, "D").limit(0), run_folder(spark, "empty_series_test"))
    assert back.columns == se.SERIES_COLUMNS and back.isEmpty()


@pytest.mark.parametrize(
    "values,total,mean",
    [
        ([4e-7] * 5000, 0.002, 0.0),
        ([0.0004999999], 0.0, 0.0),
        ([5e12, 1e13], 1.5e13, 7.5e12),
        ([0.5, 4e-7, 0.0000996], 0.5, 0.167),
        ([float("inf"), 2.0], 2.0, 2.0),
        ([float("inf")], None, None),
        ([1e15, 2.0], 1e15 + 2, 5e14 + 1),
        ([1e17], 1e17, 1e17),
        ([-1e300, 1e10, 0.5], -1e300, -1e300 / 3),
    ],
)
def test_sums_and_means_are_exact_for_any_reading(spark, values, total, mean):
    start = ts("2024-03-01 00:00:00")
    samples = [(p, start + dt.timedelta(seconds=i), v) for p in (100, 110) for i, v in enumerate(values)]
    got = {r.mtype: r.value for r in se.resample(make_telemetry(spark, samples=samples), "D").collect()}
    assert got == {"rainfall": total, "flow": mean}


def test_totals_beyond_64_bits_are_exact(spark, edge):
    many = spark.range(6_000_000).select(
        F.explode(F.expr("array(100L, 110L)")).alias("point"),
        F.lit(ts("2024-03-01 00:00:00")).alias("dt"),
        F.lit(-999_999.0).alias("sample_value"),
    )
    extra = many.limit(1).withColumns({"point": F.lit(110).cast("bigint"), "sample_value": F.lit(0.00000025)})
    table = replace(edge, samples=many.union(extra))
    got = {r.mtype: r.value for r in se.resample(table, "D").collect()}
    assert got == {"rainfall": -5_999_994_000_000.0, "flow": -999_999.0}
    assert [r.total for r in se.rainfall_totals(table).collect()] == [-5_999_994_000_000.0]


def test_wide_series_keep_values_of_series_without_a_type(spark):
    at = ts("2024-03-01 00:00:00")
    labels = spark.createDataFrame(
        [("1", None, 1), ("1", "", 2), ("k1", "flow", 3), ("K1", "flow", 3)], "ext_site_id string, mtype string, point bigint"
    )
    long = labels.withColumn("date_time", F.lit(at)).withColumn("value", F.monotonically_increasing_id().cast("double"))
    wide = se.series_wide(long, labels)
    assert len({c.lower() for c in wide.columns}) == 5
    assert None not in wide.first()
