"""Plan checks: pushed filters, pruned columns, no Python UDFs, one samples scan."""

from __future__ import annotations

from telemetry_spark.operators import series as se
from telemetry_spark.sources import load_telemetry


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_scan(spark, small_tables):
    tel = load_telemetry(spark, small_tables)
    df = se.bucket_aggregates(tel.samples, "D", 1, "2019-01-01", "2019-12-31")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt," in text
    assert "LessThanOrEqual(dt," in text


def test_series_plan_has_no_python_and_prunes_columns(spark, small_tables):
    df = se.resample(load_telemetry(spark, small_tables), "D", mtypes=["flow", "rainfall", "water level"])
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "ReadSchema: struct<point:bigint,dt:timestamp_ntz,sample_value:double>" in text
    assert "tree_index" not in text


def test_samples_scanned_once_whatever_the_number_of_types(spark, small_tables):
    tel = load_telemetry(spark, small_tables)
    for types in (["flow"], ["flow", "rainfall", "water level", "water temperature"]):
        text = plan_text(se.resample(tel, "D", mtypes=types))
        assert text.count("samples.parquet") == 1


def test_day_partitions_are_pruned(spark):
    import datetime as dt

    from telemetry_spark.sources import run_folder
    from telemetry_spark.sources.tables import SCHEMAS
    from telemetry_spark.plans.ingest_jobs import write_clean_samples

    rows = [(1, dt.datetime(2024, 1, d, 5), float(d)) for d in range(1, 11)]
    path = run_folder(spark, "prune_test")
    write_clean_samples(spark.createDataFrame(rows, SCHEMAS["samples"]), path)
    stored = spark.read.schema(SCHEMAS["samples"]).parquet(path)
    assert "day" in stored.columns
    df = se.bucket_aggregates(stored, "D", 1, "2024-01-03", "2024-01-04 23:00:00")
    assert "PartitionFilters: [isnotnull(day" in plan_text(df)
    assert sorted(r.date_time.day for r in df.collect()) == [3, 4]
