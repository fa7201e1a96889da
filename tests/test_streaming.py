"""Streaming building blocks: replayed batches and end-to-end streams over files."""

from __future__ import annotations

import datetime as dt
import math
from telemetry_spark.sources import run_folder
from telemetry_spark.sources.files import read_parquet_table, write_table
from telemetry_spark.streaming import samples as st

T = dt.datetime(2024, 3, 1)

# Readings with a repeat across batches, an unknown point and a missing time.
BATCHES = [
    [(100, T, 1.0), (100, T, 1.0), (999, T, 2.0)],
    [(100, T, 1.0), (110, T.replace(day=2), float("nan")), (110, None, 3.0)],
]


def rows(df):
    return sorted(
        (tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()), key=str
    )


def test_extents_stream_over_files(spark, edge):
    root = run_folder(spark, "extents_stream_test")
    for i in range(3):
        write_table(edge.samples.filter(f"hour(dt) % 3 = {i}"), f"{root}/landing/part{i}", mode="overwrite")
    stream = st.read_stream(spark, f"{root}/landing/*", "samples", files_per_batch=1)
    st.point_extents_stream(stream, f"{root}/extents", f"{root}/checkpoint").awaitTermination()
    got = rows(read_parquet_table(spark, f"{root}/extents").select("point", "from_date", "to_date", "n_rows", "n_values"))
    from telemetry_spark.operators.catalog import point_extents

    assert got == rows(point_extents(edge.samples))


def test_daily_series_stream_equals_batch_series(spark, edge):
    from telemetry_spark.operators import series as se

    root = run_folder(spark, "series_stream_test")
    # Land the readings in three files, the last one holding the earliest hours (late data).
    for i, cond in enumerate(["hour(dt) >= 7", "hour(dt) between 2 and 6", "hour(dt) < 2"]):
        write_table(edge.samples.filter(cond), f"{root}/landing/part{i}", mode="overwrite")
    stream = st.read_stream(spark, f"{root}/landing/*", "samples", files_per_batch=1)
    st.daily_series_stream(stream, edge, f"{root}/series", f"{root}/checkpoint").awaitTermination()
    got = rows(read_parquet_table(spark, f"{root}/series").select(*se.SERIES_COLUMNS))
    assert got == rows(se.resample(edge, "D"))


def test_streamed_series_keep_one_file_a_day_and_one_state_on_disk(spark, edge):
    root = run_folder(spark, "series_files_test")
    for i, cond in enumerate(["hour(dt) >= 7", "hour(dt) < 7"]):
        write_table(edge.samples.filter(cond), f"{root}/landing/part{i}", mode="overwrite")
    stream = st.read_stream(spark, f"{root}/landing/*", "samples", files_per_batch=1)
    query = st.daily_series_stream(stream, edge, f"{root}/series", f"{root}/checkpoint")
    query.awaitTermination()
    files = read_parquet_table(spark, f"{root}/series").select("part", "_metadata.file_path").distinct()
    assert files.count() == files.select("part").distinct().count()
    state = query.lastProgress["stateOperators"][0]
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert state["numRowsTotal"] == edge.samples.selectExpr("point", "date(dt)").distinct().count()
