"""Column expressions: white space, well numbers, time buckets, rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from telemetry_spark.functions import (
    blank_to_null,
    exact,
    round_half_up,
    rounded_mean,
    rounded_total,
    starts_with_digit,
    strip_ws,
    time_bucket,
    well_id,
)
from telemetry_spark.functions.time import resolve_unit


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,stripped",
    [(" 501 ", "501"), ("\t100005 ", "100005"), (" \xa0100018\t ", "100018"), ("  ", ""), (None, None), ("a b", "a b")],
)
def test_strip_ws_removes_unicode_edges(spark, raw, stripped):
    assert one(spark, strip_ws("v"), raw) == stripped


def test_blank_to_null(spark):
    assert one(spark, blank_to_null("v"), " \t") is None
    assert one(spark, blank_to_null("v"), " x ") == "x"


@pytest.mark.parametrize(
    "name,expected",
    [
        ("k12/0345 bore", "K12/0345"),
        ("K12/0007 bore", "K12/0007"),
        ("Bore K12/0001", None),
        ("JV05/1369", "JV05/1369"),
        ("Upper Gorge", None),
        (None, None),
        ("bX23/1", "BX23/1"),
    ],
)
def test_well_id(spark, name, expected):
    assert one(spark, well_id("v"), name) == expected


@pytest.mark.parametrize("value,expected", [("123a", True), ("a123", False), (None, False), ("", False)])
def test_starts_with_digit(spark, value, expected):
    assert one(spark, starts_with_digit("v"), value) is expected


@pytest.mark.parametrize(
    "code,period,t,start",
    [
        ("T", 15, "2024-03-01 10:14:59", "2024-03-01 10:00:00"),
        ("T", 15, "2024-03-01 10:15:00", "2024-03-01 10:15:00"),
        ("H", 1, "2024-03-01 10:59:59.999999", "2024-03-01 10:00:00"),
        ("D", 1, "2024-03-01 23:59:59", "2024-03-01 00:00:00"),
        ("D", 2, "1900-01-02 05:00:00", "1900-01-01 00:00:00"),
        ("D", 2, "1900-01-03 00:00:00", "1900-01-03 00:00:00"),
        ("W", 1, "2024-03-03 23:00:00", "2024-02-26 00:00:00"),
        ("W", 1, "2024-03-04 00:00:00", "2024-03-04 00:00:00"),
        ("M", 1, "2024-02-29 12:00:00", "2024-02-01 00:00:00"),
        ("Q", 1, "2024-05-31 12:00:00", "2024-04-01 00:00:00"),
        ("A", 1, "2023-12-31 23:59:59", "2023-01-01 00:00:00"),
    ],
)
def test_time_bucket(spark, code, period, t, start):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(t),)], "v timestamp_ntz")
    got = df.select(time_bucket("v", code, period).alias("b")).first()["b"]
    assert got == dt.datetime.fromisoformat(start)
    assert df.select(time_bucket("v", code, period).alias("b")).schema["b"].dataType.typeName() == "timestamp_ntz"


def test_weekly_buckets_start_on_monday(spark):
    days = spark.range(0, 60).select(
        F.timestamp_add("HOUR", F.col("id") * 37, F.lit("2024-01-01 05:00:00").cast("timestamp_ntz")).alias("t")
    )
    starts = days.select(F.dayofweek(time_bucket("t", "W")).alias("d")).distinct().collect()
    assert [r["d"] for r in starts] == [2]  # Spark numbers Monday as 2


@pytest.mark.parametrize("bad", [("X", 1), ("D", 0), ("D", -2), ("D", 1.5)])
def test_bucket_rejects_bad_arguments(bad):
    with pytest.raises(ValueError):
        resolve_unit(*bad)


@pytest.mark.parametrize(
    "value,places,expected",
    [(2.0005, 3, 2.001), (-2.0005, 3, -2.001), (2.000499, 3, 2.0), (0.125, 2, 0.13), (1e3, 3, 1000.0)],
)
def test_round_half_up_is_exact(spark, value, places, expected):
    assert one(spark, round_half_up(exact("v"), places), value, "v double") == expected


def test_exact_turns_nan_into_null(spark):
    assert one(spark, exact("v"), float("nan"), "v double") is None
    assert one(spark, exact("v"), 8.05, "v double") == Decimal("8.05")


@pytest.mark.parametrize(
    "total,count,places,expected",
    [(1500, 3, 3, 0.001), (-1500, 3, 3, -0.001), (1499, 3, 3, 0.0), (2000001, 2, 3, 1.0), (7, 2, 6, 4e-06), (0, 0, 3, None)],
)
def test_rounded_mean_is_exact(spark, total, count, places, expected):
    df = spark.createDataFrame([(total, count)], "t long, n long")
    assert df.select(rounded_mean("t", "n", places).alias("r")).first()["r"] == expected


@pytest.mark.parametrize("total,places,expected", [(500, 3, 0.001), (-500, 3, -0.001), (499, 3, 0.0), (123456789, 2, 123.46)])
def test_rounded_total_is_exact(spark, total, places, expected):
    df = spark.createDataFrame([(total,)], "t long")
    assert df.select(rounded_total("t", places).alias("r")).first()["r"] == expected
