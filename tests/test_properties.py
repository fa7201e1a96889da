"""Randomised checks of the bucket and rounding expressions against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from telemetry_spark.functions import exact, micro_units, rounded_mean, rounded_total, time_bucket

ORIGIN = dt.datetime(1900, 1, 1)


def python_bucket(t: dt.datetime, code: str, period: int) -> dt.datetime:
    if code in ("T", "H", "D", "W"):
        unit = {"T": 60, "H": 3600, "D": 86400, "W": 7 * 86400}[code] * period
        whole = int((t - ORIGIN).total_seconds()) // unit
        return ORIGIN + dt.timedelta(seconds=whole * unit)
    months = {"M": 1, "Q": 3, "A": 12}[code] * period
    index = ((t.year - 1900) * 12 + t.month - 1) // months * months
    return dt.datetime(1900 + index // 12, index % 12 + 1, 1)


@pytest.fixture(scope="module")
def times():
    rng = random.Random(7)
    start = dt.datetime(1850, 1, 1)
    return [start + dt.timedelta(microseconds=rng.randrange(0, 180 * 365 * 86400 * 10**6)) for _ in range(400)]


@pytest.mark.parametrize("code,period", [("T", 15), ("T", 7), ("H", 1), ("H", 6), ("D", 1), ("D", 3), ("W", 1), ("W", 2), ("M", 1), ("M", 5), ("Q", 1), ("A", 1), ("A", 3)])
def test_bucket_matches_python(spark, times, code, period):
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    got = [r.b for r in df.select(time_bucket("t", code, period).alias("b")).collect()]
    assert got == [python_bucket(t, code, period) for t in times]


def test_exact_means_and_totals_match_decimal_arithmetic(spark):
    rng = random.Random(11)
    groups = []
    for g in range(300):
        n = rng.randrange(1, 40)
        values = [round(rng.uniform(-500, 500), rng.choice([0, 1, 2, 3, 4])) for _ in range(n)]
        if g % 7 == 0:
            values = [0.0005, 0.0005, -0.0015][: rng.randrange(1, 4)]
        groups.extend((g, v) for v in values)
    df = spark.createDataFrame(groups, "g int, v double")
    agg = df.groupBy("g").agg(F.sum(micro_units("v")).alias("s"), F.count("v").alias("n"))
    got = {r.g: (r.mean, r.total) for r in agg.select("g", rounded_mean("s", "n", 3).alias("mean"), rounded_total("s", 3).alias("total")).collect()}
    by_group: dict[int, list[Decimal]] = {}
    for g, v in groups:
        by_group.setdefault(g, []).append(Decimal(repr(v)))
    q = Decimal("0.001")
    for g, values in by_group.items():
        total = sum(values)
        mean = total / len(values)
        assert got[g][1] == float(total.quantize(q, rounding=ROUND_HALF_UP))
        assert got[g][0] == float(mean.quantize(q, rounding=ROUND_HALF_UP))


def test_exact_keeps_six_places(spark):
    df = spark.createDataFrame([(1.234567,), (-0.000001,), (123456.5,)], "v double")
    assert [r.e for r in df.select(exact("v").alias("e")).collect()] == [
        Decimal("1.234567"),
        Decimal("-0.000001"),
        Decimal("123456.5"),
    ]
