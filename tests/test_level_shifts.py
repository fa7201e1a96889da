"""Shifts of water-level sensors: made-up records with and without a move of the sensor."""

from __future__ import annotations

import datetime as dt
import math
import random

import duckdb
import pandas as pd
import pytest

from telemetry_spark.operators import level_shifts

START = dt.date(2023, 1, 1)


@pytest.fixture(scope="module")
def found(spark):
    """Shifts by point; the records are made up for the test."""
    rng = random.Random(3)
    wave = [1 + 0.2 * math.sin(i / 40) + rng.gauss(0, 0.004) for i in range(200)]
    flood = [x + (0.8 * math.exp(-(i - 90) / 4) if i >= 90 else 0) for i, x in enumerate(wave)]
    records = {
        1: wave,
        2: [x + 0.3 * (i >= 100) for i, x in enumerate(wave)],
        3: [x - 0.5 * (i >= 60) - 0.2 * (i == 59) + 0.4 * (i >= 150) for i, x in enumerate(wave)],  # moved on days 59 and 150
        4: flood,
        5: [2.0 + (i >= 30) for i in range(60)],  # without any noise
        6: [x + 0.3 * (i >= 195) for i, x in enumerate(wave)],  # too near the end
        7: [x if i % 9 else float("nan") for i, x in enumerate(wave)],
        8: [1e308 * (-1) ** i for i in range(60)],
        9: [1 + i / 50 for i in range(200)],
        10: [1.0],
    }
    rows = [(p, START + dt.timedelta(i), x) for p, levels in records.items() for i, x in enumerate(levels) if x == x]
    rows += [(11, START + dt.timedelta(i), 1.0 + (i > 50)) for i in range(100) if i not in (20, 49, 52, 53)]
    rng.shuffle(rows)
    got = level_shifts.find_shifts(spark.createDataFrame(rows, "point long, day date, level double")).collect()
    return {p: sorted(((r.day - START).days, r["shift"]) for r in got if r.point == p) for p in range(1, 12)}


def test_moves_are_found_on_their_day(found):
    assert [day for day, _ in found[2]] == [100] and found[2][0][1] == pytest.approx(0.3, abs=0.1)
    assert [day for day, _ in found[3]] == [59, 150]
    assert found[5] == [(30, 1.0)]


def test_missing_days_do_not_hide_a_move(found):
    assert found[11] == [(51, 1.0)]


def test_rivers_and_short_records_are_left_alone(found):
    assert not any(found[p] for p in (1, 4, 6, 7, 8, 9, 10))
