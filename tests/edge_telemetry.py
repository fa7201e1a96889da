"""A small telemetry database made up for the tests."""

from __future__ import annotations

import datetime as dt

from telemetry_spark.sources.tables import SCHEMAS, Telemetry


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# A small telemetry database built by hand; every row exercises one rule
# (blank and null ids, a lower-case well, a site with two aliases, a lost
# duplicate id, objects with their own id, a type without points).
EDGE_SITES = [
    (1, "Upper Gorge", " 501 "),
    (2, "K12/0007 bore", None),
    (3, "K12/0008", "  "),
    (4, "m20/0100", "777"),
    (5, "Old Gorge", "501"),
    (6, "Depot", "TEST"),
    (7, None, "88a"),
]
EDGE_OBJECTS = [
    (10, 1, 2, "Flow", "", 1),
    (11, 1, 3, "Rainfall", None, 2),
    (12, 1, 4, "Turbidity", None, 5),
    (20, 2, 1, "Water Level", None, 1),
    (30, 3, 1, "Water Level", None, 1),
    (40, 4, 3, "Rainfall Depth", None, 1),
    (41, 4, 2, "flow", "900", 2),
    (50, 5, 2, "Flow", None, 1),
    (60, 6, 2, "Flow", "600", 1),
    (70, 7, 1, "Water Level", None, 1),
]
EDGE_SAMPLES = [
    (100, ts("2024-03-01 00:00:00"), 1.0),
    (100, ts("2024-03-01 12:00:00"), 2.0),
    (100, ts("2024-03-02 00:00:00"), 4.0),
    (110, ts("2024-03-01 06:00:00"), 0.5),
    (110, ts("2024-03-01 07:00:00"), 1.5),
    (110, ts("2024-03-03 07:00:00"), None),
    (400, ts("2024-03-01 01:00:00"), 2.0),
    (400, ts("2024-03-01 02:00:00"), 6.0),
    (500, ts("2024-03-01 01:00:00"), 9.0),
]


def make_telemetry(spark, sites=EDGE_SITES, objects=EDGE_OBJECTS, samples=EDGE_SAMPLES, points=None) -> Telemetry:
    if points is None:
        points = [(o[0] * 10, o[0], o[3]) for o in objects if o[0] != 12]
    return Telemetry(
        sites=spark.createDataFrame(sites, SCHEMAS["sites"]),
        objects=spark.createDataFrame(objects, SCHEMAS["objects"]),
        points=spark.createDataFrame(points, SCHEMAS["points"]),
        samples=spark.createDataFrame(samples, SCHEMAS["samples"]),
    )
