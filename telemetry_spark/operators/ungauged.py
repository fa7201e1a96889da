"""Rainfall at sites without a gauge, estimated from the nearest gauges.

Sites are placed in cubes of space as wide as the search distance, so near ones are found
by a plain join on neighbouring cubes, over poles and the date line too.  The rainfall of a
year goes to the cubes around its gauge, where each day is estimated from the gauges that
have rainfall then; how many others stand nearby does not matter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.functions import double_total
from telemetry_spark.operators.catalog import catalog_points
from telemetry_spark.operators.hydrology import of_points
from telemetry_spark.operators.series import bucket_aggregates
from telemetry_spark.operators.sites import site_places
from telemetry_spark.sources.files import checkpointed
from telemetry_spark.sources.tables import Telemetry

EARTH_KM = 6371.0
MAX_KM = 50.0
GAUGES = 3
# So many gauges of a day are compared first; further ones, as many at a time, with the nearest so far.
FIRST_GAUGES = 256
# Sites of a cube that are estimated together, which bounds the memory of a task.
SITES_TOGETHER = 1000
CUBE = ["x", "y", "z"]


def gauge_rainfall(telemetry: Telemetry) -> tuple[DataFrame, DataFrame]:
    """The sites with a rain gauge, and (gauge, day, rain): the mean total of each one's channels on a day."""
    series = catalog_points(telemetry, mtypes=["rainfall"]).filter(F.col("mtype") == "rainfall")
    series = checkpointed(series.select(F.col("site").alias("gauge"), "point").distinct())
    usable = (F.col("sample_value") >= 0) & (F.col("sample_value") < float("inf"))
    daily = bucket_aggregates(of_points(telemetry.samples.filter(usable), series), "D")
    totals = daily.select("point", F.to_date("date_time").alias("day"), double_total().alias("total"))
    return series.select("gauge").distinct(), totals.join(series, "point").groupBy("gauge", "day").agg(F.avg("total").alias("rain"))


def in_cubes(places: DataFrame, max_km: float) -> DataFrame:
    """Located sites with their angles ``north`` and ``east`` and the cube of space they are in."""
    north, east = F.radians("latitude"), F.radians("longitude")
    space = zip(CUBE, (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north)))
    return places.filter("latitude is not null and longitude is not null").select(
        "site", north.alias("north"), east.alias("east"), *(F.floor(v * EARTH_KM / max_km).alias(c) for c, v in space)
    )


def cubes_around(cubes: DataFrame) -> DataFrame:
    """Each row once for its own cube and each of the 26 next to it."""
    for c in CUBE:
        cubes = cubes.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    return cubes


def near_gauges(places: DataFrame, gauges: DataFrame, max_km: float = MAX_KM) -> DataFrame:
    """(site, gauge, km, place): the gauges up to ``max_km`` from each site without one, numbered from the nearest.

    The list grows with the square of the network's density.
    """
    cubes, is_gauge = in_cubes(places, max_km), F.col("site") == F.col("gauge")
    there = cubes.join(gauges, is_gauge).drop("site").withColumnsRenamed({"north": "gauge_north", "east": "gauge_east"})
    around = cubes_around(cubes.join(gauges, is_gauge, "left_anti"))
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    bend = half("north", "gauge_north") + F.cos("north") * F.cos("gauge_north") * half("east", "gauge_east")
    km = 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(bend)))
    pairs = around.join(there, CUBE).select("site", "gauge", km.alias("km")).filter(F.col("km") <= max_km)
    return pairs.withColumn("place", F.row_number().over(Window.partitionBy("site").orderBy("km", "gauge")))


def estimate_days(sites: pd.DataFrame, rain: pd.DataFrame, max_km: float, gauges: int) -> pd.DataFrame:
    """Rainfall at each site on each day, from the nearest of the gauges that have rainfall on it."""
    rain = rain.sort_values(["day", "gauge"])
    site, north, east = (sites[c].to_numpy() for c in ("site", "north", "east"))
    fallen, gauge_north, gauge_east = (rain[c].to_numpy() for c in ("rain", "north", "east"))
    days, starts = np.unique(rain["day"].to_numpy(), return_index=True)
    found = [(np.empty(0, np.int64), np.empty(0, np.int32), *np.empty((3, 0)))]
    for day, start, end in zip(days, starts, [*starts[1:], len(rain)]):
        km = amount = np.empty((len(site), 0))
        for a in range(start, end, FIRST_GAUGES):
            some = slice(a, min(end, a + FIRST_GAUGES))
            up, across = np.subtract.outer(north, gauge_north[some]), np.subtract.outer(east, gauge_east[some])
            bend = np.sin(up / 2) ** 2 + np.outer(np.cos(north), np.cos(gauge_north[some])) * np.sin(across / 2) ** 2
            km = np.hstack([km, 2 * EARTH_KM * np.arcsin(np.minimum(1, np.sqrt(bend)))])
            amount = np.hstack([amount, np.broadcast_to(fallen[some], bend.shape)])
            nearest = np.argsort(km, axis=1, kind="stable")[:, :gauges]  # of equally near ones the smaller gauge first
            km, amount = (np.take_along_axis(x, nearest, 1) for x in (km, amount))
        reached = km[:, 0] <= max_km
        km, amount = km[reached], amount[reached]
        # Gauges count by one over their squared distance; if any stand at the site itself, only these count.
        weight = np.where(km[:, :1] == 0, km == 0, (km <= max_km) / np.where(km > 0, km, 1) ** 2)
        mean = (np.where(weight > 0, amount, 0) * weight).sum(1) / weight.sum(1)
        found.append((site[reached], np.full(len(km), day, np.int32), mean, (km <= max_km).sum(1), km[:, 0]))
    return pd.DataFrame(dict(zip(("site", "day", "rainfall", "n_gauges", "nearest_km"), map(np.concatenate, zip(*found)))))


def ungauged_rainfall(telemetry: Telemetry, locations: DataFrame, max_km: float = MAX_KM, gauges: int = GAUGES) -> DataFrame:
    """Daily rainfall at every located site without a gauge, from the nearest gauges with rainfall that day.

    Gauges count by one over their squared distance; if any stand at the site itself, only these count.
    """
    gauge_sites, rain = gauge_rainfall(telemetry)
    rain = checkpointed(rain.select("gauge", F.unix_date("day").alias("day"), F.year("day").alias("year"), "rain"))
    cubes = checkpointed(in_cubes(site_places(locations).join(telemetry.sites, "site", "left_semi"), max_km))
    is_gauge = F.col("site") == F.col("gauge")
    number = F.row_number().over(Window.partitionBy(*CUBE).orderBy("site"))
    sites = cubes.join(gauge_sites, is_gauge, "left_anti").withColumn("part", F.floor((number - 1) / SITES_TOGETHER))

    group = [*CUBE, "part", "year"]
    reach = cubes_around(cubes.join(gauge_sites, is_gauge).drop("site")).join(sites.select(*CUBE, "part").distinct(), CUBE)
    near = rain.join(reach, "gauge").select(*(F.col(c).alias(c) for c in [*group, "gauge", "day", "rain", "north", "east"]))
    years = sites.crossJoin(F.broadcast(rain.select("year").distinct()))

    def estimated(some: pd.DataFrame, fallen: pd.DataFrame) -> pd.DataFrame:
        return estimate_days(some, fallen, max_km, gauges)

    kind = "site long, day int, rainfall double, n_gauges long, nearest_km double"
    days = years.groupBy(*group).cogroup(near.groupBy(*group)).applyInPandas(estimated, kind)
    date = F.date_from_unix_date("day").cast("timestamp_ntz")
    return days.select("site", date.alias("date_time"), "rainfall", "n_gauges", "nearest_km")
