"""Site id resolution: the public external ids each monitoring site is known by.

A site gets up to two aliases: the well number at the start of its
upper-cased name, and its stripped ``ext_sys_id`` when that starts with a
digit.  Sites whose stripped id is the empty string are dropped before
either test; sites with a null id stay.  When several sites claim one
alias the smallest site key wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_spark.functions import starts_with_digit, strip_ws, well_id


def _usable_sites(sites: DataFrame) -> DataFrame:
    stripped = strip_ws("ext_sys_id")
    return sites.select("site", "name", stripped.alias("stripped_id")).filter(
        ~F.col("stripped_id").eqNullSafe(F.lit(""))
    )


def alias_candidates(sites: DataFrame) -> DataFrame:
    """Every (alias, site) pair before duplicate aliases are resolved.

    One scan of ``sites``; each site yields zero, one or two aliases.  A
    well alias starts with a letter and a numeric one with a digit, so the
    two never coincide.
    """
    usable = _usable_sites(sites)
    aliases = F.array_compact(
        F.array(
            well_id("name"),
            F.when(starts_with_digit("stripped_id"), F.col("stripped_id")),
        )
    )
    return usable.filter(F.col("site").isNotNull()).select(
        F.explode(aliases).alias("ext_site_id"), "site"
    )


def site_aliases(sites: DataFrame) -> DataFrame:
    """One row per alias with the smallest site that claims it."""
    return alias_candidates(sites).groupBy("ext_site_id").agg(F.min("site").alias("site"))


def site_id_conflicts(sites: DataFrame) -> DataFrame:
    """Aliases claimed by two or more sites: the winner and the losing sites."""
    claims = alias_candidates(sites).groupBy("ext_site_id").agg(
        F.min("site").alias("winner"),
        F.count_distinct("site").alias("n_sites"),
        F.array_sort(F.collect_set("site")).alias("claimants"),
    )
    return claims.filter(F.col("n_sites") >= 2).select(
        "ext_site_id",
        "winner",
        F.filter("claimants", lambda s: s != F.col("winner")).alias("losers"),
        "n_sites",
    )


def well_sites(sites: DataFrame) -> DataFrame:
    """Sites recognised as wells, with the well number from their names."""
    usable = _usable_sites(sites)
    return usable.select(
        "site",
        "name",
        well_id("name").alias("well_id"),
        F.col("stripped_id").alias("ext_sys_id"),
    ).filter(F.col("well_id").isNotNull())


def site_places(locations: DataFrame) -> DataFrame:
    """``site``, ``latitude``, ``longitude`` and ``elevation``, once for each site; coordinates off the globe become null."""
    rows = locations.withColumns(
        {
            "latitude": F.when(F.abs("latitude") <= 90, F.col("latitude")),
            "longitude": F.when(F.abs("longitude") <= 360, F.col("longitude")),
            "elevation": F.when(F.abs("elevation") < float("inf"), F.col("elevation")),
        }
    )
    place = F.max(F.struct("latitude", "longitude", "elevation")).alias("place")
    return rows.groupBy("site").agg(place).select("site", "place.*")
