"""Site resolution and catalog rules on the hand-built edge tables."""

from __future__ import annotations

from telemetry_spark.operators import catalog as cat
from telemetry_spark.operators import sites as st


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_site_aliases(edge):
    got = rows(st.site_aliases(edge.sites), "ext_site_id", "site")
    assert got == sorted([("501", 1), ("K12/0007", 2), ("M20/0100", 4), ("777", 4), ("88a", 7)])


def test_site_id_conflicts(edge):
    got = st.site_id_conflicts(edge.sites).collect()
    assert [(r.ext_site_id, r.winner, r.losers, r.n_sites) for r in got] == [("501", 1, [5], 2)]


def test_well_sites_keep_null_ids_and_drop_blank(edge):
    got = rows(st.well_sites(edge.sites), "site", "well_id", "ext_sys_id")
    assert got == [(2, "K12/0007", None), (4, "M20/0100", "777")]


def test_mtype_counts_order_and_case(edge):
    got = [(r.mtype, r["count"]) for r in cat.mtype_counts(edge.objects).collect()]
    assert got[:2] == [("Flow", 3), ("Water Level", 3)]
    assert sorted(got[2:]) == [("Rainfall", 1), ("Rainfall Depth", 1), ("Turbidity", 1), ("flow", 1)]


def test_mtype_counts_null_site_counts_zero(spark, edge):
    objs = edge.objects.unionByName(
        spark.createDataFrame([(99, None, 1, "Orphan", None, 1)], edge.objects.schema)
    )
    got = {r.mtype: r["count"] for r in cat.mtype_counts(objs).collect()}
    assert got["Orphan"] == 0


def test_catalog_rows_and_extents(edge):
    catalog = cat.site_catalog(edge)
    got = rows(catalog, "ext_site_id", "point")
    assert got == sorted(
        [("501", 100), ("501", 110), ("K12/0007", 200), ("M20/0100", 400), ("777", 400), ("900", 410), ("600", 600), ("88a", 700)]
    )
    no_dates = {r.point for r in catalog.collect() if r.from_date is None}
    assert no_dates == {200, 410, 600, 700}
    assert {r.mtype for r in catalog.collect() if r.point == 410} == {"flow"}


def test_catalog_filters_are_case_insensitive_for_types_only(edge):
    got = rows(cat.site_catalog(edge, mtypes=["FLOW"], sites=["501", "900", "m20/0100"]), "ext_site_id", "point")
    assert got == [("501", 100), ("900", 410)]


def test_unresolved_objects_reasons(spark, edge):
    objs = edge.objects.unionByName(spark.createDataFrame([(99, 42, 1, "Lost", None, 1)], edge.objects.schema))
    got = rows(cat.unresolved_objects(edge.sites, objs), "object", "reason")
    assert got == [(30, "no_site_id"), (50, "site_id_lost"), (99, "no_site")]


def test_objects_without_points(edge):
    assert rows(cat.objects_without_points(edge.objects, edge.points), "object") == [(12,)]


def test_duplicate_keys_and_type_counts(spark, edge):
    extra = edge.with_tables(
        points=edge.points.unionByName(spark.createDataFrame([(101, 10, "Flow b")], edge.points.schema))
    )
    dup = cat.catalog_duplicate_keys(cat.catalog_points(extra)).collect()
    assert [(r.ext_site_id, r.mtype, r.points, r.n_points) for r in dup] == [("501", "flow", [100, 101], 2)]
    counts = {r.mtype: (r.n_sites, r.n_points, r.n_with_data) for r in cat.catalog_mtype_counts(cat.site_catalog(edge)).collect()}
    assert counts["flow"] == (3, 3, 1)
    assert counts["rainfall depth"] == (2, 1, 1)


def test_point_extents_counts(edge):
    got = {r.point: (r.n_rows, r.n_values) for r in cat.point_extents(edge.samples).collect()}
    assert got[110] == (3, 2)
    assert got[500] == (1, 1)


def test_orphan_samples(spark, edge):
    import datetime as dt

    extra = spark.createDataFrame(
        [(999, dt.datetime(2024, 3, 5), None), (999, dt.datetime(2024, 3, 5), None)], edge.samples.schema
    )
    assert rows(cat.orphan_samples(edge.points, edge.samples.unionByName(extra)), "point", "n_rows") == [(999, 2)]


def test_stale_series(edge):
    got = rows(cat.stale_series(cat.site_catalog(edge), "2024-03-02"), "point", "never_reported")
    assert (400, False) in got and (200, True) in got and (100, False) not in got
