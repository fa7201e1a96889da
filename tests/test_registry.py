"""Batch registration of new measurement types."""

from __future__ import annotations

from telemetry_spark.operators.registry import plan_registration, registered_catalog
from telemetry_spark.sources.tables import SCHEMAS


def requests(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["type_requests"])


def test_registration_decisions(spark, edge):
    req = requests(
        spark,
        [
            (1, "501", 100, "Adjusted Flow"),
            (2, "501", 100, "FLOW"),
            (3, "501", 100, "Turbidity"),
            (4, "501", 200, "Other"),
            (5, "501", 100, "  "),
            (6, "501", 110, "adjusted flow"),
            (7, " 501", 100, "Spare"),
            (8, "501", 100, None),
        ],
    )
    plan = plan_registration(edge, req)
    got = {r.request_id: (r.accepted, r.reason, r.site, r.object, r.point, r.tree_index) for r in plan.decisions.collect()}
    assert got[1] == (True, None, 1, 701, 701, 6)
    assert got[2][1] == "name_in_use"
    assert got[3][1] == "name_in_use"  # a type without points still blocks its name
    assert got[4][1] == "template_not_at_site"
    assert got[5][1] == "bad_name"
    assert got[6][1] == "duplicate_in_batch"
    assert got[7][1] == "template_not_at_site"  # site ids are matched exactly
    assert got[8][1] == "bad_name"
    rejected = {r.request_id: r.reason for r in plan.rejected.collect()}
    assert set(rejected) | {1} == set(range(1, 9))

    obj = plan.new_objects.collect()
    assert [(o.object, o.site, o.object_variant, o.name, o.ext_sys_id, o.tree_index) for o in obj] == [
        (701, 1, 2, "Adjusted Flow", "", 6)
    ]
    pts = plan.new_points.collect()
    assert [(p.point, p.object, p.name) for p in pts] == [(701, 701, "Adjusted Flow")]


def test_tree_indexes_follow_request_order_within_a_site(spark, edge):
    req = requests(spark, [(10, "501", 110, "B"), (3, "501", 100, "A"), (7, "900", 410, "C")])
    got = {r.request_id: (r.tree_index, r.object) for r in plan_registration(edge, req).decisions.collect()}
    assert got[3][0] == 6 and got[10][0] == 7
    assert got[7][0] == 3
    assert len({v[1] for v in got.values()}) == 3 and min(v[1] for v in got.values()) > 700


def test_rerun_after_append_accepts_nothing(spark, edge):
    req = requests(spark, [(1, "501", 100, "Adjusted Flow"), (2, "900", 410, "Stage")])
    plan = plan_registration(edge, req)
    new_objects = plan.new_objects.checkpoint()
    new_points = plan.new_points.checkpoint()
    appended = edge.with_tables(
        objects=edge.objects.unionByName(new_objects.drop("request_id")),
        points=edge.points.unionByName(new_points.drop("request_id")),
    )
    catalog = registered_catalog(appended, new_objects).collect()
    assert sorted((r.request_id, r.ext_site_id, r.mtype, r.point) for r in catalog) == [
        (1, "501", "adjusted flow", 701),
        (2, "900", "stage", 702),
    ]
    again = plan_registration(appended, req).decisions.collect()
    assert not any(r.accepted for r in again)


def test_rejected_request_does_not_make_a_later_one_a_duplicate(spark, edge):
    # Site 6's object carries its own id '777', an alias of site 4, so the
    # name 'Spare' is in use under '777' but not under 'M20/0100'.
    objects = edge.objects.unionByName(
        spark.createDataFrame([(61, 6, 2, "Spare", "777", 2)], edge.objects.schema)
    )
    points = edge.points.unionByName(spark.createDataFrame([(610, 61, "Spare")], edge.points.schema))
    tel = edge.with_tables(objects=objects, points=points)
    req = requests(spark, [(1, "777", 400, "spare"), (2, "M20/0100", 400, "Spare"), (3, "M20/0100", 400, "SPARE")])
    got = {r.request_id: (r.accepted, r.reason) for r in plan_registration(tel, req).decisions.collect()}
    assert got == {1: (False, "name_in_use"), 2: (True, None), 3: (False, "duplicate_in_batch")}
