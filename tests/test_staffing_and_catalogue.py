"""Next year's plan, managers of departments and loads into filled tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from workledger.operators.loading import without_clashes
from workledger.plans import catalogue, views
from workledger.plans.maintenance import write_tables
from workledger.sources.tables import Tables

SCALES = ["sf0.001", "odd"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rows_are_taken_in_order_under_several_keys(spark):
    stored = spark.createDataFrame([(1, "a"), (2, None)], "id int, code string")
    # (3, b) goes first; (4, b) clashes with it; (4, c) is free once (4, b) is skipped.
    batch = spark.createDataFrame([(1, "x"), (3, "b"), (4, "b"), (4, "c"), (5, "a"), (6, None), (7, None), (7, None)],
                                  "id int, code string")
    keys = [["id"], ["code"]]
    added = without_clashes(stored, batch, keys)
    assert sorted(added.collect(), key=lambda r: r.id) == [(3, "b"), (4, "c"), (6, None), (7, None)]
    assert without_clashes(stored.unionByName(added), batch, keys).isEmpty()


@pytest.mark.parametrize("scale", SCALES)
def test_next_year_repeats_every_instance_under_a_new_id(spark, scale):
    root = data_dir(scale)
    t = Tables(spark, root)
    got = catalogue.run_next_year_plan(spark, root).collect()
    newest = dict(t.course_layout_version.groupBy("course_code").agg(F.max("version_no")).collect())
    source = {}
    for r in sorted(t.course_instance.where("study_year = 2026").collect(),
                    key=lambda r: (r.course_code, r.layout_version_no, r.study_period, r.num_students)):
        if r.instance_id not in source:
            source[r.instance_id] = (r.course_code, r.study_period, r.num_students)
    expected = {k: (*v, newest[v[0]], 2027) for k, v in source.items() if v[0] in newest}
    assert {r.source_instance_id: (r.course_code, r.study_period, r.num_students, r.layout_version_no, r.study_year)
            for r in got} == expected and len(got) == len(expected) > 0
    ids = {r.instance_id for r in got}
    assert len(ids) == len(got) and all(i.startswith("2027-") and len(i) <= 32 for i in ids)
    assert not ids & {r.instance_id for r in t.course_instance.collect()}
    planned = {}
    for r in views.planned_hours(t).collect():
        planned[r.course_instance_id] = planned.get(r.course_instance_id, 0) + r.effective_hours
    layouts = {}
    for v in t.course_layout_version.collect():
        layouts.setdefault((v.course_code, v.version_no), []).append(v.hp)
    formulas = views.derived_activities(t).collect()
    for r in got:
        derived = sum(round(f.const + f.hp_coeff * hp + f.students_coeff * r.num_students, 6).quantize(
            r.total_effective_hours, "ROUND_HALF_UP")
            for f in formulas for hp in layouts[r.course_code, r.layout_version_no])
        assert r.total_effective_hours == planned.get(r.source_instance_id, 0) + derived
