"""Physical plans keep the properties large inputs need."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixture import ROWS, fixture_tables
from workledger.model import TABLES
from workledger.operators import constraints, moves, references
from workledger.plans import assignment, intake, load, reports, views
from workledger.sources.tables import Tables


@pytest.fixture(scope="module")
def university(spark, tmp_path_factory):
    """The small university as stored tables."""
    folder = str(tmp_path_factory.mktemp("university"))
    t = fixture_tables(spark)
    for name in ROWS:
        t.raw(name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return Tables(spark, folder)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_limit_ranking_is_cut_before_the_shuffle(spark):
    t = Tables(spark, data_dir("sf0.001"))
    plan = _plan(intake.rule_allocation_limit_insert(t))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan and "Final" in plan


def test_no_python_evaluation_in_views_and_reports(spark):
    t = Tables(spark, data_dir("sf0.001"))
    frames = [view(t) for view in views.VIEWS.values()] + [
        reports.limit_violations(t), reports.employee_period_workload(t),
        reports.late_allocations(t), constraints.check_foreign_key(t)]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_employee_scan_reads_only_needed_columns(spark):
    t = Tables(spark, data_dir("sf0.001"))
    plan = _plan(views.department_cost_by_period(t))
    employee_scans = [line for line in plan.splitlines()
                      if "FileScan parquet" in line and "employee.parquet" in line]
    assert employee_scans
    assert all("skill_set" not in line for line in employee_scans)


def test_course_filter_reaches_the_scans(spark):
    t = Tables(spark, data_dir("sf0.001"))
    plan = _plan(reports.course_versions_report(t, "TH1000"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("EqualTo(course_code,TH1000)" in line for line in scans)


def test_formula_hours_expand_without_a_join(spark):
    t = Tables(spark, data_dir("sf0.001"))
    plan = _plan(views.derived_hours(t))
    assert "Generate" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_free_staff_of_all_spans_are_not_broadcast(spark):
    staff = spark.createDataFrame([(1,), (2,)], "employee_id bigint")
    spans = spark.createDataFrame([([1, 2],), ([2],)], "span array<int>")
    free = assignment.free_staff(staff, spans, spark.createDataFrame([(1, [2])], "employee_id bigint, span array<int>"))
    assert sorted(map(tuple, free.collect())) == [(1, [1, 2]), (2, [1, 2]), (2, [2])]
    assert "SortMergeJoin" in _plan(free) and "BroadcastHashJoin" not in _plan(free)


def test_deleted_rows_leave_before_copies_are_removed(university):
    plan = _plan(references.without_rows(university, {"course_instance": university.course_instance})["allocation"])
    assert plan.index("HashAggregate") < plan.index("LeftAnti")


def test_rows_that_no_move_touches_skip_the_join_with_verdicts(spark):
    timeline = spark.createDataFrame(
        [(None, False, 1, "a", 0, 1, 0, 0, False, 2025, "P1"), (1, False, 1, "b", 2, 0, 0, 0, True, 2025, "P1")],
        "turn long, stays boolean, employee_id long, course_instance_id string, moment long, rows long, if_in int, "
        "if_out int, asks boolean, study_year int, study_period string")
    counted = moves._counted(timeline, spark.createDataFrame([], "turn long, accepted boolean"))
    assert "Union" in _plan(counted)
    assert [(r.turn, r.surely, r.perhaps) for r in counted.collect()] == [(1, 2, 2)]


def test_rows_joined_by_part_of_a_key_are_not_shuffled_again_to_compare_it(spark, university):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = university.raw("allocation")
        missing = rows.select("course_instance_id").distinct().withColumn("reason", F.lit("unknown"))
        judged = rows.join(missing, "course_instance_id", "left")
        nothing = spark.createDataFrame([], rows.schema).where("false")
        plan = _plan(load._with_sharing(TABLES["allocation"], judged, rows, nothing))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Window" in plan and "hashpartitioning(course_instance_id" in plan
    assert "hashpartitioning(employee_id" not in plan
