"""The full load leaves tables that pass every check, and changes that outlive the session hold."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixture import fixture_tables
from workledger.model import LOAD_ORDER
from workledger.operators import constraints
from workledger.plans import load, maintenance
from workledger.session import new_output_dir
from workledger.sources.tables import Tables, tighten


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(spark, request):
    out = new_output_dir(spark, "test")
    summary = load.load_dataset(spark, data_dir(request.param), out)
    return Tables(spark, data_dir(request.param)), Tables(spark, out), summary


def test_managers_and_numbered_plans_are_loaded(loaded):
    raw, t, summary = loaded
    assert t.department.where("manager_employee_id is not null").count() > 0
    assert t.employee.where("supervisor_id is not null").count() > 0
    given = raw.planned_activity.agg(F.max("planned_activity_id")).first()[0]
    assert t.planned_activity.where(F.col("planned_activity_id") > given).count() > 0
    assert {r.table_name for r in summary.collect()} >= {"department", "employee", "allocation_rule"}


def test_tightened_column_is_enforced(spark):
    out = new_output_dir(spark, "test")
    rows = spark.createDataFrame([(1, "a", 5), (2, "b", None)],
                                 "department_id long, department_name string, manager_employee_id long")
    rows.write.parquet(f"{out}/department.parquet")
    assert constraints.check_not_null(Tables(spark, out), ["department"]).count() == 0
    tighten(spark, out, [("department", "manager_employee_id")])
    found = constraints.check_not_null(Tables(spark, out), ["department"]).collect()
    assert [tuple(r) for r in found] == [("department", "manager_employee_id", 1)]


def test_merge_is_not_repeated_by_a_reopened_ledger(spark):
    folder = new_output_dir(spark, "test")
    totals = spark.createDataFrame([(1, "a", 2024, "P1", 5)],
                                   "department_id long, department_name string, study_year int, study_period string, "
                                   "total_cost long").withColumn("total_cost", F.col("total_cost").cast("decimal(38,2)"))
    maintenance.CostLedger(spark, folder).create(totals, "first")
    once = maintenance.CostLedger(spark, folder).merge(totals, "second").collect()
    assert [int(r.total_cost) for r in once] == [10]
    assert maintenance.CostLedger(spark, folder).merge(totals, "second").collect() == once


def test_a_skipped_person_blocks_nobody(spark):
    persons = [("1", "a", "b", "x", "0", "s"), ("2", "a", "b", "x", "0", "s"), ("2", "a", "b", "y", "0", "s")]
    t = fixture_tables(spark, person=persons, employee=[(1, "1", 1, "t", "s", 2), (2, "2", 1, "t", "s", None)],
                       department=[(1, "Physics", 2), (2, "Music", 1)])
    out = new_output_dir(spark, "test")
    load.load_delivery(spark, t, out)
    loaded = Tables(spark, out)
    assert {(r.personal_number, r.email) for r in loaded.person.collect()} == {("1", "x"), ("2", "y")}
    assert {(r.employee_id, r.supervisor_id) for r in loaded.employee.collect()} == {(1, 2), (2, None)}
    assert {(r.department_id, r.manager_employee_id) for r in loaded.department.collect()} == {(1, 2), (2, None)}


def test_rows_wait_for_what_they_refer_to(spark):
    t = fixture_tables(spark)
    nothing = {name: t.get(name).limit(0) for name in LOAD_ORDER}
    late = ("course_layout", "course_layout_version", "teaching_activity")
    first, second = t.replace(**{name: nothing[name] for name in late}), t.replace(**nothing | {name: t.get(name) for name in late})
    out = new_output_dir(spark, "test")
    load.load_delivery(spark, first, f"{out}/1")
    assert Tables(spark, f"{out}/1").course_instance.count() == 0
    load.load_delivery(spark, second, f"{out}/2", f"{out}/1")
    again = load.load_delivery(spark, second, f"{out}/3", f"{out}/2").collect()
    load.load_delivery(spark, t, f"{out}/whole")
    assert all(r.added_rows == r.waiting_rows == 0 for r in again)
    for name in LOAD_ORDER:
        rows = [sorted(map(str, Tables(spark, f"{out}/{folder}").get(name).collect())) for folder in ("3", "whole")]
        assert rows[0] == rows[1] and rows[0], name


def test_mandatory_column_is_recorded_beside_its_table(spark):
    folder, t = new_output_dir(spark, "test"), fixture_tables(spark)
    for name in ("department", "employee"):
        t.get(name).write.parquet(f"{folder}/{name}.parquet")
    maintenance.run_tighten_not_null(spark, folder)
    recorded = [f"{base}/{name}" for base in [new_output_dir(spark, "x").rsplit("/", 1)[0].removeprefix("file:")]
                for name in os.listdir(base) if name.startswith("tighten_not_null")]
    newest = Tables(spark, max(recorded, key=os.path.getmtime))
    assert newest.tightened == {"department": ["manager_employee_id"]} and newest.department.count() == 2
    with pytest.raises(Exception, match="manager_employee_id is mandatory"):
        maintenance.write_tables(newest, new_output_dir(spark, "test"), {
            "department": newest.department.withColumn("manager_employee_id", F.lit(None).cast("bigint"))})


def _written(spark, folder, name):
    files = spark.read.schema("allocation_id long").option("recursiveFileLookup", "true").parquet(folder)
    return files.where(F.col("_metadata.file_path").contains(f"/{name}.parquet/")).count()


def test_a_load_writes_each_row_once(spark):
    out = new_output_dir(spark, "test")
    load.load_delivery(spark, fixture_tables(spark), out)
    assert _written(spark, out, "allocation") == 21


def test_a_second_load_writes_each_row_once(spark):
    t, out = fixture_tables(spark), new_output_dir(spark, "test")
    late = F.col("version_no") > 1
    load.load_delivery(spark, t.replace(employee_salary_history=t.employee_salary_history.where(~late)), f"{out}/1")
    nothing = {name: t.get(name).limit(0) for name in LOAD_ORDER}
    load.load_delivery(spark, t.replace(**nothing | {"employee_salary_history": t.employee_salary_history.where(late)}),
                       f"{out}/2", f"{out}/1")
    assert 0 < Tables(spark, f"{out}/1").allocation.count() < Tables(spark, f"{out}/2").allocation.count() == 21
    assert _written(spark, f"{out}/2", "allocation") == 21
