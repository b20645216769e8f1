"""Loads, id assignment and table maintenance keep their laws."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from workledger.operators import constraints
from workledger.operators.loading import assign_surrogate_ids, first_wins
from workledger.plans import maintenance, views
from workledger.plans.maintenance import CostLedger, department_cost_of, entered_before
from workledger.sources.tables import SchemaMismatch, Tables, scan_typed

SCALES = ["sf0.001", "odd"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_surrogate_ids_are_dense_ordered_and_partition_free(spark):
    base = spark.range(0, 500).select(
        (F.col("id") * 7919 % 500).alias("k"), F.lit("x").alias("v"))
    one = assign_surrogate_ids(base.repartition(1), ["k"], "sid", 100)
    many = assign_surrogate_ids(base.repartition(7), ["k"], "sid", 100)
    rows = [(r.k, r.sid) for r in one.orderBy("k").collect()]
    assert rows == [(k, 101 + k) for k in range(500)]
    assert _rows(one.select("k", "sid")) == _rows(many.select("k", "sid"))


def test_first_wins_keeps_the_smallest_order(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z")],
                               "key string, ord int, payload string")
    assert _rows(first_wins(df, ["key"], ["ord"])) == [("a", 1, "y"), ("b", 2, "z")]


@pytest.mark.parametrize("scale", SCALES)
def test_person_load_matches_one_by_one_acceptance(spark, scale):
    t = Tables(spark, data_dir(scale))
    got = _rows(maintenance.person_load(t))
    accepted, numbers, emails = [], set(), set()
    for row in sorted(t.person.collect(), key=lambda r: r.personal_number):
        if row.personal_number in numbers or (row.email is not None and row.email in emails):
            continue
        accepted.append(tuple(row))
        numbers.add(row.personal_number)
        if row.email is not None:
            emails.add(row.email)
    assert got == sorted(accepted)
    again = maintenance.person_load(t.replace(person=maintenance.person_load(t)))
    assert _rows(again) == got


@pytest.mark.parametrize("scale", SCALES)
def test_allocation_dedup_load_is_idempotent(spark, scale):
    t = Tables(spark, data_dir(scale))
    once = maintenance.allocation_dedup_load(t)
    expected = {}
    for r in t.allocation.collect():
        key = (r.employee_id, r.course_instance_id, r.activity_id)
        if key not in expected or r.allocation_id < expected[key].allocation_id:
            expected[key] = r
    assert _rows(once) == sorted(tuple(r) for r in expected.values())
    twice = maintenance.allocation_dedup_load(t.replace(allocation=once))
    assert _rows(twice) == _rows(once)


def test_plan_ids_continue_after_the_largest(spark):
    t = Tables(spark, data_dir("sf0.001"))
    filled = maintenance.plan_id_assignment(t)
    stored = t.planned_activity.where(F.col("planned_activity_id").isNotNull())
    top = stored.agg(F.max("planned_activity_id")).first()[0]
    fresh = sorted((r.course_instance_id, r.activity_id, r.planned_hours)
                   for r in t.planned_activity.where(F.col("planned_activity_id").isNull())
                   .collect())
    new = sorted(((r.course_instance_id, r.activity_id, r.planned_hours), r.planned_activity_id)
                 for r in filled.where(F.col("planned_activity_id") > top).collect())
    assert [k for k, _ in new] == fresh
    assert [i for _, i in new] == list(range(top + 1, top + 1 + len(fresh)))
    assert filled.count() == t.planned_activity.count()


@pytest.mark.parametrize("scale", SCALES)
def test_course_code_rename_loses_no_reference(spark, scale):
    t = Tables(spark, data_dir(scale))
    result = maintenance.course_code_rename(t)
    after = t.replace(**result.tables)
    refs = {("course_layout_version", "course_code"), ("course_instance", "course_code"),
            ("course_instance", "course_code,layout_version_no")}

    def orphan_counts(tables):
        rows = constraints.check_foreign_key(tables).collect()
        return {(r.child_table, r.child_columns): r.orphan_rows for r in rows
                if (r.child_table, r.child_columns) in refs}

    assert orphan_counts(after) == orphan_counts(t)
    changed = {r.table_name: r.changed_rows for r in result.summary.collect()}
    assert changed["course_layout"] > 0


def test_salary_raise_leaves_past_costs_unchanged(spark):
    t = Tables(spark, data_dir("sf0.001"))
    new = maintenance.salary_raise(t)
    raised = t.replace(employee_salary_history=t.employee_salary_history.unionByName(new))
    assert _rows(views.allocation_cost(raised)) == _rows(views.allocation_cost(t))
    top = t.employee_salary_history.agg(F.max("salary_version_id")).first()[0]
    ids = sorted(r.salary_version_id for r in new.collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_department_cost_merge_equals_full_view_and_is_idempotent(spark):
    t = Tables(spark, data_dir("sf0.001"))
    cutoff = "2024-01-01T00:00:00Z"
    ledger = CostLedger(spark, tempfile.mkdtemp(prefix="ledger-"))
    ledger.create(department_cost_of(t, t.allocation.where(entered_before(cutoff))), "old")
    batch = department_cost_of(t, t.allocation.where(~entered_before(cutoff)))
    once = _rows(ledger.merge(batch, "new"))
    assert _rows(ledger.merge(batch, "new")) == once
    assert once == _rows(views.department_cost_by_period(t))


def test_employee_delete_clears_references(spark):
    t = Tables(spark, data_dir("odd"))
    result = maintenance.employee_delete(t)
    outcome = result.summary.collect()
    deleted = {r.employee_id for r in outcome if r.deleted}
    assert all(r.blocking_allocations > 0 for r in outcome if not r.deleted)
    tables = result.tables
    assert tables["employee"].where(F.col("employee_id").isin(*deleted or [-1])).count() == 0
    assert tables["employee"].where(F.col("supervisor_id").isin(*deleted or [-1])).count() == 0
    assert tables["department"].where(
        F.col("manager_employee_id").isin(*deleted or [-1])).count() == 0


def test_typed_scan_refuses_a_mistyped_column(spark):
    folder = tempfile.mkdtemp(prefix="typed-")
    spark.createDataFrame([("1", 2)], "allocation_id string, employee_id bigint") \
        .write.parquet(f"{folder}/allocation.parquet")
    with pytest.raises(SchemaMismatch):
        scan_typed(spark, folder, "allocation")


@pytest.mark.parametrize("change, problem", [
    (lambda rows: rows.drop("entered_at"), "entered_at: missing"),
    (lambda rows: rows.withColumn("activity_id", F.col("activity_id").cast("string")),
     "activity_id: stored string, declared bigint"),
])
def test_typed_scan_checks_every_part_file(spark, change, problem):
    folder = tempfile.mkdtemp(prefix="typed parts-")
    rows = scan_typed(spark, data_dir("sf0.001"), "allocation").limit(10).coalesce(1)
    for _ in range(3):
        rows.write.mode("append").parquet(f"{folder}/allocation.parquet")
    assert scan_typed(spark, folder, "allocation").count() == 30
    change(rows).write.mode("append").parquet(f"{folder}/allocation.parquet")
    with pytest.raises(SchemaMismatch, match=problem):
        scan_typed(spark, folder, "allocation")


def test_typed_scan_of_a_partitioned_table(spark):
    folder = tempfile.mkdtemp(prefix="typed-")
    rows = scan_typed(spark, data_dir("sf0.001"), "course_instance")
    rows.write.partitionBy("study_year").parquet(f"{folder}/course_instance.parquet")
    assert _rows(scan_typed(spark, folder, "course_instance")) == _rows(rows)


@pytest.mark.parametrize("scale", SCALES)
def test_instance_cascade_leaves_no_child_of_a_deleted_instance(spark, scale):
    t = Tables(spark, data_dir(scale))
    result = maintenance.instance_delete_cascade(t)
    gone = t.course_instance.where(F.col("study_year") < 2016).select("instance_id").distinct()
    for name in ("planned_activity", "allocation"):
        left = result.tables[name].join(
            gone.withColumnRenamed("instance_id", "course_instance_id"),
            "course_instance_id", "left_semi")
        assert left.count() == 0
    assert result.tables["course_instance"].join(gone, "instance_id", "left_semi").count() == 0
    counts = {r.table_name: (r.deleted_rows, r.remaining_rows) for r in result.summary.collect()}
    assert sum(counts["allocation"]) == t.allocation.count()


@pytest.mark.parametrize("scale", SCALES)
def test_course_code_rename_counts_changed_rows(spark, scale):
    t = Tables(spark, data_dir(scale))
    result = maintenance.course_code_rename(t)
    parents = {r.course_code for r in t.course_layout.collect()}
    renamed = {c for c in parents if c[:1] in ("A", "B")}
    changed = {r.table_name: r.changed_rows for r in result.summary.collect()}
    for name in ("course_layout", "course_layout_version", "course_instance"):
        expected = sum(1 for r in t.get(name).collect() if r.course_code in renamed)
        assert changed[name] == expected
        codes = {r.course_code for r in result.tables[name].collect()}
        assert not codes & renamed


def test_results_do_not_depend_on_the_partition_count(spark):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            t = Tables(spark, root)
            results.append((_rows(views.department_cost_by_period(t)),
                            _rows(maintenance.plan_id_assignment(t))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_registered_views_match_the_jobs(spark):
    t = Tables(spark, data_dir("odd"))
    maintenance.register_views(t)
    for name, view in views.VIEWS.items():
        assert _rows(spark.sql(f"SELECT * FROM {name}")) == _rows(view(t)), name
