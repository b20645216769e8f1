"""Table maintenance jobs: loads, id assignment, appends, updates and deletes.

Each job has a pure part, from :class:`Tables` to result DataFrames, and a
``run_*`` part that writes the changed tables as new Parquet folders under
the session's shared folder (Spark cannot safely overwrite a table it is
reading) and returns the job's summary, read back from what was written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.functions.decimals import round2
from workledger.model import (
    EMPLOYEE_SALARY_HISTORY,
    PLANNED_ACTIVITY,
    TABLES,
    TEACHING_ACTIVITY,
    Table,
)
from workledger.operators import constraints
from workledger.operators.loading import (
    apply_defaults,
    assign_surrogate_ids,
    first_wins,
    insert_values,
    latest_version,
)
from workledger.plans import views
from workledger.session import new_output_dir
from workledger.sources.tables import Tables, read_typed, scan_typed, tighten

PLACEHOLDER_EMPLOYEE = 1


# ---------------------------------------------------------------------------
# Writing
# ---------------------------------------------------------------------------

def write_table(df: DataFrame, path: str, spec: Table | None = None,
                mandatory: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table and return it read back.

    Tables whose spec names partition columns are laid out in folders by
    them, so filters on those columns prune whole folders. A NULL in one of
    the ``mandatory`` columns fails the write.
    """
    df = df.withColumns({c: F.coalesce(c, F.raise_error(F.lit(f"{c} is mandatory"))) for c in mandatory})
    # Keys and times take a quarter less room than with the default codec.
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if spec is not None and spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    writer.parquet(path)
    # With its schema a table without rows, and so perhaps without files, can be read too.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def table_folder(out: str, name: str) -> str:
    return f"{out}/{name}.parquet"


def write_tables(t: Tables, out: str, tables: dict[str, DataFrame]) -> None:
    """Write changed ``tables`` of ``t`` to ``out``, where columns made mandatory stay so."""
    for name, df in tables.items():
        write_table(df, table_folder(out, name), TABLES[name], t.tightened.get(name, ()))
    kept = [(name, column) for name in tables for column in t.tightened.get(name, ())]
    if kept:
        tighten(t.spark, out, kept)


# ---------------------------------------------------------------------------
# Loads
# ---------------------------------------------------------------------------

def typed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every stored allocation row, read under the declared schema."""
    return scan_typed(spark, root, "allocation")


def allocation_dedup_load(t: Tables) -> DataFrame:
    """Allocations with one row per (employee, instance, activity), first id wins."""
    return first_wins(t.allocation, ["employee_id", "course_instance_id", "activity_id"],
                      ["allocation_id"])


def course_layout_load(t: Tables) -> DataFrame:
    """One course identity per code; the smallest stored name is kept."""
    return first_wins(t.course_layout, ["course_code"], ["course_name"])


def person_load(t: Tables) -> DataFrame:
    """Persons in personal-number order, skipping later clashes on number or email.

    Equal personal numbers mark copies, so after reading distinct rows only
    email can clash: per non-NULL email the row with the smallest personal
    number is accepted, and skipped rows block nothing.
    """
    persons = t.person
    with_email = first_wins(persons.where(F.col("email").isNotNull()),
                            ["email"], ["personal_number"])
    return with_email.unionByName(persons.where(F.col("email").isNull()))


def plan_id_assignment(t: Tables, above: int = 0) -> DataFrame:
    """Planned activities with ids filled, all ``above`` a given one, for rows that arrived without one."""
    plans = t.planned_activity
    stored = plans.where(F.col("planned_activity_id").isNotNull())
    start = max(above, stored.agg(F.coalesce(F.max("planned_activity_id"), F.lit(0))).first()[0])
    fresh = plans.where(F.col("planned_activity_id").isNull()).drop("planned_activity_id")
    numbered = assign_surrogate_ids(
        fresh, ["course_instance_id", "activity_id", "planned_hours"],
        "planned_activity_id", start)
    return stored.unionByName(numbered.select(*PLANNED_ACTIVITY.column_names))


# Literal activities appended by the activity load; the second states its flag.
NEW_ACTIVITIES = [
    {"activity_id": 12, "activity_name": "Guest lecture", "factor": Decimal("2.75")},
    {"activity_id": 13, "activity_name": "Peer assessment", "factor": Decimal("1.20"),
     "is_derived": True},
]


def activity_append(t: Tables, rows: list[dict] | None = None) -> DataFrame:
    """The activity table plus literal rows; a missing derived flag becomes false."""
    stored = apply_defaults(t.teaching_activity, TEACHING_ACTIVITY)
    new = insert_values(t.spark, rows or NEW_ACTIVITIES, TEACHING_ACTIVITY)
    return stored.unionByName(new)


# ---------------------------------------------------------------------------
# Updates and version appends
# ---------------------------------------------------------------------------

def move_instances_period(t: Tables, year: int = 2024, from_period: str = "P2",
                          to_period: str = "P1") -> DataFrame:
    """Every course instance, with one year's instances moved between periods."""
    ci = t.course_instance
    moved = (F.col("study_year") == F.lit(year)) & (F.col("study_period") == F.lit(from_period))
    return ci.withColumn("study_period", F.when(moved, F.lit(to_period))
                         .otherwise(F.col("study_period"))).distinct()


def salary_raise(t: Tables, department_id: int = 1,
                 raise_by: Decimal = Decimal("10.00")) -> DataFrame:
    """New salary versions, ``raise_by`` per hour above the latest, for one department.

    Existing versions and the allocations pinned to them are untouched, so
    past costs do not change.
    """
    esh = t.employee_salary_history
    staff = (t.employee.where(F.col("department_id") == F.lit(department_id))
             .select("employee_id").distinct())
    latest = latest_version(esh.join(staff, "employee_id", "left_semi"), "employee_id",
                            "version_no", "salary_version_id", ["salary_hour"])
    start = esh.agg(F.coalesce(F.max("salary_version_id"), F.lit(0))).first()[0]
    new = latest.select(
        "employee_id",
        (F.col("version_no") + 1).alias("version_no"),
        (F.col("salary_hour") + F.lit(raise_by)).cast("decimal(10,2)").alias("salary_hour"))
    numbered = assign_surrogate_ids(new, ["employee_id"], "salary_version_id", start)
    return numbered.select(*EMPLOYEE_SALARY_HISTORY.column_names)


def course_layout_revision(t: Tables, course_code: str = "TH1000",
                           hp: Decimal = Decimal("22.5")) -> DataFrame:
    """A new layout version of one course with changed credits (no row if none)."""
    clv = t.course_layout_version
    latest = latest_version(clv.where(F.col("course_code") == F.lit(course_code)),
                            "course_code", "version_no", "layout_version_id",
                            ["min_students", "max_students"])
    top = clv.agg(F.coalesce(F.max("layout_version_id"), F.lit(0))).first()[0]
    return latest.select(
        (F.lit(top) + 1).cast("bigint").alias("layout_version_id"),
        "course_code",
        (F.col("version_no") + 1).alias("version_no"),
        F.lit(hp).cast("decimal(4,1)").alias("hp"),
        "min_students", "max_students")


def latest_salary_version(t: Tables, employee_id: int) -> int | None:
    """The employee's salary version with the largest version number, if any."""
    latest = latest_version(
        t.employee_salary_history.where(F.col("employee_id") == F.lit(employee_id)),
        "employee_id", "version_no", "salary_version_id", [])
    row = latest.first()
    return None if row is None else row["salary_version_id"]


def _instances_of(t: Tables, year: int, period: str) -> DataFrame:
    return t.course_instance.where(
        (F.col("study_year") == F.lit(year)) & (F.col("study_period") == F.lit(period))
    ).select(F.col("instance_id").alias("course_instance_id"))


def placeholder_share_allocation(t: Tables, employee_id: int = PLACEHOLDER_EMPLOYEE,
                                 share: Decimal = Decimal("0.35"), year: int = 2026,
                                 period: str = "P4") -> DataFrame:
    """New allocations of a share of planned hours x factor to one employee."""
    version = latest_salary_version(t, employee_id)
    acts = F.broadcast(t.teaching_activity.where(views.not_derived())
                       .select("activity_id", "factor"))
    plans = (t.planned_activity.join(_instances_of(t, year, period), "course_instance_id",
                                     "left_semi")
             .join(acts, "activity_id"))
    hours = F.col("planned_hours") * F.col("factor") * F.lit(share)
    return plans.select(
        F.lit(employee_id).cast("bigint").alias("employee_id"),
        "course_instance_id", "activity_id",
        F.lit(version).cast("bigint").alias("salary_version_id"),
        round2(hours, 10).alias("allocated_hours"))


def derived_allocation(t: Tables, employee_id: int = PLACEHOLDER_EMPLOYEE,
                       year: int = 2026, period: str = "P4") -> DataFrame:
    """New allocations carrying the whole formula hours of derived activities."""
    version = latest_salary_version(t, employee_id)
    derived = views.derived_hours(t).join(_instances_of(t, year, period),
                                          "course_instance_id", "left_semi")
    return derived.select(
        F.lit(employee_id).cast("bigint").alias("employee_id"),
        "course_instance_id", "activity_id",
        F.lit(version).cast("bigint").alias("salary_version_id"),
        F.col("effective_hours").cast("decimal(10,2)").alias("allocated_hours"))


# ---------------------------------------------------------------------------
# Referential actions
# ---------------------------------------------------------------------------

@dataclass
class Rewritten:
    """Tables after a referential action, and a per-table summary."""

    tables: dict[str, DataFrame]
    summary: DataFrame


def course_code_rename(t: Tables, prefixes: tuple[str, ...] = ("A", "B"),
                       new_prefix: str = "Q") -> Rewritten:
    """Rename course codes starting with ``prefixes`` and rewrite every reference.

    The key map comes from the course identities only; child codes without
    a parent course are left as they are, so orphan counts do not change.
    """
    codes = t.course_layout.select("course_code").distinct().where(
        F.substring("course_code", 1, 1).isin(*prefixes))
    key_map = codes.select("course_code",
                           F.concat(F.lit(new_prefix), "course_code").alias("_new_code"))
    tables, summary = {}, None
    for name in ("course_layout", "course_layout_version", "course_instance"):
        df = t.get(name)
        joined = df.join(key_map, "course_code", "left")
        renamed = joined.select(*[
            F.coalesce("_new_code", "course_code").alias(c) if c == "course_code" else F.col(c)
            for c in df.columns])
        tables[name] = renamed.distinct()
        part = joined.agg(
            F.count(F.col("_new_code")).cast("bigint").alias("changed_rows")).select(
            F.lit(name).alias("table_name"), "changed_rows")
        summary = part if summary is None else summary.unionByName(part)
    return Rewritten(tables, summary)


def instance_delete_cascade(t: Tables, before_year: int = 2016) -> Rewritten:
    """Delete instances older than ``before_year`` with their plans and allocations."""
    doomed = t.course_instance.where(F.col("study_year") < F.lit(before_year)) \
                              .select("instance_id").distinct()
    by_ref = doomed.withColumnRenamed("instance_id", "course_instance_id")
    sides = {
        "course_instance": (t.course_instance, doomed, "instance_id"),
        "planned_activity": (t.planned_activity, by_ref, "course_instance_id"),
        "allocation": (t.allocation, by_ref, "course_instance_id"),
    }
    tables, summary = {}, None
    for name, (df, ids, key) in sides.items():
        tables[name] = df.join(ids, key, "left_anti")
        marked = df.join(ids.withColumn("_gone", F.lit(True)), key, "left")
        part = marked.agg(
            F.count(F.col("_gone")).cast("bigint").alias("deleted_rows"),
            F.count(F.when(F.col("_gone").isNull(), 1)).cast("bigint").alias("remaining_rows"),
        ).select(F.lit(name).alias("table_name"), "deleted_rows", "remaining_rows")
        summary = part if summary is None else summary.unionByName(part)
    return Rewritten(tables, summary)


def employee_delete(t: Tables, department_id: int = 1,
                    managers_mandatory: bool = False) -> Rewritten:
    """Delete one department's employees unless an allocation restricts it.

    An allocation blocks an employee when it names the employee or one of
    the employee's salary versions. Deleted employees take their salary
    versions with them; supervisor and manager references to them become
    NULL. Once the manager column is mandatory, clearing it is not
    allowed, so ``managers_mandatory`` also keeps every department manager.
    """
    requested = (t.employee.where(F.col("department_id") == F.lit(department_id))
                 .select("employee_id").distinct())
    alloc = t.columns("allocation", "allocation_id", "employee_id", "salary_version_id")
    by_employee = alloc.join(requested, "employee_id", "left_semi") \
                       .select("allocation_id", "employee_id")
    versions = t.employee_salary_history.join(requested, "employee_id", "left_semi") \
                                        .select("salary_version_id", "employee_id")
    by_version = alloc.drop("employee_id").join(versions, "salary_version_id") \
                      .select("allocation_id", "employee_id")
    blocking = by_employee.unionByName(by_version).distinct() \
        .groupBy("employee_id").agg(F.count(F.lit(1)).alias("blocking_allocations"))
    kept = F.col("blocking_allocations").isNotNull()
    if managers_mandatory:
        managers = t.department.where(F.col("manager_employee_id").isNotNull()).select(
            F.col("manager_employee_id").alias("employee_id")).distinct() \
            .withColumn("_manager", F.lit(True))
        requested = requested.join(managers, "employee_id", "left")
        kept = kept | F.col("_manager").isNotNull()
    outcome = requested.join(blocking, "employee_id", "left").select(
        "employee_id",
        (~kept).alias("deleted"),
        F.coalesce("blocking_allocations", F.lit(0)).cast("bigint")
        .alias("blocking_allocations"))
    deleted = outcome.where("deleted").select("employee_id")

    def cleared(df: DataFrame, col: str) -> DataFrame:
        gone = deleted.select(F.col("employee_id").alias("_gone"))
        joined = df.join(gone, df[col] == gone["_gone"], "left")
        return joined.select(*[
            F.when(F.col("_gone").isNotNull(), F.lit(None).cast("bigint"))
             .otherwise(F.col(c)).alias(c) if c == col else F.col(c)
            for c in df.columns])

    employees = cleared(t.employee.join(deleted, "employee_id", "left_anti"), "supervisor_id")
    tables = {
        "employee": employees,
        "employee_salary_history":
            t.employee_salary_history.join(deleted, "employee_id", "left_anti"),
        "department": cleared(t.department, "manager_employee_id"),
    }
    return Rewritten(tables, outcome)


# ---------------------------------------------------------------------------
# Merging cost totals
# ---------------------------------------------------------------------------

COST_KEY = ["department_id", "department_name", "study_year", "study_period"]


def department_cost_of(t: Tables, allocations: DataFrame) -> DataFrame:
    """Department cost by period over a subset of the allocations."""
    return views.department_cost_by_period(t.replace(allocation=allocations))


def merge_totals(stored: DataFrame, batch: DataFrame, key=COST_KEY,
                 value: str = "total_cost") -> DataFrame:
    """Add batch totals to stored groups with equal key; insert the others."""
    s, b = stored.alias("s"), batch.alias("b")
    joined = s.join(b, key, "full_outer")
    zero = F.lit(0).cast("decimal(38,2)")
    return joined.select(*key, (F.coalesce(F.col(f"s.{value}"), zero)
                                + F.coalesce(F.col(f"b.{value}"), zero))
                         .cast("decimal(38,2)").alias(value))


class CostLedger:
    """A stored department-cost table that batches are merged into once.

    Each version of the table lives in its own folder next to a record of
    the batch ids it includes; merging a batch id already recorded returns
    the current version unchanged, also after the folder is opened anew.
    """

    def __init__(self, spark: SparkSession, folder: str, combine: Callable[[DataFrame, DataFrame], DataFrame] = merge_totals):
        self.spark = spark
        self.folder = folder
        self.combine = combine
        self.path, self.batches = self._newest()

    def _newest(self) -> tuple[str | None, list[str]]:
        """The folder of the newest version whose record is complete, and the batches it includes."""
        try:
            records = self.spark.read.schema("batches string").option(
                "pathGlobFilter", "*.parquet").parquet(f"{self.folder}/v*/batches.parquet")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None, []
        name = F.regexp_extract(F.input_file_name(), r"/(v[^/]+)/batches", 1)
        newest = records.select(name.alias("name"), "batches").orderBy(F.desc("name")).first()
        return (f"{self.folder}/{newest.name}", json.loads(newest.batches)) if newest else (None, [])

    def create(self, totals: DataFrame, batch_id: str) -> DataFrame:
        self._write(totals, [batch_id])
        return self.current()

    def current(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/totals.parquet")

    def merge(self, batch: DataFrame, batch_id: str) -> DataFrame:
        if batch_id in self.batches:
            return self.current()
        merged = self.combine(self.current(), batch) if self.batches else batch
        self._write(merged, self.batches + [batch_id])
        return self.current()

    def _write(self, totals: DataFrame, batches: list[str]) -> None:
        # A name of its own, so that a write that stopped half way is never in the way.
        path = f"{self.folder}/v{len(batches):09d}-{uuid.uuid4().hex}"
        totals.write.parquet(f"{path}/totals.parquet")
        self.spark.createDataFrame([(json.dumps(batches),)], "batches string") \
            .coalesce(1).write.parquet(f"{path}/batches.parquet")
        self.path, self.batches = path, batches


CUTOFF_2024 = "2024-01-01T00:00:00Z"


def entered_before(cutoff: str):
    return F.col("entered_at") < F.lit(cutoff).cast("timestamp")


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables
# ---------------------------------------------------------------------------

def _write_all(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> str:
    out = new_output_dir(spark, job)
    for name, df in tables.items():
        write_table(df, table_folder(out, name), TABLES[name])
    return out


def run_typed_scan(spark: SparkSession, root: str) -> DataFrame:
    return typed_scan(spark, root)


def run_allocation_dedup_load(spark: SparkSession, root: str) -> DataFrame:
    out = _write_all(spark, "allocation_dedup_load",
                     {"allocation": allocation_dedup_load(Tables(spark, root))})
    return read_typed(spark, out, "allocation")


def run_course_layout_load(spark: SparkSession, root: str) -> DataFrame:
    out = _write_all(spark, "course_layout_load",
                     {"course_layout": course_layout_load(Tables(spark, root))})
    return read_typed(spark, out, "course_layout")


def run_person_load(spark: SparkSession, root: str) -> DataFrame:
    out = _write_all(spark, "person_load", {"person": person_load(Tables(spark, root))})
    return read_typed(spark, out, "person")


def run_plan_id_assignment(spark: SparkSession, root: str) -> DataFrame:
    out = _write_all(spark, "plan_id_assignment",
                     {"planned_activity": plan_id_assignment(Tables(spark, root))})
    return read_typed(spark, out, "planned_activity")


def run_activity_append(spark: SparkSession, root: str) -> DataFrame:
    out = _write_all(spark, "activity_append",
                     {"teaching_activity": activity_append(Tables(spark, root))})
    return read_typed(spark, out, "teaching_activity")


def run_move_instances_period(spark: SparkSession, root: str) -> DataFrame:
    out = _write_all(spark, "move_instances_period",
                     {"course_instance": move_instances_period(Tables(spark, root))})
    return read_typed(spark, out, "course_instance")


def _append_rows(spark: SparkSession, job: str, name: str, stored: DataFrame,
                 new: DataFrame) -> DataFrame:
    """Write the stored table plus the new rows; return the new rows as written."""
    out = new_output_dir(spark, job)
    new_path = f"{out}/new_rows.parquet"
    new.write.parquet(new_path)
    written = spark.read.parquet(new_path).select(*new.columns)
    write_table(stored.unionByName(written), table_folder(out, name), TABLES[name])
    return written


def run_salary_raise(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _append_rows(spark, "salary_raise", "employee_salary_history",
                        t.employee_salary_history, salary_raise(t))


def run_course_layout_revision(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _append_rows(spark, "course_layout_revision", "course_layout_version",
                        t.course_layout_version, course_layout_revision(t))


def run_placeholder_share_allocation(spark: SparkSession, root: str) -> DataFrame:
    return placeholder_share_allocation(Tables(spark, root))


def run_derived_allocation(spark: SparkSession, root: str) -> DataFrame:
    return derived_allocation(Tables(spark, root))


def run_course_code_rename(spark: SparkSession, root: str) -> DataFrame:
    result = course_code_rename(Tables(spark, root))
    out = _write_all(spark, "course_code_rename", result.tables)
    written = Tables(spark, out)
    counts = None
    for name in result.tables:
        part = written.raw(name).agg(F.count(F.lit(1)).cast("bigint").alias("rows")) \
                                .select(F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return result.summary.join(counts, "table_name")


def run_instance_delete_cascade(spark: SparkSession, root: str) -> DataFrame:
    result = instance_delete_cascade(Tables(spark, root))
    _write_all(spark, "instance_delete_cascade", result.tables)
    return result.summary


def run_employee_delete(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    result = employee_delete(t, managers_mandatory="manager_employee_id" in t.tightened.get("department", ()))
    out = new_output_dir(spark, "employee_delete")
    outcome_path = f"{out}/outcome.parquet"
    result.summary.write.parquet(outcome_path)
    write_tables(t, out, result.tables)
    return spark.read.parquet(outcome_path).select("employee_id", "deleted",
                                                   "blocking_allocations")


def run_department_cost_merge(spark: SparkSession, root: str) -> DataFrame:
    """Store department cost of allocations entered before 2024, then merge the rest in once."""
    t = Tables(spark, root)
    stored_rows = t.allocation.where(entered_before(CUTOFF_2024))
    batch_rows = t.allocation.where(~entered_before(CUTOFF_2024))
    ledger = CostLedger(spark, new_output_dir(spark, "department_cost_merge"))
    ledger.create(department_cost_of(t, stored_rows), "entered before 2024")
    batch = department_cost_of(t, batch_rows)
    ledger.merge(batch, "entered from 2024")
    return ledger.merge(batch, "entered from 2024").select(*COST_KEY, "total_cost")


def run_tighten_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Decide which columns become mandatory, and write their tables with the record that enforces it."""
    t, out = Tables(spark, root), new_output_dir(spark, "tighten_not_null")
    decision = write_table(constraints.tighten_not_null(t), f"{out}/decision.parquet")
    write_tables(t, out, {name: t.get(name) for name, _ in constraints.TIGHTENABLE})
    accepted = [(r.table_name, r.column_name) for r in decision.where("accepted").collect()]
    if accepted:
        tighten(spark, out, accepted)
    return decision.select("table_name", "column_name", "null_rows", "accepted")


def run_register_views(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    register_views(t)
    parts = [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")
             for name in views.VIEWS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_views(t: Tables) -> None:
    """Make the tables and the six views queryable by name from SQL.

    Each view is registered over the registered lower views, so a query by
    name gives the same rows as calling the view function.
    """
    for name in TABLES:
        t.get(name).createOrReplaceTempView(name)
    spark = t.spark
    named = Tables(spark, t.root, {n: spark.table(n) for n in TABLES})
    views.course_instance_header(named).createOrReplaceTempView("course_instance_header")
    views.activity_hours(named).createOrReplaceTempView("activity_hours")
    views.allocation_cost(named).createOrReplaceTempView("allocation_cost")
    views.course_instance_total_hours(
        named, header=spark.table("course_instance_header"),
        hours=spark.table("activity_hours"),
    ).createOrReplaceTempView("course_instance_total_hours")
    views.course_instance_cost(named, cost=spark.table("allocation_cost")) \
        .createOrReplaceTempView("course_instance_cost")
    views.department_cost_by_period(named, cost=spark.table("allocation_cost")) \
        .createOrReplaceTempView("department_cost_by_period")
