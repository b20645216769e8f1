"""Reports and audits over the views: workload, cost roll-ups and anomalies.

All inputs are the tables' distinct rows. Where a query needs an
allocation's study year and period, it takes them from the distinct
(instance_id, study_year, study_period) triples of ``course_instance``;
allocations of unknown instances drop out.

Aggregations that mix distinct counts with sums are written as two levels
(first per employee / instance, then per group), which keeps every level a
plain partial-aggregated shuffle and spreads a hot employee over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workledger.functions.decimals import exact_sum, round2
from workledger.functions.periods import period_end
from workledger.model import DEFAULT_INSTANCE_LIMIT
from workledger.plans import views
from workledger.sources.tables import Tables

# The course whose layout history the versions report shows by default.
REPORTED_COURSE = "TH1000"


def instance_periods(t: Tables, course_instance: DataFrame | None = None) -> DataFrame:
    """Distinct (instance_id, study_year, study_period) triples.

    A distinct projection does not depend on repeated rows, so the stored
    rows are projected directly and only three columns are read.
    """
    ci = t.raw("course_instance") if course_instance is None else course_instance
    return ci.select("instance_id", "study_year", "study_period").distinct()


def priced_allocations(t: Tables) -> DataFrame:
    """Distinct allocations with their pinned rate and rounded cost.

    Unpriced allocations (NULL or unknown salary version) keep NULL rate
    and cost, so callers can count their hours.
    """
    rates = t.employee_salary_history.select("salary_version_id", "salary_hour")
    alloc = t.columns("allocation", "allocation_id", "employee_id", "course_instance_id",
                      "activity_id", "salary_version_id", "allocated_hours")
    return alloc.join(rates, "salary_version_id", "left").withColumn(
        "cost", round2(F.col("allocated_hours") * F.col("salary_hour")))


def stored_limit(t: Tables) -> int | None:
    """The smallest stored instance limit, or None when no rule row exists."""
    return t.limit_value


def effective_limit(t: Tables) -> int:
    """The limit the rules enforce: the stored one, else the default of 4."""
    lim = stored_limit(t)
    return DEFAULT_INSTANCE_LIMIT if lim is None else lim


# ---------------------------------------------------------------------------
# Reports on the views
# ---------------------------------------------------------------------------

def course_versions_report(t: Tables, course_code: str = REPORTED_COURSE) -> DataFrame:
    """Layout version and credits of each instance of one course."""
    return (views.course_instance_header(t)
            .where(F.col("course_code") == F.lit(course_code))
            .select("instance_id", "course_code", "layout_version_no",
                    "study_period", "study_year", "hp")
            .orderBy("study_year", "study_period"))


def instance_counts(t: Tables, course_instance: DataFrame | None = None) -> DataFrame:
    """Distinct instances held per employee, study year and period.

    Only distinct (employee, instance) pairs matter, so the stored rows are
    read without first removing repeated rows.
    """
    held = t.raw("allocation").select("employee_id", "course_instance_id").distinct()
    periods = instance_periods(t, course_instance)
    joined = held.join(periods, held.course_instance_id == periods.instance_id)
    return joined.groupBy("employee_id", "study_year", "study_period").agg(
        F.count(F.lit(1)).alias("n"))


def limit_violations(t: Tables, course_instance: DataFrame | None = None) -> DataFrame:
    """Employee periods holding more distinct instances than the stored limit.

    With no rule row the comparison is with NULL and nothing is returned.
    """
    counts = instance_counts(t, course_instance)
    lim = stored_limit(t)
    if lim is None:
        return counts.where(F.lit(False))
    return counts.where(F.col("n") > F.lit(lim))


# ---------------------------------------------------------------------------
# Workload and cost roll-ups
# ---------------------------------------------------------------------------

def employee_period_workload(t: Tables) -> DataFrame:
    """Instances held, allocated hours and cost per employee, year and period.

    Unpriced rows count in instances and hours; cost is NULL when no row of
    the group is priced.
    """
    per_instance = priced_allocations(t).groupBy("employee_id", "course_instance_id").agg(
        F.sum("allocated_hours").alias("hours"), F.sum("cost").alias("cost"))
    periods = instance_periods(t)
    joined = per_instance.join(periods, per_instance.course_instance_id == periods.instance_id)
    return joined.groupBy("employee_id", "study_year", "study_period").agg(
        F.count(F.lit(1)).alias("instances"),
        exact_sum("hours").alias("allocated_hours"),
        exact_sum("cost").alias("cost"))


def department_workload_by_period(t: Tables) -> DataFrame:
    """Allocated hours, staff and instances per department, year and period."""
    emp = t.columns("employee", "employee_id", "department_id")
    # Hours are summed per employee and instance before the join on the employee,
    # so one who holds a large share of the allocations brings few rows to it.
    held = t.columns("allocation", "allocation_id", "employee_id", "course_instance_id", "allocated_hours").groupBy(
        "course_instance_id", "employee_id").agg(F.sum("allocated_hours").alias("hours"))
    staffed = held.join(emp, "employee_id").join(t.department.select("department_id"), "department_id")
    periods = instance_periods(t)
    joined = staffed.join(periods, staffed.course_instance_id == periods.instance_id)
    return joined.groupBy("department_id", "study_year", "study_period").agg(
        F.count_distinct("employee_id").alias("employees"),
        F.count_distinct("course_instance_id").alias("instances"),
        exact_sum("hours").alias("allocated_hours"))


def cost_per_hour_by_department(t: Tables) -> DataFrame:
    """Average staffing cost per allocated hour and department, study year and period.

    Only priced allocations count, in cost and in hours.
    """
    per_instance = priced_allocations(t).where(F.col("salary_hour").isNotNull()).groupBy(
        "employee_id", "course_instance_id").agg(F.sum("allocated_hours").alias("hours"), F.sum("cost").alias("cost"))
    joined = (per_instance.join(t.columns("employee", "employee_id", "department_id"), "employee_id")
              .join(t.department.select("department_id", "department_name"), "department_id")
              .join(instance_periods(t), F.col("course_instance_id") == F.col("instance_id")))
    totals = joined.groupBy("department_id", "department_name", "study_year", "study_period").agg(
        exact_sum("hours").alias("allocated_hours"), exact_sum("cost").alias("total_cost"))
    # Whole cents by integer division: a quotient of limited scale could round a half twice.
    cents = F.expr("(abs(total_cost) * 200 + abs(allocated_hours)) div (abs(allocated_hours) * 2)")
    sign = F.when((F.col("total_cost") < 0) != (F.col("allocated_hours") < 0), -1).otherwise(1)
    rate = F.when(F.col("allocated_hours") != 0, (cents * sign).cast("decimal(20,0)") / 100)
    return totals.withColumn("cost_per_hour", rate.cast("decimal(38,2)"))


def instance_activity_coverage(t: Tables) -> DataFrame:
    """Needed versus allocated hours per instance and activity."""
    keys = ["course_instance_id", "activity_id"]
    needed = views.activity_hours(t).groupBy(*keys).agg(
        F.sum("effective_hours").alias("needed"))
    allocated = t.columns("allocation", "allocation_id", *keys, "allocated_hours") \
                 .groupBy(*keys).agg(F.sum("allocated_hours").alias("allocated"))
    joined = needed.join(allocated, keys, "full_outer")
    zero = F.lit(0).cast("decimal(38,2)")
    needed_hours = F.coalesce(F.col("needed").cast("decimal(38,2)"), zero)
    allocated_hours = F.coalesce(F.col("allocated").cast("decimal(38,2)"), zero)
    return joined.select(
        *keys,
        needed_hours.alias("needed_hours"),
        allocated_hours.alias("allocated_hours"),
        (needed_hours - allocated_hours).cast("decimal(38,2)").alias("gap"))


def course_cost_by_year(t: Tables) -> DataFrame:
    """Staffing cost per course and study year over all its instances."""
    per_instance = views.allocation_cost(t).groupBy("course_instance_id").agg(
        F.sum("cost").alias("cost"))
    triples = t.raw("course_instance").select("instance_id", "course_code",
                                              "study_year").distinct()
    joined = per_instance.join(triples, per_instance.course_instance_id == triples.instance_id)
    # Each (instance, course, year) triple is distinct, so rows per group
    # are distinct instances.
    return joined.groupBy("course_code", "study_year").agg(
        F.count(F.lit(1)).alias("instances"), exact_sum("cost").alias("total_cost"))


def course_hours_by_year(t: Tables) -> DataFrame:
    """Effective teaching hours per course and study year over all its instances.

    Hours are summed per instance first and attributed through the distinct
    (instance, course, year) triples, like :func:`course_cost_by_year`.
    """
    per_instance = views.activity_hours(t).groupBy("course_instance_id").agg(
        F.sum("effective_hours").alias("hours"))
    triples = t.raw("course_instance").select("instance_id", "course_code",
                                              "study_year").distinct()
    joined = per_instance.join(triples, per_instance.course_instance_id == triples.instance_id)
    return joined.groupBy("course_code", "study_year").agg(
        F.count(F.lit(1)).alias("instances"),
        exact_sum("hours").alias("total_effective_hours"))


def activity_cost_by_period(t: Tables) -> DataFrame:
    """Cost and allocated hours per activity, study year and period."""
    priced = priced_allocations(t).where(F.col("salary_hour").isNotNull())
    per_instance = priced.groupBy("activity_id", "course_instance_id").agg(
        F.count(F.lit(1)).alias("allocations"),
        F.sum("allocated_hours").alias("hours"),
        F.sum("cost").alias("cost"))
    periods = instance_periods(t)
    names = t.teaching_activity.select("activity_id", "activity_name")
    joined = (per_instance.join(periods, per_instance.course_instance_id == periods.instance_id)
              .join(names, "activity_id", "left"))
    return joined.groupBy("activity_id", "activity_name", "study_year", "study_period").agg(
        F.sum("allocations").cast("bigint").alias("allocations"),
        exact_sum("hours").alias("allocated_hours"),
        exact_sum("cost").alias("total_cost"))


def cost_reconciliation(t: Tables) -> DataFrame:
    """Priced cost against department-charged cost per study year and period."""
    per_instance = views.allocation_cost(t).groupBy("course_instance_id").agg(
        F.sum("cost").alias("cost"))
    periods = instance_periods(t)
    priced = (per_instance.join(periods, per_instance.course_instance_id == periods.instance_id)
              .groupBy("study_year", "study_period").agg(exact_sum("cost").alias("priced")))
    charged = views.department_cost_by_period(t).groupBy("study_year", "study_period").agg(
        exact_sum("total_cost").alias("charged"))
    zero = F.lit(0).cast("decimal(38,2)")
    joined = priced.join(charged, ["study_year", "study_period"], "full_outer")
    p = F.coalesce("priced", zero)
    d = F.coalesce("charged", zero)
    return joined.select("study_year", "study_period",
                         p.alias("priced_cost"), d.alias("department_cost"),
                         (p - d).cast("decimal(38,2)").alias("difference"))


def current_salary(t: Tables) -> DataFrame:
    """Latest salary version per employee: largest version_no, then id."""
    latest = F.max(F.struct("version_no", "salary_version_id", "salary_hour"))
    return t.employee_salary_history.groupBy("employee_id").agg(
        latest.alias("latest"), F.count(F.lit(1)).alias("versions")).select(
        "employee_id", "latest.salary_version_id", "latest.version_no",
        "latest.salary_hour", "versions")


# ---------------------------------------------------------------------------
# Anomaly listings
# ---------------------------------------------------------------------------

def pinned_salary_mismatch(t: Tables) -> DataFrame:
    """Allocations priced at a salary version owned by another employee."""
    owners = t.employee_salary_history.select(
        "salary_version_id", F.col("employee_id").alias("version_owner"))
    alloc = t.columns("allocation", "allocation_id", "employee_id", "salary_version_id")
    return (alloc.join(owners, "salary_version_id")
            .where(F.col("employee_id") != F.col("version_owner"))
            .select("allocation_id", "employee_id", "salary_version_id", "version_owner"))


def unpriced_allocations(t: Tables) -> DataFrame:
    """Allocations whose salary version is NULL ('missing') or unknown ('unknown')."""
    alloc = t.columns("allocation", "allocation_id", "employee_id", "salary_version_id")
    missing = alloc.where(F.col("salary_version_id").isNull()).withColumn(
        "reason", F.lit("missing"))
    ids = t.employee_salary_history.select("salary_version_id")
    unknown = (alloc.where(F.col("salary_version_id").isNotNull())
               .join(ids, "salary_version_id", "left_anti")
               .select("allocation_id", "employee_id", "salary_version_id")
               .withColumn("reason", F.lit("unknown")))
    return missing.unionByName(unknown)


def enrolment_outside_layout(t: Tables) -> DataFrame:
    """Header rows whose enrolment lies outside the pinned version's bounds."""
    return (views.course_instance_header(t)
            .where((F.col("num_students") < F.col("min_students"))
                   | (F.col("num_students") > F.col("max_students")))
            .select("instance_id", "course_code", "layout_version_no",
                    "num_students", "min_students", "max_students"))


def derived_allocation_drift(t: Tables) -> DataFrame:
    """Derived-activity allocations whose frozen hours differ from the formula now."""
    formula = views.derived_hours(t).select("course_instance_id", "activity_id",
                                            "effective_hours")
    alloc = t.columns("allocation", "allocation_id", "course_instance_id", "activity_id",
                      "allocated_hours")
    return (alloc.join(formula, ["course_instance_id", "activity_id"])
            .where(F.col("allocated_hours") != F.col("effective_hours"))
            .select("allocation_id", "course_instance_id", "activity_id",
                    "allocated_hours", "effective_hours",
                    (F.col("allocated_hours") - F.col("effective_hours")).alias("difference")))


def late_allocations(t: Tables) -> DataFrame:
    """Allocations entered at or after the end of their study period."""
    periods = instance_periods(t).where(F.col("study_period").isin("P1", "P2", "P3", "P4"))
    alloc = t.columns("allocation", "allocation_id", "course_instance_id", "entered_at")
    joined = alloc.join(periods, alloc.course_instance_id == periods.instance_id)
    end = period_end(F.col("study_year"), F.col("study_period"))
    # Whole days from the end, rounded down; the difference is never
    # negative here, so integral division rounds down.
    micros = F.unix_micros("entered_at") - F.unix_micros(end)
    days = micros.cast("decimal(20,0)") / F.lit(86_400_000_000).cast("decimal(20,0)")
    return (joined.where(F.col("entered_at") >= end)
            .select("allocation_id", "course_instance_id", "study_year", "study_period",
                    "entered_at", F.floor(days).cast("bigint").alias("days_late")))


def instances_without_allocation(t: Tables) -> DataFrame:
    """Instance ids that no allocation refers to."""
    used = t.raw("allocation").select(F.col("course_instance_id").alias("instance_id"))
    return (t.raw("course_instance").select("instance_id").distinct()
            .join(used, "instance_id", "left_anti"))


def course_version_usage(t: Tables) -> DataFrame:
    """Instances, year span and credits per course and pinned layout version."""
    usage = t.course_instance.groupBy("course_code", "layout_version_no").agg(
        F.count_distinct("instance_id").alias("instances"),
        F.min("study_year").alias("first_year"),
        F.max("study_year").alias("last_year"))
    versions = t.course_layout_version.groupBy(
        "course_code", F.col("version_no").alias("layout_version_no")).agg(
        F.count(F.lit(1)).alias("matches"), F.first("hp").alias("hp_any"))
    joined = usage.join(versions, ["course_code", "layout_version_no"], "left")
    return joined.select("course_code", "layout_version_no", "instances", "first_year",
                         "last_year",
                         F.when(F.col("matches") == 1, F.col("hp_any")).alias("hp"))


def resolve_layout_versions(t: Tables) -> DataFrame:
    """Surrogate layout version id for each instance's (course, version) pin.

    The id is set only when exactly one version row matches.
    """
    pins = t.course_instance.select("instance_id", "course_code", "layout_version_no").distinct()
    versions = t.course_layout_version.groupBy(
        "course_code", F.col("version_no").alias("layout_version_no")).agg(
        F.count(F.lit(1)).alias("matches"), F.min("layout_version_id").alias("any_id"))
    joined = pins.join(versions, ["course_code", "layout_version_no"], "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return joined.select("instance_id", "course_code", "layout_version_no",
                         F.when(matches == 1, F.col("any_id")).alias("layout_version_id"),
                         matches.alias("matches"))


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables
# ---------------------------------------------------------------------------

def run_course_versions_report(spark, root: str) -> DataFrame:
    return course_versions_report(Tables(spark, root))


def run_limit_violations(spark, root: str) -> DataFrame:
    return limit_violations(Tables(spark, root))


def run_employee_period_workload(spark, root: str) -> DataFrame:
    return employee_period_workload(Tables(spark, root))


def run_department_workload_by_period(spark, root: str) -> DataFrame:
    return department_workload_by_period(Tables(spark, root))


def run_instance_activity_coverage(spark, root: str) -> DataFrame:
    return instance_activity_coverage(Tables(spark, root))


def run_course_cost_by_year(spark, root: str) -> DataFrame:
    return course_cost_by_year(Tables(spark, root))


def run_activity_cost_by_period(spark, root: str) -> DataFrame:
    return activity_cost_by_period(Tables(spark, root))


def run_cost_reconciliation(spark, root: str) -> DataFrame:
    return cost_reconciliation(Tables(spark, root))


def run_current_salary(spark, root: str) -> DataFrame:
    return current_salary(Tables(spark, root))


def run_pinned_salary_mismatch(spark, root: str) -> DataFrame:
    return pinned_salary_mismatch(Tables(spark, root))


def run_unpriced_allocations(spark, root: str) -> DataFrame:
    return unpriced_allocations(Tables(spark, root))


def run_enrolment_outside_layout(spark, root: str) -> DataFrame:
    return enrolment_outside_layout(Tables(spark, root))


def run_derived_allocation_drift(spark, root: str) -> DataFrame:
    return derived_allocation_drift(Tables(spark, root))


def run_late_allocations(spark, root: str) -> DataFrame:
    return late_allocations(Tables(spark, root))


def run_instances_without_allocation(spark, root: str) -> DataFrame:
    return instances_without_allocation(Tables(spark, root))


def run_course_version_usage(spark, root: str) -> DataFrame:
    return course_version_usage(Tables(spark, root))


def run_resolve_layout_versions(spark, root: str) -> DataFrame:
    return resolve_layout_versions(Tables(spark, root))


def salary_version_gaps(t: Tables) -> DataFrame:
    """Salary version numbers an employee skips.

    Versions of one employee are numbered 1, 2, ...; a skipped number means
    a lost salary row, and allocations pinned to it cannot be priced. One
    row per gap: the version before it (0 when the first stored version is
    above 1), the version after it, and how many numbers are missing.
    Employees hold few versions, so the per-employee window stays small.
    """
    versions = t.employee_salary_history.select("employee_id", "version_no").where(
        F.col("version_no").isNotNull()).distinct()
    before = Window.partitionBy("employee_id").orderBy("version_no")
    previous = F.coalesce(F.lag("version_no").over(before), F.lit(0))
    return (versions.withColumn("after_version", previous)
            .where(F.col("version_no") - F.col("after_version") > 1)
            .select("employee_id", "after_version", "version_no",
                    (F.col("version_no") - F.col("after_version") - 1).alias("missing_versions")))


def period_move_limit_audit(t: Tables, year: int = 2024) -> DataFrame:
    """Limit violations after one year's P2 instances move to P1.

    Moving instances fires no rule, so the move can create violations that
    the limit never rejected.
    """
    from workledger.plans.maintenance import move_instances_period
    return limit_violations(t, move_instances_period(t, year=year))


def run_course_hours_by_year(spark, root: str) -> DataFrame:
    return course_hours_by_year(Tables(spark, root))


def run_salary_version_gaps(spark, root: str) -> DataFrame:
    return salary_version_gaps(Tables(spark, root))


def run_period_move_limit_audit(spark, root: str) -> DataFrame:
    return period_move_limit_audit(Tables(spark, root))


def run_cost_per_hour_by_department(spark, root: str) -> DataFrame:
    return cost_per_hour_by_department(Tables(spark, root))
