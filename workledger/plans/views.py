"""The six analytical views: hours, headers and versioned costs.

Each view is a function from :class:`~workledger.sources.Tables` to a lazy
DataFrame; layered views call the lower ones, so Catalyst sees (and
optimises) the whole plan. Rows are rounded before they are summed, and
sums are widened to decimal(38,2).

Plan notes for large inputs:

* Spark chooses every join from the sizes it knows or measures; the formula
  coefficients reach the instances as one array, without a join;
* sums are pre-aggregated on the join key before the next shuffle join, so
  an instance stored k times multiplies one partial sum rather than every
  allocation row;
* the placeholder employee and salary version hold a large share of the
  allocations; joins on those keys rely on adaptive skew splitting, and
  aggregations on partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.functions.decimals import exact_sum, round2
from workledger.operators.expand import expand_by_reference
from workledger.sources.tables import Tables

HEADER_COLUMNS = ["instance_id", "course_code", "course_name", "study_year",
                  "study_period", "num_students", "layout_version_no", "hp",
                  "min_students", "max_students"]


def not_derived(col: str = "is_derived"):
    """An omitted (NULL) derived flag takes its default, false."""
    return ~F.coalesce(F.col(col), F.lit(False))


def instance_layouts(t: Tables) -> DataFrame:
    """Instances with the credits and bounds of the layout version they pin."""
    clv = t.course_layout_version.select(
        "course_code", F.col("version_no").alias("layout_version_no"),
        "hp", "min_students", "max_students")
    return t.course_instance.join(clv, ["course_code", "layout_version_no"])


def course_instance_header(t: Tables) -> DataFrame:
    """Each instance with its course name and pinned layout version.

    Instances lacking a course or a pinned version are left out; repeated
    codes or versions give one row per match.
    """
    names = t.course_layout.select("course_code", "course_name")
    return instance_layouts(t).join(names, "course_code").select(*HEADER_COLUMNS)


def planned_hours(t: Tables) -> DataFrame:
    """Planned part of the activity hours: planned hours times the factor."""
    acts = t.teaching_activity.where(not_derived()).select("activity_id", "activity_name", "factor")
    return t.planned_activity.join(acts, "activity_id").select(
        "course_instance_id", "activity_id", "activity_name",
        round2(F.col("planned_hours") * F.col("factor")).alias("effective_hours"))


def derived_activities(t: Tables) -> DataFrame:
    """Derived activities that have formula coefficients."""
    acts = t.teaching_activity.where(F.coalesce("is_derived", F.lit(False)))
    return acts.join(t.derived_activity_coeffs, "activity_id").select(
        "activity_id", "activity_name", "const", "hp_coeff", "students_coeff")


def derived_hours(t: Tables) -> DataFrame:
    """Formula part: every instance times every derived activity.

    Hours are const + hp_coeff x credits + students_coeff x students of the
    pinned layout version; the activity factor is not applied.
    """
    layouts = instance_layouts(t).select(
        F.col("instance_id").alias("course_instance_id"), "hp", "num_students")
    expanded = expand_by_reference(layouts, derived_activities(t), "activity")
    hours = (F.col("activity.const")
             + F.col("activity.hp_coeff") * F.col("hp")
             + F.col("activity.students_coeff") * F.col("num_students").cast("decimal(10,0)"))
    return expanded.select(
        "course_instance_id",
        F.col("activity.activity_id").alias("activity_id"),
        F.col("activity.activity_name").alias("activity_name"),
        round2(hours).alias("effective_hours"))


def activity_hours(t: Tables) -> DataFrame:
    """Effective hours per instance and activity, planned and derived, repeats kept."""
    return planned_hours(t).unionByName(derived_hours(t))


def _row_counts(counted: bool, first: Column) -> list[Column]:
    """The column ``n`` of a view that also returns the number of rows behind each group."""
    return [first.alias("n")] if counted else []


def course_instance_total_hours(t: Tables, header: DataFrame | None = None,
                                hours: DataFrame | None = None, counted: bool = False) -> DataFrame:
    """Total effective hours per instance, labelled from the header.

    Hours are summed per instance first, then joined to the header, so an
    instance with k header rows counts its hours k times, as the join of
    header and hours does. ``header`` and ``hours`` default to the views of
    those names.
    """
    hours = activity_hours(t) if hours is None else hours
    header = course_instance_header(t) if header is None else header
    per_instance = hours.groupBy("course_instance_id").agg(
        F.sum("effective_hours").alias("hours"), *_row_counts(counted, F.count("*")))
    header = header.select(
        "instance_id", "course_code", "course_name", "study_year", "study_period")
    joined = header.join(per_instance,
                         header.instance_id == per_instance.course_instance_id)
    return joined.groupBy("instance_id", "course_code", "course_name",
                          "study_year", "study_period").agg(
        exact_sum("hours").alias("total_effective_hours"), *_row_counts(counted, F.sum("n")))


def allocation_cost(t: Tables) -> DataFrame:
    """Cost of each allocation at the salary version it names.

    Joined on salary_version_id alone: nothing ties the version to the
    allocated employee. NULL or unknown versions drop out.
    """
    rates = t.employee_salary_history.select("salary_version_id", "salary_hour")
    alloc = t.columns("allocation", "allocation_id", "employee_id", "course_instance_id",
                      "activity_id", "salary_version_id", "allocated_hours")
    return alloc.join(rates, "salary_version_id").select(
        "allocation_id", "employee_id", "course_instance_id", "activity_id",
        "salary_hour",
        round2(F.col("allocated_hours") * F.col("salary_hour")).alias("cost"))


def course_instance_cost(t: Tables, cost: DataFrame | None = None, counted: bool = False) -> DataFrame:
    """Total staffing cost per instance; instances without cost are absent."""
    cost = allocation_cost(t) if cost is None else cost
    per_instance = cost.groupBy("course_instance_id").agg(
        F.sum("cost").alias("cost"), *_row_counts(counted, F.count("*")))
    ids = t.course_instance.select("instance_id")
    joined = ids.join(per_instance, ids.instance_id == per_instance.course_instance_id)
    return joined.groupBy("instance_id").agg(
        exact_sum("cost").alias("total_cost"), *_row_counts(counted, F.sum("n")))


def department_cost_by_period(t: Tables, cost: DataFrame | None = None, counted: bool = False) -> DataFrame:
    """Staffing cost per department, study year and period.

    Cost goes to the employee's current department. ``cost`` defaults to
    :func:`allocation_cost`; callers may pass a subset of it.
    """
    cost = allocation_cost(t) if cost is None else cost
    emp = t.columns("employee", "employee_id", "department_id")
    dept = t.department.select("department_id", "department_name")
    per_instance = (cost.join(emp, "employee_id").join(dept, "department_id")
                    .groupBy("department_id", "department_name", "course_instance_id")
                    .agg(F.sum("cost").alias("cost"), *_row_counts(counted, F.count("*"))))
    ci = t.course_instance.select("instance_id", "study_year", "study_period")
    joined = per_instance.join(ci, per_instance.course_instance_id == ci.instance_id)
    return joined.groupBy("department_id", "department_name", "study_year",
                          "study_period").agg(
        exact_sum("cost").alias("total_cost"), *_row_counts(counted, F.sum("n")))


VIEWS = {
    "course_instance_header": course_instance_header,
    "activity_hours": activity_hours,
    "course_instance_total_hours": course_instance_total_hours,
    "allocation_cost": allocation_cost,
    "course_instance_cost": course_instance_cost,
    "department_cost_by_period": department_cost_by_period,
}


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables, in report order where one is defined
# ---------------------------------------------------------------------------

def run_course_instance_header(spark, root: str) -> DataFrame:
    return course_instance_header(Tables(spark, root))


def run_activity_hours(spark, root: str) -> DataFrame:
    return activity_hours(Tables(spark, root)).orderBy("course_instance_id", "activity_name")


def run_course_instance_total_hours(spark, root: str) -> DataFrame:
    return course_instance_total_hours(Tables(spark, root)).orderBy("instance_id")


def run_allocation_cost(spark, root: str) -> DataFrame:
    return allocation_cost(Tables(spark, root)).orderBy("course_instance_id", "allocation_id")


def run_course_instance_cost(spark, root: str) -> DataFrame:
    return course_instance_cost(Tables(spark, root)).orderBy("instance_id")


def run_department_cost_by_period(spark, root: str) -> DataFrame:
    return department_cost_by_period(Tables(spark, root)).orderBy(
        "department_name", "study_year", "study_period")
