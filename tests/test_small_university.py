"""Worked values of the small university: versioned credits and salaries."""

from decimal import ROUND_HALF_UP
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.fixture import ROWS, fixture_tables
from workledger.plans import reports, views


def _map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_layout_versions_change_credits(spark):
    t = fixture_tables(spark)
    rows = reports.course_versions_report(t, "IV1351").collect()
    assert [(r.instance_id, r.layout_version_no, r.study_period, r.hp) for r in rows] == [
        ("2025-50001", 1, "P1", D("7.5")), ("2025-50273", 2, "P2", D("15.0"))]


def test_activity_hours_and_totals(spark):
    t = fixture_tables(spark)
    hours = {(r.course_instance_id, r.activity_name): r.effective_hours
             for r in views.activity_hours(t).collect()}
    assert hours[("2025-50001", "Administration")] == D("79.00")
    assert hours[("2025-50273", "Examination")] == D("177.00")
    assert hours[("2025-50413", "Examination")] == D("140.75")
    assert hours[("2025-50273", "Tutorial")] == D("192.00")
    totals = _map(views.course_instance_total_hours(t), "instance_id", "total_effective_hours")
    assert totals == {"2025-50001": D("644.70"), "2025-50273": D("1429.00"),
                      "2025-50413": D("687.35")}


def test_salary_versions_price_allocations(spark):
    t = fixture_tables(spark)
    cost = _map(views.allocation_cost(t), "allocation_id", "cost")
    assert cost[17] == D("62400.00")      # employee 2 at 650 in P1
    assert cost[4] == D("67200.00")       # employee 2 at 700 in P2
    per_instance = _map(views.course_instance_cost(t), "instance_id", "total_cost")
    assert per_instance == {"2025-50001": D("445745.00"), "2025-50273": D("805060.00"),
                            "2025-50413": D("490809.00")}
    dept = {(r.department_name, r.study_period): r.total_cost
            for r in views.department_cost_by_period(t).collect()}
    assert dept == {("Computer Science", "P1"): D("551255.00"),
                    ("Computer Science", "P2"): D("715780.00"),
                    ("Mathematics", "P1"): D("385299.00"),
                    ("Mathematics", "P2"): D("89280.00")}


def test_limit_violations(spark):
    assert reports.limit_violations(fixture_tables(spark)).count() == 0
    strict = reports.limit_violations(fixture_tables(spark, allocation_rule=[(1,)]))
    assert sorted(tuple(r) for r in strict.collect()) == [(3, 2025, "P1", 2), (5, 2025, "P1", 2)]
    assert reports.limit_violations(fixture_tables(spark, allocation_rule=[])).count() == 0


def test_rounding_happens_per_row_before_summing(spark):
    extra_instance = ("2025-60000", "IX1500", 1, 2025, "P3", 10)
    rates = ROWS["employee_salary_history"] + [(8, 6, 2, D("0.25"))]
    allocs = ROWS["allocation"] + [
        (30, 6, "2025-60000", 1, 8, D("0.50"), ROWS["allocation"][0][6]),
        (31, 6, "2025-60000", 2, 8, D("0.50"), ROWS["allocation"][0][6])]
    t = fixture_tables(spark, course_instance=ROWS["course_instance"] + [extra_instance],
                       employee_salary_history=rates, allocation=allocs)
    cost = _map(views.allocation_cost(t), "allocation_id", "cost")
    assert cost[30] == cost[31] == D("0.13")
    assert _map(views.course_instance_cost(t), "instance_id", "total_cost")["2025-60000"] \
        == D("0.26")


def test_current_department_takes_past_cost(spark):
    employees = [(5, "PN5", 1, "Senior Lecturer", "seminars", 4) if r[0] == 5 else r
                 for r in ROWS["employee"]]
    t = fixture_tables(spark, employee=employees)
    dept = {(r.department_name, r.study_period): r.total_cost
            for r in views.department_cost_by_period(t).collect()}
    assert ("Mathematics", "P2") not in dept
    assert dept[("Computer Science", "P2")] == D("805060.00")


def test_derived_activity_without_coefficients_gives_no_hours(spark):
    acts = ROWS["teaching_activity"] + [(8, "Oral exam", D("1.00"), True)]
    t = fixture_tables(spark, teaching_activity=acts)
    assert views.activity_hours(t).where(F.col("activity_id") == 8).count() == 0
    assert views.activity_hours(t).count() == 15 + 6


def test_no_formula_coefficients_gives_only_planned_hours(spark):
    t = fixture_tables(spark, derived_activity_coeffs=[])
    hours = views.activity_hours(t)
    assert hours.count() == 15
    assert hours.where(F.col("activity_id").isin(6, 7)).count() == 0


def test_insert_rule_falls_back_to_four_without_a_limit_row(spark):
    from workledger.plans import intake
    base = ROWS["allocation"][0]
    # Employee 3 gets five more P1 instances in 2025, entered in id order.
    extra_instances = [(f"2025-7000{k}", "IX1500", 1, 2025, "P1", 40) for k in range(5)]
    extra = [(100 + k, 3, inst[0], 1, 3, D("1.00"), base[6]) for k, inst in
             enumerate(extra_instances)]
    t = fixture_tables(spark, allocation_rule=[],
                       course_instance=ROWS["course_instance"] + extra_instances,
                       allocation=ROWS["allocation"] + extra)
    stored = t.allocation.where(F.col("allocation_id") < 100)
    batch = t.allocation.where(F.col("allocation_id") >= 100)
    rejected = {r.allocation_id for r in
                intake.rule_allocation_limit_insert(t, stored, batch).collect()}
    # Employee 3 already holds two P1 instances, so two more fit under four.
    assert rejected == {102, 103, 104}
    assert reports.limit_violations(t).count() == 0


def test_update_keeping_employee_and_instance_still_holds_it(spark):
    from workledger.plans import intake
    t = fixture_tables(spark, allocation_rule=[(1,)])
    # Allocation 18 stays with employee 5 on instance 2025-50001.
    update = t.allocation.where(F.col("allocation_id") == 18)
    assert intake.rule_allocation_limit_update(t, update).count() == 0
    # Moving allocation 12 to employee 5 adds a second P1 instance.
    moved = t.allocation.where(F.col("allocation_id") == 12) \
                        .withColumn("employee_id", F.lit(5).cast("bigint"))
    rejected = intake.rule_allocation_limit_update(t, moved).collect()
    assert [r.allocation_id for r in rejected] == [12]


def test_managers_stay_once_the_manager_column_is_mandatory(spark):
    from workledger.plans import maintenance
    # Employee 4 manages department 2 and has no allocation of its own here.
    allocs = [r for r in ROWS["allocation"] if r[1] != 4 and r[4] != 4]
    t = fixture_tables(spark, allocation=allocs)
    loose = {r.employee_id: r.deleted for r in
             maintenance.employee_delete(t, department_id=2).summary.collect()}
    strict = {r.employee_id: r.deleted for r in
              maintenance.employee_delete(t, department_id=2,
                                          managers_mandatory=True).summary.collect()}
    assert loose[4] is True and strict[4] is False
    cleared = maintenance.employee_delete(t, department_id=2).tables["department"]
    assert cleared.where(F.col("department_id") == 2).first().manager_employee_id is None


def test_managers_can_become_mandatory_but_supervisors_cannot(spark):
    from workledger.operators import constraints
    decision = {(r.table_name, r.column_name): (r.null_rows, r.accepted)
                for r in constraints.tighten_not_null(fixture_tables(spark)).collect()}
    assert decision[("department", "manager_employee_id")] == (0, True)
    assert decision[("employee", "supervisor_id")] == (2, False)


def test_salary_version_gaps(spark):
    # Made-up salary rows: employee 2 skips version 2, employee 3 starts at 3,
    # employee 4 repeats version 1 under a second id.
    rates = [(1, 1, 1, D("950.00")), (2, 2, 1, D("650.00")), (7, 2, 3, D("700.00")),
             (3, 3, 3, D("550.00")), (4, 4, 1, D("900.00")), (9, 4, 1, D("910.00")),
             (5, 5, 1, D("620.00")), (6, 6, 1, D("350.00"))]
    t = fixture_tables(spark, employee_salary_history=rates)
    gaps = sorted(tuple(r) for r in reports.salary_version_gaps(t).collect())
    assert gaps == [(2, 1, 3, 1), (3, 0, 3, 2)]


def test_instance_and_department_totals_agree(spark):
    t = fixture_tables(spark)
    by_instance = views.course_instance_cost(t).agg(F.sum("total_cost")).first()[0]
    by_department = views.department_cost_by_period(t).agg(F.sum("total_cost")).first()[0]
    assert by_instance == by_department == D("1741614.00")


def test_factor_applies_to_planned_hours_only(spark):
    acts = [(7, "Examination", D("2.00"), True) if r[0] == 7 else r
            for r in ROWS["teaching_activity"]]
    base, changed = fixture_tables(spark), fixture_tables(spark, teaching_activity=acts)
    def rows(df):
        return sorted(tuple(r) for r in df.collect())
    assert rows(views.activity_hours(changed)) == rows(views.activity_hours(base))
    assert rows(views.allocation_cost(changed)) == rows(views.allocation_cost(base))


def test_enrolment_change_moves_formula_hours_not_frozen_allocations(spark):
    instances = [("2025-50273", "IV1351", 2, 2025, "P2", 220) if r[0] == "2025-50273" else r
                 for r in ROWS["course_instance"]]
    t = fixture_tables(spark, course_instance=instances)
    hours = {(r.course_instance_id, r.activity_id): r.effective_hours
             for r in views.activity_hours(t).collect()}
    assert hours[("2025-50273", 7)] == D("191.50")
    drift = {r.allocation_id: r.difference for r in reports.derived_allocation_drift(t).collect()}
    assert drift[9] == D("-14.50")


def test_late_allocations_at_period_bounds(spark):
    import datetime as dt
    p4 = ("2025-60004", "IX1500", 1, 2025, "P4", 30)
    at = dt.datetime(2025, 4, 1, 0, 0, 0)                  # end of 2025 P1
    before = dt.datetime(2025, 3, 31, 23, 59, 59, 999999)
    next_year = dt.datetime(2026, 1, 3, 12, 0, 0)          # P4 ends 2026-01-01
    allocs = [(40, 3, "2025-50001", 1, 3, D("1.00"), at),
              (41, 3, "2025-50413", 1, 3, D("1.00"), before),
              (42, 3, "2025-60004", 1, 3, D("1.00"), next_year)]
    t = fixture_tables(spark, course_instance=ROWS["course_instance"] + [p4],
                       allocation=allocs)
    late = {r.allocation_id: r.days_late for r in reports.late_allocations(t).collect()}
    assert late == {40: 0, 42: 2}


def test_current_salary_breaks_ties_by_id(spark):
    # Made-up repeat: employee 4 has version 1 twice, under ids 4 and 9.
    rates = ROWS["employee_salary_history"] + [(9, 4, 1, D("910.00"))]
    t = fixture_tables(spark, employee_salary_history=rates)
    latest = {r.employee_id: (r.salary_version_id, r.version_no, r.salary_hour, r.versions)
              for r in reports.current_salary(t).collect()}
    assert latest[4] == (9, 1, D("910.00"), 2)
    assert latest[2] == (7, 2, D("700.00"), 2)


def test_cost_per_hour_is_the_rounded_quotient(spark):
    rows = reports.cost_per_hour_by_department(fixture_tables(spark)).collect()
    assert rows
    for r in rows:
        assert r.cost_per_hour == (r.total_cost / r.allocated_hours).quantize(D("0.01"), ROUND_HALF_UP)
