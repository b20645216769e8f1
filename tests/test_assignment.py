"""Unassigned work goes to staff within the limit, and stays only where nobody can take it."""

from collections import defaultdict

import pytest

from tests.conftest import data_dir
from workledger.plans import assignment, reports
from workledger.sources.tables import Tables


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_all_work_that_staff_can_take_is_given(spark, scale):
    root = data_dir(scale)
    t = Tables(spark, root)
    limit = reports.effective_limit(t)
    periods = defaultdict(set)
    for r in reports.instance_periods(t).collect():
        periods[r.instance_id].add((r.study_year, r.study_period))
    rates = {r.employee_id: r.salary_version_id for r in reports.current_salary(t).collect()}
    staff = {r.employee_id for r in t.employee.collect() if r.employee_id in rates} - {1}
    rows = {r.allocation_id: r for r in t.allocation.collect()}
    got = assignment.run_assign_unassigned_work(spark, root).collect()
    assert sorted(r.allocation_id for r in got) == sorted(k for k, r in rows.items() if r.employee_id == 1)

    tasks, held = set(), defaultdict(set)

    def hold(employee, row):
        tasks.add((employee, row.course_instance_id, row.activity_id))
        for period in periods[row.course_instance_id]:
            held[employee, period].add(row.course_instance_id)

    for r in rows.values():
        if r.employee_id != 1:
            hold(r.employee_id, r)
    given = [r for r in got if r.employee_id is not None]
    for r in given:
        row = rows[r.allocation_id]
        assert r.employee_id in staff and r.salary_version_id == rates[r.employee_id]
        assert periods[row.course_instance_id]
        assert (r.employee_id, row.course_instance_id, row.activity_id) not in tasks
        hold(r.employee_id, row)
    for r in given:
        assert all(len(held[r.employee_id, p]) <= limit for p in periods[rows[r.allocation_id].course_instance_id])
    for r in got:
        row = rows[r.allocation_id]
        if r.employee_id is None and periods[row.course_instance_id]:
            assert r.salary_version_id is None
            assert not any(
                (e, row.course_instance_id, row.activity_id) not in tasks
                and all(len(held[e, p] | {row.course_instance_id}) <= limit for p in periods[row.course_instance_id])
                for e in staff)
    assert given
