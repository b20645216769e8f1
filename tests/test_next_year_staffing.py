"""Staffing of the next year against a row-by-row model."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from tests.conftest import data_dir
from workledger.plans import catalogue, reports
from workledger.session import new_output_dir
from workledger.sources.tables import Tables


def rounded(value: Fraction) -> Decimal:
    return Decimal(int(value * 100 + Fraction(1, 2))) / 100


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_staffing_equals_the_model(spark, scale):
    t = Tables(spark, data_dir(scale))
    instances, needs = catalogue.plan_year_after(t, 2026, new_output_dir(spark, "test"))
    limit = reports.effective_limit(t)
    found = {tuple(r[:3]): (r.salary_version_id, r.allocated_hours, r.cost)
             for r in catalogue.staffed(t, instances, needs, limit).collect()}
    salary = {r.employee_id: r for r in reports.current_salary(t).collect()}
    need, taught = defaultdict(Decimal), defaultdict(lambda: defaultdict(Decimal))
    for r in needs.collect():
        need[r.instance_id, r.activity_id] += r.effective_hours
    for r in t.allocation.collect():
        if r.allocated_hours > 0 and r.employee_id in salary:
            taught[r.course_instance_id, r.activity_id][r.employee_id] += r.allocated_hours
    hours, periods = defaultdict(Decimal), defaultdict(set)
    shares = []
    for i in sorted(instances.collect(), key=lambda i: i.source_instance_id.encode()):
        for (instance, activity), hours_needed in need.items():
            if instance == i.instance_id and hours_needed > 0:
                own = taught[i.source_instance_id, activity] or {1: Decimal(1)}
                shares += [(i, activity, e, rounded(Fraction(hours_needed) * Fraction(h) / Fraction(sum(own.values())))) for e, h in own.items()]
    for i, activity, employee, share in shares:
        held = periods[employee, i.study_period]
        if employee != 1 and i.source_instance_id not in held:
            if len(held) >= limit:
                employee = 1
            else:
                held.add(i.source_instance_id)
        hours[i.source_instance_id, activity, employee] += share
    expected = {}
    for key, value in hours.items():
        s = salary.get(key[2])
        expected[key] = (s and s.salary_version_id, value, s and (value * s.salary_hour).quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert found == expected and found
