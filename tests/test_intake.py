"""Guarded intake agrees with judging each arriving row in order."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from workledger.plans import intake, reports
from workledger.sources.tables import Tables

SCALES = ["sf0.001", "odd"]


def _sequential_allocation_intake(t, stored, batch, limit):
    """Judge batch allocations one at a time, as a row trigger would."""
    employees = {r.employee_id for r in t.employee.collect()}
    instances = {r.instance_id for r in t.course_instance.collect()}
    activities = {r.activity_id for r in t.teaching_activity.collect()}
    versions = {r.salary_version_id for r in t.employee_salary_history.collect()}
    periods = {}
    for r in reports.instance_periods(t).collect():
        periods.setdefault(r.instance_id, []).append((r.study_year, r.study_period))
    triples = {(r.employee_id, r.course_instance_id, r.activity_id) for r in stored}
    held = {}
    for r in stored:
        for year, period in periods.get(r.course_instance_id, ()):
            held.setdefault((r.employee_id, year, period), set()).add(r.course_instance_id)
    verdict = {}
    for r in sorted(batch, key=lambda r: r.allocation_id):
        triple = (r.employee_id, r.course_instance_id, r.activity_id)
        if (r.salary_version_id is None or r.allocated_hours < 0
                or r.employee_id not in employees or r.course_instance_id not in instances
                or r.activity_id not in activities or r.salary_version_id not in versions
                or triple in triples):
            verdict[r.allocation_id] = False
            continue
        groups = [held.setdefault((r.employee_id, year, period), set())
                  for year, period in periods.get(r.course_instance_id, ())]
        fits = all(len(have | {r.course_instance_id}) <= limit for have in groups)
        if fits:
            for have in groups:
                have.add(r.course_instance_id)
        verdict[r.allocation_id] = fits
        if fits:
            triples.add(triple)
    return verdict


@pytest.mark.parametrize("scale", SCALES)
def test_allocation_intake_matches_row_by_row(spark, scale):
    t = Tables(spark, data_dir(scale))
    stored, batch = intake.split_by_entry(t)
    got = {r.allocation_id: r.accepted for r in intake.allocation_intake(t, stored, batch)
           .select("allocation_id", "accepted").collect()}
    model = _sequential_allocation_intake(t, stored.collect(), batch.collect(),
                                          reports.effective_limit(t))
    assert got == model
    assert any(got.values()) and not all(got.values())


@pytest.mark.parametrize("scale", SCALES)
def test_planned_activity_intake_matches_row_by_row(spark, scale):
    t = Tables(spark, data_dir(scale))
    got = sorted((r.course_instance_id, r.activity_id, r.planned_hours, r.accepted,
                  r.planned_activity_id)
                 for r in intake.planned_activity_intake(t).collect())
    plans = t.planned_activity.collect()
    stored = [p for p in plans if p.planned_activity_id is not None]
    batch = sorted({(p.course_instance_id, p.activity_id, p.planned_hours)
                    for p in plans if p.planned_activity_id is None})
    plannable = {r.activity_id: not bool(r.is_derived) for r in t.teaching_activity.collect()}
    instances = {r.instance_id for r in t.course_instance.collect()}
    taken = {(p.course_instance_id, p.activity_id) for p in stored}
    next_id = max([p.planned_activity_id for p in stored], default=0)
    model = []
    for inst, act, hours in batch:
        ok = (plannable.get(act, False) and inst in instances and hours >= 0
              and (inst, act) not in taken)
        if ok:
            next_id += 1
            taken.add((inst, act))
        model.append((inst, act, hours, ok, next_id if ok else None))
    assert got == sorted(model)


def test_intake_reasons_name_the_rule(spark):
    t = Tables(spark, data_dir("odd"))
    reasons = {r.reason for r in intake.allocation_intake(t)
               .where(~F.col("accepted")).select("reason").collect()}
    assert {"salary version missing", "negative hours"} <= reasons


def test_strict_append_refuses_a_batch_with_rejections(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    stored, batch = intake.split_by_entry(t)
    with pytest.raises(intake.RejectedRows):
        intake.append_allocations(t, stored, batch, str(tmp_path / "strict"), strict=True)
    assert not (tmp_path / "strict" / "allocation.parquet").exists()
    verdict = intake.append_allocations(t, stored, batch, str(tmp_path / "quarantine"))
    appended = spark.read.parquet(str(tmp_path / "quarantine" / "allocation.parquet"))
    assert appended.count() == stored.count() + verdict.where("accepted").count()
