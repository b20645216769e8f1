"""The batch instance-limit rule agrees with judging rows one at a time."""

import random

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.sequential import judge_sequentially
from workledger.plans import intake, reports
from workledger.sources.tables import Tables

ALLOC_SCHEMA = "allocation_id bigint, employee_id bigint, course_instance_id string"
PERIOD_SCHEMA = "instance_id string, study_year int, study_period string"


def _period_map(periods):
    out = {}
    for inst, year, period in periods:
        out.setdefault(inst, []).append((year, period))
    return out


def test_insert_rule_on_stored_tables(spark):
    t = Tables(spark, data_dir("sf0.001"))
    stored, batch = intake.split_by_entry(t)
    got = {r.allocation_id for r in intake.rule_allocation_limit_insert(t).collect()}
    periods = _period_map([tuple(r) for r in reports.instance_periods(t).collect()])
    cols = ["allocation_id", "employee_id", "course_instance_id"]
    model = judge_sequentially([tuple(r) for r in stored.select(*cols).collect()],
                               [tuple(r) for r in batch.select(*cols).collect()],
                               periods, reports.effective_limit(t))
    assert got == model and got


def test_intake_invalid_rows_take_no_place(spark):
    t = Tables(spark, data_dir("sf0.001"))
    verdict = intake.allocation_intake(t)
    _, batch = intake.split_by_entry(t)
    assert verdict.count() == batch.count()
    reasons = {r.reason for r in verdict.where(~F.col("accepted")).collect()}
    assert any("more than" in r for r in reasons)
    assert "salary version missing" in reasons
