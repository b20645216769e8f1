"""Updates of allocations under the instance limit agree with applying them one at a time."""

import random

from tests.conftest import data_dir
from tests.sequential import judge_moves_sequentially
from workledger.operators import moves
from workledger.plans import assignment, reports
from workledger.sources.tables import Tables

ROW = "allocation_id bigint, employee_id bigint, course_instance_id string"
PERIOD = "instance_id string, study_year int, study_period string"


def check(spark, stored, updates, periods, limit):
    frames = [spark.createDataFrame(rows, schema) for rows, schema in ((stored, ROW), (updates, ROW), (periods, PERIOD))]
    judged = moves.judge_moves(*frames, limit).collect()
    by_instance = {}
    for inst, year, period in periods:
        by_instance.setdefault(inst, []).append((year, period))
    rejected, table = judge_moves_sequentially(stored, updates, by_instance, limit)
    assert {r.allocation_id for r in judged} == {u[0] for u in updates}
    assert {r.allocation_id for r in judged if not r.accepted} == rejected
    return rejected, table


def test_a_rejected_move_keeps_its_old_place(spark):
    periods = [(i, 2025, "P1") for i in "abcd"]
    stored = [(1, 1, "a"), (2, 2, "b"), (3, 3, "c"), (4, 4, "d")]
    # Employee 2 is full, so 1 stays with employee 1, who then has no room for 3.
    assert check(spark, stored, [(1, 2, "a"), (3, 1, "c")], periods, 1)[0] == {1, 3}
    # Allocation 2 leaves first here, and everyone moves up.
    assert check(spark, stored, [(2, 5, "b"), (3, 2, "c"), (4, 3, "d")], periods, 1)[0] == set()


def test_rows_saved_unchanged_pass_while_the_others_are_within_the_limit(spark):
    periods = [(f"i{k}", 2025, "P1") for k in range(6)]
    stored = [(k, 7, f"i{k}") for k in range(6)]
    for saved in (stored[:5], stored[2:3]):
        assert check(spark, stored[:5], saved, periods, 4)[0] == set()
    assert check(spark, stored, stored[:2], periods, 4)[0] == {0, 1}


def test_random_moves(spark, monkeypatch):
    # Short spans, so that running totals cross many of them.
    monkeypatch.setattr(moves, "SPAN_BITS", 4)
    rng = random.Random(3)
    instances = [f"i{k}" for k in range(14)]
    periods = sorted({(i, 2025, f"P{rng.randrange(1, 4)}") for i in instances * 2})
    for staff, limit in ((4, 2), (9, 3)):
        stored = [(k, rng.randrange(staff), rng.choice([*instances, "unknown"])) for k in range(60)]
        updates = [(k, rng.randrange(staff), rng.choice([*instances, "unknown"])) for k in rng.sample(range(60), 40)]
        rejected, _ = check(spark, stored, updates, periods, limit)
        assert 0 < len(rejected) < 40


def test_no_updates(spark):
    check(spark, [(1, 1, "a")], [], [("a", 2025, "P1")], 1)


def test_work_beyond_the_limit_goes_to_supervisors_with_room(spark):
    t = Tables(spark, data_dir("odd"))
    outcome = assignment.handed_up(t).collect()
    by_instance = {}
    for inst, year, period in reports.instance_periods(t).collect():
        by_instance.setdefault(inst, []).append((year, period))
    stored = {r[0]: tuple(r) for r in t.allocation.select("allocation_id", "employee_id", "course_instance_id").collect()}
    updates = [(r.allocation_id, r.employee_id, stored[r.allocation_id][2]) for r in outcome]
    rejected, _ = judge_moves_sequentially(stored.values(), updates, by_instance, reports.effective_limit(t))
    assert {r.allocation_id for r in outcome if not r.accepted} == rejected
    assert 0 < len(rejected) < len(outcome)
