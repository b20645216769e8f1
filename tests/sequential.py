"""Row-by-row models of the order-dependent rules, for comparison."""

from __future__ import annotations


def judge_sequentially(stored, batch, periods, limit):
    """Judge batch rows one at a time against the per-period instance limit.

    ``stored`` and ``batch`` hold (allocation_id, employee_id, instance_id)
    tuples; ``periods`` maps an instance id to its (year, period) pairs.
    Returns the ids of rejected batch rows.
    """
    held: dict[tuple, set] = {}
    for _, emp, inst in stored:
        for year, period in periods.get(inst, ()):
            held.setdefault((emp, year, period), set()).add(inst)
    rejected = set()
    for alloc_id, emp, inst in sorted(batch):
        groups = [held.setdefault((emp, year, period), set()) for year, period in periods.get(inst, ())]
        # An instance takes a place in all of its periods or, if one is full, in none.
        if any(len(have | {inst}) > limit for have in groups):
            rejected.add(alloc_id)
            continue
        for have in groups:
            have.add(inst)
    return rejected


def judge_moves_sequentially(stored, updates, periods, limit):
    """Apply updates one at a time where the instance limit allows it.

    Arguments are as for :func:`judge_sequentially`. Returns the ids of rejected
    updates and the table afterwards, as a dict from id to (employee, instance).
    """
    table = {alloc_id: (emp, inst) for alloc_id, emp, inst in stored}
    rejected = set()
    for alloc_id, emp, inst in sorted(updates):
        for period in periods.get(inst, ()):
            others = {i for other, (e, i) in table.items() if other != alloc_id and e == emp and period in periods.get(i, ())}
            if len(others) + ((emp, inst) not in table.values()) > limit:
                rejected.add(alloc_id)
        if alloc_id not in rejected:
            table[alloc_id] = (emp, inst)
    return rejected, table
