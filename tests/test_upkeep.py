"""Purges keep what remaining rows need, and copies keep every relation, on stored tables and against a row-by-row model."""

import pytest

from tests.conftest import data_dir
from workledger.model import TABLES
from workledger.operators import constraints
from workledger.operators.references import deletable
from workledger.plans import upkeep
from workledger.session import new_output_dir
from workledger.sources.tables import Tables


def model_purge(rows, requested):
    """Delete all requested rows, then take back one row after the other that a remaining row needs."""
    key = {name: TABLES[name].primary_key for name in rows}
    asked = {(name, i) for name in requested for i, row in enumerate(rows[name]) if [row[c] for c in key[name]] in requested[name]}
    while True:
        gone = set(asked)
        while True:
            keys = {}
            for name, i in gone:
                for child, table in TABLES.items():
                    for fk in table.foreign_keys:
                        if fk.parent == name and fk.on_delete == "cascade":
                            keys.setdefault((child, fk.columns), set()).add(tuple(rows[name][i][c] for c in fk.parent_columns))
            more = {(child, i) for (child, columns), values in keys.items() for i, row in enumerate(rows[child])
                    if tuple(row[c] for c in columns) in values} - gone
            if not more:
                break
            gone |= more
        needed = {}
        for child, table in TABLES.items():
            for fk in table.foreign_keys:
                if fk.parent and fk.on_delete != "set null":
                    needed.setdefault((fk.parent, fk.parent_columns), set()).update(
                        tuple(row[c] for c in fk.columns) for i, row in enumerate(rows[child]) if (child, i) not in gone)
        held = {(name, i) for (name, columns), values in needed.items() for i, row in enumerate(rows[name])
                if (name, i) in gone and tuple(row[c] for c in columns) in values}
        if not held:
            return gone
        # A row that can't go holds back those that would take it with them.
        while True:
            above = {(fk.parent, j) for name, i in held for fk in TABLES[name].foreign_keys if fk.on_delete == "cascade"
                     for j, row in enumerate(rows[fk.parent])
                     if (fk.parent, j) in gone and [row[c] for c in fk.parent_columns] == [rows[name][i][c] for c in fk.columns]} - held
            if not above:
                break
            held |= above
        asked -= held


@pytest.mark.parametrize("scale", ["odd"])
def test_purge_equals_the_model_and_leaves_no_new_orphans(spark, scale):
    t, out = Tables(spark, data_dir(scale)), new_output_dir(spark, "test")
    wanted = upkeep.outdated(t, 2026)
    rows = {name: [r.asDict() for r in t.get(name).collect()] for name in TABLES}
    gone = model_purge(rows, {name: [[r[c] for c in TABLES[name].primary_key] for r in frame.collect()] for name, frame in wanted.items()})
    expected = {(name, str(rows[name][i][TABLES[name].primary_key[0]])) for name, i in gone if name in upkeep.SERVING}
    assert {tuple(r) for r in upkeep.purge(t, 2026, out).collect()} == expected and expected
    left = Tables(spark, out)
    names = [name for name in TABLES if name in upkeep.SERVING or name in (
        "course_instance", "allocation", "planned_activity", "employee_salary_history")]
    for name in names:
        assert left.get(name).count() == len(rows[name]) - sum(n == name for n, _ in gone)
    before = {tuple(r)[:2]: r.orphan_rows for r in constraints.check_foreign_key(t).collect()}
    rest = left.replace(teaching_activity=t.teaching_activity, derived_activity_coeffs=t.derived_activity_coeffs)
    assert all(r.orphan_rows <= before.get(tuple(r)[:2], 0) for r in constraints.check_foreign_key(rest).collect())
    again = deletable(rest.replace(allocation_rule=t.allocation_rule), upkeep.outdated(rest, 2026))
    assert all(frame.isEmpty() for frame in again.values())


def test_copy_keeps_relations_and_hides_people(spark):
    t = Tables(spark, data_dir("odd"))
    maps = {kind: upkeep.new_keys(t, kind, "secret made up for the test").cache() for kind in upkeep.KINDS}
    copy = Tables(spark, "unused", upkeep.pseudonymised(t, maps))
    for values in maps.values():
        pairs = [tuple(r) for r in values.collect()]
        new = {n for _, n in pairs}
        assert len(new) == len(pairs) and not new & {o for o, _ in pairs}
    assert sorted(constraints.check_foreign_key(copy).collect()) == sorted(constraints.check_foreign_key(t).collect())
    texts = {v for r in t.person.collect() for v in r if v}
    assert not texts & {v for r in copy.person.collect() for v in r}
    assert copy.raw("allocation").count() == t.raw("allocation").count()
