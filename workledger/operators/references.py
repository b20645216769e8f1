"""Deleting rows and changing keys along the references between all tables.

The model declares for each reference what a delete does to the child rows:
``restrict`` keeps the parent, ``cascade`` deletes the child with it, ``set null``
clears the column. ``deletable`` finds the largest set of requested rows that can
go. It starts from all of them and everything that would go with them, and takes
back what a remaining row still needs, until nothing changes. Each pass looks only
at rows that the one before took back, so it ends after as many passes as the
longest chain of references, also where references form a cycle.

Tables that nothing refers to, which are the largest, are never copied: their rows
go exactly when a parent does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.model import TABLES, ForeignKey
from workledger.session import checkpointed
from workledger.sources.tables import Tables, distinct_rows

INNER = {fk.parent for table in TABLES.values() for fk in table.foreign_keys if fk.parent}


def _references(t: Tables, clearing: bool) -> Iterator[tuple[str, ForeignKey]]:
    """``(child, reference)`` for all that a delete clears, or for all others; a mandatory column can't be cleared."""
    for child, table in TABLES.items():
        for fk in table.foreign_keys:
            clears = fk.on_delete == "set null" and not set(fk.columns) & set(t.tightened.get(child, ()))
            if fk.parent and clears == clearing:
                yield child, fk


def _matching(rows: DataFrame, columns: tuple[str, ...], others: DataFrame, other_columns: tuple[str, ...], how: str) -> DataFrame:
    """``rows`` with (left_semi) or without (left_anti) an equal key among ``others``; a NULL never matches."""
    keys = others.select(*[F.col(o).alias(c) for c, o in zip(columns, other_columns)])
    return rows.join(keys, list(columns), how).select(*rows.columns)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _without_parents(rows: DataFrame, child: str, cascades: list[tuple[str, ForeignKey]], going: dict[str, DataFrame]) -> DataFrame:
    """The ``rows`` of ``child`` that no deleted row takes with it."""
    for name, fk in cascades:
        if name == child and fk.parent in going:
            rows = _matching(rows, fk.columns, going[fk.parent], fk.parent_columns, "left_anti")
    return rows


def deletable(t: Tables, requested: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows that go, for every table that others refer to.

    ``requested`` has the rows to delete by table; all rows with their primary key are
    meant. A row stays while a remaining row refers to it by a reference that
    neither cascades nor clears, and with it stay the rows whose deletion would delete it.
    """
    holding = list(_references(t, clearing=False))
    cascades = [(child, fk) for child, fk in holding if fk.on_delete == "cascade"]
    asked = F.col("_asked")
    going = {name: checkpointed(_matching(t.get(name), TABLES[name].primary_key, rows, TABLES[name].primary_key, "left_semi")
                                .withColumn("_asked", F.lit(True))) for name, rows in requested.items()}
    reached = list(going)
    while reached:
        parent = reached.pop()
        for child, fk in cascades:
            if fk.parent == parent and child in INNER:
                more = _matching(t.get(child), fk.columns, going[parent], fk.parent_columns, "left_semi")
                if child in going:
                    more = _matching(more, TABLES[child].primary_key, going[child], TABLES[child].primary_key, "left_anti")
                more = checkpointed(more.withColumn("_asked", F.lit(False)))
                if not more.isEmpty():
                    going[child] = more if child not in going else going[child].unionByName(more)
                    reached.append(child)

    def staying(name: str) -> DataFrame:
        key = TABLES[name].primary_key
        if name in going:
            return _matching(t.get(name), key, going[name], key, "left_anti")
        # Only their references count, so repeated rows do no harm and no other column is read.
        return _without_parents(t.raw(name), name, cascades, going)

    kept = {name: staying(name) for name in TABLES}
    first = True
    while kept:
        saved: dict[str, list[DataFrame]] = {}
        for child, fk in holding:
            if child in kept and fk.parent in going:
                saved.setdefault(fk.parent, []).append(
                    _matching(going[fk.parent], fk.parent_columns, kept[child], fk.columns, "left_semi"))
        for child, fk in [] if first else cascades:
            # Rows that would have gone only with a row that now stays.
            if fk.parent in kept:
                own = going[child].where(~asked) if child in going else t.raw(child) if child not in INNER else None
                if own is not None:
                    back = _matching(own, fk.columns, kept[fk.parent], fk.parent_columns, "left_semi")
                    saved.setdefault(child, []).append(_without_parents(back, child, cascades, going))
        kept, first = {}, False
        for name, frames in saved.items():
            if name not in going:
                kept[name] = _union(frames)
                continue
            rows = checkpointed(_union(frames).distinct())
            if not rows.isEmpty():
                key = TABLES[name].primary_key
                going[name] = checkpointed(_matching(going[name], key, rows, key, "left_anti"))
                kept[name] = rows
        if not set(kept) & INNER:
            # Rows of the outer tables can hold parents only if one of theirs was taken back just now.
            kept = {name: rows for name, rows in kept.items() if not rows.isEmpty()}
    return {name: rows.drop("_asked") for name, rows in going.items()}


def without_rows(t: Tables, going: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every table that the deletion of ``going`` changes: without the rows that go, references to them cleared."""
    cascades = [(child, fk) for child, fk in _references(t, clearing=False) if fk.on_delete == "cascade"]
    changed = {}
    for name, table in TABLES.items():
        rows = t.get(name)
        if name in going:
            rows = _matching(rows, table.primary_key, going[name], table.primary_key, "left_anti")
        elif any(child == name and fk.parent in going for child, fk in cascades):
            # What goes is left out before copies are looked for among the rest.
            rows = distinct_rows(_without_parents(t.raw(name), name, cascades, going), table)
        for child, fk in _references(t, clearing=True):
            if child == name and fk.parent in going:
                gone = going[fk.parent].select(*[F.col(p).alias(c) for p, c in zip(fk.parent_columns, fk.columns)]).distinct()
                rows = rows.join(gone.withColumn("_gone", F.lit(True)), list(fk.columns), "left").select(*[
                    F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in fk.columns else F.col(c) for c in table.column_names])
        if rows is not t.get(name):
            changed[name] = rows
    return changed


def columns_of_key(table: str, column: str) -> list[tuple[str, str]]:
    """The key column and all columns that refer to it, directly or through others, alone or as part of a key."""
    found = [(table, column)]
    for parent, key in found:
        for child, spec in TABLES.items():
            for fk in spec.foreign_keys:
                for own, referred in zip(fk.columns, fk.parent_columns):
                    if (fk.parent, referred) == (parent, key) and (child, own) not in found:
                        found.append((child, own))
    return found


def with_new_keys(t: Tables, maps: dict[tuple[str, str], DataFrame]) -> dict[str, DataFrame]:
    """All tables as stored, with key values replaced wherever they stand.

    ``maps`` has ``old`` and ``new`` for each key ``(table, column)``. Values without
    an entry stay, so references keep and lose no parent as long as new values are
    distinct and differ from those that stay.
    """
    tables = {name: t.raw(name) for name in TABLES}
    for (table, column), values in maps.items():
        for name, place in columns_of_key(table, column):
            rows = tables[name].join(values.select(F.col("old").alias(place), "new"), place, "left")
            tables[name] = rows.select(*[F.coalesce("new", c).alias(c) if c == place else F.col(c) for c in TABLES[name].column_names])
    return tables
