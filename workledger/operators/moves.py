"""The instance limit for allocations that move to another employee or instance.

Moves are judged one by one in ``allocation_id`` order against the table as it
stands at that moment: accepted moves in their new place, rejected ones back in
their old one, where they go on taking a place, and later ones not yet moved.
So a verdict depends on earlier ones, through any number of employees.

All moves are judged together in passes. For every open move a pass counts the
instances that its new employee surely holds at that moment, and those that the
employee may hold, as earlier open moves can end one way or the other. A
move is in when even the larger count leaves room, and out when the smaller one
does not. The earliest open move has no open one before it, so every pass
decides at least that one, and usually nearly all.

The counts are running totals over the moments of an employee's period. They
are summed by spans of moments first, so a busy employee is shared out over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workledger.operators.loading import assign_surrogate_ids
from workledger.operators.rules import GROUP
from workledger.session import checkpointed, sized

PAIR = ["employee_id", "course_instance_id"]
#: A span holds 2 to this power moments, of which every move has two.
SPAN_BITS = 16


def _event(prefix: str, moment: Column, rows: int = 0, if_in: int = 0, if_out: int = 0, asks: bool = False) -> Column:
    return F.struct(*(F.col(prefix + c).alias(c) for c in PAIR), moment.cast("bigint").alias("moment"),
                    F.lit(rows).cast("bigint").alias("rows"), F.lit(if_in).alias("if_in"),
                    F.lit(if_out).alias("if_out"), F.lit(asks).alias("asks"))


def _timeline(stored: DataFrame, moves: DataFrame, periods: DataFrame) -> DataFrame:
    """At which moment rows of an (employee, instance) pair come and go, for each period of the instance.

    ``rows`` change whatever becomes of the move ``turn``; ``if_in`` and ``if_out``
    are rows that come with that verdict only. ``asks`` marks the place a move asks for.
    """
    moving, settled = F.col("turn") * 2, F.col("turn") * 2 + 1
    events = moves.select("turn", "stays", F.explode(F.array(
        _event("old_", moving, rows=-1), _event("old_", settled, if_out=1),
        _event("", moving, asks=True), _event("", settled, if_in=1))).alias("event")).select("turn", "stays", "event.*")
    start = stored.groupBy(*PAIR).agg(F.count("*").alias("rows")).select(
        F.lit(None).cast("bigint").alias("turn"), F.lit(False).alias("stays"), *PAIR, F.lit(0).cast("bigint").alias("moment"),
        "rows", F.lit(0).alias("if_in"), F.lit(0).alias("if_out"), F.lit(False).alias("asks"))
    # Only employees that somebody moves to can run out of room.
    return (events.unionByName(start).join(sized(moves.select("employee_id").distinct()), "employee_id", "left_semi")
            .join(periods, F.col("course_instance_id") == F.col("instance_id")).drop("instance_id"))


def _counted(timeline: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``(turn, *GROUP, surely, perhaps)`` for each place asked for: the fewest and most instances held with it.

    Without open moves among ``verdicts`` both are the exact number.
    """
    accepted = F.col("accepted")
    sure = F.when(accepted, F.col("if_in")).when(~accepted, F.col("if_out")).otherwise(0)
    possible = F.when(accepted, F.col("if_in")).when(~accepted, F.col("if_out")).otherwise(F.col("if_in") + F.col("if_out"))
    # Rows held from the start have no turn; in the join they would all meet in one task.
    known = timeline.where("turn is not null").join(verdicts, "turn", "left").unionByName(
        timeline.where("turn is null").withColumn("accepted", F.lit(None).cast("boolean")))
    pairs = known.groupBy(*GROUP, "course_instance_id", "moment").agg(
        F.sum(F.col("rows") + sure).alias("least"), F.sum(F.col("rows") + possible).alias("most"),
        F.max(F.when(F.col("asks"), F.struct("turn", "stays"))).alias("ask"))
    # A pair has few rows, at most one for each activity; it is held while any of them is there.
    of_pair = Window.partitionBy(*GROUP, "course_instance_id").orderBy("moment")
    changes, place = [], []
    for side in ("least", "most"):
        now = F.sum(side).over(of_pair)
        changes.append(((now > 0).cast("int") - (now - F.col(side) > 0).cast("int")).alias(side))
        place.append((now <= 0).cast("int").alias(side))
    moments = pairs.select(*GROUP, "moment", *changes, F.when(F.col("ask").isNotNull(), F.struct(
        "ask.*", *place)).alias("ask")).groupBy(*GROUP, "moment").agg(
        F.sum("least").alias("least"), F.sum("most").alias("most"), F.max("ask").alias("ask")).withColumn(
        "span", F.shiftright("moment", SPAN_BITS))
    earlier = Window.partitionBy(*GROUP).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = moments.groupBy(*GROUP, "span").agg(F.sum("least").alias("least"), F.sum("most").alias("most")).select(
        *GROUP, "span", *(F.coalesce(F.sum(side).over(earlier), F.lit(0)).alias(f"{side}_before") for side in ("least", "most")))
    within = Window.partitionBy(*GROUP, "span").orderBy("moment")
    totals = moments.select("*", *(F.sum(side).over(within).alias(f"{side}_within") for side in ("least", "most")))

    def held(side: str) -> Column:
        # A row that keeps its pair asks for no further place.
        return F.col(f"{side}_before") + F.col(f"{side}_within") + F.when(F.col("ask.stays"), 0).otherwise(F.col(f"ask.{side}"))

    return totals.where(F.col("ask").isNotNull()).join(spans, [*GROUP, "span"]).select(
        "ask.turn", *GROUP, held("least").alias("surely"), held("most").alias("perhaps"))


def judge_moves(stored: DataFrame, updates: DataFrame, periods: DataFrame, limit: int) -> DataFrame:
    """Judge ``updates`` of ``stored`` allocations against the instance limit.

    Both have ``allocation_id``, ``employee_id`` and ``course_instance_id``, in
    ``updates`` the new ones, with one row for each id; ids that are not stored are ignored.
    ``periods`` are the distinct (instance_id, study_year, study_period) triples.
    An update that keeps employee and instance passes while the employee's
    other instances are within the limit.

    Returns each update once for every period of its new instance (with NULL for an
    unknown one, which has no limit), and ``accepted``: whether that period has
    room. An update is rejected when one has not.
    """
    stored = stored.select("allocation_id", *PAIR)
    old = stored.select("allocation_id", *(F.col(c).alias(f"old_{c}") for c in PAIR))
    stays = F.col("employee_id").eqNullSafe(F.col("old_employee_id")) & F.col("course_instance_id").eqNullSafe(F.col("old_course_instance_id"))
    moves = checkpointed(assign_surrogate_ids(
        updates.select("allocation_id", *PAIR).join(old, "allocation_id").withColumn("stays", stays), ["allocation_id"], "turn"))
    timeline = checkpointed(_timeline(stored, moves, periods))
    asking = timeline.where("asks").select("turn").distinct()
    verdicts = checkpointed(moves.select("turn").join(asking, "turn", "left_anti").withColumn("accepted", F.lit(True)))
    active = timeline
    while True:
        open_turns = active.where("asks").join(verdicts, "turn", "left_anti")
        if open_turns.isEmpty():
            break
        # Periods in which nothing is open any more need no further count.
        active = checkpointed(active.join(open_turns.select(*GROUP).distinct(), GROUP, "left_semi"))
        room = _counted(active, verdicts).join(verdicts, "turn", "left_anti").groupBy("turn").agg(
            F.max("surely").alias("surely"), F.max("perhaps").alias("perhaps"))
        decided = room.where((F.col("perhaps") <= F.lit(limit)) | (F.col("surely") > F.lit(limit))).select(
            "turn", (F.col("perhaps") <= F.lit(limit)).alias("accepted"))
        verdicts = checkpointed(verdicts.unionByName(decided))
    places = _counted(timeline, verdicts).select("turn", "study_year", "study_period", (F.col("surely") <= F.lit(limit)).alias("accepted"))
    return moves.join(places, "turn", "left").select(
        "allocation_id", *PAIR, "study_year", "study_period", F.coalesce("accepted", F.lit(True)).alias("accepted"))
