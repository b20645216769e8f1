"""Mix sources to target weights, in words, by dependent rounding of copy rates.

Every source gets a share of all words by its weight; a source asked for more
than ``max_repeats`` times its size stops there and the others take up the
excess. A document's rate is its source's target over its source's size: the
whole part is taken for sure, the rest is a probability. Rounding documents
one by one would scatter the totals, so they are rounded in pairs: mass moves
at random from one document to the other, with the words of both kept in sum
and each one's expectation unchanged, until one of the two probabilities is 0
or 1. The document left over meets the next one. Blocks of documents are
settled in parallel, each passes one leftover up, and leftovers are paired in
the same way until a source has a single one, which alone is rounded by chance.

A long document could thereby throw a small source far off its target. Documents
that hold a noticeable part of their source are therefore settled first, from the
longest on, and what each takes too much or too little is spread over all shorter
ones by raising or lowering their rate. Chance decides only between numbers of
copies that the shorter ones can make up for. A source's total then misses its target by
about one short document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workledger.llm.storage import read_table, stored

BLOCK_DOCS = 64
#: A document is long if it has at least this part of its source's words. A source has at most as many as the inverse.
LONG_SHARE = 1 / 2000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blank, tab and line ends; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """``(source, source_size, target)`` for ``sizes`` of ``(source, source_size)``.

    Sources take the weights in the order of their names' code points, null
    last, starting over when the weights run out. The level ``target / weight``
    of the sources below their ceiling is the largest that filling the
    ceilings in order of ``ceiling / weight`` gives. One row per source passes
    through one window; documents do not.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    filled = Window.partitionBy(F.lit(0)).orderBy("_full_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_ceiling").over(filled), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(filled), F.lit(0.0)))
    return (
        sizes.withColumn("_weight", F.get(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
        .withColumn("_ceiling", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_full_at", F.col("_ceiling") / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .select("source", "source_size",
                F.least("_ceiling", F.col("_weight") * F.col("_level")).alias("target"))
    )


def _unit(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _settle(left: Column, item: Column, seed: int) -> Column:
    """One pairing: ``(the document still open, the one settled)``, with the settled ``part`` 0 or 1."""
    rise = F.least((1 - left.part) * left.words, item.part * item.words)
    fall = F.least(left.part * left.words, (1 - item.part) * item.words)
    up = _unit(F.lit(seed), left.place, item.place, left.words, item.words) * (rise + fall) < fall
    left_done = F.when(up, (1 - left.part) * left.words <= item.part * item.words).otherwise(
        left.part * left.words <= (1 - item.part) * item.words)
    move = F.when(up, rise).otherwise(-fall)
    at = lambda doc, part: doc.withField("part", F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)))
    end = F.when(up, 1.0).otherwise(0.0)
    return F.when(left_done, F.struct(at(item, item.part - move / item.words).alias("open"),
                                      at(left, end).alias("done"))).otherwise(
        F.struct(at(left, left.part + move / left.words).alias("open"), at(item, 1 - end).alias("done")))


def _round_parts(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` of ``(source, place, words, part)`` with every ``part`` rounded to 0 or 1."""
    most = docs.groupBy("source").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    done, level = [], 0
    doc = F.struct("words", "place", "part", "source")
    while most > 1:
        most = -(-most // BLOCK_DOCS)
        block = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "place", "words"), F.lit(most))
        largest_first = F.reverse(F.array_sort("docs"))
        start = F.struct(F.get(largest_first, F.lit(0)).alias("open"),
                         F.slice(largest_first, 1, 0).alias("done"))

        def pair(state: Column, item: Column) -> Column:
            settled = _settle(state.open, item, seed)
            return F.struct(settled.open.alias("open"), F.array_append(state.done, settled.done).alias("done"))

        settled = stored(
            docs.groupBy("source", block.alias("block")).agg(F.collect_list(doc).alias("docs"))
            .select(F.aggregate(F.slice(largest_first, 2, F.size("docs")), start, pair).alias("state")), "mixing")
        done.append(settled.select(F.explode("state.done").alias("doc")).select("doc.*"))
        docs, level = settled.select("state.open.*"), level + 1
    last = docs.withColumn("part", F.when(_unit(F.lit(seed), "place") < F.col("part"), 1.0).otherwise(0.0))
    for part in done:
        last = last.unionByName(part)
    return last


def _settle_long(rated: DataFrame, max_repeats: float, seed: int) -> DataFrame:
    """One row for each source with long documents: the ``taken`` copies of these, and the ``rate`` left for the others."""
    longest_first = F.reverse(F.array_sort(F.collect_list(F.struct("words", "place"))))
    long = rated.where((F.col("words") > 0) & (F.col("words") >= F.col("source.source_size") * LONG_SHARE))
    start = F.struct(F.col("source.target").cast("double").alias("target"), F.col("source.source_size").cast("double").alias("words"),
                     F.transform(F.slice("docs", 1, 0), lambda doc: F.struct(doc.words.alias("words"), doc.place.alias("place"),
                                                                           F.lit(0).cast("bigint").alias("whole"))).alias("taken"))

    def rate(state: Column) -> Column:
        # Rounded, so that a source taken three times in full stays at exactly three.
        share = F.when(state.words > 0, state.target / state.words).otherwise(0.0)
        return F.round(F.greatest(F.lit(0.0), F.least(F.lit(float(max_repeats)), share)), 9)

    def settle(state: Column, doc: Column) -> Column:
        def missed(copies: Column) -> Column:
            """By how much the shorter documents can't make up for this number of copies."""
            rest = state.target - copies * doc.words
            return F.greatest(F.lit(0.0), -rest, rest - max_repeats * (state.words - doc.words))

        low, high = F.floor(rate(state)), F.ceil(rate(state))
        drawn = F.least(F.floor(rate(state) + _unit(F.lit(seed), F.lit("long"), doc.place)), high)
        whole = F.when(missed(drawn) > missed(low + high - drawn), low + high - drawn).otherwise(drawn)
        return F.struct((state.target - whole * doc.words).alias("target"), (state.words - doc.words).alias("words"),
                        F.array_append(state.taken, F.struct(doc.words.alias("words"), doc.place.alias("place"), whole.alias("whole"))).alias("taken"))

    settled = long.groupBy("source").agg(longest_first.alias("docs")).select("source", F.aggregate("docs", start, settle).alias("state"))
    return stored(settled.select("source", "state.taken", rate(F.col("state")).alias("rate")), "mixing")


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3, seed: int = 0,
             doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns ``(doc_id, source, size, source_size, target, copies, taken, rows)``
    with one row per distinct (id, source, size): rows that repeat all three are
    ``rows`` rows that share one decision. Null ids and sources are values like
    any other. Documents without words have no copies, since they add nothing.
    An empty table gives an empty plan. The same table gives the same plan.
    """
    items = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
        .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), "mixing")
    sizes = items.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = stored(source_targets(sizes, weights, max_repeats), "mixing")
    named = F.struct(F.col("source").alias("name"), "source_size", "target")
    rated = (
        items.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select(named.alias("source"), F.struct("doc_id", "size", "rows").alias("place"),
                (F.col("size") * F.col("rows")).cast("double").alias("words"))
    )
    settled = _settle_long(rated, max_repeats, seed)
    rates = settled.select(F.col("source.name").alias("_name"), "rate", F.lit(True).alias("_left"))
    left = F.when(F.col("_left"), F.col("rate")).otherwise(F.col("source.target") / F.col("source.source_size"))
    short = (
        rated.where((F.col("words") == 0) | (F.col("words") < F.col("source.source_size") * LONG_SHARE))
        .join(rates, F.col("source.name").eqNullSafe(F.col("_name")), "left")
        .withColumn("rate", F.when(F.col("words") > 0, left).otherwise(0.0))
        .withColumn("whole", F.floor("rate"))
        .select("source", F.col("place").withField("whole", F.col("whole")).alias("place"), "words",
                (F.col("rate") - F.col("whole")).alias("part"))
    )
    long = settled.select("source", F.explode("taken").alias("doc")).select(
        "source", F.col("doc.place").withField("whole", F.col("doc.whole")).alias("place"), "doc.words", F.lit(0.0).alias("part"))
    every = _round_parts(short.where("part > 0"), seed).unionByName(short.where("part = 0")).unionByName(long)
    copies = (F.col("place.whole") + F.col("part")).cast("bigint")
    return every.select(
        "place.doc_id", F.col("source.name").alias("source"), "place.size", "source.source_size", "source.target",
        copies.alias("copies"), (copies * F.col("place.size")).alias("taken"), "place.rows")


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, columns unchanged."""
    plan = mix_plan(docs, weights, max_repeats, seed).where("copies > 0").select(
        F.struct("doc_id", "source", "size").alias("_key"), F.col("copies").alias("_copies"))
    key = F.struct(F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size"))
    row = docs.select(F.struct("*").alias("_row"), key.alias("_own"))
    return row.join(plan, row._own.eqNullSafe(plan._key)).select(
        "_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1, ... takes from every stored document."""
    plan = mix_plan(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies",
                       F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")).drop("row")
