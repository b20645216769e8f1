"""Render logged conversations for training, without the snapshots that longer ones contain.

A chat log often stores a conversation anew after every turn. Each turn gets a
rolling hash of the conversation up to it, so a conversation whose last hash
is also that of an earlier turn elsewhere is the beginning of a longer one and
goes. Of equal conversations the one with the smallest id stays.

Everything is computed over chunks of turns whose totals are then combined, so
one very long conversation is spread over many tasks like many short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workledger.llm.storage import read_table, stored

CHUNK_TURNS = 256


def _running(chunks: DataFrame, total: Column, start: Column) -> Column:
    """``total`` over the chunks of the same conversation before this one."""
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(total.over(before), start)


def _with_chunks(turns: DataFrame, chunks: DataFrame) -> DataFrame:
    chunks = chunks.withColumnsRenamed({"conv_id": "_conv_id", "chunk": "_chunk"})
    return turns.join(chunks, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("chunk") == F.col("_chunk"))).drop(
        "_conv_id", "_chunk")


def hashed_prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` with ``position`` (from 1), and ``h1`` and ``h2``, which identify the conversation up to each turn.

    Takes ``(conv_id, turn, role, text)``. Turns go by number, those without
    one last, and by content where a number repeats; repeated rows count once.
    """
    content = F.struct(F.xxhash64("role", "text", F.isnull("role"), F.isnull("text")).alias("a"),
                       F.xxhash64(F.lit(1), "text", "role").alias("b"))
    chunk = F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit((1 << 62)))
    rows = turns.withColumn("content", content).withColumn("chunk", chunk).dropDuplicates(["conv_id", "turn", "content"])
    in_chunk = Window.partitionBy("conv_id", "chunk").orderBy(F.col("turn").asc_nulls_last(), "content")
    rows = stored(rows.withColumn("place", F.row_number().over(in_chunk)), "turns")
    sizes = rows.groupBy("conv_id", "chunk").agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("before", _running(sizes, F.sum("n"), F.lit(0)))
    rows = _with_chunks(rows, sizes.drop("n")).withColumn("position", F.col("place") + F.col("before"))
    for name, half in (("h1", "content.a"), ("h2", "content.b")):
        rows = rows.withColumn(name, F.xxhash64("position", half))
    rows = stored(rows.drop("place", "before", "content"), "turns")
    totals = rows.groupBy("conv_id", "chunk").agg(F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"))
    totals = totals.select("conv_id", "chunk", *(
        _running(totals, F.bit_xor(x), F.lit(0)).alias(x) for x in ("x1", "x2")))
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return _with_chunks(rows, totals).select(
        "conv_id", "position", "role", "text",
        *(F.bit_xor(h).over(so_far).bitwiseXOR(F.col(x)).alias(h) for h, x in (("h1", "x1"), ("h2", "x2"))))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, copies)`` of the conversations that begin no longer one, equal ones as one."""
    lengths = prefixes.groupBy(F.col("conv_id").alias("_conv_id")).agg(F.max("position").alias("n_turns"))
    marked = prefixes.select("conv_id", "position", "h1", "h2").join(
        lengths, F.col("conv_id").eqNullSafe(F.col("_conv_id")))
    whole = marked.where("position = n_turns").groupBy("position", "h1", "h2").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    inner = marked.where("position < n_turns").select("position", "h1", "h2").distinct()
    return whole.join(inner, ["position", "h1", "h2"], "left_anti").select(
        "conv_id", F.col("position").alias("n_turns"), "copies")


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn between its marks. Marks that stand in the text itself are broken up by a blank."""
    plain = lambda value: F.regexp_replace(F.coalesce(value, F.lit("")), r"<\|im_", "<| im_")
    return F.concat(F.lit("<|im_start|>"), plain(role), F.lit("\n"), plain(text), F.lit("<|im_end|>\n"))


def chat_texts(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
               text: str = "text") -> DataFrame:
    """``(conv_id, n_turns, copies, part, text)``: the maximal conversations, rendered.

    Parts of up to ``CHUNK_TURNS`` turns follow each other from 0, so no text
    grows without bound; nearly all conversations have one. ``copies`` counts the
    conversations that are equal to it. A null role or text is rendered as empty,
    and turns with a null id form one conversation. Other columns are ignored.
    """
    prefixes = stored(hashed_prefixes(turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"),
        F.col(text).alias("text"))), "turns")
    kept = maximal_conversations(prefixes).withColumnRenamed("conv_id", "_conv_id")
    part = F.floor((F.col("position") - 1) / CHUNK_TURNS).alias("part")
    said = F.struct("position", rendered_turn(F.col("role"), F.col("text")).alias("text"))
    return prefixes.join(kept, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).groupBy(
        "conv_id", "n_turns", "copies", part).agg(F.array_sort(F.collect_list(said)).alias("turns")).select(
        "conv_id", "n_turns", "copies", "part", F.array_join("turns.text", "").alias("text"))


def run_chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All stored conversations that no longer one contains, rendered for training."""
    return chat_texts(read_table(spark, folder, "conversations"))
