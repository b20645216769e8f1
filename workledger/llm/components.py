"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.llm.storage import stored

#: Links that one file holds before more files than cores are worth it.
FILE_LINKS = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links``; the root is the smallest node it reaches.

    ``links`` has two bigint columns ``a`` and ``b``. Each pass reattaches the
    larger neighbours of every node to the smallest one it knows, then the
    smaller ones (alternating large and small stars), so the number of links
    never grows and the number of passes stays logarithmic. Links to oneself,
    repeated and empty links are fine; a null end drops the link. The few links that
    most graphs leave go to few files, however many partitions shuffles have.
    """
    stars = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct(), "links")
    state = _signature(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select(
            "node", F.least("node", "low").alias("low"))
        larger = both.join(lowest, "node").where("root > node").select(
            F.col("root").alias("node"), F.col("low").alias("root"))
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").where("root <> low").select(
            F.col("root").alias("node"), F.col("low").alias("root"))
        files = max(links.sparkSession.sparkContext.defaultParallelism, state[0] // FILE_LINKS)
        stars = stored(smaller.unionByName(lowest.withColumnRenamed("low", "root")).distinct().coalesce(files), "links")
        before, state = state, _signature(stars)
        if state == before:
            return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def _signature(stars: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    place = F.xxhash64("node", "root")
    return tuple(stars.agg(F.count("*"), F.bit_xor(place), F.sum(F.pmod(place, F.lit(1 << 20)))).first())
