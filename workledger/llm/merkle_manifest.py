"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs.

Rows are the leaves of one hash tree for each group, in which every two nodes
in a row become their parent; the tops of these trees are the leaves of one more
tree, whose top is the root. A row's proof lists the digests beside its path, so
anyone who knows the root can check the row alone.

The trees are computed by time-forward processing. Nodes are labelled by level
and place, and a priority queue ordered by label delivers each digest to its
node's parent, which is due as soon as both have arrived. A task works on a block
of at most 4096 neighbouring leaves with a queue of its own; the digests of the
blocks' tops go to the blocks above them in Spark's shuffle, which orders them by
label too. A sweep in reverse order then hands every node the end of its proof,
from the root down to the leaves.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.llm.storage import stored
from workledger.operators.loading import assign_surrogate_ids

#: Levels of a tree that one task climbs at a time.
BLOCK_LEVELS = 12
NODE = ["tree", "place", "size", "digest"]


def leaf_digest(*columns: str) -> Column:
    """The digest of a row: its values, each as byte count, colon and text, or a dash where it is null."""
    values = [F.coalesce(F.concat(F.octet_length(F.col(c).cast("string")).cast("string"), F.lit(":"),
                                  F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*values).cast("binary"), 256)


def _levels(size: int, block_levels: int) -> int:
    """How many levels a block climbs whose tree has ``size`` nodes at its foot."""
    return min((size - 1).bit_length(), block_levels)


def sweep_up(digests: list[str], levels: int) -> dict[tuple[int, int], str]:
    """The digests of all nodes by label ``(level, place)``, from those of neighbouring leaves.

    A parent's digest is that of its children's, joined; a single child counts alone.
    """
    nodes = {}
    queue = [((0, place), 0, digest) for place, digest in enumerate(digests)]
    while queue:
        label, _, digest = heappop(queue)
        if label[0]:
            while queue and queue[0][0] == label:
                digest += heappop(queue)[2]
            digest = hashlib.sha256(digest.encode()).hexdigest()
        nodes[label] = digest
        if label[0] < levels:
            heappush(queue, ((label[0] + 1, label[1] >> 1), label[1] & 1, digest))
    return nodes


def sweep_down(nodes: dict[tuple[int, int], str], levels: int, end: list[str]) -> list[list[str]]:
    """The proof of each leaf, if ``end`` is that of the top.

    There is an entry for each level: ``<`` and the digest that stands before the
    node's own, ``>`` and the one that stands after it, or nothing.
    """
    proofs = {(levels, 0): end}
    for level, place in sorted(nodes, reverse=True):
        if level < levels:
            beside = nodes.get((level, place ^ 1))
            entry = "" if beside is None else ("<" if place & 1 else ">") + beside
            proofs[level, place] = [entry, *proofs[level + 1, place >> 1]]
    return [proofs[0, place] for place in range(sum(level == 0 for level, _ in nodes))]


def _tops(nodes: DataFrame, block_levels: int) -> DataFrame:
    """The nodes one block up: the tops of all blocks."""
    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        first, levels = block.slice(0, 1).to_pylist()[0], _levels(block["size"][0].as_py(), block_levels)
        top = sweep_up(block["digest"].to_pylist(), levels)[levels, 0]
        return pa.table({"tree": [first["tree"]], "place": [first["place"] >> block_levels],
                         "size": [-(-first["size"] >> block_levels)], "digest": [top]})

    return nodes.select(*NODE).groupBy("tree", F.shiftright("place", block_levels)).applyInArrow(
        climb, "tree long, place long, size long, digest string")


def _climbed(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of those and so on, up to one node for each tree."""
    tiers = [nodes]
    while True:
        tiers.append(stored(_tops(tiers[-1], block_levels), "tree-tops"))
        if (tiers[-1].agg(F.max("size")).first()[0] or 0) <= 1:
            return tiers


def _proved(tiers: list[DataFrame], tops: DataFrame, block_levels: int) -> DataFrame:
    """The lowest of ``tiers`` with ``top`` and ``proof``, which ``tops`` has for the highest."""
    for nodes in reversed(tiers[:-1]):
        schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in nodes.schema)}, top string, proof array<string>"

        def descend(block: pa.Table, above: pa.Table) -> pa.Table:
            block, above = block.sort_by("place"), above.to_pylist()[0]
            levels = _levels(block["size"][0].as_py(), block_levels)
            proofs = sweep_down(sweep_up(block["digest"].to_pylist(), levels), levels, above["proof"])
            return block.append_column("top", pa.array([above["top"]] * len(proofs), pa.string())).append_column(
                "proof", pa.array(proofs, pa.list_(pa.string())))

        block = nodes.groupBy("tree", F.shiftright("place", block_levels).alias("block"))
        above = tops.select("tree", "place", "top", "proof").groupBy("tree", F.col("place").alias("block"))
        tops = block.cogroup(above).applyInArrow(descend, schema)
    return tops


def with_proofs(rows: DataFrame, group: str, order: str, digest: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with ``subroot``, the top of the tree of their group, ``root`` and ``proof`` (see ``sweep_down``).

    ``digest`` names the column of the leaves' digests (see ``leaf_digest``). Leaves stand in
    the order of ``order``, equal ones in that of their digests, and the trees
    in the order of ``group``; nulls come first, and null is a group too. Rows that
    occur twice are two leaves. Columns of ``rows`` that are called like the new ones
    are replaced.
    """
    leaves = rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"),
                         F.struct("*").alias("row"))
    numbered = stored(assign_surrogate_ids(leaves, ["group", "order", "digest"], "number"), "leaves").drop("order")
    sizes = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    trees = stored(assign_surrogate_ids(sizes, ["first"], "tree", -1), "trees").withColumnRenamed("group", "of")
    low = _climbed(numbered.join(trees, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "size", "digest", "row"), block_levels)
    count = trees.count()
    high = _climbed(low[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                   F.lit(count).cast("long").alias("size"), "digest"), block_levels)
    top = high[-1].select("digest").first()
    root = F.lit(top and top.digest).cast("string")
    subroots = _proved(high, high[-1].select("tree", "place", F.col("digest").alias("top"),
                                             F.array().cast("array<string>").alias("proof")), block_levels)
    proved = _proved(low, subroots.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"),
                                          F.col("digest").alias("top"), "proof"), block_levels)
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return proved.select(*kept, F.col("top").alias("subroot"), root.alias("root"), "proof")


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf's ``digest`` and its ``proof`` lead to; the true one only for an unchanged row."""
    def parent(own: Column, beside: Column) -> Column:
        other = F.substring(beside, 2, 64)
        joined = F.when(beside.startswith("<"), F.concat(other, own)).otherwise(F.concat(own, other))
        return F.sha2(joined.cast("binary"), 256)

    return F.aggregate(proof, digest, parent)


def proof_digest(proof: Column) -> Column:
    """One digest for all of a proof: that of its digests, joined from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.substring(beside, 2, 64)), "").cast("binary"), 256)
