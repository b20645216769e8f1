"""Near-copies among embedding vectors by cross-polytope hashing.

A vector is turned by random sign flips and fast Hadamard transforms; the axis
that it then lies closest to, with its sign, is its hash. Vectors with a small
angle between them mostly share it. Two hashes make a bucket, and several
independent tables of buckets catch what one misses. Each vector also enters,
in every table, the bucket of its next best choices (probes). Pairs that meet
in a bucket are verified by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.components import connected_components
from workledger.llm.meeting import local_roots, meet, whole_groups
from workledger.llm.storage import read_table, stored

TABLES = 8
PROBES = 4
BLOCK_ROWS = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of every row; the width is a power of two."""
    width, half = x.shape[1], 1
    while half < width:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), width)
        half *= 2
    return x


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """The buckets of every row of ``vectors``: ``TABLES`` times ``PROBES`` whole numbers, all different.

    In each table the first probe joins the best axes of two rotations. The
    others exchange the axis whose runner-up is closest, then the other one,
    then both.
    """
    width = 1 << max(int(np.ceil(np.log2(max(vectors.shape[1], 2)))), 1)
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    flips = np.random.default_rng(0).choice([-1.0, 1.0], size=(TABLES, 2, 3, width))
    keys = np.empty((len(vectors), TABLES, PROBES), dtype=np.int64)
    rows = np.arange(len(vectors))
    for table in range(TABLES):
        best, second, gap = [], [], []
        for part in range(2):
            turned = padded
            for signs in flips[table, part]:
                turned = hadamard(turned * signs)
            size = np.abs(turned)
            first = size.argmax(axis=1)
            top = size[rows, first]
            size[rows, first] = -1
            other = size.argmax(axis=1)
            best.append(first * 2 + (turned[rows, first] > 0))
            second.append(other * 2 + (turned[rows, other] > 0))
            gap.append((top - size[rows, other]) / top)
        swap = gap[0] <= gap[1]
        choices = [(best[0], best[1]),
                   (np.where(swap, second[0], best[0]), np.where(swap, best[1], second[1])),
                   (np.where(swap, best[0], second[0]), np.where(swap, second[1], best[1])),
                   (second[0], second[1])]
        for probe, (left, right) in enumerate(choices):
            keys[:, table, probe] = (table * 2 * width + left) * 2 * width + right
    return keys.reshape(len(vectors), -1)


def _with_buckets(classes: DataFrame) -> DataFrame:
    """One row per class and bucket; only buckets of the same label meet."""

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes = frame["unit"].map(len).to_numpy()
            for size in np.unique(sizes):
                part = frame[sizes == size]
                keys = bucket_keys(np.stack(part["unit"].to_numpy()))
                yield part.assign(keys=list(keys))

    keyed = classes.mapInPandas(spread, "class_id long, label string, copies long, unit array<double>, keys array<long>")
    return keyed.withColumn("key", F.explode("keys")).withColumn(
        "bucket", F.xxhash64("label", F.size("unit"), "key")).drop("keys")


def _links(dealt: DataFrame, least_cosine: float) -> DataFrame:
    """``(class_id, links, root)``: verified links found in each group, every pair in one group only."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames):
            groups = frame["meeting"].to_numpy()
            bounds = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1, append=groups[-1] - 1))
            ids, copies = frame["class_id"].to_numpy(), frame["copies"].to_numpy()
            side, crossing = frame["slice"].to_numpy(), frame["crossing"].to_numpy()
            left, right = [], []
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if end - begin > 1:
                    x = np.stack(frame["unit"].iloc[begin:end].to_numpy())
                    close = np.triu(x @ x.T >= least_cosine, 1)
                    if crossing[begin]:
                        close &= side[begin:end, None] != side[None, begin:end]
                    a, b = np.nonzero(close)
                    left.append(a + begin)
                    right.append(b + begin)
            a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
            if not len(a):
                continue
            used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
            keys = bucket_keys(np.stack(frame["unit"].iloc[used].to_numpy()))
            here, pa, pb = frame["key"].to_numpy()[a], place[:len(a)], place[len(a):]
            # A pair may meet in several buckets; it counts in the one with the smallest key.
            lowest = np.full(len(a), np.iinfo(np.int64).max)
            for column in range(keys.shape[1]):
                mine = keys[pa, column]
                table = column // PROBES * PROBES
                shared = (keys[pb, table:table + PROBES] == mine[:, None]).any(axis=1)
                lowest = np.where(shared & (mine < lowest), mine, lowest)
            a, b = a[lowest == here], b[lowest == here]
            if len(a):
                links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                found = np.flatnonzero(links)
                roots = local_roots(len(ids), a, b)
                yield pd.DataFrame({"class_id": ids[found], "links": links[found].astype(np.int64),
                                    "root": ids[roots[found]]})

    columns = dealt.select("meeting", "slice", "crossing", "class_id", "copies", "key", "unit")
    return columns.mapInPandas(compare, "class_id long, links long, root long")


def near_vectors(vectors: DataFrame, least_cosine: float = 0.98, vec_id: str = "vec_id",
                 embedding: str = "embedding", label: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector.

    ``n_links`` counts the other vectors of the same label with a cosine of at
    least ``least_cosine``; ``component_id`` is the smallest id reachable over
    such links, and ``kept`` marks the vector that bears it. Vectors that are
    null, empty, zero or hold a null or a number that is not finite link with
    nothing, nor do those without a label or with another length. Rows that
    repeat id, label and vector are one vector. Identical vectors are compared
    once for all, so copies cost nothing.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).cast("string").alias("label"),
                          F.col(embedding).cast("array<double>").alias("x"))
    size = F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v)
    # Divided by its largest component first, a vector of any length has a finite norm.
    top = F.array_max(F.transform("x", F.abs))
    rows = rows.withColumn("x", F.when((top > 0) & (top < float("inf")) & ~F.exists("x", lambda v: v.isNull() | F.isnan(v)),
                                       F.transform("x", lambda v: v / top)))
    rows = rows.withColumn("unit", F.transform("x", lambda v: v / F.sqrt(size))).withColumn(
        "same", F.when(F.col("label").isNotNull() & F.col("x").isNotNull(),
                       F.struct(F.xxhash64("label", "x"), F.hash("x", "label")))).drop("x")
    members = stored(rows.dropDuplicates(["vec_id", "same"]), "vectors")
    classes = members.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies"),
        F.any_value("label").alias("label"), F.any_value("unit").alias("unit"))
    classes = stored(classes, "vectors")
    dealt = meet(_with_buckets(classes.select("class_id", "label", "copies", "unit")), "bucket", "class_id", BLOCK_ROWS)
    links = stored(_links(dealt, least_cosine), "vectors")
    counts = links.groupBy("class_id").agg(F.sum("links").alias("links"))
    roots = connected_components(links.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    named = classes.select("same", "class_id", "copies").join(counts, "class_id", "left").join(
        roots, F.col("class_id") == F.col("node"), "left").select(
        F.col("same").alias("_same"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "class_id").alias("component_id"))
    return members.join(named, F.col("same") == F.col("_same"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-copy group of every stored embedding at a cosine of 0.98."""
    return near_vectors(read_table(spark, folder, "embeddings"))
