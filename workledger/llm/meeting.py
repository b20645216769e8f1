"""Bring the rows of one bucket together without ever gathering an unbounded bucket."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet(rows: DataFrame, bucket: str, row_id: str, block_rows: int) -> DataFrame:
    """Deal ``rows`` into groups so that all pairs of one ``bucket`` meet in some group.

    A bucket of up to ``block_rows`` rows is one group. A larger one is cut
    into slices, and every two slices form a group, so a group never holds
    more than about twice ``block_rows`` rows and the work of a hot bucket
    spreads over many tasks. Rows alone in their bucket are left out. Adds
    ``meeting`` (the group), by which the result is partitioned and sorted,
    ``slice`` and ``crossing`` (the group holds two slices, and only pairs of
    different slices are new in it).
    """
    sizes = rows.groupBy(bucket).agg(F.count("*").alias("_rows")).where("_rows > 1")
    slices = F.ceil(F.col("_rows") / F.lit(block_rows)).cast("int")
    dealt = (
        rows.join(sizes, bucket)
        .withColumn("slice", F.pmod(F.xxhash64(F.lit("slice"), row_id), slices).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), slices - 1)))
        .withColumn("meeting", F.xxhash64(bucket, F.least("slice", "_other"), F.greatest("slice", "_other")))
        .withColumn("crossing", F.col("slice") != F.col("_other"))
    )
    return dealt.drop("_rows", "_other").repartition("meeting").sortWithinPartitions("meeting")


def whole_groups(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The frames of a partition sorted by ``meeting``, joined or cut so that no group is split."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        keys = frame["meeting"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
            held = []
        held.append(frame.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` places, the smallest place reachable by the links ``a`` - ``b``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
