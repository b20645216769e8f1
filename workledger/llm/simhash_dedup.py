"""Near-copies of documents by SimHash fingerprints and tables of distances to pivots.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles, so texts that share most shingles get fingerprints that differ in
few bits. Fingerprints within ``max_bits`` link, and everything linked,
directly or through others, forms one group.

Finding the links: two 64-bit values that differ in at most ``d`` bits agree
on two of ``d + 2`` equal blocks of bits, so equal values are brought
together for every choice of two blocks. Within such a bucket each
fingerprint's distances to a fixed set of reference fingerprints (pivots) are
tabulated once; by the triangle inequality a pair whose distances to some
pivot differ by more than ``max_bits`` cannot link. Sorted by the distance to the
first pivot, only pairs within that reach are formed; the other pivots discard
most of them, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.components import connected_components
from workledger.llm.meeting import local_roots, meet, whole_groups
from workledger.llm.storage import read_table, stored

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42
#: Shingles of one document whose hashes are held at once.
SHINGLES_AT_ONCE = 1 << 16
BLOCK_ROWS = 1024
PIVOTS = np.array([xxhash.xxh64_intdigest(b"pivot %d" % i) for i in range(12)], dtype=np.uint64)
#: The bits of every byte value, highest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text; 0 for a text without words."""
    words = text.translate(LOWER).split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, ones = len(words) - size + 1, np.zeros((8, 8), dtype=np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        count = len(part) - size + 1
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", count)
        seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_PLACE).ravel(), minlength=2048)
        ones += seen.reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(ones.ravel() * 2 > total).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, text: str, shingle_words: int, into: str) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as the bigint column ``into``."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_buffer().to_pybytes() if x.is_valid else None, shingle_words)
                         for x in texts.cast(pa.large_binary())], pa.int64())

    return docs.withColumn(into, fingerprints(text))


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all of the distinct values ``fp`` within ``max_bits`` bits.

    Not every close pair is listed: a bucket gives each of its values a link
    to the first one that it reaches there, which connects the same values.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    signed = [(m - (1 << 64) if m >> 63 else m) for m in (masks[i] | masks[j] for i, j in combinations(range(blocks), 2))]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    dealt = meet(prints.select("fp", F.explode(keys).alias("bucket")), "bucket", "fp", BLOCK_ROWS)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames):
            group, values = frame["meeting"].to_numpy(), frame["fp"].to_numpy().view(np.uint64)
            table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
            order = np.lexsort((table[:, 0], group))
            group, values, table = group[order], values[order], table[order]
            reach, left, right = table[:, 0], [], []
            at, step = np.arange(len(group) - 1), 1
            # By distance to the first pivot, everything that can link to a value follows it without a gap.
            while len(at := at[at + step < len(group)]) and len(
                    at := at[(group[at] == group[at + step]) & (reach[at + step] - reach[at] <= max_bits)]):
                pairs = at
                for column in table.T[1:]:
                    pairs = pairs[np.abs(column[pairs] - column[pairs + step]) <= max_bits]
                pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + step]) <= max_bits]
                left.append(pairs)
                right.append(pairs + step)
                step += 1
            if left and len(a := np.concatenate(left)):
                fp, root = values.view(np.int64), local_roots(len(frame), a, np.concatenate(right))
                moved = np.flatnonzero(root != np.arange(len(root)))
                yield pd.DataFrame({"a": fp[moved], "b": fp[root[moved]]})

    return dealt.select("meeting", "fp").mapInPandas(compare, "a long, b long")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id in the document's group. Texts that are
    null, empty or blank have the fingerprint zero and link like any other;
    shorter texts than a shingle are one shingle. Repeated rows stay repeated.
    A null id takes part, but never names a group unless all its ids are null.
    Other columns are ignored. Copies share one fingerprint and are compared
    once, so a large group of copies costs no more than a single document.
    """
    rows = stored(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                    "text", shingle_words, "fp").select("doc_id", "fp"), "fingerprints")
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(prints, max_bits))
    linked = prints.join(roots, prints.fp == roots.node).select("fp", "first_id", "root")
    named = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    renamed = linked.join(named, "root").select("fp", "group_id")
    groups = prints.join(renamed, "fp", "left").select(
        "fp", F.coalesce("group_id", "first_id").alias("component_id"))
    return rows.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-copies: the one with the smallest id.

    Rows that repeat an id count as one document, of which one row stays.
    Rows without an id are told apart by their texts, and stay only where no
    document of their group has an id.
    """
    unnamed = F.isnull("doc_id")
    key = F.struct(unnamed.alias("unnamed"), "doc_id", F.when(unnamed, F.xxhash64("text")).alias("text_hash"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), F.col("text").alias("text"))
    groups = near_copies(rows, "key", shingle_words=shingle_words, max_bits=max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept")).distinct()
    return rows.join(kept, F.col("key") == F.col("kept"), "left_semi").dropDuplicates(["key"]).select("row.*")


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every stored document."""
    return near_copies(read_table(spark, folder, "documents"))
