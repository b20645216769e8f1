"""Manifests of rows made up here equal those of a plain recursion, and every proof leads to the root."""

import hashlib

import pytest
from pyspark.sql import functions as F

from workledger.llm.merkle_manifest import folded, leaf_digest, proof_digest, with_proofs

SCHEMA = "doc_id long, lang string, text string, tree string, place string, digest string, proof string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def top(digests):
    while len(digests) > 1:
        digests = [sha("".join(digests[i:i + 2])) for i in range(0, len(digests), 2)]
    return digests[0]


def expected_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_trees_of_all_sizes(spark, levels):
    sizes = {None: 1, "": 2, "Z": 3, "a": 8, "é": 13, "漢": 21}
    rows = [(100 * k + i, lang, f"text {i} é" if i else None, "x", "y", "z", "p")
            for k, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [rows[-1], (None, "a", "", None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("leaf", leaf_digest("doc_id", "lang", "text"))
    proved = with_proofs(docs, "lang", "doc_id", "leaf", levels).withColumns(
        {"again": folded(F.col("leaf"), F.col("proof")), "wrong": folded(F.sha2(F.lit("x"), 256), F.col("proof"))}).collect()
    subroots = {lang: top([expected_leaf(r) for r in sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0))])
                for lang in sizes}
    root = top([subroots[lang] for lang in sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))])
    assert len(proved) == len(rows)
    for row in proved:
        assert row.leaf == expected_leaf(row)
        assert (row.subroot, row.root, row.again) == (subroots[row.lang], root, root)
        assert row.wrong != root
        assert row.tree in ("x", None)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "en", "only", "x", "y", "z", "p")], SCHEMA).withColumn("leaf", leaf_digest("doc_id"))
    row = with_proofs(docs, "lang", "doc_id", "leaf").withColumn("all", proof_digest(F.col("proof"))).first()
    assert row.root == row.subroot == row.leaf == sha("1:1") and row.all == sha("")
    assert with_proofs(docs.limit(0), "lang", "doc_id", "leaf").count() == 0
