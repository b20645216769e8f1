"""The corpus pipeline on the stored tables with odd rows."""

import os

import corpus_pipeline
from workledger.llm.storage import read_table, stored


def test_stages_only_remove_documents_until_the_mix(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = read_table(spark, root, "documents")
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, root), "test")
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and now <= before, name
        assert now or not before
        before = now


def test_stages_on_an_empty_table(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = read_table(spark, root, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, root), "test")
        assert docs.count() == 0
