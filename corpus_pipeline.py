"""Prepare a training corpus from raw documents, stage by stage.

``run`` passes the documents through the stages in order. Each stage sees what
the one before kept and is written to the session's shared folder before the
next one starts, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workledger.llm import contamination, language_id, mixing, quality, simhash_dedup
from workledger.llm.storage import read_table, stored


def keep_sound(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality scorer, fitted on these documents, finds poor."""
    return quality.sound_documents(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a prevailing language."""
    return language_id.in_known_language(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return simhash_dedup.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat passages of the evaluation items in ``folder``."""
    return contamination.without_overlap(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources have their target shares of words."""
    return mixing.mixed(docs)


STAGES = [
    ("quality classifier", keep_sound),
    ("language identification", keep_known_languages),
    ("near-copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared corpus of the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
