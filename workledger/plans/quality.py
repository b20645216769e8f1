"""Data-quality jobs: the model's constraints checked over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workledger.operators import constraints
from workledger.sources.tables import Tables


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return constraints.check_not_null(Tables(spark, root))


def run_check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return constraints.check_primary_key(Tables(spark, root))


def run_check_unique(spark: SparkSession, root: str) -> DataFrame:
    return constraints.check_unique(Tables(spark, root))


def run_check_predicate(spark: SparkSession, root: str) -> DataFrame:
    return constraints.check_predicate(Tables(spark, root))


def run_check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return constraints.check_foreign_key(Tables(spark, root))


def run_check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    return constraints.check_type_bounds(Tables(spark, root))


def run_exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return constraints.exact_duplicate_rows(Tables(spark, root))
