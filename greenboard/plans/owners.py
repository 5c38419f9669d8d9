"""Named jobs for per-test labels and owners over the whole fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenboard.operators import owners
from greenboard.plans.common import results


def labeled_flaky(spark: SparkSession, root: str) -> DataFrame:
    """Per test: whether any result row is labelled flaky."""
    return owners.labeled_flaky(results(spark, root))


def test_owners(spark: SparkSession, root: str) -> DataFrame:
    """Per test: its smallest owner."""
    return owners.test_owners(results(spark, root))


def all_owners(spark: SparkSession, root: str) -> DataFrame:
    """Distinct owners across all results."""
    return owners.all_owners(results(spark, root))


def unowned_tests(spark: SparkSession, root: str) -> DataFrame:
    """Result rows owned by 'unknown' in any letter case."""
    return owners.unowned_tests(results(spark, root))


def backfill_owners(spark: SparkSession, root: str) -> DataFrame:
    """The fact table with one real owner per multi-owner test."""
    return owners.backfill_owners(results(spark, root))
