"""Per-test labels and owners over the whole fact table (no commit window)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenboard.functions.text import is_unknown_owner
from greenboard.sources.tables import TEST_RESULT_COLUMNS


def labeled_flaky(results: DataFrame) -> DataFrame:
    """Per test: true if any row is labelled flaky (nulls ignored)."""
    return results.groupBy("test_name").agg(F.bool_or("is_labeled_flaky").alias("is_labeled_flaky"))


def test_owners(results: DataFrame) -> DataFrame:
    """Per test: the smallest non-null owner by code point (may be 'unknown').

    The smallest text needs a sort, so only distinct pairs get there."""
    return results.select("test_name", "owner").distinct().groupBy("test_name").agg(F.min("owner").alias("owner"))


def test_labels(results: DataFrame) -> DataFrame:
    """Per test, in one pass over the fact table: `labeled_flaky` and the
    `test_owners` owner of the rows as given."""
    return results.select("test_name", "owner", "is_labeled_flaky").distinct().groupBy("test_name").agg(
        F.bool_or("is_labeled_flaky").alias("is_labeled_flaky"), F.min("owner").alias("owner"))


def all_owners(results: DataFrame) -> DataFrame:
    """Distinct non-null owners, exact text."""
    return results.select("owner").where(F.col("owner").isNotNull()).distinct()


def unowned_tests(results: DataFrame) -> DataFrame:
    """Rows whose owner is 'unknown' in any letter case; repeats kept."""
    return results.where(is_unknown_owner(F.col("owner"))).select("test_name")


def backfill_owners(results: DataFrame) -> DataFrame:
    """Give every row of a test with several distinct owners one real owner:
    the smallest owner that is not 'unknown' in any case. Idempotent.

    Only tests that change are joined back; the per-test table is one row per
    such test, and AQE turns the join into a broadcast when it is small or
    splits the partition of a hot test when it is not."""
    per_test = results.select("test_name", "owner").distinct().groupBy("test_name").agg(
        F.count_distinct("owner").alias("_n_owners"),
        F.min(F.when(~is_unknown_owner(F.col("owner")), F.col("owner"))).alias("_real_owner"),
    )
    changes = per_test.where((F.col("_n_owners") > 1) & F.col("_real_owner").isNotNull()) \
        .select("test_name", "_real_owner")
    joined = results.join(changes, on="test_name", how="left")
    return joined.select(
        *[F.coalesce(F.col("_real_owner"), F.col("owner")).alias("owner") if c == "owner"
          else F.col(c) for c in TEST_RESULT_COLUMNS])
