"""Named jobs for green rates and pass rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenboard.operators import durations, rates
from greenboard.plans.common import commits, window_results


def green_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of indexed commits whose non-staging results have no failure."""
    return rates.green_rate(window_results(spark, root))


def strict_green_rate(spark: SparkSession, root: str) -> DataFrame:
    """Green rate without staging, labelled-flaky and Windows results."""
    return rates.strict_green_rate(window_results(spark, root))


def headline_stats(spark: SparkSession, root: str) -> DataFrame:
    """Both headline green rates with goal and verdict."""
    return rates.headline_stats(window_results(spark, root))


def owner_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per owner commit pass rate, overall and strict."""
    return rates.owner_pass_rates(window_results(spark, root))


def owner_pass_table(spark: SparkSession, root: str) -> DataFrame:
    """Owner pass rates as truncated percentage cells."""
    return rates.owner_pass_table(rates.owner_pass_rates(window_results(spark, root)))


def owner_pass_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Owners ranked worst first by commit pass rate without Windows."""
    return rates.owner_pass_ranking(window_results(spark, root))


def test_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    """Tests ranked worst first by commit pass rate."""
    return rates.test_pass_rates(window_results(spark, root))


def low_pass_test_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of tests with a row-level pass ratio below 95 percent."""
    return rates.low_pass_test_count(window_results(spark, root))


def duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact run-time percentiles per test over recent commits."""
    return durations.duration_percentiles(window_results(spark, root))


def duration_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based run-time percentiles per test over recent commits."""
    return durations.duration_percentiles_approx(window_results(spark, root))


def green_rate_series(spark: SparkSession, root: str) -> DataFrame:
    """Per indexed commit, whether it is green and strictly green."""
    return rates.green_rate_series(window_results(spark, root), commits(spark, root))
