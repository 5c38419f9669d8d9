"""Named jobs for the test ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenboard.operators import ranking
from greenboard.operators.window import results_in_window as _results_in_window
from greenboard.plans.common import commits, window_results, window_source


def results_in_window(spark: SparkSession, root: str) -> DataFrame:
    """Every result of an indexed commit with idx, commit time and message."""
    index = commits(spark, root)
    return _results_in_window(window_source(spark, root, index), index)


def recency_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per test recency-weighted failed / flaky / slow / green-flaky / recent sums."""
    return ranking.recency_weights(window_results(spark, root))


def priority_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per test priority score with its weight components."""
    return ranking.priority_scores(ranking.recency_weights(window_results(spark, root)))


def rank_tests(spark: SparkSession, root: str) -> DataFrame:
    """Tests ranked by priority score: which to fix first."""
    return ranking.rank_tests(window_results(spark, root))
