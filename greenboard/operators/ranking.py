"""Which tests to fix first: recency-weighted failure priority.

A result at commit position idx weighs (100 − idx), so newer commits count
more. All five weights come out of one grouped aggregation over RC, which
Spark runs as a partial (map-side) aggregate followed by a final aggregate,
so a test holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenboard.functions.status import FAILED, FLAKY, PASSED
from greenboard.functions.text import is_release_test
from greenboard.operators.history import SLOW_SECONDS
from greenboard.operators.ordering import rank_rows

WEIGHT_HORIZON = 100      # weight of a result is HORIZON - idx
RECENT_HORIZON = 10       # 'recent' failures: idx < 10, weight 10 - idx


def _weights(df: DataFrame, failed: Column, flaky: Column, slow: Column,
             green_flaky: Column, by: Sequence[str] = ()) -> DataFrame:
    """Per test (and `by`): sums of count × (HORIZON − idx) for each kind of count, and
    of failed × (RECENT − idx) over idx < RECENT. `df` has test_name, idx and
    the counts (per row 0 / 1 indicators, or per-cell counts)."""
    rows = df.where(F.col("idx") < WEIGHT_HORIZON)
    w = F.lit(WEIGHT_HORIZON) - F.col("idx")
    recent_w = F.when(F.col("idx") < RECENT_HORIZON, F.lit(RECENT_HORIZON) - F.col("idx")).otherwise(F.lit(0))

    def wsum(n: Column, weight: Column = w) -> Column:
        return F.coalesce(F.sum(n * weight), F.lit(0)).cast("bigint")

    return rows.groupBy(*by, "test_name").agg(
        wsum(failed).alias("failed"),
        wsum(flaky).alias("flaky"),
        wsum(slow).alias("slow"),
        wsum(failed, recent_w).alias("recent"),
        wsum(green_flaky).alias("green_flaky"),
    )


def recency_weights(rc: DataFrame) -> DataFrame:
    """Per test: failed, flaky, slow, recent and green_flaky weight sums."""
    status = F.col("status")

    def one(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    return _weights(
        rc, one(status == FAILED), one(status == FLAKY),
        one((status == PASSED) & (F.col("test_duration_s") > SLOW_SECONDS)),
        one((status == PASSED) & (F.col("is_labeled_flaky") == F.lit(True))),
    ).select("test_name", "failed", "flaky", "slow", "recent", "green_flaky")


def recency_weights_from_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """`recency_weights` from precomputed `history.status_counts` cells, also
    for each value of the columns `by`."""
    return _weights(cells, F.col("num_failed"), F.col("num_flaky"), F.col("num_slow"),
                    F.col("num_green_flaky"), by).select(
        *by, "test_name", "failed", "flaky", "slow", "recent", "green_flaky")


def score_expr(recent, failed, flaky, slow, test_name):
    """score = 1e6·recent + 1000·failed·[release test] + failed + 0.1·flaky
    + 0.001·slow, summed exactly in integer thousandths and divided once."""
    release = F.when(is_release_test(test_name), F.lit(1)).otherwise(F.lit(0))
    milli = (recent * F.lit(1_000_000_000) + failed * release * F.lit(1_000_000)
             + failed * F.lit(1000) + flaky * F.lit(100) + slow)
    return milli.cast("double") / F.lit(1000.0)


def priority_scores(weights: DataFrame) -> DataFrame:
    """Per test with any failed, flaky or slow weight: its components and score."""
    components = ["test_name", "recent", "failed", "flaky", "slow", "green_flaky"]
    scored = weights.where(F.col("failed") + F.col("flaky") + F.col("slow") > 0)
    return scored.select(
        *[c for c in weights.columns if c not in components], *components,
        score_expr(F.col("recent"), F.col("failed"), F.col("flaky"), F.col("slow"),
                   F.col("test_name")).alias("score"),
    )


def rank_from_weights(weights: DataFrame) -> DataFrame:
    """Tests ranked 1.. by score descending, ties by test_name."""
    scores = priority_scores(weights).select("test_name", "score")
    ranked = rank_rows(scores, [F.col("score").desc(), F.col("test_name").asc()])
    return ranked.select("rank", "test_name", "score")


def rank_tests(rc: DataFrame) -> DataFrame:
    """Tests ranked 1.. by score descending, ties by test_name."""
    return rank_from_weights(recency_weights(rc))
