"""Run-time statistics per test over recent commits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenboard.operators.ordering import exact_percentiles

PERCENTILE_WINDOW = 51     # idx <= 50
APPROX_ACCURACY = 10_000   # rank error about n / accuracy


def duration_percentiles(rc: DataFrame, window: int = PERCENTILE_WINDOW,
                         tests: DataFrame | None = None) -> DataFrame:
    """Per distinct RC test: exact p0, p50 and p90 of test_duration_s over
    rows with idx < window, linearly interpolated; 0, 0, 0 with no such rows.
    `tests` may give the distinct RC test names when they are already at
    hand (for example from the status cells), saving a pass over RC.

    Computed with a distributed sort, so a test with a huge history is never
    gathered into one task."""
    if tests is None:
        tests = rc.select("test_name").distinct()
    recent = rc.where(F.col("idx") < window).select("test_name", "test_duration_s")
    pct = exact_percentiles(recent, "test_name", "test_duration_s", [0.0, 0.5, 0.9])
    out = tests.join(pct, on="test_name", how="left")
    return out.select(
        "test_name",
        F.coalesce(F.col("q_0"), F.lit(0.0)).alias("p0"),
        F.coalesce(F.col("q_1"), F.lit(0.0)).alias("p50"),
        F.coalesce(F.col("q_2"), F.lit(0.0)).alias("p90"),
    )


def duration_percentiles_approx(rc: DataFrame, window: int = PERCENTILE_WINDOW,
                                accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per test with rows at idx < window: exact row count and approximate
    p50 / p90 from a mergeable quantile sketch (bounded memory per group,
    merged map-side), for histories too large for exact ranks."""
    recent = rc.where(F.col("idx") < window)
    agg = recent.groupBy("test_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("test_duration_s", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("test_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
