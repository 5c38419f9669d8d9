"""Green rates: how often a commit, an owner's commits or a test's commits
have no failed result.

Every rate is a two-level aggregate: first per commit (and owner or test),
then over those groups. The first level is a partial/final hash aggregate on
a key that includes the commit, so hot tests or owners are split by commit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenboard.functions.status import FAILED
from greenboard.operators.ordering import rank_rows

GOAL_PCT = 20.0
GREEN_KEY = "Master Green (past 100 commits)"
STRICT_GREEN_KEY = "Master Green (without window + flaky tests)"
PASS_RATE_KEY = "Pass Rate"
STRICT_PASS_RATE_KEY = "Pass Rate (No Windows, Flaky)"
RATE_WINDOW = 101          # idx <= 100
LOW_PASS_RATIO = 0.95


def _is_windows() -> Column:
    return F.coalesce(F.lower(F.col("os")) == F.lit("windows"), F.lit(False))


def _is_flaky_labeled() -> Column:
    return F.coalesce(F.col("is_labeled_flaky"), F.lit(False))


def _is_staging() -> Column:
    return F.coalesce(F.col("is_staging_test"), F.lit(False))


def _is_failed() -> Column:
    return F.col("status") == F.lit(FAILED)


def commit_health(rc: DataFrame) -> DataFrame:
    """Per commit: row and failure counts for the headline rate (staging
    left out) and the strict rate (also labelled-flaky and Windows left out)."""
    headline = ~_is_staging()
    strict = headline & ~_is_flaky_labeled() & ~_is_windows()
    return rc.groupBy("sha").agg(
        F.count_if(headline).alias("rows"),
        F.count_if(headline & _is_failed()).alias("failed"),
        F.count_if(strict).alias("strict_rows"),
        F.count_if(strict & _is_failed()).alias("strict_failed"),
    )


def _rate(rows: str, failed: str) -> list[Column]:
    n_commits = F.count_if(F.col(rows) > 0)
    n_green = F.count_if((F.col(rows) > 0) & (F.col(failed) == 0))
    return [n_commits, n_green]


def _pct(n_green: Column, n_commits: Column) -> Column:
    return F.try_divide(n_green.cast("double") * F.lit(100.0), n_commits.cast("double"))


def green_rate(rc: DataFrame) -> DataFrame:
    """Share of indexed commits whose non-staging results have no failure."""
    n_commits, n_green = _rate("rows", "failed")
    out = commit_health(rc).agg(n_commits.alias("n_commits"), n_green.alias("n_green"))
    return out.select("n_commits", "n_green", _pct(F.col("n_green"), F.col("n_commits")).alias("pct"))


def strict_green_rate(rc: DataFrame) -> DataFrame:
    """Green rate once staging, labelled-flaky and Windows rows are left out."""
    n_commits, n_green = _rate("strict_rows", "strict_failed")
    out = commit_health(rc).agg(n_commits.alias("n_commits"), n_green.alias("n_green"))
    return out.select("n_commits", "n_green", _pct(F.col("n_green"), F.col("n_commits")).alias("pct"))


def headline_stats(rc: DataFrame, goal: float = GOAL_PCT) -> DataFrame:
    """Both headline figures from one pass, as two rows with goal and verdict."""
    g_commits, g_green = _rate("rows", "failed")
    s_commits, s_green = _rate("strict_rows", "strict_failed")
    agg = commit_health(rc).agg(
        _pct(g_green, g_commits).alias("g"), _pct(s_green, s_commits).alias("s"))
    stats = F.array(
        F.struct(F.lit(GREEN_KEY).alias("key"), F.col("g").alias("value")),
        F.struct(F.lit(STRICT_GREEN_KEY).alias("key"), F.col("s").alias("value")),
    )
    rows = agg.select(F.inline(stats))
    return rows.select(
        "key", F.lit("%").alias("unit"), "value",
        F.lit(float(goal)).alias("desired_value"),
        (F.col("value") >= F.lit(float(goal))).alias("goal_met"),
    )


def owner_pass_rates(rc: DataFrame, window: int = RATE_WINDOW) -> DataFrame:
    """Per owner: share of its commits without a FAILED row, and the strict
    share without Windows and labelled-flaky rows (null when none remain).
    Staging rows stay in both."""
    rows = rc.where(F.col("idx") < window)
    strict = ~_is_windows() & ~_is_flaky_labeled()
    per_commit = rows.groupBy("owner", "sha").agg(
        F.count_if(_is_failed()).alias("failed"),
        F.count_if(strict).alias("strict_rows"),
        F.count_if(strict & _is_failed()).alias("strict_failed"),
    )
    out = per_commit.groupBy("owner").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("failed") == 0).alias("g"),
        F.count_if(F.col("strict_rows") > 0).alias("sn"),
        F.count_if((F.col("strict_rows") > 0) & (F.col("strict_failed") == 0)).alias("sg"),
    )
    return out.select(
        "owner",
        F.try_divide(F.col("g").cast("double"), F.col("n").cast("double")).alias("rate"),
        F.try_divide(F.col("sg").cast("double"), F.col("sn").cast("double")).alias("strict_rate"),
    )


def _percent_cell(rate: Column) -> Column:
    return F.concat(F.floor(rate * F.lit(100.0)).cast("bigint").cast("string"), F.lit("%"))


def owner_pass_table(rates: DataFrame) -> DataFrame:
    """Owner rates as truncated percentage cells, one row per (key, owner).
    An owner without a strict rate has no strict cell."""
    cells = F.array(
        F.struct(F.lit(PASS_RATE_KEY).alias("key"), F.col("rate").alias("r")),
        F.struct(F.lit(STRICT_PASS_RATE_KEY).alias("key"), F.col("strict_rate").alias("r")),
    )
    long = rates.select("owner", F.inline(cells)).where(F.col("r").isNotNull())
    return long.select("key", "owner", _percent_cell(F.col("r")).alias("cell"))


def owner_pass_ranking(rc: DataFrame, window: int = RATE_WINDOW) -> DataFrame:
    """Owners by share of recent commits without failures (Windows rows left
    out), worst first."""
    rows = rc.where((F.col("idx") < window) & ~_is_windows())
    per_commit = rows.groupBy("owner", "sha").agg(F.count_if(_is_failed()).alias("failed"))
    rates = per_commit.groupBy("owner").agg(
        (F.count_if(F.col("failed") == 0).cast("double") / F.count(F.lit(1)).cast("double")).alias("rate"))
    ranked = rank_rows(rates, [F.col("rate").asc(), F.col("owner").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "owner", "rate")


def test_pass_rates(rc: DataFrame, window: int = RATE_WINDOW) -> DataFrame:
    """Tests by share of recent commits where they did not fail, worst first."""
    rows = rc.where(F.col("idx") < window)
    per_commit = rows.groupBy("test_name", "sha").agg(F.count_if(_is_failed()).alias("failed"))
    rates = per_commit.groupBy("test_name").agg(
        (F.count_if(F.col("failed") == 0).cast("double") / F.count(F.lit(1)).cast("double")).alias("rate"))
    ranked = rank_rows(rates, [F.col("rate").asc(), F.col("test_name").asc()])
    return ranked.select("rank", "test_name", "rate")


def low_pass_test_count(rc: DataFrame, threshold: float = LOW_PASS_RATIO) -> DataFrame:
    """Number of tests whose row-level pass ratio 1 − failed/all is below
    `threshold` (rows, not commits)."""
    per_test = rc.groupBy("test_name").agg(
        (F.lit(1.0) - F.count_if(_is_failed()).cast("double") / F.count(F.lit(1)).cast("double")).alias("ratio"))
    return per_test.agg(F.count_if(F.col("ratio") < F.lit(threshold)).alias("n"))


def green_rate_series(rc: DataFrame, commits: DataFrame) -> DataFrame:
    """Per indexed commit whether it is green and strictly green: the series
    behind the headline rates. Null where no result counts."""
    health = commit_health(rc)

    def green(rows: str, failed: str) -> Column:
        return F.when(F.col(rows) > 0, F.col(failed) == 0)

    return commits.select("idx", "sha").join(health, "sha", "left").select(
        "idx", "sha", green("rows", "failed").alias("green"), green("strict_rows", "strict_failed").alias("strict_green"))
