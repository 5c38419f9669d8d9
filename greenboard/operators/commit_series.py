"""Figures that follow each test from commit to commit.

A commit's `age_rank` counts from the oldest commit (0), so it stays the same
when newer commits arrive. Results are first summed up per test and commit.
Every look-back window is then a sum over these summaries, so old results are
never read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenboard.operators.alerts import FAILING_WINDOW, FLAKY_WINDOW, failing_from_counts, flaky_from_counts
from greenboard.operators.ranking import priority_scores, recency_weights_from_cells
from greenboard.sources.commits import DEFAULT_LAST_N

#: Commits whose run times make up a test's typical run time.
DURATION_WINDOW = 51
#: Size of the run-time sketches: ranks are off by about 0.2 percent.
SKETCH_SIZE = 2000


def rankings(cells: DataFrame, first: int, last: int, earlier: DataFrame, window: int = DEFAULT_LAST_N) -> DataFrame:
    """The test ranking as it stood at each commit from `first` to `last`, over
    that commit and the `window` - 1 before it. `cells` are the status counts
    (`history.status_counts`) per test_name and age_rank of all these commits,
    `earlier` the rankings so far. `previous_rank` is the rank at the commit before."""
    bad = cells.where(F.col("num_failed") + F.col("num_flaky") + F.col("num_slow") > 0)
    seen_at = F.sequence(F.greatest("age_rank", F.lit(first)), F.least(F.col("age_rank") + window - 1, F.lit(last)))
    seen = bad.where(F.col("age_rank") + window > first).withColumn("at", F.explode(seen_at)) \
        .withColumn("idx", F.col("at") - F.col("age_rank"))
    scores = priority_scores(recency_weights_from_cells(seen, by=["at"])).select("at", "test_name", "score")
    by_score = Window.partitionBy("at").orderBy(F.desc("score"), "test_name")
    ranked = scores.withColumn("rank", F.row_number().over(by_score).cast("bigint"))
    before = earlier.where(F.col("age_rank") == first - 1).select(F.col("age_rank").alias("at"), "test_name", "score", "rank")
    steps = Window.partitionBy("test_name").orderBy("at")
    previous = F.when(F.lag("at").over(steps) == F.col("at") - 1, F.lag("rank").over(steps))
    return ranked.unionByName(before).withColumn("previous_rank", previous).where(F.col("at") >= first) \
        .select(F.col("at").alias("age_rank"), "rank", "test_name", "score", "previous_rank")


def duration_sketches(rc: DataFrame) -> DataFrame:
    """Per test_name and age_rank: number of results and a sketch of their run times."""
    return rc.groupBy("test_name", "age_rank").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("test_duration_s", F.lit(SKETCH_SIZE)).alias("sketch"))


def duration_trends(cells: DataFrame, first: int, window: int = DURATION_WINDOW) -> DataFrame:
    """For each commit from `first` on and each test that ran there: its number
    of results at that commit and the `window` - 1 before it, and their median
    and 90th percentile by merged sketches (`duration_sketches`). A task holds
    one test's sketches of a window at a time."""
    recent = Window.partitionBy("test_name").orderBy("age_rank").rangeBetween(1 - window, 0)
    merged = cells.select("test_name", "age_rank", F.sum("n").over(recent).alias("n"),
                          F.kll_merge_agg_double("sketch").over(recent).alias("sketch")).where(F.col("age_rank") >= first)
    quantiles = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.5), F.lit(0.9)))
    return merged.withColumn("q", quantiles) \
        .select("age_rank", "test_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def alerts_at_commits(cells: DataFrame, first: int, last: int) -> DataFrame:
    """The tests on alert at each commit from `first` to `last`, with the alert's
    kind and number of failed runs. `cells` (test_name, age_rank, num_failed)
    reach back over the longest alert window."""
    def within(window: int) -> DataFrame:
        at = F.sequence(F.greatest("age_rank", F.lit(first)), F.least(F.col("age_rank") + window - 1, F.lit(last)))
        return cells.where((F.col("num_failed") > 0) & (F.col("age_rank") + window > first)).withColumn("at", F.explode(at)) \
            .groupBy(F.col("at").alias("age_rank"), "test_name") \
            .agg(F.sum("num_failed").alias("failed_count"), (F.col("at") - F.max("age_rank")).alias("most_recent_failure"))

    kinds = {"failing": failing_from_counts(within(FAILING_WINDOW)), "flaky": flaky_from_counts(within(FLAKY_WINDOW))}
    return reduce(DataFrame.union, [rows.select("age_rank", F.lit(kind).alias("kind"), "test_name", "failed_count")
                                    for kind, rows in kinds.items()])


def alert_episodes(alerts: DataFrame, commits: DataFrame, runs: DataFrame) -> DataFrame:
    """Unbroken series of commits at which a test is on alert (`alerts_at_commits`),
    with the commits that raised and cleared the alert and the first alert run
    that could report it in between. `commits` has pos, sha, age_rank and
    unix_time of every commit."""
    steps = Window.partitionBy("kind", "test_name").orderBy("age_rank")
    episodes = alerts.withColumn("series", F.col("age_rank") - F.row_number().over(steps)).groupBy("kind", "test_name", "series") \
        .agg(F.min("age_rank").alias("raised"), (F.max("age_rank") + 1).alias("cleared"), F.count("*").alias("n_commits"),
             F.max("failed_count").alias("peak_failed_count"))
    time = F.timestamp_seconds("unix_time")
    raised = commits.select(F.col("age_rank").alias("raised"), F.col("pos").alias("raised_pos"), F.col("sha").alias("raised_sha"),
                            time.alias("raised_at"))
    cleared = commits.select(F.col("age_rank").alias("cleared"), F.col("sha").alias("cleared_sha"), time.alias("cleared_at"))
    raised = raised.join(next_runs(raised.select("raised_at").distinct(), runs), "raised_at", "left")
    return episodes.join(raised, "raised").join(cleared, "cleared", "left") \
        .withColumn("next_run", F.get(F.filter("next_runs", lambda r: r["channel"] == F.col("kind")), F.lit(0))["as_of"]) \
        .select("kind", "test_name", "raised_pos", "raised_sha", "cleared_sha", "n_commits", "peak_failed_count",
                F.when(F.col("cleared_at").isNull() | (F.col("next_run") <= F.col("cleared_at")), F.col("next_run")).alias("reported_at"))


def next_runs(times: DataFrame, runs: DataFrame) -> DataFrame:
    """For each of the distinct times `raised_at`, the first alert run after it
    in every channel, as a list `next_runs` (channel, as_of).

    Runs of the same day are compared one by one; of later days only the first
    run counts, so a long history is never sorted in one task."""
    day = lambda c: F.unix_date(F.to_date(c))
    runs = runs.where("as_of is not null").select("channel", "as_of", day("as_of").alias("day")).distinct()
    later = Window.partitionBy("channel").orderBy("day")  # a row per day
    days = runs.groupBy("channel", "day").agg(F.min("as_of").alias("as_of")) \
        .withColumn("before", F.coalesce(F.lag("day").over(later), F.lit(-2 ** 31)))
    times = times.withColumn("day", day("raised_at"))
    same_day = times.join(runs, "day").where("as_of > raised_at").select("raised_at", "channel", "as_of")
    next_day = times.alias("t").join(days.alias("d"), F.expr("d.before <= t.day AND t.day < d.day")) \
        .select("raised_at", "channel", "as_of")
    return same_day.union(next_day).groupBy("raised_at", "channel").agg(F.min("as_of").alias("as_of")) \
        .groupBy("raised_at").agg(F.collect_list(F.struct("channel", "as_of")).alias("next_runs"))
