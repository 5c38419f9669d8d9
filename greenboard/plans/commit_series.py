"""Named jobs that keep a lasting series per commit and add to it as commits arrive.

A series' folder holds the commits taken in, the series itself, and the
summaries of the newest commits, which the next step needs. All change together,
so a step that stops midway can be repeated; one that has run adds nothing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greenboard.operators import commit_series, history
from greenboard.plans.common import of_commits, results
from greenboard.sources import tables, versions
from greenboard.functions.status import FAILED
from greenboard.operators.alerts import FLAKY_WINDOW
from greenboard.sources.commits import DEFAULT_LAST_N, parse_commits

COMMITS_DDL = "pos bigint, sha string, age_rank int"
COUNTS_DDL = ("test_name string, age_rank int, num_failed bigint, num_flaky bigint, num_passed bigint, num_slow bigint, "
              "num_green_flaky bigint")
RANKING_DDL = "age_rank int, rank bigint, test_name string, score double, previous_rank bigint"
SKETCHES_DDL = "test_name string, age_rank int, n bigint, sketch binary"
TREND_DDL = "age_rank int, test_name string, n bigint, p50 double, p90 double"
FAILURES_DDL = "test_name string, age_rank int, num_failed bigint"
ALERTS_DDL = "age_rank int, kind string, test_name string, failed_count bigint"
#: Steps in which the jobs take in a whole commit feed.
STEPS = 3


def _add_commits(spark: SparkSession, folder: str, commits: DataFrame, rows: DataFrame, window: int, cells_ddl: str,
                 series_ddl: str, summed_up: Callable[[DataFrame], DataFrame],
                 follow: Callable[[DataFrame, int, int, DataFrame], DataFrame]) -> None:
    """Add `commits` (pos, sha), which are newer than those taken in before, to
    the series in `folder`. Only their own results are read from `rows`."""
    known = versions.read_version(spark, folder, "commits", COMMITS_DDL)
    new = commits.join(known, "pos", "left_anti")
    first, (n_new,) = known.count(), new.agg(F.count("*")).first()
    if not n_new:
        return
    place = F.row_number().over(Window.orderBy(F.desc("pos"))) - 1 + first  # a row per commit of the step
    new = tables.materialize(new.select("pos", "sha", place.cast("int").alias("age_rank")), spark, "new_commits")
    new_cells = summed_up(of_commits(rows, new).join(new.select("sha", "age_rank"), "sha"))
    carried = versions.read_version(spark, folder, "cells", cells_ddl).where(F.col("age_rank") > first - window)
    cells = versions.write_part(carried.unionByName(new_cells), folder, "cells")
    parts = versions.current_version(spark, folder)[1]
    earlier = versions.read_parts(spark, parts.get("series", [])[-1:], series_ddl)
    added = follow(versions.read_parts(spark, [cells], cells_ddl), first, first + n_new - 1, earlier)
    versions.publish(spark, folder, {
        "commits": [*parts.get("commits", []), versions.write_part(new, folder, "commits")], "cells": [cells],
        "series": [*parts.get("series", []), versions.write_part(added, folder, f"series/{first:09d}")]})


def _in_steps(spark: SparkSession, root: str, add: Callable[[DataFrame], None]) -> None:
    """Call `add` with the oldest commits of the feed first, in STEPS steps."""
    feed = tables.read_table(spark, root, "commit_feed").select("pos", "sha")
    step = F.ntile(STEPS).over(Window.orderBy(F.desc("pos")))  # a row per commit
    feed = tables.materialize(feed.withColumn("step", step), spark, "commit_steps")
    for number in range(1, STEPS + 1):
        add(feed.where(F.col("step") == number).select("pos", "sha"))


def _series(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    commits = versions.read_version(spark, folder, "commits", COMMITS_DDL)
    return versions.read_version(spark, folder, "series", ddl).join(commits, "age_rank")


def add_rankings(spark: SparkSession, folder: str, commits: DataFrame, rows: DataFrame) -> None:
    """Add the ranking at each of the new `commits` to the history in `folder`."""
    def counts(rc: DataFrame) -> DataFrame:
        return history.status_counts(rc.withColumnRenamed("age_rank", "idx")).withColumnRenamed("idx", "age_rank")

    _add_commits(spark, folder, commits, rows, DEFAULT_LAST_N, COUNTS_DDL, RANKING_DDL, counts, commit_series.rankings)


def ranking_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The test ranking as it stood at every commit, with each test's rank at
    the commit before, from the history in `folder` (a new one if not given)."""
    folder = folder or tables.new_work_dir(spark, "ranking_history")
    _in_steps(spark, root, lambda commits: add_rankings(spark, folder, commits, results(spark, root)))
    return _series(spark, folder, RANKING_DDL).select("pos", "sha", "rank", "test_name", "score", "previous_rank")


def add_duration_trends(spark: SparkSession, folder: str, commits: DataFrame, rows: DataFrame) -> None:
    """Add the typical run times at each of the new `commits` to the series in `folder`."""
    _add_commits(spark, folder, commits, rows, commit_series.DURATION_WINDOW, SKETCHES_DDL, TREND_DDL,
                 commit_series.duration_sketches, lambda cells, first, *_: commit_series.duration_trends(cells, first))


def duration_trend(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per commit and test that ran there, its median and 90th percentile run
    time over recent commits, from the series in `folder` (a new one if not given)."""
    folder = folder or tables.new_work_dir(spark, "duration_trend")
    _in_steps(spark, root, lambda commits: add_duration_trends(spark, folder, commits, results(spark, root)))
    return _series(spark, folder, TREND_DDL).select("pos", "sha", "test_name", "n", "p50", "p90")


def add_alerts(spark: SparkSession, folder: str, commits: DataFrame, rows: DataFrame) -> None:
    """Add the tests on alert at each of the new `commits` to the series in
    `folder`. Failure counts are kept for the longest alert window only."""
    def failures(rc: DataFrame) -> DataFrame:
        return rc.where(F.col("status") == FAILED).groupBy("test_name", "age_rank").agg(F.count("*").alias("num_failed"))

    _add_commits(spark, folder, commits, rows, FLAKY_WINDOW, FAILURES_DDL, ALERTS_DDL, failures,
                 lambda cells, first, last, _: commit_series.alerts_at_commits(cells, first, last))


def alert_episodes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """When each test went on alert, when the alert was cleared, and when an
    alert run first reported it, from the series in `folder` (a new one if not given)."""
    folder = folder or tables.new_work_dir(spark, "alert_episodes")
    _in_steps(spark, root, lambda commits: add_alerts(spark, folder, commits, results(spark, root)))
    times = parse_commits(tables.read_table(spark, root, "commit_feed")).select("pos", F.col("unix_time_s").alias("unix_time"))
    commits = versions.read_version(spark, folder, "commits", COMMITS_DDL).join(times, "pos")
    return commit_series.alert_episodes(versions.read_version(spark, folder, "series", ALERTS_DDL), commits,
                                        tables.read_table(spark, root, "alert_runs"))
