"""Properties of the ranking and history views: results do not depend on how
the fact table is partitioned, one more failure never lowers a score, and the
timeline has one row per test and indexed commit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import scale_dir
from greenboard.operators import durations, history, ranking
from greenboard.operators.window import normalized, results_in_window
from greenboard.sources.commits import DEFAULT_LAST_N, index_commits
from greenboard.sources.tables import TEST_RESULT_COLUMNS, read_table


def _inputs(spark, scale):
    folder = scale_dir(scale)
    return read_table(spark, folder, "test_result"), index_commits(read_table(spark, folder, "commit_feed"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_results_do_not_depend_on_partitioning(spark, scale):
    results, commits = _inputs(spark, scale)
    views = {
        "rank": lambda rc: ranking.rank_tests(rc),
        "pct": lambda rc: durations.duration_percentiles(rc),
        "rates": lambda rc: history.failure_rates(rc),
    }
    for name, view in views.items():
        outs = []
        for parts in (1, 5, 13):
            shuffled = results.repartition(parts, F.rand(seed=parts))
            outs.append(_rows(view(normalized(results_in_window(shuffled, commits)))))
        assert outs[0] == outs[1] == outs[2], name


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_one_more_failure_never_lowers_a_score(spark, scale):
    results, commits = _inputs(spark, scale)
    rc = normalized(results_in_window(results, commits))
    before = {r["test_name"]: r["score"] for r in ranking.priority_scores(ranking.recency_weights(rc)).collect()}
    # Add one FAILED run (a copy of an existing row, made up for the test) to
    # a few tests on commits at different positions.
    picked = rc.select("test_name", "sha", "idx").distinct().orderBy("test_name", "idx").limit(7).collect()
    extra = results.join(
        spark.createDataFrame([(p["test_name"], p["sha"]) for p in picked], "test_name string, sha string"),
        ["test_name", "sha"], "left_semi").dropDuplicates(["test_name", "sha"]) \
        .withColumn("status", F.lit("FAILED")).select(*TEST_RESULT_COLUMNS)
    rc2 = normalized(results_in_window(results.unionByName(extra), commits))
    after = {r["test_name"]: r["score"] for r in ranking.priority_scores(ranking.recency_weights(rc2)).collect()}
    for name, score in before.items():
        assert after[name] >= score
    for p in picked:
        assert after[p["test_name"]] > before.get(p["test_name"], 0.0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_timeline_has_a_row_per_test_and_indexed_commit(spark, scale):
    results, commits = _inputs(spark, scale)
    rc = normalized(results_in_window(results, commits))
    timeline = history.commit_timeline(rc, commits)
    n_tests = rc.select("test_name").distinct().count()
    n_commits = commits.count()
    assert n_commits == DEFAULT_LAST_N
    assert timeline.count() == n_tests * n_commits
    assert timeline.select("test_name", "idx").distinct().count() == n_tests * n_commits
    # "Did not run" stays null in all three counts, never zero.
    ran = rc.select("test_name", "idx").distinct().count()
    assert timeline.where(F.col("num_failed").isNotNull()).count() == ran
    assert timeline.where(F.col("num_failed").isNull() & (F.col("num_passed").isNotNull()
                                                          | F.col("num_flaky").isNotNull())).count() == 0
