"""Ranking: recency weights, priority scores and the ranked list."""

import pytest
from pyspark.sql import Row

from table_checks import check_against_sql, scale_dir
from greenboard.operators import reference_sql
from greenboard.operators.ranking import priority_scores, rank_tests, recency_weights
from greenboard.operators.window import normalized, results_in_window
from greenboard.plans import ranking as plans
from greenboard.sources.tables import TEST_RESULT_DDL

# A small worked example: twelve commits c0..c11 (idx 0..11); zz is not indexed.
EXAMPLE = [
    ("linux://a", "FAILED", "linux", "c0", 10.0, False, "core", False),
    ("linux://a", "FAILED", "linux", "c0", 20.0, False, "core", False),
    ("linux://a", "FAILED", "linux", "c1", 30.0, False, "core", False),
    ("linux://a", "FLAKY", "linux", "c1", 40.0, False, "core", False),
    ("linux://a", "PASSED", "linux", "c2", 100.0, False, "core", False),
    ("windows://b", "FAILED", "windows", "c2", 5.0, False, "data", False),
    ("windows://b", "PASSED", "windows", "c3", 5.0, False, "unknown", False),
    ("linux://c", "PASSED", "linux", "c3", 601.0, True, "data", False),
    ("linux://c", "PASSED", "linux", "c4", 600.0, True, "data", False),
    ("linux://d (staging)", "FAILED", "linux", "c4", 1.0, False, "serve", True),
    (":release://e", "FAILED", "", "c10", 50.0, False, "serve", False),
    ("linux://f", "FAILED", "linux", "zz", 1.0, False, "infra", False),
]


def example_frames(spark):
    rows = [(n, s, "env", os_, "url", "job", sha, d, fl, o, st)
            for (n, s, os_, sha, d, fl, o, st) in EXAMPLE]
    r = spark.createDataFrame(rows, TEST_RESULT_DDL)
    c = spark.createDataFrame(
        [(f"c{i}", 1_700_000_000 - i * 3600, i, f"msg {i}", f"u{i}", "") for i in range(12)],
        "sha string, unix_time bigint, idx int, message string, url string, avatar_url string")
    return r, c


def test_worked_example_scores(spark):
    r, c = example_frames(spark)
    rc = normalized(results_in_window(r, c))
    got = {row.test_name: row.score for row in rank_tests(rc).collect()}
    assert got == pytest.approx({
        "linux://a": 29_000_308.9, "windows://b": 8_000_098.0,
        "linux://d (staging)": 6_000_096.0, ":release://e": 90_090.0, "linux://c": 0.097})
    ranks = [row.test_name for row in rank_tests(rc).orderBy("rank").collect()]
    assert ranks == ["linux://a", "windows://b", "linux://d (staging)", ":release://e", "linux://c"]


def test_weights_include_green_flaky(spark):
    r, c = example_frames(spark)
    w = {row.test_name: row for row in recency_weights(normalized(results_in_window(r, c))).collect()}
    assert w["linux://c"].green_flaky == 100 - 3 + 100 - 4
    assert w["linux://c"].slow == 97  # exactly 600 s is not slow
    assert w["linux://a"].recent == 10 + 10 + 9


def test_unscored_tests_are_left_out(spark):
    r, c = example_frames(spark)
    only_pass = r.where("status = 'PASSED' AND test_duration_s < 600")
    out = priority_scores(recency_weights(normalized(results_in_window(only_pass, c))))
    assert out.count() == 0


def test_rank_is_contiguous_across_partitions(spark):
    r, c = example_frames(spark)
    big = r.repartition(5)
    ranked = rank_tests(normalized(results_in_window(big, c))).collect()
    assert sorted(x["rank"] for x in ranked) == list(range(1, len(ranked) + 1))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_rank_tests_matches_sql(spark, scale):
    folder = scale_dir(scale)
    check_against_sql(spark, plans.rank_tests(spark, folder), reference_sql("rank_tests"), folder)


def test_rank_output_is_sorted(spark):
    rows = plans.rank_tests(spark, scale_dir("sf0.01")).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda x: (-x.score, x.test_name))
    assert isinstance(rows[0], Row)
