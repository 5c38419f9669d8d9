"""The lasting result table: repeated, changed and unfinished loads, and compaction."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, scale_dir
from greenboard.plans import ci_jobs
from greenboard.sources import result_history
from greenboard.sources.tables import TEST_RESULT_DDL


def result(name: str, job: str | None, status: str = "PASSED", sha: str = "a") -> tuple:
    return (name, status, "", "linux", "url", job, sha, 1.0, False, None, None)


def frame(spark, rows):
    return spark.createDataFrame(rows, TEST_RESULT_DDL)


@pytest.fixture
def history(spark, tmp_path):
    """A table that starts with a few made-up results, among them a repeated and a null one."""
    landed = str(tmp_path / "test_result.parquet")
    first = [result("t1", "1"), result("t1", "1"), result("bk://x", "1"), result("t2", "2"), result("t3", None),
             (None,) * 11]
    frame(spark, first).write.parquet(landed)
    root = str(tmp_path / "history")
    result_history.start(spark, root, landed)
    return root, first


def current(spark, root):
    return [tuple(r) for r in result_history.read(spark, root).collect()]


def test_sources_dont_replace_each_other(spark, history):
    root, first = history
    jobs = frame(spark, [result("bk://y", "1")])
    result_history.load(spark, root, jobs, "jobs")
    assert_same_rows(current(spark, root), [*first, result("bk://y", "1")])


def test_job_ingests_can_be_repeated_on_one_table(spark, tmp_path):
    folder, root = scale_dir("sf0.001"), str(tmp_path / "history")
    steps = [ci_jobs.ingest_release_results, ci_jobs.ingest_build_jobs, ci_jobs.ingest_check_jobs, ci_jobs.ingest_hosted_jobs]
    first = [row for step in steps for row in map(tuple, step(spark, folder, root).collect())]
    landed = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "test_result.parquet")).collect()]
    want = landed + first
    assert_same_rows(current(spark, root), want)
    for step in steps[:3]:  # a later source's rows count as evidence only where they share a job
        step(spark, folder, root)
    assert len(current(spark, root)) == len(want)
    per_source = result_history.rows_with_source(spark, root).groupBy("source").agg(F.count("*")).collect()
    assert len(per_source) == 6
