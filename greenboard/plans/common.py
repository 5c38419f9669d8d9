"""Inputs shared by the named jobs: R, C and RC read from a table folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenboard.functions.text import owner_or_unknown
from greenboard.operators.history import status_counts
from greenboard.operators.owners import test_labels, test_owners
from greenboard.operators.window import normalized, results_in_window
from greenboard.sources.commits import DEFAULT_LAST_N, index_commits
from greenboard.sources.tables import materialize, read_table


def results(spark: SparkSession, root: str) -> DataFrame:
    """R: the test_result fact table, every row counted."""
    return read_table(spark, root, "test_result")


def commits(spark: SparkSession, root: str, last_n: int = DEFAULT_LAST_N) -> DataFrame:
    """C: the commit index over the newest `last_n` feed entries."""
    return index_commits(read_table(spark, root, "commit_feed"), last_n)


def indexed_shas(index: DataFrame) -> list[str]:
    """The shas of the commit index: at most `last_n` values, by construction."""
    return [r["sha"] for r in index.select("sha").collect()]


def window_source(spark: SparkSession, root: str, index: DataFrame) -> DataFrame:
    """R restricted to the commits of `index`."""
    return of_commits(results(spark, root), index)


def of_commits(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Results restricted to the commits of `index`, by a filter that is pushed
    into the Parquet scan. The table writers sort rows by sha, so row groups of
    other commits are skipped. Parquet tests a long IN list by its smallest and
    largest value only, which spans nearly every row group; equalities joined
    by OR are tested one by one. They are slow to evaluate for every row, so the
    IN list comes first and leaves them the rows of the index."""
    shas = indexed_shas(index)
    either = reduce(Column.__or__, [F.col("sha") == sha for sha in shas], F.lit(False))
    return rows.where(F.col("sha").isin(shas) & either)


def window_results(spark: SparkSession, root: str) -> DataFrame:
    """RC with the reading rules applied (null owner 'unknown', null staging false)."""
    index = commits(spark, root)
    return normalized(results_in_window(window_source(spark, root, index), index))


def window_test_owners(spark: SparkSession, root: str) -> DataFrame:
    """Per test over all of R its smallest owner, 'unknown' if it has none
    (the owner shown beside ranked tests)."""
    return test_owners(results(spark, root)).withColumn("owner", owner_or_unknown(F.col("owner")))


def window_test_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per test over all of R: flaky label and smallest owner, 'unknown' if it has none."""
    return test_labels(results(spark, root)).withColumn("owner", owner_or_unknown(F.col("owner")))


def window_cells(spark: SparkSession, rc: DataFrame, purpose: str) -> DataFrame:
    """The per-(test, commit) status cells of `rc`, written once for a job
    whose several parts read them (see `history.status_counts`)."""
    return materialize(status_counts(rc), spark, purpose)
