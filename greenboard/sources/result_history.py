"""The lasting table of test results.

Results arrive in deliveries: all rows that one source has for one job. A
delivery that comes again replaces its older rows; everything else stays. A
load only adds files. It also lists its deliveries with their size and a
digest, so readers take the rows of each delivery's newest load, and a load
that brings nothing new writes nothing. `compact` merges the loads now and
then and orders the rows by commit, so that files of other commits are skipped.
`retire` moves the results of old commits into a summary, in the same version, so
that readers find each result in one of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenboard.functions.status import FAILED, FLAKY, PASSED
from greenboard.sources import versions
from greenboard.sources.tables import TEST_RESULT_COLUMNS, TEST_RESULT_DDL, clustered_results

ROWS_DDL = f"{TEST_RESULT_DDL}, source string, load bigint"
DELIVERIES_DDL = "source string, job_id string, load bigint, n bigint, digest decimal(38,0)"
SUMMARY_DDL = ("test_name string, sha string, n_failed bigint, n_flaky bigint, n_passed bigint, n_other bigint, "
               "total_duration_s double, is_labeled_flaky boolean, owner string")
#: Sources: build logs, and rows for whole jobs that were there from the start.
LOGS, FIRST_JOBS = "build_logs", "first_jobs"


def is_whole_job(test_name: Column) -> Column:
    """Whether a row stands for a whole CI job instead of a test."""
    return F.coalesce(test_name.startswith("bk://") | test_name.contains("://github-action/")
                      | test_name.contains("://travis/"), F.lit(False))


def start(spark: SparkSession, root: str, landed: str) -> None:
    """Begin the table in folder `root` with the result files at `landed`, which
    are not copied and must stay. A table that exists is left alone."""
    if not versions.current_version(spark, root)[0]:
        versions.publish(spark, root, {"results": [landed]})


def _newest_deliveries(deliveries: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("load", "n", "digest"), "load")
    return deliveries.groupBy("source", "job_id").agg(newest.alias("d")).select("source", "job_id", "d.*")


def rows_with_source(spark: SparkSession, root: str) -> DataFrame:
    """The current rows with their `source` and the `load` that brought them."""
    parts = versions.current_version(spark, root)[1]
    rows = versions.read_parts(spark, parts.get("results", []), ROWS_DDL).withColumns({
        "source": F.coalesce("source", F.when(is_whole_job(F.col("test_name")), FIRST_JOBS).otherwise(LOGS)),
        "load": F.coalesce("load", F.lit(0).cast("bigint"))})
    if not parts.get("deliveries"):
        return rows
    newest = _newest_deliveries(versions.read_parts(spark, parts["deliveries"], DELIVERIES_DDL)) \
        .select(F.col("source").alias("_source"), F.col("job_id").alias("_job"), F.col("load").alias("_newest"))
    same = (F.col("source") == F.col("_source")) & F.col("job_id").eqNullSafe(F.col("_job"))
    return rows.join(newest, same, "left").where(F.col("load") == F.coalesce("_newest", "load")) \
        .select(*TEST_RESULT_COLUMNS, "source", "load")


def read(spark: SparkSession, root: str) -> DataFrame:
    """The current test_result rows."""
    return rows_with_source(spark, root).select(*TEST_RESULT_COLUMNS)


def load(spark: SparkSession, root: str, rows: DataFrame, source: str) -> bool:
    """Bring the table up to date with all rows that `source` now has for some
    jobs, and say whether anything changed. `rows` is read twice."""
    version, parts = versions.current_version(spark, root)
    digest = F.sum(F.xxhash64(*TEST_RESULT_COLUMNS).cast("decimal(38,0)"))
    arrived = rows.groupBy("job_id").agg(F.count("*").alias("n"), digest.alias("digest")) \
        .select(F.lit(source).alias("source"), "job_id", F.lit(version + 1).cast("bigint").alias("load"), "n", "digest")
    part = versions.write_part(arrived, root, "deliveries")
    arrived = versions.read_parts(spark, [part], DELIVERIES_DDL)
    known = _newest_deliveries(versions.read_parts(spark, parts.get("deliveries", []), DELIVERIES_DDL)).alias("known")
    unchanged = [F.col(f"arrived.{c}").eqNullSafe(F.col(f"known.{c}")) for c in ("source", "job_id", "n", "digest")]
    if arrived.alias("arrived").join(known, unchanged, "left_anti").isEmpty():
        return False
    added = clustered_results(rows.select(*TEST_RESULT_COLUMNS)) \
        .withColumns({"source": F.lit(source), "load": F.lit(version + 1).cast("bigint")})
    versions.publish(spark, root, {"results": [*parts.get("results", []), versions.write_part(added, root, "results")],
                                   "deliveries": [*parts.get("deliveries", []), part]})
    return True


def compact(spark: SparkSession, root: str) -> None:
    """Merge all loads into one part, ordered by commit. Readers get the same rows."""
    parts = versions.current_version(spark, root)[1]
    rows = rows_with_source(spark, root).repartitionByRange("sha", F.xxhash64("test_name")).sortWithinPartitions("sha", "test_name")
    deliveries = _newest_deliveries(versions.read_parts(spark, parts.get("deliveries", []), DELIVERIES_DDL))
    versions.publish(spark, root, {"results": [versions.write_part(rows, root, "results")],
                                   "deliveries": [versions.write_part(deliveries, root, "deliveries")]})


def retire(spark: SparkSession, root: str, commits: DataFrame) -> bool:
    """Take the results of `commits` (sha) out of the table and add them to the
    summary of old results; say whether there were any. Results that arrive for
    such commits later are added by the next run. A job that is delivered again
    after that counts again."""
    parts = versions.current_version(spark, root)[1]
    rows, commits = rows_with_source(spark, root), commits.select("sha").distinct()
    old = rows.join(commits, "sha", "left_semi")
    if old.isEmpty():
        return False
    status = F.coalesce("status", F.lit(""))
    counts = {"n_failed": status == FAILED, "n_flaky": status == FLAKY, "n_passed": status == PASSED,
              "n_other": ~status.isin(FAILED, FLAKY, PASSED)}
    summary = old.groupBy("test_name", "sha").agg(
        *[F.count_if(met).alias(name) for name, met in counts.items()], F.sum("test_duration_s").alias("total_duration_s"),
        F.bool_or("is_labeled_flaky").alias("is_labeled_flaky"), F.min("owner").alias("owner"))
    kept = rows.join(commits, "sha", "left_anti").select(*TEST_RESULT_COLUMNS, "source", "load")
    versions.publish(spark, root, {"results": [versions.write_part(clustered_results(kept), root, "results")],
                                   "summary": [*parts.get("summary", []), versions.write_part(summary, root, "summary")]})
    return True


def retired(spark: SparkSession, root: str) -> DataFrame:
    """The summary of old results: a row per test and commit."""
    sums = ["n_failed", "n_flaky", "n_passed", "n_other", "total_duration_s"]
    return versions.read_version(spark, root, "summary", SUMMARY_DDL).groupBy("test_name", "sha").agg(
        *[F.sum(c).alias(c) for c in sums], F.bool_or("is_labeled_flaky").alias("is_labeled_flaky"), F.min("owner").alias("owner"))
