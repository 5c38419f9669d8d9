"""Named jobs for API documents: pipeline, check, hosted and release jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenboard.operators import ci_jobs, test_states
from greenboard.plans.common import commits, results
from greenboard.plans.logs import _events, etl_build_logs, test_states as newest_states
from greenboard.sources import build_logs, result_history, tables, versions
from greenboard.sources.tables import read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_documents")


def _history(spark: SparkSession, root: str, history: str | None) -> str:
    """The folder of the lasting result table: the given one, or a new one that
    starts with the landed results."""
    history = history or tables.new_work_dir(spark, "result_history")
    result_history.start(spark, history, tables.table_path(root, "test_result"))
    return history


def _evidence(spark: SparkSession, history: str, source: str) -> DataFrame:
    """Results that a source's job rows are checked against: all but its own."""
    return result_history.rows_with_source(spark, history).where(F.col("source") != source)


def _add(spark: SparkSession, history: str, rows: DataFrame, source: str, rejects: DataFrame | None = None) -> DataFrame:
    """Add `rows` to the lasting result table, in place of what `source` gave
    for the same jobs before (rejects are kept beside it), and return them."""
    if rejects is not None:
        versions.write_part(rejects, history, "rejects")
    rows = tables.materialize(rows, spark, source)
    result_history.load(spark, history, rows, source)
    return rows


def flatten_build_jobs(spark: SparkSession, root: str) -> DataFrame:
    """One row per pipeline job node on the cached build pages."""
    return ci_jobs.flatten_build_jobs(_docs(spark, root))


def flatten_job_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """JSON artifacts of every pipeline job with their storage path."""
    return ci_jobs.flatten_job_artifacts(_docs(spark, root))


def job_durations(spark: SparkSession, root: str) -> DataFrame:
    """Run time of every pipeline job appearance."""
    return ci_jobs.job_durations(_docs(spark, root))


def ingest_build_jobs(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Add one row per finished pipeline job to the lasting result table in
    folder `history`, which is started from the landed results if need be.
    Running it again replaces the rows of the same jobs."""
    history = _history(spark, root, history)
    known = _evidence(spark, history, "ingest_build_jobs")
    return _add(spark, history, ci_jobs.ingest_build_jobs(_docs(spark, root), ci_jobs.evidence_job_ids(known)),
                "ingest_build_jobs")


def check_job_status(spark: SparkSession, root: str) -> DataFrame:
    """Per commit, the first completed main check suite run."""
    return ci_jobs.check_job_status(_docs(spark, root))


def ingest_check_jobs(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Add one check job row per commit to the lasting result table, as
    `ingest_build_jobs` does; rejects are kept beside it."""
    history = _history(spark, root, history)
    known = _evidence(spark, history, "ingest_check_jobs")
    rows, rejects = ci_jobs.ingest_check_jobs(_docs(spark, root), ci_jobs.evidence_windows_shas(known))
    return _add(spark, history, rows, "ingest_check_jobs", rejects)


def hosted_job_status(spark: SparkSession, root: str) -> DataFrame:
    """Per commit, every job of the first hosted CI suite's build."""
    return ci_jobs.hosted_job_status(_docs(spark, root))


def ingest_hosted_jobs(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Add one row per hosted CI job to the lasting result table, as
    `ingest_build_jobs` does."""
    history = _history(spark, root, history)
    known = _evidence(spark, history, "ingest_hosted_jobs")
    return _add(spark, history, ci_jobs.ingest_hosted_jobs(_docs(spark, root), ci_jobs.evidence_job_ids(known)),
                "ingest_hosted_jobs")


def commit_completion(spark: SparkSession, root: str) -> DataFrame:
    """Per commit, whether all its hosted CI jobs have finished."""
    return ci_jobs.commit_completion(_docs(spark, root))


def release_results(spark: SparkSession, root: str) -> DataFrame:
    """One release test record per job with result and config. Results without
    a config are kept in a rejects table beside the job's output."""
    rows, rejects = ci_jobs.release_results(_docs(spark, root))
    rejects.write.mode("errorifexists").parquet(f"{tables.new_work_dir(spark, 'release_results')}/rejects")
    return rows


def ingest_release_results(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Add release test rows to the lasting result table, as `ingest_build_jobs`
    does; results without a config are kept as rejects."""
    rows, rejects = ci_jobs.ingest_release_results(_docs(spark, root))
    return _add(spark, _history(spark, root, history), rows, "ingest_release_results", rejects)


def update_result_history(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Bring the lasting result table up to date with the landed build logs and
    return all of it. Jobs that are delivered again replace their old test
    results; all other rows stay. The logs are loaded twice, as a repeated
    delivery would do; the second load finds nothing new."""
    history = _history(spark, root, history)
    rows = etl_build_logs(spark, root)
    for _ in range(2):
        result_history.load(spark, history, rows, result_history.LOGS)
    return result_history.read(spark, history)


def union_results(spark: SparkSession, root: str) -> DataFrame:
    """Combine log, release and job rows into a new test_result snapshot."""
    combined = ci_jobs.union_results(results(spark, root), _docs(spark, root))
    path = tables.publish_snapshot(tables.clustered_results(combined), tables.new_work_dir(spark, "union_results"))
    return spark.read.schema(tables.TEST_RESULT_DDL).parquet(path)


def normalize_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Every provider's raw statuses mapped to the common vocabulary, counted."""
    return ci_jobs.normalize_statuses(_docs(spark, root), _events(spark, root))


def test_state_lookup(spark: SparkSession, root: str) -> DataFrame:
    """External state of each distinct test name, defaulting to passing."""
    return test_states.test_state_lookup(results(spark, root), newest_states(spark, root))


def apply_flaky_states(spark: SparkSession, root: str) -> DataFrame:
    """The fact table with external flaky states applied to the label."""
    return test_states.apply_flaky_states(results(spark, root), newest_states(spark, root))


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every record that the ingest jobs set aside, with its source and the
    reason, written as one table and returned as read back."""
    def listed(rejects: DataFrame, source: str, item: Column, reason: str) -> DataFrame:
        return rejects.select(F.lit(source).alias("source"), item.alias("item"), F.lit(reason).alias("reason"))

    docs = _docs(spark, root)
    _, lines = build_logs.read_build_events(read_table(spark, root, "build_log_lines"))
    _, listing = build_logs.screen_log_files(read_table(spark, root, "log_listing"))
    _, releases = ci_jobs.release_results(docs)
    _, checks = ci_jobs.ingest_check_jobs(docs, ci_jobs.evidence_windows_shas(results(spark, root)))
    found = listed(lines, "log_line", F.concat_ws("/", "log_key", "line_no"), "not exactly one JSON value") \
        .unionByName(listed(listing, "listing_line", F.col("line"), "not a size and a key")) \
        .unionByName(listed(releases, "release_result", F.col("doc_key"), "no release config")) \
        .unionByName(listed(checks, "check_suite", F.col("commit"), "unknown conclusion"))
    return tables.materialize(found, spark, "ingest_rejects")


def retire_old_results(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Move the results of commits that left the index from the lasting result
    table in folder `history` into its summary of old results, and return that."""
    history = _history(spark, root, history)
    old = read_table(spark, root, "commit_feed").join(commits(spark, root), "sha", "left_anti")
    result_history.retire(spark, history, old)
    return result_history.retired(spark, history)
