"""Named jobs for commit-feed and build-log ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenboard.operators import log_etl
from greenboard.sources import build_logs, commits as commit_src, documents, tables
from greenboard.sources.tables import read_table


def _events(spark: SparkSession, root: str, build_logs_only: bool = False) -> DataFrame:
    return build_logs.valid_events(read_table(spark, root, "build_log_lines"), build_logs_only)


def _parsed_once(spark: SparkSession, root: str, purpose: str, build_logs_only: bool = False) -> DataFrame:
    """Valid events for a job whose several branches (summaries, tags,
    staging) read them: the lines are parsed once and the narrow events are
    written to the shared work folder, so no branch re-reads or re-parses
    the raw log text."""
    return tables.materialize(_events(spark, root, build_logs_only), spark, purpose)


def _jobs(spark: SparkSession, root: str) -> DataFrame:
    return build_logs.read_job_metadata(read_table(spark, root, "job_metadata"))


def test_states(spark: SparkSession, root: str) -> DataFrame:
    """Newest external test state per state key: doc_key, state."""
    docs = documents.of_kind(read_table(spark, root, "api_documents"), "test_state",
                             documents.TEST_STATE_SCHEMA)
    return docs.select("doc_key", F.col("j.state").alias("state"))


def parse_commits(spark: SparkSession, root: str) -> DataFrame:
    """Every commit feed entry as a typed commit record."""
    return commit_src.parse_commits(read_table(spark, root, "commit_feed"))


def load_commit_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the commit index of the newest 80 commits as a fresh snapshot of
    the commits table and return it as read back."""
    index = commit_src.index_commits(read_table(spark, root, "commit_feed"))
    path = tables.publish_snapshot(index, tables.new_work_dir(spark, "commits"))
    return spark.read.schema(tables.COMMITS_DDL).parquet(path)


def read_build_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of all build-log lines with their provenance. Lines that
    are not JSON are kept in a rejects table beside the job's output."""
    work = tables.new_work_dir(spark, "read_build_events")
    staged = build_logs.staged_events(read_table(spark, root, "build_log_lines"))
    staged.write.mode("errorifexists").parquet(f"{work}/events")
    events = spark.read.schema(staged.schema).parquet(f"{work}/events")
    events.where(~F.col("valid")).select("log_key", "line_no", "line") \
        .write.mode("errorifexists").parquet(f"{work}/rejects")
    return events.where(F.col("valid")).select("log_key", "line_no", "target_label", "summary_label", "has_configuration",
                         "target_kind", "tags", "make_variables", "overall_status", "duration_ms")


def read_job_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Typed job records from the job metadata files."""
    return _jobs(spark, root)


def screen_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed log files with size and whether to fetch them. Malformed listing
    lines are kept in a rejects table beside the job's output."""
    files, rejects = build_logs.screen_log_files(read_table(spark, root, "log_listing"))
    rejects.write.mode("errorifexists").parquet(f"{tables.new_work_dir(spark, 'screen_log_files')}/rejects")
    return files


def test_targets(spark: SparkSession, root: str) -> DataFrame:
    """Target-configured events of test targets."""
    return log_etl.test_targets(_events(spark, root))


def test_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Normalised test summaries from build-event logs."""
    return log_etl.test_summaries(_events(spark, root))


def target_tags(spark: SparkSession, root: str) -> DataFrame:
    """Per log and label: flaky tag and owning team."""
    return log_etl.target_tags(_events(spark, root))


def staging_logs(spark: SparkSession, root: str) -> DataFrame:
    """Per log: whether its configuration marks tests as staging."""
    return log_etl.staging_logs(_events(spark, root))


def enrich_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Test summaries with flaky label, owner and staging flag of their log."""
    return log_etl.enrich_summaries(_parsed_once(spark, root, "enrich_summaries"))


def assemble_builds(spark: SparkSession, root: str) -> DataFrame:
    """One build record per job with its test results."""
    return log_etl.assemble_builds(_parsed_once(spark, root, "assemble_builds", build_logs_only=True),
                                   _jobs(spark, root))


def build_log_results(spark: SparkSession, root: str) -> DataFrame:
    """test_result rows from the build logs (not written)."""
    oversized = build_logs.oversized_keys(read_table(spark, root, "log_listing"))
    return log_etl.build_test_results(_parsed_once(spark, root, "build_log_results", build_logs_only=True),
                                      _jobs(spark, root), oversized, test_states(spark, root))


def etl_build_logs(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of test_result from the build logs: screens oversized
    files, quarantines lines that are not JSON, writes a new table snapshot
    and returns it as read back.

    The log lines are parsed once into a staged table of narrow events (the
    long raw text is kept only for invalid lines); the quarantine and the
    result rows are both read from it."""
    work = tables.new_work_dir(spark, "etl_build_logs")
    staged = build_logs.staged_events(read_table(spark, root, "build_log_lines"))
    staged.write.mode("errorifexists").parquet(f"{work}/events")
    events = spark.read.schema(staged.schema).parquet(f"{work}/events")
    events.where(~F.col("valid")).select("log_key", "line_no", "line") \
        .write.mode("errorifexists").parquet(f"{work}/quarantine")
    oversized = build_logs.oversized_keys(read_table(spark, root, "log_listing"))
    rows = log_etl.build_test_results(events.where(F.col("valid")).select(*build_logs.EVENT_COLUMNS),
                                      _jobs(spark, root), oversized, test_states(spark, root))
    path = tables.publish_snapshot(tables.clustered_results(rows), f"{work}/test_result")
    return spark.read.schema(tables.TEST_RESULT_DDL).parquet(path)


def log_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per build log, landed or listed: whether it was loaded, why not, and how
    many results it gave. The lines are parsed once."""
    staged = tables.materialize(build_logs.staged_events(read_table(spark, root, "build_log_lines")), spark, "log_coverage")
    files, _ = build_logs.screen_log_files(read_table(spark, root, "log_listing"))
    results = log_etl.build_test_results(staged.where("valid").select(*build_logs.EVENT_COLUMNS), _jobs(spark, root),
                                         build_logs.oversized_keys(read_table(spark, root, "log_listing")),
                                         test_states(spark, root), keep_log_key=True)
    return log_etl.log_coverage(staged, files, _jobs(spark, root), results)
