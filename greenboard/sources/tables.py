"""Landed tables: declared schemas, readers and writers.

Tables live as Parquet under one folder, one `<name>.parquet` each. Every
reader selects the declared columns so that Catalyst prunes the scan, and
never infers a schema.

Writers never delete data. A full refresh publishes a new snapshot folder
under the table's root and returns it; an append adds files next to the
existing ones. Scratch space for a job is taken under the session's
`spark.checkpoint.dir` (a shared folder on a cluster).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

TEST_RESULT_COLUMNS = [
    "test_name", "status", "build_env", "os", "job_url", "job_id", "sha",
    "test_duration_s", "is_labeled_flaky", "owner", "is_staging_test",
]

TEST_RESULT_DDL = (
    "test_name string, status string, build_env string, os string, job_url string, "
    "job_id string, sha string, test_duration_s double, is_labeled_flaky boolean, "
    "owner string, is_staging_test boolean"
)

COMMITS_DDL = (
    "sha string, unix_time bigint, idx int, message string, url string, avatar_url string"
)

TABLE_COLUMNS = {
    "test_result": TEST_RESULT_COLUMNS,
    "commit_feed": ["pos", "sha", "html_url", "commit", "author"],
    "build_log_lines": ["sha", "job_id", "file_name", "line_no", "line"],
    "job_metadata": ["job_id", "folder_sha", "build_env", "build_config"],
    "log_listing": ["line"],
    "api_documents": ["doc_id", "kind", "doc_key", "fetched_at", "body"],
    "blocker_snapshots": ["key", "modified_at", "blockers"],
    "image_manifests": ["image", "tag", "fetched_at", "history"],
    "issues": ["issue_number", "html_url", "state", "body"],
    "alert_runs": ["run_id", "as_of", "channel"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table `name` from folder `root` with its declared columns."""
    df = spark.read.parquet(table_path(root, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session.

    Uses `spark.checkpoint.dir`, falling back to the context's checkpoint
    directory. Only a local session may do without either and use its SQL
    warehouse folder: on a cluster, that may be a folder of one machine."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared work root for one run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_work_root(spark)}/greenboard/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def clustered_results(results: DataFrame) -> DataFrame:
    """test_result rows sorted by (sha, test_name) within each write task, so
    each Parquet row group covers few commits: readers that filter on the
    commits of the window skip the other row groups by their min/max
    statistics. A local sort per task; no shuffle."""
    return results.sortWithinPartitions("sha", "test_name")


def publish_snapshot(df: DataFrame, table_root: str) -> str:
    """Full refresh: write `df` as a new immutable snapshot of the table at
    `table_root` and return the snapshot folder. Earlier snapshots are left
    in place; readers use the folder returned here."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{table_root.rstrip('/')}/snapshot={stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def append_rows(df: DataFrame, table_path_: str) -> None:
    """Append `df` to the Parquet table at `table_path_` (created if absent)."""
    df.write.mode("append").parquet(table_path_)


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write `df` once as Parquet in a fresh folder under the shared work root
    and return it read back: later consumers scan the written table (with
    column pruning) instead of recomputing its lineage. Used for small shared
    intermediates that several parts of one job read."""
    path = f"{new_work_dir(spark, purpose)}/data"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
