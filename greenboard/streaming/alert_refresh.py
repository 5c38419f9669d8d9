"""Keep the failing-test and flaky-test alert sets current as results land.

Commit positions move with every new commit, so the streaming state never
stores a position or a score: it keeps FAILED counts per (test, commit) in the
checkpointed state store (a streaming aggregation in update mode). Each
micro-batch appends the updated counts with `batch_store`, partitioned by
commit; readers take, per (test, commit), the count of the newest batch for
the commits of the current bounded commit index only, and join that index at
read time to evaluate both alert rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from greenboard.functions.status import FAILED
from greenboard.operators.alerts import (
    FAILING_MIN, FAILING_WINDOW, FLAKY_MIN, FLAKY_RECENT, FLAKY_WINDOW,
)
from greenboard.sources.tables import TEST_RESULT_DDL
from greenboard.streaming.batch_store import read_batches, write_batch

COUNTS_DDL = "test_name string, sha string, failed bigint"


def start_alert_refresh(spark: SparkSession, source_dir: str, file_glob: str, store: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start counting FAILED results per (test, commit) from result files
    matching `file_glob` in `source_dir` (Parquet, test_result columns)."""
    reader = spark.readStream.schema(TEST_RESULT_DDL).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    results = reader.parquet(source_dir)
    counts = results.where(F.col("status") == F.lit(FAILED)) \
        .groupBy("test_name", "sha").agg(F.count(F.lit(1)).alias("failed"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{store}/failure_counts", batch_id, partition_by=["sha"])

    writer = counts.writeStream.outputMode("update").foreachBatch(handle) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_failure_counts(spark: SparkSession, store: str,
                           commits: list[str] | None = None) -> DataFrame:
    """FAILED counts per (test, commit) as of the newest batch. The store is
    partitioned by commit; with `commits` (the shas of the current commit
    index, a list bounded by its size) only their partitions are read."""
    rows = read_batches(spark, f"{store}/failure_counts", COUNTS_DDL)
    if commits is not None:
        rows = rows.where(F.col("sha").isin(commits))
    newest = rows.groupBy("test_name", "sha").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, on=["test_name", "sha", "batch_id"], how="left_semi") \
        .select("test_name", "sha", "failed")


def alerts_from_counts(counts: DataFrame, commits: DataFrame) -> DataFrame:
    """Failing and flaky alert rows from per-(test, commit) FAILED counts and
    the current commit index."""
    c = commits.select("sha", "idx")
    positioned = counts.join(c, on="sha", how="inner")

    def rule(kind: str, window: int):
        rows = positioned.where(F.col("idx") < window)
        return rows.groupBy("test_name").agg(
            F.sum("failed").cast("bigint").alias("failed_count"),
            F.min("idx").cast("int").alias("most_recent_failure"),
        ).withColumn("kind", F.lit(kind))

    failing = rule("failing", FAILING_WINDOW).where(F.col("failed_count") >= FAILING_MIN)
    flaky = rule("flaky", FLAKY_WINDOW).where(
        (F.col("failed_count") >= FLAKY_MIN) & (F.col("most_recent_failure") <= FLAKY_RECENT))
    return failing.unionByName(flaky).select("kind", "test_name", "failed_count", "most_recent_failure")
