"""Physical plans of the flagship ranking: no row-at-a-time Python, the
commit index joined by broadcast, the window's commits pushed into the scan,
and a partial (map-side) aggregate before the shuffle."""

from __future__ import annotations

from table_checks import scale_dir
from greenboard.plans import ranking


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_priority_scores_plan(spark, capsys):
    plan = _plan(ranking.priority_scores(spark, scale_dir("sf0.001")), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "partial_sum" in plan
    scan = plan[plan.index("test_result.parquet"):]
    pushed = scan[scan.index("PushedFilters:"):].splitlines()[0]
    assert "EqualTo(sha," in pushed
    read_schema = scan[scan.index("ReadSchema:"):].splitlines()[0]
    # Only the columns the ranking needs are read.
    assert read_schema == "ReadSchema: struct<test_name:string,status:string,sha:string,test_duration_s:double,is_labeled_flaky:boolean>"


def test_results_of_other_commits_are_not_read(spark, tmp_path):
    """Of 400 commits in a table sorted by sha, a window of 80 is read."""
    from pyspark.sql import functions as F
    from greenboard.plans.common import window_source
    from greenboard.sources.tables import TEST_RESULT_DDL

    shas = spark.range(400).select(F.sha1(F.col("id").cast("string")).alias("sha"), F.col("id").alias("pos"))
    filled = [F.col("sha") if c.split()[0] == "sha" else F.lit(None).cast(c.split()[1]).alias(c.split()[0])
              for c in TEST_RESULT_DDL.split(", ")]
    shas.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(500)))).select(*filled).coalesce(1).sortWithinPartitions("sha") \
        .write.option("parquet.block.size", 1024).option("parquet.block.size.row.check.min", 100) \
        .option("parquet.page.size.row.check.min", 100).parquet(str(tmp_path / "test_result.parquet"))
    source = window_source(spark, str(tmp_path), shas.where("pos < 80"))
    assert source.count() == 40_000
    source.collect()
    scan = source._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() < 120_000
