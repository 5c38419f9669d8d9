"""The whole refresh of the dashboard's data in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenboard.operators import ci_jobs, durations, history, owners, ranking, report
from greenboard.operators.window import normalized, results_in_window
from greenboard.plans.common import of_commits, window_cells
from greenboard.plans.logs import etl_build_logs
from greenboard.sources import tables, versions
from greenboard.sources.commits import index_commits

CARDS_DDL = ("rank bigint, test_name string, score double, timeline array<string>, "
             "links array<struct<idx:int,job_url:string,status:string>>, p50 double, p90 double, "
             "is_labeled_flaky boolean, owner string")


def refresh_dashboard(spark: SparkSession, root: str, site: str | None = None) -> DataFrame:
    """Load the raw commit feed, build logs and CI documents, and write the
    result table, the commit index, the cards and the rejects to folder `site`
    (a new one if not given). All four change together, so the page never mixes
    two refreshes. Returns the cards: one per ranked test, with its verdict at
    every commit and a link to every failed or flaky run."""
    site = site or tables.new_work_dir(spark, "refresh_dashboard")
    documents = tables.read_table(spark, root, "api_documents")
    _, rejects = ci_jobs.release_results(documents)
    combined = ci_jobs.union_results(etl_build_logs(spark, root), documents)
    parts = {"test_result": versions.write_part(tables.clustered_results(combined), site, "test_result"),
             "commits": versions.write_part(index_commits(tables.read_table(spark, root, "commit_feed")), site, "commits"),
             "rejects": versions.write_part(rejects, site, "rejects")}
    results = versions.read_parts(spark, [parts["test_result"]], tables.TEST_RESULT_DDL)
    commits = versions.read_parts(spark, [parts["commits"]], tables.COMMITS_DDL)
    rc = normalized(results_in_window(of_commits(results, commits), commits))
    cells = window_cells(spark, rc, "refresh_dashboard")
    ranked = ranking.rank_from_weights(ranking.recency_weights_from_cells(cells))
    cards = report.full_cards(ranked, history.verdict_lists_from_cells(cells, commits.count()), history.failure_links(rc),
                              durations.duration_percentiles(rc, tests=ranked.select("test_name")), owners.test_labels(results))
    parts["cards"] = versions.write_part(cards, site, "cards")
    versions.publish(spark, site, {name: [path] for name, path in parts.items()})
    return versions.read_version(spark, site, "cards", CARDS_DDL)
