"""Named jobs for alerts, images, issues, snapshots and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenboard.operators import (
    alerts, durations, history, issues, owners as owner_ops, ranking, rates, report, snapshots,
)
from greenboard.plans.common import (
    commits, results, window_cells, window_results, window_test_labels, window_test_owners,
)
from greenboard.plans.history import latest_alert_time
from greenboard.sources import tables
from greenboard.sources.tables import read_table


def failing_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Tests that failed at least three times in the latest six commits."""
    return alerts.failing_alerts(window_results(spark, root)).select("test_name", "failed_count")


def flaky_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Tests failing repeatedly in the last twenty commits and recently."""
    return alerts.flaky_alerts(window_results(spark, root)).select(
        "test_name", "most_recent_failure", "failed_count")


def in_working_hours(spark: SparkSession, root: str) -> DataFrame:
    """Alert runs in Pacific working hours on weekdays."""
    return alerts.in_working_hours(read_table(spark, root, "alert_runs"))


def settled_commit(spark: SparkSession, root: str) -> DataFrame:
    """Per alert run, the newest commit old enough to have built its images."""
    return alerts.settled_commit(read_table(spark, root, "alert_runs"), commits(spark, root))


def expected_image_tags(spark: SparkSession, root: str) -> DataFrame:
    """Expected nightly image tags, whether checked and whether present."""
    return alerts.expected_image_tags(read_table(spark, root, "image_manifests"))


def image_build_times(spark: SparkSession, root: str) -> DataFrame:
    """Per image manifest, the creation time of its newest layer."""
    return alerts.image_build_times(read_table(spark, root, "image_manifests"))


def _stale(spark: SparkSession, root: str) -> DataFrame:
    settled = alerts.settled_commit(read_table(spark, root, "alert_runs"), commits(spark, root))
    return alerts.stale_images(settled, read_table(spark, root, "image_manifests"))


def stale_image_report(spark: SparkSession, root: str) -> DataFrame:
    """Per alert run, nightly images built before the settled commit."""
    return _stale(spark, root)


def failing_test_digest(spark: SparkSession, root: str) -> DataFrame:
    """Working-hours failing-test and stale-image message per alert run."""
    failing = alerts.failing_alerts(window_results(spark, root))
    return alerts.failing_test_digest(read_table(spark, root, "alert_runs"), failing, _stale(spark, root))


def flaky_test_digest(spark: SparkSession, root: str) -> DataFrame:
    """Flaky-test alert message lines, most failures first."""
    return alerts.flaky_test_digest(alerts.flaky_alerts(window_results(spark, root)))


def link_issues(spark: SparkSession, root: str) -> DataFrame:
    """The tracking issue that names each test."""
    return issues.link_issues(read_table(spark, root, "issues"), results(spark, root))


def issue_drafts(spark: SparkSession, root: str) -> DataFrame:
    """Per failing test, a new-issue draft or its existing issue."""
    latest = history.latest_failures(window_results(spark, root), latest_alert_time(spark, root))
    linked = issues.link_issues(read_table(spark, root, "issues"), latest)
    return issues.issue_drafts(latest, linked)


def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The newest blocker snapshot files."""
    return snapshots.latest_snapshots(read_table(spark, root, "blocker_snapshots")).select(
        "rank", "key", "modified_at")


def blocker_series(spark: SparkSession, root: str) -> DataFrame:
    """Dated blocker counts of the latest snapshots with a green flag."""
    return snapshots.blocker_series(read_table(spark, root, "blocker_snapshots"))


def _cards(spark: SparkSession, root: str, rc: DataFrame, cells: DataFrame) -> DataFrame:
    ranked = ranking.rank_from_weights(ranking.recency_weights_from_cells(cells))
    # Cards exist for ranked tests only: their timelines are built from the
    # cells of those tests (the cells table is small; RC is not filtered).
    ranked_cells = cells.join(ranked.select("test_name"), "test_name", "left_semi")
    return report.test_cards(
        ranked, history.timeline_from_cells(ranked_cells, commits(spark, root)),
        durations.duration_percentiles(rc, tests=ranked.select("test_name")),
        window_test_labels(spark, root), history.link_counts_from_cells(ranked_cells))


def test_cards(spark: SparkSession, root: str) -> DataFrame:
    """One nested card per ranked test. The per-(test, commit) cells are
    written once and feed the ranking, timeline and link counts."""
    rc = window_results(spark, root)
    return report.with_links(_cards(spark, root, rc, window_cells(spark, rc, "test_cards")), history.failure_links(rc))


def test_health_table(spark: SparkSession, root: str) -> DataFrame:
    """One flat health row per ranked test."""
    rc = window_results(spark, root)
    cells = window_cells(spark, rc, "test_health_table")
    ranked = ranking.rank_from_weights(ranking.recency_weights_from_cells(cells))
    return report.test_health_table(
        ranked, history.failure_rates_from_cells(cells),
        durations.duration_percentiles(rc, tests=ranked.select("test_name")),
        window_test_labels(spark, root),
        issues.link_issues(read_table(spark, root, "issues"), ranked))


def owner_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per owner: tests owned, ranked and alerting, and pass rates."""
    rc = window_results(spark, root)
    cells = window_cells(spark, rc, "owner_health_summary")
    return report.owner_health_summary(
        window_test_owners(spark, root),
        ranking.rank_from_weights(ranking.recency_weights_from_cells(cells)),
        alerts.failing_alerts_from_cells(cells), rates.owner_pass_rates(rc))


def build_report(spark: SparkSession, root: str) -> DataFrame:
    """The full site report as section records, exported as JSON lines to a
    fresh folder and returned as written."""
    rc = window_results(spark, root)
    records = report.build_report(
        _cards(spark, root, rc, window_cells(spark, rc, "build_report")), history.failure_links(rc), rates.headline_stats(rc),
        snapshots.blocker_series(read_table(spark, root, "blocker_snapshots")),
        owner_ops.all_owners(results(spark, root)), rates.owner_pass_table(rates.owner_pass_rates(rc)))
    path = tables.new_work_dir(spark, "build_report")
    report.export_report(records, path)
    return spark.read.schema("key string, payload string, section string").json(path) \
        .select("section", "key", "payload")


def owner_alert_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per owner, one message with its failing and flaky alert tests."""
    rc = window_results(spark, root)
    return alerts.owner_alert_digest(alerts.failing_alerts(rc), alerts.flaky_alerts(rc), results(spark, root))


def issue_followup(spark: SparkSession, root: str) -> DataFrame:
    """Which issues about tests to close, to reopen, or to merge as duplicates."""
    return issues.issue_followup(read_table(spark, root, "issues"), history.status_counts(window_results(spark, root)))
