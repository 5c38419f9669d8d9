"""The site report: test cards, a flat test health table, an owner summary,
and the nested export of all report sections.

Per-test pieces are separate aggregates keyed by test name and joined on it.
A card's status timeline holds one entry per indexed commit, and its links one
per failed or flaky run in the window. In the export each link is a record.
The export writes one JSON line per report record, partitioned by section,
so no single document is assembled for the whole report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def test_cards(ranked: DataFrame, timeline: DataFrame, percentiles: DataFrame,
               labels: DataFrame, link_counts: DataFrame) -> DataFrame:
    """One nested card per ranked test: status timeline in commit order,
    run-time stats [p0, p50, p90], flaky label and owner (`labels`) and link
    count (`link_counts`: test_name, n_links)."""
    bar = timeline.groupBy("test_name").agg(F.array_sort(F.collect_list(F.struct(
        F.col("idx"), F.col("num_failed"), F.col("num_flaky"), F.col("num_passed"),
        F.col("message"), F.col("avatar_url").alias("author_avatar"),
        F.col("url").alias("commit_url")))).alias("status_segment_bar"))
    cards = ranked.select("rank", "test_name", "score") \
        .join(bar, "test_name", "left") \
        .join(percentiles, "test_name", "left") \
        .join(labels.select("test_name", "is_labeled_flaky", "owner"), "test_name", "left") \
        .join(link_counts, "test_name", "left")
    return cards.select(
        "rank", F.col("test_name").alias("name"), "score", "status_segment_bar",
        F.array("p0", "p50", "p90").alias("build_time_stats"), "is_labeled_flaky", "owner",
        F.coalesce(F.col("n_links"), F.lit(0)).alias("n_links"))


LINK_FIELDS = ("idx", "sha_short", "commit_time", "commit_message", "job_url", "build_env", "os", "status")


def with_links(cards: DataFrame, links: DataFrame) -> DataFrame:
    """`cards` with every failed and flaky run of their tests (`links`, from
    `failure_links`), newest commit first."""
    listed = links.groupBy(F.col("test_name").alias("name")) \
        .agg(F.array_sort(F.collect_list(F.struct(*LINK_FIELDS))).alias("failure_links"))
    return cards.join(listed, "name", "left").select(*cards.columns, "failure_links")


def full_cards(ranked: DataFrame, timelines: DataFrame, links: DataFrame, percentiles: DataFrame,
               labels: DataFrame) -> DataFrame:
    """One card per ranked test: its verdicts (`timelines`), a link to every
    failed or flaky run of the window (`links`), typical run times, flaky label
    and owner (`labels`). The page shows all links of a test on its card, so
    they are gathered in its row."""
    run = F.struct("idx", "job_url", "status")
    listed = links.groupBy("test_name").agg(F.array_sort(F.collect_list(run)).alias("links"))
    cards = ranked.select("rank", "test_name", "score").join(timelines, "test_name").join(listed, "test_name", "left") \
        .join(percentiles.select("test_name", "p50", "p90"), "test_name").join(labels, "test_name")
    return cards.select("rank", "test_name", "score", "timeline", F.coalesce("links", F.array()).alias("links"), "p50", "p90",
                        "is_labeled_flaky", "owner")


def test_health_table(ranked: DataFrame, rates: DataFrame, percentiles: DataFrame,
                      labels: DataFrame, linked: DataFrame) -> DataFrame:
    """One flat row per ranked test: score, failure rates (`rates`), p50 /
    p90, owner and flaky label (`labels`) and linked issue URL."""
    rates = rates.select("test_name", "fail_pct", "fail_or_flaky_pct")
    out = ranked.select("rank", "test_name", "score") \
        .join(rates, "test_name", "left") \
        .join(percentiles.select("test_name", "p50", "p90"), "test_name", "left") \
        .join(labels.select("test_name", "owner", "is_labeled_flaky"), "test_name", "left") \
        .join(linked.select("test_name", "issue_url"), "test_name", "left")
    return out.select("rank", "test_name", "score", "fail_pct", "fail_or_flaky_pct", "p50", "p90",
                      "owner", "is_labeled_flaky", "issue_url")


def owner_health_summary(owners: DataFrame, ranked: DataFrame, failing: DataFrame,
                         rates: DataFrame) -> DataFrame:
    """Per owner of some test: tests owned, of those ranked and alerting,
    and the owner's commit pass rates (null without window rows)."""
    t = owners.join(ranked.select("test_name", F.lit(True).alias("_ranked")), "test_name", "left") \
        .join(failing.select("test_name", F.lit(True).alias("_failing")), "test_name", "left")
    per_owner = t.groupBy("owner").agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.count_if(F.col("_ranked").isNotNull()).alias("n_ranked"),
        F.count_if(F.col("_failing").isNotNull()).alias("n_failing"))
    out = per_owner.join(rates, on="owner", how="left")
    return out.select("owner", "n_tests", "n_ranked", "n_failing", "rate", "strict_rate")


def build_report(cards: DataFrame, links: DataFrame, stats: DataFrame, series: DataFrame,
                 owners: DataFrame, table: DataFrame) -> DataFrame:
    """All report sections as records: section, key, JSON payload.

    Sections: 'card' (one per ranked test), 'failure_link' (one per failed or
    flaky run of those tests, by test name), 'stat' (headline figures),
    'weekly_green_metric' (blocker series), 'test_owner' (owner list) and
    'table_stat' (one row per pass-rate key with its owner → cell map)."""
    opts = {"ignoreNullFields": "false"}
    card_rows = cards.select(F.lit("card").alias("section"), F.col("name").alias("key"),
                             F.to_json(F.struct("*"), opts).alias("payload"))
    link_rows = links.join(cards.select(F.col("name").alias("test_name")), "test_name", "left_semi") \
        .select(F.lit("failure_link").alias("section"), F.col("test_name").alias("key"),
                F.to_json(F.struct(*LINK_FIELDS), opts).alias("payload"))
    stat_rows = stats.select(F.lit("stat").alias("section"), F.col("key"),
                             F.to_json(F.struct("key", "unit", "value", "desired_value", "goal_met"),
                                       opts).alias("payload"))
    series_rows = series.select(F.lit("weekly_green_metric").alias("section"), F.col("key"),
                                F.to_json(F.struct("date", "num_of_blockers", "is_green"),
                                          opts).alias("payload"))
    owner_rows = owners.select(F.lit("test_owner").alias("section"), F.col("owner").alias("key"),
                               F.to_json(F.struct("owner"), opts).alias("payload"))
    table_rows = table.groupBy("key").agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("owner", "cell"))), opts).alias("payload")) \
        .select(F.lit("table_stat").alias("section"), "key", "payload")
    return card_rows.unionByName(link_rows).unionByName(stat_rows).unionByName(series_rows).unionByName(owner_rows) \
        .unionByName(table_rows)


def export_report(report: DataFrame, path: str) -> None:
    """Write the report records as JSON lines, one folder per section."""
    report.write.mode("errorifexists").partitionBy("section").option("ignoreNullFields", "false").json(path)
