"""Tracker issues: link each test to the issue that names it, and draft new
issues for failing tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenboard.operators.history import FAILED_VERDICT, PASS, verdict

SIGNATURE_PATTERN = r"DataCaseName-(.*)-END"
DEFAULT_NEW_ISSUE_URL = "issues/new"
DRAFT_LINKS = 10


def signature(body: Column) -> Column:
    """Test name between 'DataCaseName-' and '-END' on one line (greedy,
    case-sensitive); null when absent."""
    return F.nullif(F.regexp_extract(body, SIGNATURE_PATTERN, 1), F.lit(""))


def link_issues(issues: DataFrame, results: DataFrame) -> DataFrame:
    """Per distinct test name: the last listed (highest-numbered) issue whose
    signature equals the name; nulls when none."""
    signed = issues.select(signature(F.col("body")).alias("test_name"), "issue_number", "html_url", "state") \
        .where(F.col("test_name").isNotNull())
    last = signed.groupBy("test_name").agg(F.max(F.struct("issue_number", "html_url", "state")).alias("i"))
    names = results.select("test_name").distinct()
    out = names.join(last, on="test_name", how="left")
    return out.select("test_name", F.col("i.issue_number").alias("issue_number"),
                      F.col("i.html_url").alias("issue_url"), F.col("i.state").alias("issue_state"))


def issue_drafts(latest_failed: DataFrame, linked: DataFrame,
                 new_issue_url: str = DEFAULT_NEW_ISSUE_URL) -> DataFrame:
    """Per test with failed runs: a Markdown draft listing its newest failed
    runs (`latest_failed`, at most ten per test, from `latest_failures`) and
    its signature line, and either the existing issue's URL or a new-issue
    link carrying the encoded title and body."""
    env = F.when(F.coalesce(F.col("build_env"), F.lit("")) == F.lit(""), F.lit("link")) \
        .otherwise(F.col("build_env"))
    link_line = F.format_string("- [%s](%s) on commit %s", env, F.col("job_url"), F.col("sha"))
    per_test = latest_failed.groupBy("test_name").agg(
        F.array_sort(F.collect_list(F.struct("n", link_line.alias("l")))).alias("links"))
    drafts = per_test.join(linked.select("test_name", "issue_url"), on="test_name", how="left")
    title = F.concat(F.lit("Failing test: "), F.col("test_name"))
    body = F.concat(
        F.lit("Recent failures:\n"), F.array_join(F.transform(F.col("links"), lambda x: x["l"]), "\n"),
        F.lit("\n\nDataCaseName-"), F.col("test_name"), F.lit("-END"))
    new_url = F.concat(F.lit(new_issue_url), F.lit("?title="), F.url_encode(title),
                       F.lit("&body="), F.url_encode(body))
    return drafts.select(
        "test_name", F.size("links").cast("int").alias("n_links"),
        F.col("issue_url").isNotNull().alias("existing"), title.alias("title"), body.alias("body"),
        F.coalesce(F.col("issue_url"), new_url).alias("url"))


def issue_followup(issues: DataFrame, cells: DataFrame) -> DataFrame:
    """For every issue that names a test, the test's newest verdict and what to
    do: close the issue as a 'duplicate' of a newer open one, 'close' it since
    the test passed wherever it ran, 'reopen' it since the test fails again and
    no newer or open issue names it, or 'none'. `cells` comes from
    `history.status_counts`."""
    named = issues.select("issue_number", signature(F.col("body")).alias("test_name"), "state").where("test_name is not null")
    per_test = named.groupBy("test_name").agg(
        F.max("issue_number").alias("newest"), F.max(F.when(F.col("state") == "open", F.col("issue_number"))).alias("newest_open"))
    v = cells.select("test_name", "idx", verdict(F.col("num_failed"), F.col("num_flaky")).alias("v"))
    verdicts = v.groupBy("test_name").agg(F.min_by("v", "idx").alias("verdict"), F.bool_and(F.col("v") == PASS).alias("passed"))
    is_open = F.col("state") == "open"
    action = F.when(is_open & (F.col("newest_open") > F.col("issue_number")), "duplicate") \
        .when(is_open & F.col("passed"), "close") \
        .when((F.col("state") == "closed") & (F.col("verdict") == FAILED_VERDICT) & F.col("newest_open").isNull()
              & (F.col("newest") == F.col("issue_number")), "reopen").otherwise("none")
    return named.join(per_test.join(verdicts, "test_name", "left"), "test_name") \
        .select("issue_number", "test_name", "state", "verdict", action.alias("action"))
