"""Per-test history over the commit window: status timeline, verdicts,
failure rates, failure links and the filtered / top-k views of the ranking.

The timeline is tests × indexed commits. It is built by exploding the bounded
list of commit positions per test (at most `last_n` per test) and left-joining
the sparse per-(test, commit) counts, so "did not run" stays null and no
cross join is needed. Failure rates come from the sparse counts directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenboard.functions.status import FAILED, FLAKY, PASSED
from greenboard.functions.text import RELEASE_MARKER, sha_short
from greenboard.sources.commits import DEFAULT_LAST_N

NOT_RUN, PASS, FLAKY_VERDICT, FAILED_VERDICT = "not_run", "pass", "flaky", "failed"


SLOW_SECONDS = 600.0      # a passing run longer than this is slow


def status_counts(rc: DataFrame) -> DataFrame:
    """Sparse per-(test, commit idx) cells: counts of FAILED, FLAKY and
    PASSED rows, of slow PASSED rows (over SLOW_SECONDS) and of PASSED rows
    labelled flaky.

    The cells are the compact form of RC that the per-test views share: at
    most tests × indexed commits rows however many runs land, built with a
    partial (map-side) aggregate. Ranking weights, timelines, failure rates,
    link counts and alert counts are all sums over them."""
    s = F.col("status")
    return rc.groupBy("test_name", "idx").agg(
        F.count_if(s == FAILED).alias("num_failed"),
        F.count_if(s == FLAKY).alias("num_flaky"),
        F.count_if(s == PASSED).alias("num_passed"),
        F.count_if((s == PASSED) & (F.col("test_duration_s") > SLOW_SECONDS)).alias("num_slow"),
        F.count_if((s == PASSED) & (F.col("is_labeled_flaky") == F.lit(True))).alias("num_green_flaky"),
    )


def verdict(num_failed: Column, num_flaky: Column) -> Column:
    """First match: no counts → not_run; no failure and no flaky → pass;
    any flaky → flaky (flaky outranks failed); otherwise failed."""
    return (
        F.when(num_failed.isNull(), F.lit(NOT_RUN))
        .when((num_failed == 0) & (num_flaky == 0), F.lit(PASS))
        .when(num_flaky > 0, F.lit(FLAKY_VERDICT))
        .otherwise(F.lit(FAILED_VERDICT))
    )


def _grid(cells: DataFrame, commits: DataFrame, last_n: int) -> DataFrame:
    """Every test with a cell × every indexed commit, with commit details."""
    tests = cells.select("test_name").distinct()
    cells = tests.select("test_name", F.explode(F.sequence(F.lit(0), F.lit(last_n - 1))).alias("idx"))
    c = commits.select("idx", "message", "url", "avatar_url")
    return cells.join(c, on="idx", how="inner")


def timeline_from_cells(cells: DataFrame, commits: DataFrame,
                        last_n: int = DEFAULT_LAST_N) -> DataFrame:
    """`commit_timeline` from precomputed `status_counts` cells."""
    counts = cells.select("test_name", "idx", "num_failed", "num_flaky", "num_passed")
    out = _grid(cells, commits, last_n).join(counts, on=["test_name", "idx"], how="left")
    return out.select("test_name", "idx", "message", "url", "avatar_url",
                      "num_failed", "num_flaky", "num_passed")


def commit_timeline(rc: DataFrame, commits: DataFrame, last_n: int = DEFAULT_LAST_N) -> DataFrame:
    """Per test and indexed commit: counts by status (null where not run)."""
    return timeline_from_cells(status_counts(rc), commits, last_n)


def commit_verdicts(rc: DataFrame, commits: DataFrame, last_n: int = DEFAULT_LAST_N) -> DataFrame:
    """Per test and indexed commit: counts and the verdict."""
    cells = status_counts(rc)
    grid = _grid(cells, commits, last_n).select("test_name", "idx")
    out = grid.join(cells.select("test_name", "idx", "num_failed", "num_flaky", "num_passed"),
                    on=["test_name", "idx"], how="left")
    return out.select("test_name", "idx", "num_failed", "num_flaky", "num_passed",
                      verdict(F.col("num_failed"), F.col("num_flaky")).alias("verdict"))


def verdict_lists_from_cells(cells: DataFrame, n_commits: int) -> DataFrame:
    """Per test with a cell, its verdict at each of the `n_commits` indexed
    commits as one list in the order of idx."""
    ran = F.struct("idx", verdict(F.col("num_failed"), F.col("num_flaky")).alias("v"))
    listed = cells.groupBy("test_name").agg(F.map_from_entries(F.collect_list(ran)).alias("ran"))
    every = F.sequence(F.lit(0), F.lit(n_commits - 1))
    return listed.select("test_name", F.transform(
        every, lambda idx: F.coalesce(F.try_element_at("ran", idx), F.lit(NOT_RUN))).alias("timeline"))


def failure_rates(rc: DataFrame) -> DataFrame:
    """Per test: commits where it ran, and the percentage of those with a
    failed verdict, and with a failed or flaky verdict."""
    return failure_rates_from_cells(status_counts(rc))


def link_counts_from_cells(cells: DataFrame) -> DataFrame:
    """Per test with failed or flaky runs: how many (the size of its
    `failure_links`)."""
    n = F.sum(F.col("num_failed") + F.col("num_flaky")).cast("bigint")
    return cells.groupBy("test_name").agg(n.alias("n_links")).where(F.col("n_links") > 0)


def failure_rates_from_cells(cells: DataFrame) -> DataFrame:
    """`failure_rates` from precomputed `status_counts` cells."""
    v = cells.select(
        "test_name", verdict(F.col("num_failed"), F.col("num_flaky")).alias("v"))
    agg = v.groupBy("test_name").agg(
        F.count(F.lit(1)).alias("ran"),
        F.count_if(F.col("v") == FAILED_VERDICT).alias("f"),
        F.count_if(F.col("v").isin(FAILED_VERDICT, FLAKY_VERDICT)).alias("ff"),
    )

    def pct(x):
        return F.coalesce(F.try_divide(F.col(x).cast("double") * 100.0, F.col("ran").cast("double")),
                          F.lit(0.0))

    return agg.select("test_name", "ran", pct("f").alias("fail_pct"),
                      pct("ff").alias("fail_or_flaky_pct"))


def failure_links(rc: DataFrame) -> DataFrame:
    """Every failed or flaky run in the window with its job link."""
    runs = rc.where(F.col("status").isin(FAILED, FLAKY))
    return runs.select(
        "test_name", "idx", sha_short(F.col("sha")).alias("sha_short"), "sha",
        F.col("unix_time").alias("commit_time"), F.col("message").alias("commit_message"),
        "build_env", "job_url", "os", "status")


def latest_failures(rc: DataFrame, as_of: Column, k: int = 10,
                    include_flaky: bool = False) -> DataFrame:
    """Per test, its first `k` failed runs by idx, job_url, status, with the
    commit's age in whole days at `as_of` (a timestamp column or scalar).

    `row_number() <= k` lets Spark insert a partial WindowGroupLimit before the
    shuffle, so each map task sends at most k rows per test."""
    statuses = [FAILED, FLAKY] if include_flaky else [FAILED]
    runs = rc.where(F.col("status").isin(statuses))
    w = Window.partitionBy("test_name").orderBy("idx", "job_url", "status")
    top = runs.withColumn("n", F.row_number().over(w)).where(F.col("n") <= k)
    days = (F.unix_seconds(as_of) - F.col("unix_time")).cast("double") / F.lit(86400.0)
    return top.select(
        "test_name", F.col("n").cast("int").alias("n"), "idx", "sha", "job_url",
        "build_env", "os", "status", F.round(days).cast("bigint").alias("days_ago"))


def release_mode_filter(test_name: Column, release: str) -> Column:
    pos = F.instr(test_name, RELEASE_MARKER)
    if release == "exclude":
        return pos == 0
    if release == "only":
        return pos > 1
    if release == "include":
        return F.lit(True)
    raise ValueError(f"release must be exclude, include or only, not {release!r}")


def filter_tests(ranked: DataFrame, owners: DataFrame, owner: str = "all",
                 release: str = "exclude") -> DataFrame:
    """Ranked tests of one owner ('all' for every owner) and release mode."""
    cand = ranked.join(owners, on="test_name", how="left")
    cond = release_mode_filter(F.col("test_name"), release)
    if owner != "all":
        cond = cond & (F.col("owner") == F.lit(owner))
    return cand.where(cond).select("test_name", "owner", "score", "rank")


def top_failing_tests(candidates: DataFrame, rates: DataFrame, k: int = 100) -> DataFrame:
    """The `k` candidates with the highest fail_pct, ties in ranking order,
    numbered 1..k, with the number of candidates left out."""
    cand = candidates.join(rates.select("test_name", "fail_pct"), on="test_name", how="left") \
        .withColumn("fail_pct", F.coalesce(F.col("fail_pct"), F.lit(0.0)))
    total = cand.agg(F.count(F.lit(1)).alias("n"))
    top = cand.orderBy(F.col("fail_pct").desc(), F.col("rank").asc()).limit(k)
    w = Window.orderBy(F.col("fail_pct").desc(), F.col("rank").asc())  # at most k rows
    hidden = F.greatest(total.scalar() - F.lit(k), F.lit(0)).cast("bigint")
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "test_name", "fail_pct", "score",
        hidden.alias("num_hidden"))


def slowest_tests(rc: DataFrame, k: int = 20, window: int = 21, name_chars: int = 49) -> DataFrame:
    """The `k` tests with the highest mean run time over idx < window,
    leaving out rows whose owner contains 'infra' in any case."""
    rows = rc.where((F.col("idx") < window)
                    & ~F.coalesce(F.lower(F.col("owner")).contains("infra"), F.lit(False)))
    means = rows.groupBy("test_name").agg(
        F.avg("test_duration_s").alias("mean"), F.min("owner").alias("owner"))
    top = means.orderBy(F.col("mean").desc(), F.col("test_name").asc()).limit(k)
    w = Window.orderBy(F.col("mean").desc(), F.col("test_name").asc())  # at most k rows
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.substring(F.col("test_name"), 1, name_chars).alias("name"),
        "owner", F.round(F.col("mean"), 2).alias("duration_s"))


def flip_counts_from_cells(cells: DataFrame) -> DataFrame:
    """Per test, how often its verdict changes between the indexed commits
    where it ran, read from older to newer: any change, pass to failed and
    failed to pass. `cells` comes from `status_counts`; a test has at most one
    per indexed commit."""
    older = Window.partitionBy("test_name").orderBy(F.desc("idx"))
    v = cells.select("test_name", "idx", verdict(F.col("num_failed"), F.col("num_flaky")).alias("v")) \
        .withColumn("before", F.lag("v").over(older))
    return v.groupBy("test_name").agg(
        F.count("*").alias("ran"),
        F.count_if(F.col("before") != F.col("v")).alias("n_changes"),
        F.count_if((F.col("before") == PASS) & (F.col("v") == FAILED_VERDICT)).alias("n_broke"),
        F.count_if((F.col("before") == FAILED_VERDICT) & (F.col("v") == PASS)).alias("n_fixed"))


def breaking_commits_from_cells(cells: DataFrame, commits: DataFrame) -> DataFrame:
    """For each test whose newest verdict is failed, the commit that broke it:
    the first failed one after its last pass, or its oldest failed one if it
    never passed. `n_suspects` counts the commits after that pass up to and
    including this one, also those where the test didn't run (null without a
    pass); `n_failed` the failed verdicts since. `cells` comes from
    `status_counts`; `commits` has idx, sha and author_login."""
    v = cells.select("test_name", "idx", verdict(F.col("num_failed"), F.col("num_flaky")).alias("v"))
    last_pass = F.min(F.when(F.col("v") == PASS, F.col("idx"))).over(Window.partitionBy("test_name"))
    failed_since = (F.col("v") == FAILED_VERDICT) & (F.col("idx") < F.coalesce("last_pass_idx", F.lit(2 ** 31 - 1)))
    broken = v.withColumn("last_pass_idx", last_pass).groupBy("test_name", "last_pass_idx").agg(
        F.min_by("v", "idx").alias("newest"), F.max(F.when(failed_since, F.col("idx"))).alias("broke_idx"),
        F.count_if(failed_since).alias("n_failed")).where(F.col("newest") == FAILED_VERDICT)
    return broken.join(commits.select(F.col("idx").alias("broke_idx"), "sha", "author_login"), "broke_idx") \
        .select("test_name", "broke_idx", "sha", "author_login", "last_pass_idx",
                (F.col("last_pass_idx") - F.col("broke_idx")).alias("n_suspects"), "n_failed")


def flaky_label_review(rc: DataFrame) -> DataFrame:
    """Check the flaky labels: per test at how many commits it ran and at how
    many it was unstable (a flaky run, or failed and passed ones of the same
    code), the newest of these, whether its newest runs are labelled, and the
    finding: 'label_missing', 'label_unneeded' (every run passed) or 'ok'."""
    s = F.col("status")
    per_commit = rc.groupBy("test_name", "idx").agg(
        (F.bool_or(s == FLAKY) | (F.bool_or(s == FAILED) & F.bool_or(s == PASSED))).alias("unstable"),
        F.bool_and(s.eqNullSafe(PASSED)).alias("passed"),
        F.coalesce(F.bool_or("is_labeled_flaky"), F.lit(False)).alias("labelled"))
    unstable_idx = F.when(F.col("unstable"), F.col("idx"))
    per_test = per_commit.groupBy("test_name").agg(
        F.count("*").alias("ran"), F.count(unstable_idx).alias("n_unstable"), F.min(unstable_idx).alias("last_unstable_idx"),
        F.min_by("labelled", "idx").alias("is_labeled_flaky"), F.bool_and("passed").alias("passed"))
    finding = F.when((F.col("n_unstable") > 0) & ~F.col("is_labeled_flaky"), "label_missing") \
        .when(F.col("is_labeled_flaky") & F.col("passed"), "label_unneeded").otherwise("ok")
    return per_test.select("test_name", "ran", "n_unstable", "last_unstable_idx", "is_labeled_flaky", finding.alias("finding"))
