"""Alerts: tests failing now, tests failing repeatedly, and nightly images
that did not build, gated to working hours and rendered as messages.

The commit index is bounded (last_n rows), so each alert run looks up its
settled commit in one array of it. Expected image
tags are a fixed product of small literal lists, exploded per row rather than
cross-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenboard.functions.status import FAILED
from greenboard.functions.text import is_unknown_owner, owner_or_unknown, sha_short
from greenboard.functions.timeutil import (
    PACIFIC, in_working_hours as working_hours, local_wall_clock, wall_clock_as_utc,
)
from greenboard.operators.ordering import rank_rows

FAILING_WINDOW = 6          # idx <= 5
FAILING_MIN = 3
FLAKY_WINDOW = 20           # idx < 20
FLAKY_MIN = 5
FLAKY_RECENT = 2            # newest failure at idx <= 2
SETTLE_HOURS = 3

# Nightly images that must exist: image names, runtime suffixes and variant
# suffixes (an empty suffix is a real tag), and the exempt variant per image.
IMAGES = ["engine", "engine-ml"]
RUNTIME_SUFFIXES = ["-py37", "-py38", "-py39", "-py310", ""]
VARIANT_SUFFIXES = ["-cpu", "-gpu", ""]
TAG_PREFIX = "nightly"
EXEMPT = {"engine-ml": "-cpu"}


def _failed_counts(df: DataFrame, failed: Column, window: int) -> DataFrame:
    """Per test: FAILED count over idx < window and the smallest idx with a
    failure. `df` has test_name, idx and `failed` (a per-row 0 / 1 indicator
    or a per-cell count)."""
    rows = df.where((failed > 0) & (F.col("idx") < window))
    return rows.groupBy("test_name").agg(
        F.sum(failed).cast("bigint").alias("failed_count"),
        F.min("idx").alias("most_recent_failure"))


def _row_failed() -> Column:
    return F.when(F.col("status") == F.lit(FAILED), F.lit(1)).otherwise(F.lit(0))


def failing_from_counts(counts: DataFrame, minimum: int = FAILING_MIN) -> DataFrame:
    return counts.where(F.col("failed_count") >= minimum)


def flaky_from_counts(counts: DataFrame, minimum: int = FLAKY_MIN, recent: int = FLAKY_RECENT) -> DataFrame:
    return counts.where((F.col("failed_count") >= minimum) & (F.col("most_recent_failure") <= recent))


def failing_alerts(rc: DataFrame, window: int = FAILING_WINDOW, minimum: int = FAILING_MIN) -> DataFrame:
    """Tests with at least `minimum` FAILED rows with idx < window."""
    return failing_from_counts(_failed_counts(rc, _row_failed(), window), minimum)


def failing_alerts_from_cells(cells: DataFrame, window: int = FAILING_WINDOW,
                              minimum: int = FAILING_MIN) -> DataFrame:
    """`failing_alerts` from precomputed `history.status_counts` cells."""
    return failing_from_counts(_failed_counts(cells, F.col("num_failed"), window), minimum)


def flaky_alerts(rc: DataFrame, window: int = FLAKY_WINDOW, minimum: int = FLAKY_MIN,
                 recent: int = FLAKY_RECENT) -> DataFrame:
    """Tests with at least `minimum` FAILED (not FLAKY) rows with idx < window
    whose newest such failure is at idx <= recent."""
    return flaky_from_counts(_failed_counts(rc, _row_failed(), window), minimum, recent)


def flaky_alerts_from_cells(cells: DataFrame, window: int = FLAKY_WINDOW, minimum: int = FLAKY_MIN,
                            recent: int = FLAKY_RECENT) -> DataFrame:
    """`flaky_alerts` from precomputed `history.status_counts` cells."""
    return flaky_from_counts(_failed_counts(cells, F.col("num_failed"), window), minimum, recent)


def in_working_hours(runs: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Alert runs on weekdays from 09:00 up to 17:00 local time in `zone`."""
    return runs.where(working_hours(F.col("as_of"), zone)).select(
        "run_id", "as_of", local_wall_clock(F.col("as_of"), zone).alias("local_time"))


def settled_commit(runs: DataFrame, commits: DataFrame, age_hours: int = SETTLE_HOURS) -> DataFrame:
    """Per alert run: the indexed commit of lowest idx whose author time is
    strictly before as_of − age (not necessarily the latest by time).

    The index is short, so it becomes one array in order of idx, in which each
    run looks up its commit."""
    index = commits.agg(F.array_sort(F.collect_list(F.struct("idx", "sha", "unix_time")))).scalar()
    cutoff = F.unix_micros(F.col("as_of")) - F.lit(age_hours * 3600 * 1_000_000)
    settled = F.filter("index", lambda c: c["unix_time"] * 1_000_000 < F.col("cutoff"))
    found = runs.select("run_id", "as_of", cutoff.alias("cutoff"), index.alias("index")) \
        .select("run_id", "as_of", F.get(settled, F.lit(0)).alias("c"))
    return found.where("c is not null") \
        .select("run_id", "as_of", F.col("c.sha").alias("sha"), F.col("c.unix_time").alias("unix_time"))


def _expected_tags() -> Column:
    """Array of (image, tag, checked) structs for every expected nightly tag."""
    items = []
    for image in IMAGES:
        for runtime in RUNTIME_SUFFIXES:
            for variant in VARIANT_SUFFIXES:
                checked = EXEMPT.get(image) != variant
                items.append(F.struct(F.lit(image).alias("image"),
                                      F.lit(TAG_PREFIX + runtime + variant).alias("tag"),
                                      F.lit(checked).alias("checked")))
    return F.array(*items)


def image_build_times(manifests: DataFrame) -> DataFrame:
    """Per manifest row: the latest layer 'created' time, read as written
    wall-clock time with any offset discarded, taken as UTC."""
    created = F.transform(
        F.col("history"),
        lambda h: wall_clock_as_utc(F.get_json_object(h["v1Compatibility"], "$.created")))
    return manifests.select("image", "tag", F.array_max(created).alias("built_at"))


def expected_image_tags(manifests: DataFrame) -> DataFrame:
    """Every expected nightly tag, whether it is checked, and whether a
    manifest for it exists."""
    present = manifests.select("image", "tag").distinct().withColumn("present", F.lit(True))
    expected = manifests.sparkSession.range(1).select(F.inline(_expected_tags()))
    out = expected.join(present, on=["image", "tag"], how="left")
    return out.select("image", "tag", "checked", F.coalesce(F.col("present"), F.lit(False)).alias("present"))


def stale_images(settled: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per alert run with a settled commit: checked, present nightly tags
    built strictly before that commit's time."""
    built = image_build_times(manifests).groupBy("image", "tag").agg(F.max("built_at").alias("built_at"))
    checked = settled.select("run_id", "sha", "unix_time", F.inline(_expected_tags())) \
        .where(F.col("checked"))
    joined = checked.join(built, on=["image", "tag"], how="inner")
    stale = joined.where(F.col("built_at") < F.timestamp_seconds(F.col("unix_time")))
    return stale.select("run_id", "image", "tag", "built_at", sha_short(F.col("sha")).alias("sha_short"))


def failing_digest_lines(failing: DataFrame) -> DataFrame:
    """The failing-test part of the digest as one text block, tests by
    failed count descending then name; null when nothing is failing."""
    line = F.format_string("- `%s` failed %d times in the latest commits", F.col("test_name"),
                           F.col("failed_count"))
    items = F.array_sort(F.collect_list(F.struct((-F.col("failed_count")).alias("k"),
                                                 F.col("test_name").alias("n"), line.alias("l"))))
    return failing.agg(F.array_join(F.transform(items, lambda x: x["l"]), "\n").alias("text"),
                       F.count(F.lit(1)).alias("n"))


def failing_test_digest(runs: DataFrame, failing: DataFrame, stale: DataFrame) -> DataFrame:
    """Per alert run in working hours with findings: counts and the message
    text (failing tests, then one line per stale image)."""
    block = failing_digest_lines(failing)
    n_failing = block.select("n").scalar()
    fail_text = block.select("text").scalar()
    image_line = F.format_string("- `%s/%s` did not build for SHA: `%s`", F.col("image"), F.col("tag"),
                                 F.col("sha_short"))
    per_run = stale.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_stale"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("image", "tag", image_line.alias("l")))),
                                 lambda x: x["l"]), "\n").alias("image_text"))
    gated = runs.where(working_hours(F.col("as_of"))).select("run_id", "as_of")
    out = gated.join(per_run, on="run_id", how="left").select(
        "run_id", "as_of", n_failing.cast("bigint").alias("n_failing"),
        F.coalesce(F.col("n_stale"), F.lit(0)).cast("bigint").alias("n_stale"),
        fail_text.alias("fail_text"), "image_text")
    out = out.where((F.col("n_failing") > 0) | (F.col("n_stale") > 0))
    header_tests = F.when(F.col("n_failing") > 0,
                          F.concat(F.lit("Tests failing at least 3 times in the latest 6 commits:\n"),
                                   F.col("fail_text")))
    header_images = F.when(F.col("n_stale") > 0,
                           F.concat(F.lit("Nightly images older than the settled commit:\n"),
                                    F.col("image_text")))
    text = F.concat_ws("\n\n", header_tests, header_images)
    return out.select("run_id", "as_of", "n_failing", "n_stale", text.alias("text"))


def flaky_test_digest(flaky: DataFrame) -> DataFrame:
    """One message line per flaky alert, ranked by failed count then name."""
    ranked = rank_rows(flaky, [F.col("failed_count").desc(), F.col("test_name").asc()])
    line = F.format_string("%d. `%s` failed %d times in the last 20 commits (latest at position %d)",
                           F.col("rank"), F.col("test_name"), F.col("failed_count"),
                           F.col("most_recent_failure"))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "test_name", "failed_count",
                         F.col("most_recent_failure").cast("int").alias("most_recent_failure"),
                         line.alias("line"))


def owner_alert_digest(failing: DataFrame, flaky: DataFrame, results: DataFrame) -> DataFrame:
    """Per owner of a failing or flaky alert test: the names of its tests in
    each alert set, most failures first, and a message to send to that team. A
    test belongs to the smallest of its known owners, else to 'unknown'."""
    found = failing.select("test_name", "failed_count", F.lit("failing").alias("kind")) \
        .unionByName(flaky.select("test_name", "failed_count", F.lit("flaky").alias("kind")))
    owners = results.where(F.col("owner").isNotNull() & ~is_unknown_owner(F.col("owner"))) \
        .select("test_name", "owner").distinct().groupBy("test_name").agg(F.min("owner").alias("owner"))
    owned = found.join(owners, "test_name", "left").withColumn("owner", owner_or_unknown(F.col("owner")))
    per_owner = owned.groupBy("owner").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.struct(
            (-F.col("failed_count")).alias("order"), "test_name")))).alias(kind) for kind in ("failing", "flaky")])

    def block(title: str, kind: str) -> Column:
        lines = F.transform(kind, lambda t: F.format_string("- `%s` failed %d times", t["test_name"], -t["order"]))
        return F.when(F.size(kind) > 0, F.concat(F.lit(title), F.array_join(lines, "\n")))

    text = F.concat_ws("\n\n", block(f"Failing in the latest {FAILING_WINDOW} commits:\n", "failing"),
                       block(f"Flaky over the last {FLAKY_WINDOW} commits:\n", "flaky"))
    return per_owner.select(
        "owner", F.size("failing").cast("bigint").alias("n_failing"), F.size("flaky").cast("bigint").alias("n_flaky"),
        F.col("failing.test_name").alias("failing"), F.col("flaky.test_name").alias("flaky"), text.alias("text"))
