"""Results in the commit window: the RC relation every report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenboard.functions.text import owner_or_unknown
from greenboard.sources.tables import TEST_RESULT_COLUMNS


def results_in_window(results: DataFrame, commits: DataFrame,
                      last_n: int | None = None) -> DataFrame:
    """Attach commit position and details to every result of an indexed commit.

    Inner equi-join on sha: results of commits outside the index vanish.
    The commit index is short (80 rows by default), so the planner ships it
    to every task and never shuffles the result table for this join.
    With `last_n`, only rows with idx < last_n are kept.
    All result columns are passed through as given (nulls included)."""
    c = commits.select("sha", "idx", "unix_time", "message")
    if last_n is not None:
        c = c.where(F.col("idx") < F.lit(last_n))
    joined = results.join(c, on="sha", how="inner")
    return joined.select(*TEST_RESULT_COLUMNS, "idx", "unix_time", "message")


def normalized(rc: DataFrame) -> DataFrame:
    """RC with the reading rules applied: null owner is 'unknown', null
    staging flag is false."""
    return rc.withColumns({
        "owner": owner_or_unknown(F.col("owner")),
        "is_staging_test": F.coalesce(F.col("is_staging_test"), F.lit(False)),
    })
