"""The commit feed and the commit index.

The feed lists commits newest first by `pos`. The commit index `C` keeps the
`last_n` entries of lowest `pos` and numbers them `idx` = 0, 1, ... in feed
order (not author-date order). Every look-back window in the analytics counts
commits by `idx`, not time. `C` is bounded by `last_n`, which the planner sees
in its plan, so it ships a small index to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenboard.functions.text import first_line
from greenboard.functions.timeutil import iso_to_epoch_seconds

DEFAULT_LAST_N = 80


def parse_commits(feed: DataFrame) -> DataFrame:
    """Typed commit records from feed entries: epoch author time, first line
    of the message, and the author (login 'unknown' and empty avatar when the
    author is missing)."""
    author_missing = F.col("author").isNull()
    return feed.select(
        F.col("pos").cast("bigint").alias("pos"),
        "sha",
        iso_to_epoch_seconds(F.col("commit.author.date")).alias("unix_time_s"),
        first_line(F.col("commit.message")).alias("message"),
        "html_url",
        F.when(author_missing, F.lit("unknown")).otherwise(F.col("author.login")).alias("author_login"),
        F.when(author_missing, F.lit("")).otherwise(F.col("author.avatar_url")).alias("author_avatar_url"),
    )


def index_commits(feed: DataFrame, last_n: int = DEFAULT_LAST_N) -> DataFrame:
    """The commit index C: the `last_n` feed entries of lowest pos, with
    idx = 0-based rank by pos.

    `orderBy().limit()` runs as a distributed top-k, so only `last_n` rows
    reach the final single-partition numbering."""
    top = parse_commits(feed).orderBy("pos").limit(last_n)
    w = Window.orderBy("pos")
    return top.select(
        "sha",
        F.col("unix_time_s").alias("unix_time"),
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        "message",
        F.col("html_url").alias("url"),
        F.col("author_avatar_url").alias("avatar_url"),
    )

