"""Weekly-green blocker snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenboard.functions.timeutil import utc_date_text

SNAPSHOTS = 100


def latest_snapshots(snapshots: DataFrame, k: int = SNAPSHOTS) -> DataFrame:
    """The `k` newest snapshots by modification time (ties by key
    descending), ranked from newest; a distributed top-k."""
    order = [F.col("modified_at").desc(), F.col("key").desc()]
    top = snapshots.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "key", "modified_at", "blockers")


def blocker_series(snapshots: DataFrame, k: int = SNAPSHOTS) -> DataFrame:
    """Per latest snapshot: its UTC date, total open blockers (null counts as
    0) and whether that total is not positive."""
    top = latest_snapshots(snapshots, k)
    total = F.aggregate(F.map_values(F.col("blockers")), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("bigint")))
    return top.select("key", utc_date_text(F.col("modified_at")).alias("date"),
                      total.alias("num_of_blockers")).withColumn("is_green", F.col("num_of_blockers") <= 0)
