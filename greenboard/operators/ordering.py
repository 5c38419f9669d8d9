"""Distributed positions and order statistics.

A window with no PARTITION BY (a global `row_number`) moves every row into a
single task, and an exact per-group percentile collects each group's values in
one task. Both break when one test holds a large share of the rows. The helpers
here write the rows (or their counts) once, total them by part, and number the
rows of each part from its total. Rows and totals are read from the same
written table, so they always agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenboard.sources.tables import materialize

#: `monotonically_increasing_id` holds the partition above these bits and the
#: row's place in it below.
PLACE_BITS = 33


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add `rank_col` = 1-based position of each row in `order`, a total order
    of the rows. The result is sorted by it."""
    ordered = df.orderBy(*order).select("*", F.monotonically_increasing_id().alias("_mid"))
    tagged = materialize(ordered, df.sparkSession, "ranked") \
        .withColumn("_part", F.shiftright("_mid", PLACE_BITS))
    # One row per partition: bounded by the shuffle partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_part").agg(F.count("*").alias("_rows")) \
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_mid").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return tagged.join(offsets, "_part").withColumn(rank_col, F.col("_offset") + place + 1) \
        .select(*df.columns, rank_col).orderBy(rank_col)


def exact_percentiles(df: DataFrame, key: str, value: str,
                      quantiles: Sequence[float]) -> DataFrame:
    """Exact percentiles of `value` per string `key`, linearly interpolated
    between the closest ranks (position q·(n−1) in sorted order), like
    NumPy's default.

    Returns one row per key that has non-null values: key, n, and one column
    `q_<i>` per requested quantile (in the order given).

    Equal values of a key are counted first, so ties collapse before the
    shuffle. The distinct values are put in order one unit of value at a time,
    so no task gathers a key with a long history."""
    rows = df.select(F.col(key).cast("string").alias("_k"), F.col(value).cast("double").alias("_v")) \
        .where(F.col("_v").isNotNull() & F.col("_k").isNotNull())
    counted = materialize(rows.groupBy("_k", "_v").agg(F.count("*").alias("_rows")), df.sparkSession, "value_counts") \
        .withColumn("_part", F.when(F.isnan("_v"), F.lit(float("inf"))).otherwise(F.floor("_v").cast("double")))
    by_key = Window.partitionBy("_k")
    earlier_parts = by_key.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.groupBy("_k", "_part").agg(F.sum("_rows").alias("_in_part")).select(
        "_k", "_part", F.sum("_in_part").over(by_key).alias("_n"),
        F.coalesce(F.sum("_in_part").over(earlier_parts), F.lit(0)).alias("_offset"))
    earlier_values = Window.partitionBy("_k", "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.join(parts, ["_k", "_part"]) \
        .withColumn("_before", F.col("_offset") + F.coalesce(F.sum("_rows").over(earlier_values), F.lit(0)))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_rows")), F.col("_v")))

    spots = [F.lit(float(q)) * (F.col("_n") - 1) for q in quantiles]
    found = placed.groupBy("_k").agg(F.max("_n").alias("_n"), *[
        column for i, spot in enumerate(spots)
        for column in (at(F.floor(spot)).alias(f"_lo{i}"), at(F.ceil(spot)).alias(f"_hi{i}"))])
    between = [F.when(F.col(f"_lo{i}") == F.col(f"_hi{i}"), F.col(f"_lo{i}")).otherwise(
        (F.ceil(spot) - spot) * F.col(f"_lo{i}") + (spot - F.floor(spot)) * F.col(f"_hi{i}"))
        for i, spot in enumerate(spots)]
    return found.select(F.col("_k").alias(key), F.col("_n").alias("n"), *[b.alias(f"q_{i}") for i, b in enumerate(between)])
