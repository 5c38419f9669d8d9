"""Running totals over large ordered groups, without a task for a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window task orders at a time, about.
SLICE_ROWS = 2000


def numbered(rows: DataFrame, name: str, *totals: Column) -> DataFrame:
    """One row per distinct value of column `name` with its `rows`, the given
    `totals`, and a `number` from 0 in code point order, null last. The table
    has a few bytes for each distinct value."""
    return rows.groupBy(name).agg(F.count("*").alias("rows"), *totals) \
        .withColumn("number", (F.row_number().over(Window.orderBy(F.asc_nulls_last(name))) - 1).cast("long"))


def slice_of(share: Column, rows: Column) -> Column:
    """The slice of a row that stands at `share` (0 to 1) of its group, for
    groups of `rows` rows."""
    return F.floor(share * F.ceil(rows / SLICE_ROWS))


def shuffled_share(seed: int, *columns: str) -> Column:
    """A number from 0 to 1 that depends on the seed and the columns only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def with_running_total(rows: DataFrame, group: str, part: str, order: list[str], value: Column) -> DataFrame:
    """`rows` with `before`: the sum of `value` over the rows of the same
    `group` that come earlier by (`part`, *order). Parts are totalled first,
    so only the rows of one part are put in order by one task. `group` and
    `part` may not be null.

    The totals grow with the rows, but the planner may take them for small when
    the rows were generated. So their join is a merge join, whose order and
    partitioning the window then shares."""
    earlier_parts = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    offsets = rows.groupBy(group, part).agg(F.sum(value).alias("in_part")) \
        .select(group, part, F.coalesce(F.sum("in_part").over(earlier_parts), zero).alias("offset"))
    return rows.join(offsets.hint("merge"), [group, part]) \
        .withColumn("before", F.col("offset") + F.coalesce(F.sum(value).over(earlier_rows), zero)).drop("offset")
