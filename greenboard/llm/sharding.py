"""Shards that all have the mixture of the whole.

The rows of each source are shuffled and spread evenly over the interval from
0 to 1: the i-th of n rows stands at (i + 1/2) / n. Sorted by that place, the
rows of all sources interleave in proportion, so any stretch of the order has
each source's share, to within a row. The order is cut into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenboard.llm.ordered_totals import numbered, shuffled_share, slice_of, with_running_total
from greenboard.sources.tables import materialize


def assigned_shards(docs: DataFrame, n_shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """One row per row of `docs`: its id, source, `size` (bytes of the text in
    UTF-8), `text_crc32`, `shard` (from 0) and `slot` (its place in the shard,
    from 0 without gaps). Row counts of shards differ by one at most.

    A null source is a source of its own and a null text counts as empty.
    Repeated rows are dealt like different ones; other columns are ignored. The
    same rows give the same shards, in whatever order they come."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                   F.octet_length(text).cast("long").alias("size"), F.crc32(text).alias("crc")),
                       docs.sparkSession, "shard_rows")
    sources = materialize(numbered(rows, "source"), docs.sparkSession, "shard_sources") \
        .withColumnRenamed("source", "of_source")
    total = sources.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    shuffled = rows.join(sources, rows.source.eqNullSafe(sources.of_source)).drop("of_source") \
        .withColumn("share", shuffled_share(seed, "id", "crc"))
    ranked = with_running_total(shuffled.withColumn("part", slice_of(F.col("share"), F.col("rows"))),
                                "number", "part", ["share", "id", "crc", "size"], F.lit(1)) \
        .withColumn("place", (F.col("before") + 0.5) / F.col("rows")).drop("before", "part")
    spread = ranked.withColumn("everything", F.lit(0)) \
        .withColumn("part", slice_of(F.col("place"), F.lit(total)))
    ordered = with_running_total(spread, "everything", "part", ["place", "number"], F.lit(1))
    shard = F.expr(f"before * {n_shards} div {max(total, 1)}")
    return ordered.withColumn("shard", shard.cast("int")) \
        .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", F.col("crc").alias("text_crc32"),
                "shard", (F.col("before") - F.ceil(F.col("shard") * F.lit(total).cast("decimal(20,0)") / n_shards))
                .cast("long").alias("slot"))
