"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenboard.sources.tables import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of `links` (columns a, b: integers or texts, either direction) the
    smallest node it can reach, as columns node, component.

    Alternates two steps until the links no longer change: each node passes
    its smallest neighbour on to its larger neighbours, then to its smaller
    ones. Links per node shrink to one, so no task ever gathers a component,
    and the number of rounds grows with the logarithm of its width. Each
    round is written to the shared work folder, so a lost executor costs one
    round at most. Rows with a null end are left out."""
    spark = links.sparkSession
    current = links.where("a is not null and b is not null and a <> b") \
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = materialize(current, spark, "components")
    mark = _mark(current)
    while mark[0]:
        current = materialize(_small_star(_large_star(current)), spark, "components")
        before, mark = mark, _mark(current)
        if before == mark:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    passed_on = links.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return passed_on.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def _mark(links: DataFrame) -> tuple:
    """Row count and an order-free sum over the links: equal for equal link sets."""
    row = links.agg(F.count("*").alias("n"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]
