"""Whitening of embeddings: vectors projected on the main directions in which
they differ, with the same spread along each.

Equal vectors are grouped first. The fit takes each distinct vector once, or as
often as it occurs, and sums centred products in every task; only one square
matrix as wide as a vector leaves a task. Every distinct vector is whitened
once, and the rows get the result by a join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenboard.llm.top_scores import finite
from greenboard.sources.tables import materialize

SCALE = 256
#: Vectors with more than one in so many rows are few, so they are joined by a broadcast.
FREQUENT = 1000


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists of `width` numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


def covariance(vectors: DataFrame, centre: np.ndarray, total: int) -> np.ndarray:
    """Covariance of the column v around `centre`, each row as often as its
    `weight` says; the weights add up to `total`. Tasks send one row for each
    dimension, so that sums of one dimension meet in one small group."""
    width = len(centre)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width))
        for batch in batches:
            centred = matrix_of(batch["v"], width) - centre
            sums += centred.T @ (centred * batch["weight"].to_numpy()[:, None])
        yield pa.RecordBatch.from_pydict({"dimension": np.arange(width), "sums": list(sums)})

    def added(part: pa.Table) -> pa.Table:
        sums = matrix_of(part["sums"].combine_chunks(), width).sum(axis=0)
        return pa.table({"dimension": part["dimension"][:1], "sums": [sums]})

    schema = "dimension long, sums array<double>"
    rows = vectors.select("v", "weight").mapInArrow(products, schema).groupBy("dimension").applyInArrow(added, schema) \
        .orderBy("dimension").toArrow()
    return matrix_of(rows["sums"].combine_chunks(), width) / total


def whitened(vectors: DataFrame, components: int, by_frequency: bool = False, id_col: str = "vec_id",
             vector_col: str = "embedding") -> DataFrame:
    """For every row of `vectors` and each of the first `components` components:
    id, `component` (from 1, by falling variance), `n` (vectors in the fit),
    `deviation`, `whitened`, `explained` (share of the variance) and
    `identity_error`, the largest difference between the covariance of the
    whitened vectors and the identity matrix.

    Vector components are scaled by 256 and rounded down to x. The fit takes
    every distinct vector once, or with `by_frequency` as often as it occurs.
    With S the sum of the fit's vectors, deviation is the squared length of
    n*x - S (null if too large for a long). Repeated rows each get their result.

    Rows with a null vector, or with a null or non-finite component, are left
    out. Shorter vectors are filled up with zeros. Where the vectors don't
    differ in a component's direction, `whitened` is null, and so is `explained`
    if they don't differ at all. Vectors of fewer than `components` dimensions
    have as many components as dimensions. Other columns are ignored."""
    spark = vectors.sparkSession
    schema = f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, " \
             "whitened double, explained double, identity_error double"
    usable = vectors.where(finite(F.col(vector_col)))
    width = usable.agg(F.max(F.size(vector_col))).first()[0]
    if not width:
        return spark.createDataFrame([], schema)
    whole = F.transform(vector_col, lambda x: F.floor(SCALE * x.cast("double")))
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector_col)))
    rows = usable.select(F.col(id_col).alias("id"), filled.alias("x"))

    weight = F.count("*") if by_frequency else F.lit(1).cast("long")
    distinct = materialize(rows.groupBy("x").agg(F.count("*").alias("copies"), weight.alias("weight")), spark, "distinct_vectors")
    n, n_rows, *sums = distinct.agg(F.sum("weight"), F.sum("copies"), *[
        F.sum(F.col("x")[i].cast("decimal(38,0)") * F.col("weight")) for i in range(width)]).first()
    centre = np.array([float(total / n) for total in sums])

    fitted = covariance(distinct.withColumnRenamed("x", "v"), centre, n)
    values, directions = np.linalg.eigh(fitted)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    varied = values > width * np.finfo(float).eps * values[0]
    to_white = directions[:, varied] / np.sqrt(values[varied])
    explained = (values / np.trace(fitted)).tolist() if varied.any() else [None] * len(values)

    @F.arrow_udf("struct<deviation: long, v: array<double>>")
    def project(x: pa.Array) -> pa.Array:
        exact = x.flatten().to_numpy().astype(object).reshape(-1, width) * n - np.array(list(map(int, sums)), dtype=object)
        squares = [int(s) if s < 2 ** 63 else None for s in (exact * exact).sum(axis=1)]
        white = (matrix_of(x, width) - centre) @ to_white
        return pa.StructArray.from_arrays([pa.array(squares, pa.int64()), pa.array(list(white), pa.list_(pa.float64()))],
                                          ["deviation", "v"])

    white = materialize(distinct.select("x", "copies", "weight", project("x").alias("p")).select("x", "copies", "weight", "p.*"),
                        spark, "white_vectors")
    error = None
    if varied.any():
        size = int(varied.sum())
        means = white.agg(*[F.sum(F.col("v")[i] * F.col("weight")) / n for i in range(size)]).first()
        error = float(np.abs(covariance(white, np.array(means), n) - np.eye(size)).max())

    frequent = F.broadcast(white.where(F.col("copies") * FREQUENT > n_rows))  # fewer than FREQUENT rows
    rare = white.where(F.col("copies") * FREQUENT <= n_rows)
    joined = rows.join(frequent, "x").unionByName(rows.join(frequent.select("x"), "x", "left_anti").join(rare, "x"))
    shares = F.array(*[F.lit(share).cast("double") for share in explained])
    return joined.select("id", "deviation", "v", F.posexplode(shares).alias("at", "explained")) \
        .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).alias("n"), "deviation",
                F.get("v", "at").alias("whitened"), "explained", F.lit(error).cast("double").alias("identity_error"))
