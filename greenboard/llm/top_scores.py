"""Exact top-k search by inner product, without random access.

Per dimension, a block's vectors form a list sorted by value. A query reads
the list from the top where its own component is positive and from the bottom
where it is negative, so the largest contributions come first. After each
stretch, what was read gives every vector a lower and an upper bound: an
unread contribution is at least the last of its list and at most the one read
last. Reading stops once few vectors can still reach the k-th lower bound;
their scores are completed and ranked.

How far a list was read is the same for all queries that read it from the same
end, so the bounds of all queries of a block are matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenboard.sources.tables import materialize

#: Vectors and queries that one task compares at a time.
BLOCK_ROWS, BLOCK_QUERIES = 4096, 1024
#: Shares of the lists after which bounds are compared.
DEPTHS = (0.25, 0.5, 0.75)
#: Reading stops when this many vectors per wanted one are still open.
FEW = 8
SCALE = 256


def finite(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    inside = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vector.isNotNull() & inside


def top_scores(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
               vector_col: str = "embedding") -> DataFrame:
    """For every row that `is_query` selects, its `k` best other rows as
    query_id, rank (from 1), vec_id and score: the inner product of the
    vectors' components, each scaled by 256 and rounded down. Equal scores go
    by smaller id; fewer rows than `k` are all listed.

    Rows with a null id, a null vector or a null or non-finite component take
    no part. Of rows that repeat an id, the one with the smallest vector
    counts. Shorter vectors count as filled up with zeros. Other columns are
    ignored."""
    usable = vectors.where(F.col(id_col).isNotNull() & finite(F.col(vector_col))) \
        .withColumn("query", F.coalesce(is_query, F.lit(False))) \
        .groupBy(F.col(id_col).alias("id")).agg(F.min(vector_col).alias("v"), F.max("query").alias("query"))
    usable = materialize(usable, vectors.sparkSession, "vectors")
    n, n_queries = usable.agg(F.count("*"), F.count_if("query")).first()
    blocks, query_blocks = -(-n // BLOCK_ROWS) or 1, -(-n_queries // BLOCK_QUERIES) or 1

    def block(number: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")

    def each(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    rows = usable.select("id", "v", block(blocks).alias("rows"), each(query_blocks).alias("queries"))
    queries = usable.where("query").select("id", "v", each(blocks).alias("rows"), block(query_blocks).alias("queries"))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = best_of_block(asked["id"].to_numpy(), matrix(asked["v"]), there["id"].to_numpy(), matrix(there["v"]), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = queries.groupBy("rows", "queries").cogroup(rows.groupBy("rows", "queries")) \
        .applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Scaled vectors as rows of whole numbers, short ones filled up with zeros."""
    column = vectors.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = \
        np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `k` best rows of a block for each query, as query ids, row ids and scores."""
    if not len(query_ids) or not len(ids):
        return query_ids[:0], ids[:0], np.zeros(0, dtype=np.int64)
    size = max(queries.shape[1], rows.shape[1])
    queries = np.pad(queries, ((0, 0), (0, size - queries.shape[1])))
    rows = np.pad(rows, ((0, 0), (0, size - rows.shape[1])))
    lists = np.sort(rows, axis=0)
    least, most = lists[:1], lists[-1:]
    upwards, downwards = np.maximum(queries, 0), np.minimum(queries, 0)
    own = query_ids[:, None] == ids
    reading = np.arange(len(queries))
    pairs = []
    for depth in DEPTHS:
        read = int(depth * (len(rows) - 1))
        high, low = lists[-1 - read], lists[read]  # read last, from the top and from the bottom
        from_top, from_bottom = rows >= high, rows <= low
        up, down = upwards[reading], downwards[reading]
        lower = up @ np.where(from_top, rows, least).T + down @ np.where(from_bottom, rows, most).T
        upper = up @ np.where(from_top, rows, high).T + down @ np.where(from_bottom, rows, low).T
        lower[own[reading]] = upper[own[reading]] = -np.inf
        bar = np.partition(lower, -k, axis=1)[:, -k, None] if len(ids) > k else np.full((len(reading), 1), -np.inf)
        open_ = (upper >= bar) & ~own[reading]
        done = open_.sum(axis=1) <= FEW * k
        if depth == DEPTHS[-1]:
            done[:] = True
        query, row = np.nonzero(open_[done])
        pairs.append((reading[done][query], row))
        reading = reading[~done]
        if not len(reading):
            break
    query, row = (np.concatenate(p) for p in zip(*pairs))
    whole_queries, whole_rows = queries.astype(np.int64), rows.astype(np.int64)
    scores = np.concatenate([np.einsum("ij,ij->i", whole_queries[query[at:at + 100_000]], whole_rows[row[at:at + 100_000]])
                             for at in range(0, max(len(query), 1), 100_000)])
    order = np.lexsort((ids[row], -scores, query))
    query, row, scores = query[order], row[order], scores[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query_ids[query[place < k]], ids[row[place < k]], scores[place < k]
