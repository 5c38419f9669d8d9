"""Hard negatives: for each anchor and each of its nearest rows of the same
label, rows of other labels that score a little lower.

Scores are inner products. One more component makes all candidates equally
long, so that a candidate's distance from the anchor tells its score. Each
block of candidates becomes a cover tree: centres that are further apart than a
radius which shrinks from level to level, each with the distance to the
furthest row below it. This covering radius bounds the scores below a centre.
The search goes on below the centre with the highest bound first, leaves out
what lies outside the wanted range of scores or can't reach the best rows found
so far, and computes the scores of all other rows exactly.

The same bounds hold for whole blocks: rows are dealt to the nearest of a few
pivots, and an anchor is only sent to the pivots that can hold rows for it.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenboard.llm.top_scores import finite
from greenboard.sources.tables import materialize

#: Candidates in a block, anchors that a task searches it for, pivots at most.
BLOCK_ROWS, BLOCK_ANCHORS, PIVOTS = 4096, 16384, 64
#: Rows that a tree holds below a centre without centres of their own.
LEAF_ROWS = 32
#: Centres whose distances are computed at once while a tree is built.
STRIDE = 256
SCALE = 256
#: What rounding may change in a bound, as a share of the squared lengths.
ROUNDING = 1e-9


def whole_numbers(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists as rows of a matrix, short ones filled up with zeros."""
    column = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def distances(some: np.ndarray, others: np.ndarray, length: float) -> np.ndarray:
    """Distances between rows once each has the component that brings its
    squared length to `length`."""
    some_up, others_up = (np.sqrt(np.maximum(length - np.einsum("ij,ij->i", rows, rows), 0)) for rows in (some, others))
    return np.sqrt(np.maximum(2 * (length - some @ others.T - np.outer(some_up, others_up)), 0))


def score_bounds(scores: np.ndarray, radii: np.ndarray, lengths: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score within `radii` of centres with these
    `scores`; `lengths` are the squared lengths of anchor and candidate, summed."""
    away = np.sqrt(np.maximum(lengths - 2 * scores, 0))
    slack = 1 + ROUNDING * lengths
    return ((lengths - (away + radii) ** 2) / 2 - slack,
            (lengths - np.maximum(away - radii, 0) ** 2) / 2 + slack)


class CoverTree:
    """The rows of a block. A node lists its centres: their row numbers and
    vectors, and for those with rows below them covering radius and node."""

    def __init__(self, rows: np.ndarray, length: float):
        self.rows, self.length = rows, length
        self.nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        everything = np.arange(len(rows))
        waiting = [(everything, float(distances(rows[:1], rows, length).max(initial=0)))]
        added = 1
        while waiting:
            members, reach = waiting.pop(0)
            if len(members) <= LEAF_ROWS or reach == 0:
                groups = [(members[at:at + 1], 0.0) for at in range(len(members))]
            else:
                groups = self.covered(members, reach / 2)
            above = [i for i, (group, _) in enumerate(groups) if len(group) > 1]
            centres = np.array([group[0] for group, _ in groups], dtype=np.int64)
            self.nodes.append((centres, rows[centres], np.array(above, dtype=np.int64),
                               np.array([groups[i][1] for i in above]), added + np.arange(len(above))))
            added += len(above)
            waiting += [(groups[i][0][1:], groups[i][1]) for i in above]

    def covered(self, members: np.ndarray, radius: float) -> list[tuple[np.ndarray, float]]:
        """The members in groups within `radius` of their first one, and the
        largest distance in each. First ones are further than that apart."""
        groups = []
        left = np.ones(len(members), dtype=bool)
        for start in range(0, len(members), STRIDE):
            firsts = start + np.flatnonzero(left[start:start + STRIDE])
            for first, away in zip(firsts, distances(self.rows[members[firsts]], self.rows[members], self.length)):
                if left[first]:
                    near = left & (away <= radius)
                    near[first] = True
                    left &= ~near
                    groups.append((members[near], float(away[near].max())))
        return groups

    def best(self, anchor: np.ndarray, allowed: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores from `low` to `high` the ids and scores of
        the `k` best `allowed` rows inside, equal scores by smaller id."""
        found = [(ids[:0], np.zeros(0))] * len(low)
        bar = low.copy()  # what a row must reach to count
        lengths = anchor @ anchor + self.length
        queue = [(-np.inf, np.inf, 0)]
        while queue and -queue[0][0] >= bar.min():
            upper, lower, node = heappop(queue)
            if not ((-upper >= bar) & ((lower <= high) | (node == 0))).any():
                continue
            centres, vectors, above, radii, below = self.nodes[node]
            scores = vectors @ anchor
            counting = allowed[centres]
            for i in range(len(low)):
                inside = np.flatnonzero(counting & (scores >= bar[i]) & (scores <= high[i]))
                if len(inside):
                    of = np.concatenate([found[i][0], ids[centres[inside]]])
                    score = np.concatenate([found[i][1], scores[inside]])
                    order = np.lexsort((of, -score))[:k]
                    found[i] = of[order], score[order]
                    if len(order) == k:
                        bar[i] = max(bar[i], score[order[-1]])
            if len(above):
                lowest, highest = score_bounds(scores[above], radii, lengths)
                useful = ((highest[:, None] >= bar) & (lowest[:, None] <= high)).any(axis=1)
                for i in np.flatnonzero(useful):
                    heappush(queue, (-highest[i], lowest[i], int(below[i])))
        return found


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """For every row that `is_anchor` selects and each of its `positives` best
    other rows of the same label, the first `negatives` rows of other labels
    whose score is from `least_percent` to `most_percent` of the positive's, as
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Higher scores come first, equal ones by smaller id; where
    there are fewer rows, all are listed. A score is the inner product of the
    vectors' components, each scaled by 256 and rounded down; it must stay
    below 2^53.

    Rows with a null id or label, a null vector or a null or non-finite
    component take no part. Of rows that repeat an id, the one with the
    smallest vector counts. Shorter vectors count as filled up with zeros.
    Other columns are ignored."""
    spark = vectors.sparkSession
    scaled = F.transform(vector_col, lambda x: F.floor(SCALE * x.cast("double")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite(F.col(vector_col))) \
        .select(F.col(id_col).cast("long").alias("id"), F.struct(scaled.alias("v"), F.col(label_col).alias("label")).alias("row"),
                F.coalesce(is_anchor, F.lit(False)).alias("anchor")) \
        .groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor"))
    usable = materialize(usable.select("id", "row.*", "anchor"), spark, "vectors")
    squared = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    n, n_anchors, length, width = usable.agg(F.count("*"), F.count_if("anchor"), F.max(squared), F.max(F.size("v"))).first()
    if not n_anchors or not width:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    n_pivots, n_chunks = min(-(-n // BLOCK_ROWS), PIVOTS), -(-n_anchors // BLOCK_ANCHORS)
    first_rows = usable.orderBy(F.xxhash64("id"), "id").limit(n_pivots).select("v").toArrow()
    pivots = whole_numbers(first_rows["v"], width)

    @F.arrow_udf("struct<pivot: int, away: double>")
    def nearest(rows: pa.Array) -> pa.Array:
        away = distances(whole_numbers(rows, width), pivots, length)
        pivot = away.argmin(axis=1)
        return pa.StructArray.from_arrays([pa.array(pivot, pa.int32()), pa.array(away[np.arange(len(away)), pivot])],
                                          ["pivot", "away"])

    placed = materialize(usable.select("*", nearest("v").alias("p")).select("id", "label", "v", "anchor", "p.*"), spark, "vectors")
    sizes = {r["pivot"]: r for r in placed.groupBy("pivot").agg(F.count("*").alias("n"), F.max("away").alias("away")).collect()}
    radii = np.array([sizes[i]["away"] if i in sizes else -np.inf for i in range(n_pivots)])
    parts = F.array(*[F.lit(-(-sizes[i]["n"] // BLOCK_ROWS) if i in sizes else 0) for i in range(n_pivots)])[F.col("pivot")]

    @F.arrow_udf("array<int>")
    def reachable(anchors: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
        anchors = whole_numbers(anchors, width)
        lengths = np.einsum("ij,ij->i", anchors, anchors) + length
        lowest, highest = score_bounds(anchors @ pivots.T, np.maximum(radii, 0), lengths[:, None])
        return pa.array([np.flatnonzero([((up >= from_) & (down <= to)).any() for down, up in zip(*bounds)]).tolist()
                         for *bounds, from_, to in zip(lowest, highest, map(np.array, low.to_pylist()),
                                                       map(np.array, high.to_pylist()))], pa.list_(pa.int32()))

    def searched(anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The `k` best rows for each anchor and range (id, at, other, score);
        `anchors` has id, label, v, low, high and the `pivots` to search."""
        def search(key: tuple, asked: pa.Table, there: pa.Table) -> pa.Table:
            found = []
            if asked.num_rows and there.num_rows:
                ids, labels = (there[c].to_numpy() for c in ("id", "label"))
                tree = CoverTree(whole_numbers(there["v"], width), length)
                for anchor, own, label, low, high in zip(
                        whole_numbers(asked["v"], width), asked["id"].to_pylist(), asked["label"].to_pylist(),
                        asked["low"].to_pylist(), asked["high"].to_pylist()):
                    allowed = ((labels == label) & (ids != own)) if same_label else labels != label
                    best = tree.best(anchor, allowed, ids, np.array(low), np.array(high), k)
                    found += [(own, at, other, score) for at, rows in enumerate(best) for other, score in zip(*rows)]
            own, at, other, score = (np.array(column) for column in zip(*found)) if found else [np.zeros(0)] * 4
            return pa.table({"id": own.astype(np.int64), "at": at.astype(np.int32), "other": other.astype(np.int64),
                             "score": score.astype(np.int64)})

        part = ["pivot", "part", "chunk"]
        sent = anchors.select("id", "label", "v", "low", "high", F.explode("pivots").alias("pivot")) \
            .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))) \
            .withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(n_chunks)).cast("int"))
        there = placed.select("id", "label", "v", "pivot", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"),
                              F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("chunk"))
        found = sent.groupBy(*part).cogroup(there.groupBy(*part)) \
            .applyInArrow(search, "id long, at int, other long, score long")
        return best_ranked(found, k)

    anywhere = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    anchors = materialize(placed.where("anchor").select("id", "label", "v", "pivot"), spark, "anchors")
    at_home = materialize(searched(anchors.select("*", anywhere[0].alias("low"), anywhere[1].alias("high"),
                                                  F.array("pivot").alias("pivots")), True, positives), spark, "positives")
    bar = at_home.where(F.col("rank") == positives).select("id", F.array(F.col("score").cast("double")).alias("low"))
    further = anchors.join(bar, "id", "left").withColumn("low", F.coalesce("low", anywhere[0])) \
        .withColumn("high", anywhere[1])
    further = further.withColumn("pivots", F.array_remove(reachable("v", "low", "high"), F.col("pivot")))
    nearest_same = best_ranked(at_home.drop("rank").union(searched(further, True, positives).drop("rank")), positives)
    listed = nearest_same.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "other", "score"))).alias("positives"))
    part_of = lambda percent: F.transform("positives", lambda p: p["score"] * percent / 100)
    wanted = materialize(anchors.join(listed, "id").select("*", part_of(least_percent).alias("low"),
                                                           part_of(most_percent).alias("high")), spark, "positives")
    negative = searched(wanted.withColumn("pivots", reachable("v", "low", "high")), False, negatives)
    return negative.join(wanted.select("id", "positives"), "id").withColumn("positive", F.col("positives")[F.col("at")]) \
        .select(F.col("id").alias("anchor_id"), F.col("positive.other").alias("positive_id"), "rank",
                F.col("other").alias("negative_id"), F.col("positive.score").alias("positive_score"),
                F.col("score").alias("negative_score"))


def best_ranked(found: DataFrame, k: int) -> DataFrame:
    """The `k` best rows for each anchor and range, with their rank."""
    order = Window.partitionBy("id", "at").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
