"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority vote of its word
shingles' hashes. Documents whose fingerprints differ in few bits are linked,
and linked documents form one component.

Finding the links: the 64 bits are cut into bands. Two fingerprints within
`max_distance` bits agree in all but that many bands, so each fingerprint is
filed once for every choice of bands to leave out, under the bits of the
others. With 8 bands and 2 bits that makes 28 entries of a few bytes for each
distinct fingerprint, and no file can hold more than 2^16 of them, however
many near copies there are. Within a file the fingerprints are compared
bit-sliced: the lanes of a 64-bit word belong to 64 fingerprints, one word
holds one bit of each, and carry-save counters add up 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from greenboard.llm.batches import group_starts, whole_groups
from greenboard.operators.components import smallest_reachable
from greenboard.sources.tables import materialize

BITS = 64
HASH_SEED = 42
#: Rows compared together in a task, and (fingerprint, word) pairs held at once.
ROWS_AT_ONCE = 1 << 15
PAIRS_AT_ONCE = 1 << 20


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit integer. A-Z count as a-z; fewer
    words than a shingle make one shingle; no words give 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate(map(len, words), lambda at, n: at + n + 1, initial=0))
    ends = starts[shingle_words:] or starts[-1:]
    hashes = b"".join([xxh64_digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends)])
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 8 * ROWS_AT_ONCE):
        part = np.frombuffer(hashes[at:at + 8 * ROWS_AT_ONCE], dtype=np.uint8)
        votes += np.unpackbits(part).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes) // 8).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column, as a long."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(text.cast("binary"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, bands: int = 8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `fingerprint` (long) and
    `component_id`, the smallest id that can be reached over links (its own
    included).

    Texts that are null or have no words get fingerprint 0 and are linked like
    any other. Rows that repeat an id count as one document, so they join the
    components of their texts. A row with a null id gets the component of the
    documents with its fingerprint, null if there is none. Other columns are
    ignored."""
    spark = docs.sparkSession
    prints = materialize(docs.select(F.col(id_col).alias("id"),
                                     fingerprint(F.col(text_col), shingle_words).alias("fp")), spark, "fingerprints")
    nodes = prints.where("id is not null").groupBy("fp").agg(F.min("id").alias("node"))
    repeated = prints.where("id is not null").select(F.col("id").alias("a"), "fp").distinct() \
        .join(nodes, "fp").select("a", F.col("node").alias("b"))
    links = close_links(nodes, max_distance, bands).union(repeated)
    components = smallest_reachable(links).withColumnRenamed("node", "reached")
    found = nodes.join(components, nodes.node == components.reached, "left") \
        .select(F.col("fp").alias("of"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, prints.fp == found.of, "left") \
        .select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def close_links(nodes: DataFrame, max_distance: int, bands: int) -> DataFrame:
    """Links (a, b) that connect all `nodes` (node, fp; fp distinct) whose
    fingerprints differ in at most `max_distance` bits. Fingerprints linked
    within one file are all linked to its smallest node, not to each other."""
    edges = [BITS * i // bands for i in range(bands + 1)]
    band_masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    kept = [(1 << BITS) - 1 - sum(left_out) for left_out in combinations(band_masks, max_distance)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in kept]
    files = F.explode(F.array(*[F.struct(F.lit(i).alias("file"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                                for i, m in enumerate(signed)]))
    filed = nodes.select("node", "fp", files.alias("f")).select("node", "fp", "f.file", "f.key")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["file", "key"], ROWS_AT_ONCE):
            starts = group_starts(table, ["file", "key"])
            sizes = np.diff(np.append(starts, table.num_rows))
            keep = np.repeat(sizes > 1, sizes)
            if not keep.any():
                continue
            ids = table["node"].to_numpy()[keep]
            roots = group_roots(table["fp"].to_numpy()[keep].view(np.uint64), sizes[sizes > 1], ids, max_distance)
            linked = roots != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(roots[linked])], ["a", "b"])

    return filed.repartition("file", "key").sortWithinPartitions("file", "key") \
        .mapInArrow(compare, "a long, b long").distinct()


def group_roots(prints: np.ndarray, sizes: np.ndarray, ids: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint the smallest id that it reaches within its group.
    Groups are consecutive, `sizes` long."""
    rows = len(prints)
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    words = -(-rows // BITS)
    padded = np.zeros(words * BITS, dtype=np.uint64)
    padded[:rows] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    # Each row meets the words that hold the earlier rows of its group.
    row = np.arange(rows)
    spans = np.where(row > first, (row - 1) // BITS - first // BITS + 1, 0)
    ends = np.cumsum(spans)
    roots = ids.copy()
    left, right = [], []
    at = 0
    while at < rows:
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        part = np.repeat(row[at:upto], spans[at:upto])
        within = np.arange(len(part)) - np.repeat(ends[at:upto] - spans[at:upto] - (ends[at - 1] if at else 0),
                                                  spans[at:upto])
        word = first[part] // BITS + within
        alive, near = close_lanes(planes, prints[part], word, max_distance)
        lanes = np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit, lane = np.nonzero(lanes)
        a, b = part[alive[hit]], word[alive[hit]] * BITS + lane
        inside = (b >= first[a]) & (b < a)
        left.append(a[inside])
        right.append(b[inside])
        at = upto
    a, b = np.concatenate(left), np.concatenate(right)
    while True:
        before = roots.copy()
        np.minimum.at(roots, a, before[b])
        np.minimum.at(roots, b, before[a])
        if (roots == before).all():
            return roots


def close_lanes(planes: np.ndarray, prints: np.ndarray, word: np.ndarray, max_distance: int) \
        -> tuple[np.ndarray, np.ndarray]:
    """Compare `prints[i]` with the 64 fingerprints of `word[i]`. Returns the
    indexes i that have close fingerprints and, for each, the lanes that hold
    them. Distances are counted in binary, one counter bit per array; words
    whose lanes are all too far are given up every eight planes."""
    alive = np.arange(len(prints))
    counters = [np.zeros(len(prints), dtype=np.uint64) for _ in range((max_distance + 1).bit_length())]
    far = np.zeros(len(prints), dtype=np.uint64)
    limit = max_distance + 1
    for p in range(BITS):
        wanted = np.uint64(0) - ((prints >> np.uint64(p)) & np.uint64(1))
        carry = planes[p][word] ^ wanted
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        reached = np.full(len(prints), ~np.uint64(0))
        for i, counter in enumerate(counters):
            reached &= counter if limit >> i & 1 else ~counter
        far |= reached
        if p % 8 == 7:
            open_ = ~far != 0
            if not open_.all():
                alive, prints, word, far = alive[open_], prints[open_], word[open_], far[open_]
                counters = [c[open_] for c in counters]
    return alive, ~far
