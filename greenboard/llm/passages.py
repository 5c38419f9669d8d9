"""Removing passages that occur earlier in the collection, byte by byte.

Every byte is removed that lies in a string of `length` bytes (100) which also
starts earlier: in a document with a smaller id, or before in the same one.

Large equal parts go first. Texts are cut into pieces where their content says
so, each taken with the bytes that its last window needs. A piece that occurs
earlier is removed whole, so copies and near copies leave little to search.

In the rest, equal strings have to meet. Each window of `length` bytes is filed
under the smallest hash of the short grams in it, so equal windows are filed
together. Neighbouring windows mostly share that gram and travel as one stretch
of text, and only stretches whose gram occurs again travel at all.

Where the stretches meet, their distinct texts form a block with a suffix
array. Its intervals (the suffixes that begin with the same string) are
expanded breadth first: extending all strings of one length by a byte in front
gives the intervals of the next length, so common prefixes come up by
increasing length, and the expansion stops at `length`. In each interval left
then, all but the earliest window repeat something.

A gram that more stretches share than a task should hold makes no block. Its
distinct stretches are filed again under longer grams, which leaves apart what
only has the short one in common, and the few windows that still meet are
compared by digest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenboard.llm.batches import group_starts, whole_groups
from greenboard.sources.tables import materialize

#: Length of short and long grams, in percent of a window.
SHORT, LONG = 40, 85
#: Mean bytes of a piece, the least between two places that could end one, and the bytes that such a place is known by.
PIECE, APART, MARK = 256, 64, 16
#: Rows that a task reads before it starts a block, and rows of one gram that it holds at most.
ROWS_AT_ONCE = BLOCK_ROWS = 4096
MIX, SPREAD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
LAST = np.iinfo(np.int64).max


def gram_hashes(text: bytes, gram: int) -> np.ndarray:
    """A hash of the `gram` bytes that start at each position."""
    hashes = np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    size, factor = 1, MIX
    while size < gram:
        step = min(size, gram - size)  # the halves may overlap
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        size, factor = size + step, factor * factor % (1 << 64) | 1
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(SPREAD)
    return hashes ^ hashes >> np.uint64(29)


def pieces(text: bytes, length: int) -> list[tuple[int, int]]:
    """Cut a text by its content: spans that hold every window once."""
    if len(text) < length:
        return []
    marks = np.flatnonzero(gram_hashes(text[:1 - length], MARK) % np.uint64(PIECE) == 0) if len(text) > 2 * length else []
    cuts = [int(m) for before, m in zip([0, *marks], marks) if m - before > APART]
    return [(a, b + length - 1) for a, b in zip([0, *cuts], [*cuts, len(text) - length + 1])]


def stretches(text: bytes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same smallest gram hash: the hashes, first
    windows, numbers of windows, and whether a run holds its gram twice (only
    then can it repeat itself)."""
    if len(text) < length:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none.astype(bool)
    hashes = gram_hashes(text, gram)
    least, size, grams = hashes, 1, length - gram + 1
    while size < grams:
        step = min(size, grams - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    same = least[1:] == least[:-1]
    starts = np.append(0, np.flatnonzero(~same) + 1)
    twice = np.zeros(len(starts), dtype=bool)
    again = np.flatnonzero(same & (hashes[:len(same)] == least[:-1]))  # the gram comes first, and yet stays the smallest
    twice[np.searchsorted(starts, again, "right") - 1] = True
    return least[starts].view(np.int64), starts, np.diff(np.append(starts, len(least))), twice


def prefix_ranks(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first 2 * `depth` symbols, and for each
    position the rank of its first `depth` symbols (equal for equal ones).
    `depth` is 8 times a power of 2."""
    padded = np.append(symbols, np.zeros(8, dtype=np.uint8)).astype(np.uint64)
    key = np.zeros(len(symbols), dtype=np.uint64)
    for at in range(8):
        key = key << np.uint64(8) | padded[at:at + len(symbols)]
    size = 8
    while True:
        order = np.argsort(key)
        if size > depth:
            return order, rank
        ordered = key[order]
        rank = np.empty(len(key), dtype=np.int64)
        rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        key = (rank << 32 | np.append(rank[size:], np.zeros(min(size, len(rank)), dtype=np.int64))).view(np.uint64)
        size *= 2


def equal_windows(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of `symbols` in sorted order, and the places in that order
    where an interval of suffixes with `length` equal first symbols begins.

    Sorting compares symbols by doubling, which gives the intervals of the
    largest doubled length below `length`; from there they are expanded."""
    known = 8
    while known * 2 < length:
        known *= 2
    order, rank = prefix_ranks(symbols, known)
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    ordered = rank[order]
    begins = np.append(True, ordered[1:] != ordered[:-1])
    # Behind the first symbol of a suffix stands another suffix: `behind` has its place.
    behind = place[np.minimum(order + 1, len(order) - 1)]
    first = symbols[order]
    undecided = np.flatnonzero(~begins)
    split = first[undecided] != first[undecided - 1]
    for _ in range(known, length):
        interval = np.cumsum(begins, dtype=np.int32)
        apart = interval[behind[undecided]] != interval[behind[undecided - 1]]
        begins[undecided[apart | split]] = True
        undecided, split = undecided[~apart], split[~apart]
        if not len(undecided):
            break
    return order, np.flatnonzero(begins)


def repeated_windows(texts: list[bytes], firsts: np.ndarray, length: int) -> np.ndarray:
    """Whether the window that starts at each byte of the joined `texts` (one
    byte apart) also starts earlier. `firsts` has the place of each text's first
    byte in the collection, as one number."""
    joined = b"\0".join(texts) + b"\0"
    sizes = np.array([len(t) for t in texts]) + 1
    begin = np.cumsum(sizes) - sizes
    inside = np.arange(len(joined)) - np.repeat(begin, sizes)
    where = np.where(inside + length < np.repeat(sizes, sizes), np.repeat(firsts, sizes) + inside, LAST)
    order, begins = equal_windows(np.frombuffer(joined, dtype=np.uint8), length)
    earliest = np.repeat(np.minimum.reduceat(where[order], begins), np.diff(np.append(begins, len(order))))
    repeated = np.zeros(len(joined), dtype=bool)
    repeated[order] = (where[order] > earliest) & (where[order] != LAST)
    return repeated


def spans_to_remove(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From stretches (doc, start, text) that hold all occurrences of their
    windows: numbers of the stretches whose documents repeat something earlier,
    and the byte spans there."""
    rows, starts = np.arange(table.num_rows), table["start"].to_numpy()
    coded = table["text"].combine_chunks().dictionary_encode()
    text_of = coded.indices.to_numpy()
    texts = coded.dictionary.to_pylist()
    _, doc = np.unique(table["doc"].to_numpy(), return_inverse=True)
    place = doc.astype(np.int64) << 32 | starts
    firsts = np.full(len(texts), LAST)
    np.minimum.at(firsts, text_of, place)
    sizes = np.array([len(t) for t in texts])
    later = place > firsts[text_of]
    out = [(rows[later], starts[later], starts[later] + sizes[text_of[later]])]
    of_first = np.zeros(len(texts), dtype=np.int64)
    of_first[text_of[~later]] = np.flatnonzero(~later)
    repeated = repeated_windows(texts, firsts, length)
    begins = np.append(0, np.cumsum(sizes + 1))
    edges = np.diff(np.concatenate([[0], repeated.view(np.int8), [0]]))
    low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)  # runs never cross texts
    at = np.searchsorted(begins, low, "right") - 1
    shift = starts[of_first[at]] - begins[at]
    out.append((rows[of_first[at]], low + shift, high - 1 + length + shift))
    return tuple(np.concatenate(parts) for parts in zip(*out))


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans (from, to) in order, those that overlap or touch joined."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)
    return np.stack([spans[new, 0], reach[last]], axis=1)


def with_later(rows: DataFrame, digest: Column) -> DataFrame:
    """`rows` (doc, row, start, ...) with `later`: whether an equal
    digest has an earlier place. First places are written before the join, so
    that Spark can split a digest which very many rows have."""
    rows = rows.withColumn("digest", digest)
    first = rows.groupBy("digest").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(materialize(first.drop("n"), rows.sparkSession, "first_places"), "digest", "left") \
        .withColumn("later", F.coalesce(F.struct("doc", "start") > F.col("first"), F.lit(False))).drop("digest", "first")


def repeated_grams(found: DataFrame) -> DataFrame:
    """Grams that occur again in the stretches `found` (gram, twice), and how often (at least)."""
    times = F.sum(F.when(F.col("twice"), 2).otherwise(1))
    return materialize(found.groupBy("gram").agg(times.alias("times")).where("times > 1"), found.sparkSession, "repeated_grams")


def repeats_of_common(found: DataFrame, length: int) -> DataFrame:
    """From the stretches (doc, row, start, text) of common grams: the byte
    spans (doc, row, start, end) that repeat something earlier."""
    spark = found.sparkSession
    place = ["doc", "row", "start"]

    def refile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, row, start, text in zip(*(batch[c].to_pylist() for c in (*place, "text"))):
                out += [(gram, doc, row, start + at, text[at:at + n + length - 1], twice) for gram, at, n, twice in
                        zip(*(column.tolist() for column in stretches(text, length, length * LONG // 100)))]
            if out:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), ["gram", *place, "text", "twice"])

    def of_later(rows: DataFrame) -> DataFrame:
        return rows.where("later").select(*place, (F.col("start") + F.octet_length("text")).alias("end"))

    def told(rows: DataFrame) -> DataFrame:
        return materialize(with_later(rows.select(*place, "text"), F.unhex(F.sha2("text", 256))), spark, "told_apart")

    whole = told(found)
    filed = materialize(whole.where("not later").mapInArrow(
        refile, "gram long, doc long, row long, start long, text binary, twice boolean"), spark, "refiled_stretches")
    parts = told(filed.join(repeated_grams(filed), "gram"))
    windows = parts.where("not later").select("doc", "row", "start", "text", F.explode(
        F.sequence(F.lit(0), F.octet_length("text") - length)).alias("at")) \
        .select("doc", "row", (F.col("start") + F.col("at")).alias("start"),
                F.substring("text", F.col("at") + 1, F.lit(length)).alias("text"))
    return of_later(whole).union(of_later(parts)).union(of_later(told(windows)))


def without_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, n_bytes, n_removed, n_spans (runs of
    removed bytes) and `kept` (binary), the bytes that stay, joined. `length` is
    at least 20.

    Whether a string occurs earlier is judged on the texts as they came. Null
    texts count as empty and null ids as the largest. Rows that repeat an id
    count as one document whose texts all start at its first byte, so equal
    rows keep their text. Other columns are ignored."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")) \
        .withColumn("doc", F.coalesce(F.col("id").cast("long"), F.lit(int(LAST)))) \
        .withColumn("row", F.xxhash64("text"))
    key = ["doc", "row"]

    def cut_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, row, content in zip(*(batch[c].to_pylist() for c in (*key, "text"))):
                out += [(doc, row, a, b, blake2b(content[a:b], digest_size=16).digest()) for a, b in pieces(content, length)]
            if out:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), [*key, "start", "end", "piece"])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [stretches(content.as_py(), length, length * SHORT // 100) for content in batch["text"]]
            if parts:
                gram, start, windows, twice = (np.concatenate(column) for column in zip(*parts))
                of = pa.array(np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts]))
                yield pa.RecordBatch.from_arrays([pa.array(gram), batch["doc"].take(of), batch["row"].take(of),
                                                  *map(pa.array, (start, windows, twice))],
                                                 ["gram", *key, "start", "windows", "twice"])

    searched = rows.select(*key, "text")
    cut_up = searched.mapInArrow(cut_pieces, "doc long, row long, start long, end long, piece binary")
    copied = materialize(with_later(cut_up, F.col("piece")).where("later").select(*key, "start", "end"), spark, "copied_pieces")
    found = searched.mapInArrow(find, "gram long, doc long, row long, start long, windows long, twice boolean")
    again = found.join(repeated_grams(found), "gram").withColumn("common", F.col("times") > BLOCK_ROWS).groupBy(*key) \
        .agg(F.collect_list(F.struct("gram", "start", "windows", "twice", "common")).alias("stretches"))
    gone = copied.groupBy(*key).agg(F.collect_list(F.struct("start", "end")).alias("gone"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            contents, lists = batch["text"].to_pylist(), batch["stretches"]
            counts, spans = lists.value_lengths().to_numpy(), lists.flatten()
            starts, windows = spans.field("start").to_numpy(), spans.field("windows").to_numpy()
            of = np.repeat(np.arange(batch.num_rows), counts)
            needed = np.ones(len(of), dtype=bool)
            ends = np.cumsum(counts)
            for i in np.flatnonzero(batch["gone"].is_valid().to_numpy(zero_copy_only=False)):
                left = np.ones(len(contents[i]) + 1, dtype=np.int64)  # windows outside the pieces that go
                for piece in batch["gone"][int(i)].as_py():
                    left[piece["start"]:piece["end"] - length + 1] = 0
                before, at = np.append(0, np.cumsum(left)), slice(ends[i] - counts[i], ends[i])
                needed[at] = before[starts[at] + windows[at]] > before[starts[at]]
            of, starts, windows, spans = of[needed], starts[needed], windows[needed], spans.filter(pa.array(needed))
            texts = [contents[i][a:b] for i, a, b in zip(of.tolist(), starts.tolist(), (starts + windows + length - 1).tolist())]
            doc, row = (batch[c].take(pa.array(of)) for c in key)
            common = spans.field("common")
            yield pa.RecordBatch.from_arrays(
                [pc.if_else(common, row, spans.field("gram")), doc, row, pa.array(starts), pa.array(texts, pa.binary()),
                 spans.field("twice"), common], ["block", *key, "start", "text", "twice", "common"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block"], ROWS_AT_ONCE):
            for batch in table.filter(table["common"]).select([*key, "start", "text"]).to_batches():
                yield batch.add_column(3, "end", pa.nulls(batch.num_rows, pa.int64()))
            table = table.filter(pc.invert(table["common"]))
            if table.num_rows:
                sizes = np.diff(np.append(group_starts(table, ["block"]), table.num_rows))
                table = table.filter(pc.or_(pa.array(np.repeat(sizes > 1, sizes)), table["twice"]))
            if table.num_rows:
                of, start, end = map(pa.array, spans_to_remove(table, length))
                doc, row = (table[c].combine_chunks().take(of) for c in key)
                yield pa.RecordBatch.from_arrays([doc, row, start, end, pa.nulls(len(of), pa.binary())],
                                                 [*key, "start", "end", "text"])

    compared = materialize(
        searched.join(again, key).join(gone, key, "left")
        .mapInArrow(cut, "block long, doc long, row long, start long, text binary, twice boolean, common boolean")
        .repartition("block").sortWithinPartitions("block")
        .mapInArrow(compare, "doc long, row long, start long, end long, text binary"), spark, "compared_stretches")
    spans = compared.where("text is null").select(*key, "start", "end") \
        .union(repeats_of_common(compared.where("text is not null").select(*key, "start", "text"), length)).union(copied) \
        .groupBy(*key).agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.arrow_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def remove(contents: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for content, spans in zip(contents, removed):
            content = content.as_py()
            if not spans.is_valid:
                out.append({"n_removed": 0, "n_spans": 0, "kept": content})
                continue
            gone = merged(np.stack([spans.values.field(n).to_numpy() for n in ("start", "end")], axis=1))
            edges = [0, *gone.ravel().tolist(), len(content)]
            out.append({"n_removed": int((gone[:, 1] - gone[:, 0]).sum()), "n_spans": len(gone),
                        "kept": b"".join([content[a:b] for a, b in zip(edges[::2], edges[1::2])])})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return rows.join(spans, key, "left").withColumn("left", remove("text", "spans")) \
        .select(F.col("id").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), "left.*")
