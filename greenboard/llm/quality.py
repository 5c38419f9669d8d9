"""Quality rules: fixed limits on word counts and repetition, then robust outliers.

A document passes the fixed rules if it is long enough and doesn't repeat
itself too much. Documents that pass are compared with others of their
language and source: five transformed statistics (word length and the shares
of symbols, repeated words, capitals and punctuation) form a vector, and a
vector far from the bulk of its group is rejected. Centre and covariance of
the bulk are the minimum-covariance-determinant estimate, which junk can't
pull towards itself: the half of the rows with the tightest covariance.

The estimate is found in the two phases of the FastMCD algorithm. Each group
is dealt into chunks of bounded size, and each chunk gives its tightest half
from many starts. The tightest of these then goes through concentration steps
over all rows of the group, as Spark aggregates of sums.
"""

from __future__ import annotations

import string
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenboard.sources.tables import materialize

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
#: Bytes that go on with a character begun before them.
CONTINUED = bytes(range(0x80, 0xC0))
CAPITALS = string.ascii_uppercase.encode()
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in SYMBOLS)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: The vector's statistics, and the spread below which their differences never
#: count as unusual (most texts have no symbols at all, so their own spread is 0).
TOLERANCE = {"log_word_length": 0.05, "root_symbols": 0.03, "root_repeated": 0.15,
             "root_capitals": 0.02, "root_marks": 0.02}
SIZE = len(TOLERANCE)
PAIRS = list(combinations_with_replacement(range(SIZE), 2))
#: Squared distances: the chi-square median for five statistics, and the limit.
#: Clean texts have longer tails than a normal distribution, so it is set wide.
TYPICAL, LIMIT = 4.351, 70.0
#: Share of rows that make up the bulk; rows of a group that are needed for a
#: verdict; rows in a chunk; starts in a chunk; steps over a whole group.
BULK, MIN_ROWS, CHUNK_ROWS, STARTS, STEPS = 0.5, 150, 1000, 20, 2


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three which the text holds twice or more."""
    if len(words) < 4:
        return 0
    codes = {w: i for i, w in enumerate(dict.fromkeys(words))}
    code = np.fromiter(map(codes.__getitem__, words), dtype=np.int64, count=len(words))
    _, pair = np.unique(code[:-1] * len(codes) + code[1:], return_inverse=True)
    _, window, times = np.unique(pair[:-1] * len(codes) + code[2:], return_inverse=True, return_counts=True)
    twice = times[window] > 1
    covered = np.zeros(len(words), dtype=bool)
    for at in range(3):
        covered[at:at + len(twice)] |= twice
    return int(covered.sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """COUNTS of a text; a null text has no words."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, SPACE + CONTINUED)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words),
            len(text) - len(text.translate(None, CAPITALS)), len(text) - len(text.translate(None, MARKS)))


def counts_of(text: Column) -> Column:
    """COUNTS of a text column as a struct of longs."""
    @F.arrow_udf("struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ">")
    def count(texts: pa.Array) -> pa.Array:
        rows = np.array([text_counts(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], COUNTS)

    return count(text.cast("binary"))


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
           source_col: str = "source") -> DataFrame:
    """One row per row of `docs`: its id, the counts of its whole text,
    `base_failed` (too few words or too much repetition), `distance` (squared,
    from the bulk of its group) and `kept`.

    Null languages and sources are groups like any other. Documents of sources
    with fewer than MIN_ROWS passing documents are compared with all of their
    language, or if these are too few, with all of the table; if even those are
    too few, distance is null and the document is kept. Null
    and empty texts have no words and so fail. Other columns are ignored."""
    spark = docs.sparkSession
    ratio = lambda a: F.sqrt(F.col(a) / F.col("word_chars"))
    vector = F.array(F.log(F.col("word_chars") / F.col("n_words")), ratio("n_symbols"),
                     F.sqrt(F.col("n_repeat_words") / F.col("n_words")), ratio("n_capitals"), ratio("n_marks"))
    counted = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                          counts_of(F.col(text_col)).alias("c")).select("id", "lang", "source", "c.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = materialize(counted.withColumn("base_failed", failed)
                          .withColumn("v", F.when(~failed, vector)), spark, "text_counts")
    groups = groups_to_compare(counted.where("v is not null"))
    keyed = counted.join(groups, counted.lang.eqNullSafe(groups.of_lang) & counted.source.eqNullSafe(groups.of_source),
                         "left").drop("of_lang", "of_source")
    members = keyed.where("v is not null").select("v", "id", F.explode("member_of").alias("g")).select("g.*", "v", "id")
    bulk = bulk_of_groups(members)
    scored = keyed.join(bulk, "in_group", "left") \
        .withColumn("distance", squared_distance(F.col("v"), F.col("mean"), F.col("precision")) / F.col("scale"))
    return scored.select(F.col("id").alias(id_col), *COUNTS, "base_failed", "distance",
                         (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= LIMIT)).alias("kept"))


def groups_to_compare(passing: DataFrame) -> DataFrame:
    """For each language and source (of_lang, of_source) the group that its
    documents are compared with, and all groups whose estimate they belong to
    (`member_of`: in_group and its number of chunks). A few bytes for each
    source; where the whole table is too small, in_group is null."""
    sizes = passing.groupBy("lang", "source").agg(F.count("*").alias("own"))
    langs = sizes.groupBy(F.col("lang").alias("pool_lang")).agg(F.sum("own").alias("in_lang"), F.min("own").alias("least"))
    table = langs.agg(F.sum("in_lang").alias("in_all"), F.min("in_lang").alias("least_lang"))
    named = sizes.join(langs, sizes.lang.eqNullSafe(langs.pool_lang)).crossJoin(F.broadcast(table))
    by_source = F.to_json(F.struct(F.lit("source").alias("by"), "lang", "source"))
    by_lang = F.to_json(F.struct(F.lit("language").alias("by"), "lang"))
    enough = lambda rows: F.col(rows) >= MIN_ROWS
    group = lambda name, rows: F.struct(name.alias("in_group"), F.ceil(F.col(rows) / CHUNK_ROWS).alias("n_chunks"))
    member_of = F.array(F.when(enough("own"), group(by_source, "own")),
                        F.when(enough("in_lang") & ~enough("least"), group(by_lang, "in_lang")),
                        F.when(enough("in_all") & ~enough("least_lang"), group(F.lit("all"), "in_all")))
    return named.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
                        F.when(enough("own"), by_source).when(enough("in_lang"), by_lang)
                        .when(enough("in_all"), F.lit("all")).alias("in_group"),
                        F.array_compact(member_of).alias("member_of"))


def tightest_half(vectors: np.ndarray, seed: int = 0) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-determinant, mean and covariance of the half of `vectors` with the
    smallest covariance determinant, over several random starts."""
    random = np.random.default_rng(seed)
    half = (len(vectors) + SIZE + 1) // 2
    floor = np.diag(np.square(list(TOLERANCE.values())))
    best = (np.inf, vectors.mean(axis=0), floor)
    for _ in range(STARTS):
        inside = random.choice(len(vectors), min(SIZE + 1, len(vectors)), replace=False)
        before = np.inf
        while True:
            mean = vectors[inside].mean(axis=0)
            centred = vectors[inside] - mean
            covariance = centred.T @ centred / len(inside) + floor
            log_det = np.linalg.slogdet(covariance)[1]
            if len(inside) == half and log_det >= before - 1e-9:
                break
            before = log_det if len(inside) == half else np.inf
            off = vectors - mean
            inside = np.argpartition(np.einsum("ij,ij->i", off @ np.linalg.inv(covariance), off), half - 1)[:half]
        if log_det < best[0]:
            best = (log_det, mean, covariance)
    return best


def bulk_of_groups(vectors: DataFrame) -> DataFrame:
    """in_group, mean, precision (row by row) and scale of each group's bulk.
    `vectors` has in_group, v, n_chunks and id, which deals the rows into
    chunks. Joins are by chunk too, so that a large group is spread out."""
    spark = vectors.sparkSession
    vectors = vectors.withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("n_chunks")))

    def of_chunk(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(rows["v"].to_numpy())
        order = np.lexsort(values.T)  # the starts don't depend on the order of arrival
        log_det, mean, covariance = tightest_half(values[order])
        return pd.DataFrame({"in_group": rows["in_group"].iloc[:1], "n_chunks": rows["n_chunks"].iloc[:1],
                             "log_det": log_det, "mean": [mean.tolist()],
                             "precision": [np.linalg.inv(covariance).ravel().tolist()]})

    starts = vectors.groupBy("in_group", "chunk").applyInPandas(
        of_chunk, "in_group string, n_chunks long, log_det double, mean array<double>, precision array<double>")
    bulk = starts.groupBy("in_group", "n_chunks").agg(F.min(F.struct("log_det", "mean", "precision")).alias("b")) \
        .select("in_group", "n_chunks", "b.mean", "b.precision")
    for _ in range(STEPS):
        bulk = concentrated(vectors, materialize(bulk, spark, "bulk"))
    bulk = materialize(bulk, spark, "bulk")
    spread = vectors.join(by_chunk(bulk), ["in_group", "chunk"]) \
        .groupBy("in_group").agg(F.percentile_approx(_distance(), 0.5).alias("median"))
    return materialize(bulk.join(spread, "in_group").withColumn("scale", F.greatest(F.col("median") / TYPICAL, F.lit(1.0)))
                       .drop("median", "n_chunks"), spark, "bulk")


def by_chunk(groups: DataFrame) -> DataFrame:
    """A row of `groups` for each of its chunks, to be joined by merging: their
    number grows with the data."""
    return groups.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_chunks") - 1))).drop("n_chunks").hint("merge")


def squared_distance(v: Column, mean: Column, precision: Column) -> Column:
    """Mahalanobis distance, squared, as plain arithmetic on array elements."""
    off = [v[i] - mean[i] for i in range(SIZE)]
    return sum((1 if i == j else 2) * precision[i * SIZE + j] * off[i] * off[j] for i, j in PAIRS)


def _distance() -> Column:
    return squared_distance(F.col("v"), F.col("mean"), F.col("precision"))


def concentrated(vectors: DataFrame, bulk: DataFrame) -> DataFrame:
    """One concentration step over whole groups: the mean and precision of the
    share BULK of rows that is nearest to the given ones."""
    near = vectors.join(by_chunk(bulk), ["in_group", "chunk"]).select("in_group", "n_chunks", "chunk", "v", _distance().alias("d"))
    edge = near.groupBy("in_group", "n_chunks").agg(F.percentile_approx("d", BULK).alias("edge"))
    sums = near.join(by_chunk(edge), ["in_group", "chunk"]).where("d <= edge").groupBy("in_group", "n_chunks").agg(
        F.array(*[F.avg(F.col("v")[i]) for i in range(SIZE)]).alias("mean"),
        F.array(*[F.avg(F.col("v")[i] * F.col("v")[j]) for i, j in PAIRS]).alias("products"))

    @F.arrow_udf("array<double>")
    def precision(means: pa.Array, products: pa.Array) -> pa.Array:
        out = []
        for mean, product in zip(means.to_pylist(), products.to_pylist()):
            covariance = np.diag(np.square(list(TOLERANCE.values())))
            for (i, j), p in zip(PAIRS, product):
                covariance[i, j] += p - mean[i] * mean[j]
                covariance[j, i] = covariance[i, j]
            out.append(np.linalg.inv(covariance).ravel().tolist())
        return pa.array(out, pa.list_(pa.float64()))

    return sums.select("in_group", "n_chunks", "mean", precision("mean", "products").alias("precision"))
