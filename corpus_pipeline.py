"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of the `documents` table. A stage works on everything
that the one before it kept. Null values, repeated rows and empty tables are
accepted; rows with the same id and text share their fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenboard.llm import bpe, mixing, quality, secret_scan, simhash
from greenboard.llm.document_jobs import MIXTURE_SHARE, MIXTURE_WEIGHTS, documents, tokenizer_path
from greenboard.sources.tables import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def row_key() -> Column:
    """What tells rows apart that repeat an id or have none."""
    return F.struct("doc_id", F.xxhash64("text"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules."""
    keyed = docs.select(*COLUMNS, row_key().alias("row_key"))
    rejected = quality.judged(keyed, id_col="row_key").where(~F.col("kept")).select("row_key")
    return keyed.join(rejected, "row_key", "left_anti").select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest
    id. Rows that repeat an id are one document; one without an id goes by a
    negative digest of its text."""
    digest = -F.shiftrightunsigned(F.xxhash64("text"), 1) - 1
    keyed = docs.select(*COLUMNS, F.coalesce("doc_id", digest).alias("key"))
    first = simhash.near_duplicates(keyed, shingle_words=3, max_distance=2, id_col="key") \
        .where("key = component_id").select("key").distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return docs.select("doc_id", secret_scan.without_secrets(F.col("text")).alias("text"), "lang", "source") \
        .select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mixture, in the order of its schedule. Documents stay
    whole: one is repeated as often as the mixture takes its words, rounded to
    the nearest number, and left out if that is 0."""
    keyed = docs.select(*COLUMNS, row_key().alias("row_key"))
    taken = mixing.mixed(keyed, MIXTURE_WEIGHTS, MIXTURE_SHARE, id_col="row_key").where("taken > 0") \
        .groupBy("row_key").agg(F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("times"),
                                F.max("positions").alias("positions"))
    repeats = taken.select("row_key", F.explode(F.slice("positions", 1, F.col("times"))).alias("position"))
    return keyed.join(repeats, "row_key").orderBy("position", "doc_id").select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as unsigned 32-bit integers, with the
    `file` and the `place` in it that the document was read from. The mixture is
    written in the order of its schedule, so sorting by these two gives that
    order, however Spark deals the files out. Both are null for other input."""
    read_from = [F.col("_metadata.file_name"), F.col("_metadata.row_index")] if docs.inputFiles() \
        else [F.lit(None).cast("string"), F.lit(None).cast("long")]
    keyed = docs.select(F.struct("doc_id", read_from[0].alias("file"), read_from[1].alias("place")).alias("key"), "text")
    return bpe.tokenize_documents(keyed, tokenizer_path(), id_col="key") \
        .select("key.doc_id", "n_tokens", "ids", "key.file", "key.place")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the `documents` table of a folder, each one's result
    written to the shared work folder and read again."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), spark, f"pipeline/{name.replace(' ', '_')}")
    return docs
