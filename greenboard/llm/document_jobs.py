"""Named jobs over the `documents` table, each with its production settings.

Every job takes (spark, folder) and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenboard.llm import bpe, mixing, neighbour_votes, passages, quality, secret_scan, sharding, simhash
from greenboard.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
MIXTURE_WEIGHTS, MIXTURE_SHARE = [3, 1, 2], 1.5
SHARDS, ROW_OVERHEAD = 40, 16
#: Of so many parts of the documents, one is kept for measuring the quality scores; score from which a text is good.
LABEL_PARTS, HELD_OUT_PART, GOOD_SCORE = 4, 2, 0.7


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(folder, "documents"))


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text and decode it again: token count and the digests of
    the ids and of the decoded text, to compare tokenizer runs by."""
    tokens = bpe.tokenize_documents(documents(spark, folder), tokenizer_path())
    decoded = bpe.decode_ids(F.col("ids"), bpe.tokenizer_file(spark, tokenizer_path()))
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(decoded.cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of near duplicates for every document."""
    found = simhash.near_duplicates(documents(spark, folder), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether it is kept."""
    return quality.judged(documents(spark, folder)) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                "distance")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern
    findings and the list of all findings."""
    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["from"], f["to"])), ",")

    by_pattern = F.filter("findings", lambda f: f["kind"].isin(*secret_scan.PATTERNS))
    return secret_scan.scan_documents(documents(spark, folder)) \
        .select("doc_id", *map(count, secret_scan.PATTERNS), F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
                listed(F.col("findings")).alias("spans"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mixture takes."""
    return mixing.mixed(documents(spark, folder), MIXTURE_WEIGHTS, MIXTURE_SHARE) \
        .select("doc_id", "size", "source_size", "target", "taken", "positions")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there. Shards are balanced by
    row count, so one more shard would move rows between all of them."""
    return sharding.assigned_shards(documents(spark, folder), SHARDS) \
        .select("doc_id", (F.col("size") + ROW_OVERHEAD).alias("size"), "text_crc32", F.lit("rows").alias("law"),
                "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes and
    more that occur earlier: counts and a digest."""
    return passages.without_repeats(documents(spark, folder), length=100) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from the `labels` table but
    for those of a fixed part of the documents, by which the scores are judged."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % LABEL_PARTS == HELD_OUT_PART, F.lit(False))
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out)
    return neighbour_votes.quality_scores(documents(spark, folder), labels) \
        .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
