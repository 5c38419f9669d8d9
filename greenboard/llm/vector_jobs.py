"""Named jobs over the `embeddings` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenboard.llm.hard_negatives import hard_negatives
from greenboard.llm.top_scores import top_scores
from greenboard.llm.whitening import whitened
from greenboard.sources.tables import table_path

#: Every so many ids one is a query; neighbours listed for each.
QUERY_EVERY, NEIGHBOURS = 50, 5
#: Main directions that whitened embeddings are given in.
COMPONENTS = 4


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The best neighbours of a fixed share of the embeddings among all others."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return top_scores(vectors, F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for the same share of labelled vectors: three for each of
    an anchor's five nearest rows, scored from 50 to 95 percent of these."""
    return hard_negatives(vectors, F.col("vec_id") % QUERY_EVERY == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in its main directions; copies don't weigh in the fit."""
    return whitened(spark.read.parquet(table_path(folder, "embeddings")), COMPONENTS)
