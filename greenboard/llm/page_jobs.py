"""Named job over the `pages` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenboard.llm.main_text import main_texts
from greenboard.sources.tables import table_path


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_texts(spark.read.parquet(table_path(folder, "pages"))) \
        .withColumn("n_chars", F.length("text").cast("long"))
