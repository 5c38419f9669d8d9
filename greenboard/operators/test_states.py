"""External per-test states (for example a test marked flaky by hand).

State documents are keyed by the test name with every '/' written '_'. The
key is only ever computed from a test name, never decoded back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenboard.functions.text import state_key
from greenboard.sources.tables import TEST_RESULT_COLUMNS

DEFAULT_STATE = "passing"
FLAKY_STATE = "flaky"


def test_state_lookup(results: DataFrame, states: DataFrame) -> DataFrame:
    """Per distinct test name: its state key and external state ('passing'
    when there is no document or it has no state). `states` holds the newest
    document per key: doc_key, state."""
    names = results.select("test_name").distinct().withColumn("state_key", state_key(F.col("test_name")))
    joined = names.join(states.select(F.col("doc_key").alias("state_key"), "state"),
                        on="state_key", how="left")
    return joined.select("test_name", "state_key",
                         F.coalesce(F.col("state"), F.lit(DEFAULT_STATE)).alias("state"))


def apply_flaky_states(results: DataFrame, states: DataFrame) -> DataFrame:
    """Every result row, labelled flaky when it was already or when its
    external state is 'flaky'. A null label without a flaky state stays null.

    Only the keys in state 'flaky' are joined, one row per key."""
    flaky = states.where(F.col("state") == F.lit(FLAKY_STATE)) \
        .select(F.col("doc_key").alias("_flaky_key")).distinct()
    joined = results.join(flaky, state_key(F.col("test_name")) == flaky["_flaky_key"], "left")
    label = F.col("is_labeled_flaky") | F.col("_flaky_key").isNotNull()
    return joined.select(*[label.alias(c) if c == "is_labeled_flaky" else F.col(c)
                           for c in TEST_RESULT_COLUMNS])
