"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are put in a shuffled order and cut into blocks of
equal length in words. The mixture is a row of slots, one block each. Slot t
takes the t-th point of the van der Corput sequence and looks up the source
whose share of the cumulative weights holds it, so every stretch of the
mixture, long or short, is close to the target weights. The n-th slot of a
source gets its n-th block; when the blocks run out, they start again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenboard.llm.ordered_totals import numbered, shuffled_share, slice_of, with_running_total
from greenboard.sources.tables import materialize

WORD = r"[^\x20\x09-\x0D]++"
#: Words in a block; slots that one source row deals out at a time.
BLOCK_WORDS = 1000
SLOTS_AT_ONCE = 10_000


def word_count(text: Column) -> Column:
    """Words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: list[int], total_share: float, most_repeats: int) -> DataFrame:
    """One row per source of `sizes` (source, size): number, source_size and
    target, in words. The targets add up to `total_share` of all words and go
    by weight (the list repeats along the sources in code point order, null
    last). None exceeds `most_repeats` times its source; what is over goes to
    the others by weight. Sorted by how soon they fill up, the full sources
    come first, so two running sums find the level at which the rest stands."""
    sources = numbered(sizes, "source", F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    everyone = Window.partitionBy()
    sooner = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    return sources.withColumn("weight", weight.cast("long")).withColumn("most", most_repeats * F.col("source_size")) \
        .withColumn("wanted", total_share * F.sum("source_size").over(everyone)) \
        .withColumn("rest", F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(sooner), none)) \
        .withColumn("full", F.coalesce(F.sum("most").over(sooner), none)
                    + F.col("most") / F.col("weight") * F.col("rest") <= F.col("wanted")) \
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everyone), none))
                    / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everyone)) \
        .select("source", "number", "rows", "source_size",
                F.when(F.col("full"), F.col("most").cast("double"))
                .otherwise(F.least(F.col("weight") * F.col("level"), F.col("most"))).alias("target"))


def slots(sources: DataFrame) -> DataFrame:
    """The schedule: position, source number, block and pass (0 when a block is
    taken for the first time) of every slot. `sources` comes from `targets`,
    with blocks, passes and rest (the words of the last, partial pass)."""
    counted = sources.withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / BLOCK_WORDS)) \
        .where("slots > 0")
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    shares = counted.withColumn("low", F.coalesce(F.sum("slots").over(earlier), F.lit(0).cast("long")))
    bits = max(1, int(counted.agg(F.coalesce(F.sum("slots"), F.lit(1))).first()[0]).bit_length())
    runs = shares.select("number", "low", "slots", "blocks",
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1,
                                              F.lit(SLOTS_AT_ONCE).cast("long"))).alias("run"))
    cells = runs.repartition("number", "run") \
        .select("number", "slots", "blocks", F.explode(F.sequence(
            F.col("low") + F.col("run"),
            F.col("low") + F.least(F.col("run") + SLOTS_AT_ONCE, F.col("slots")) - 1)).alias("cell"))
    # The cell that point t falls into is t with its bits reversed, and the other way round.
    position = F.conv(F.reverse(F.lpad(F.bin("cell"), bits, "0")), 2, 10).cast("long")
    placed = cells.select("number", "blocks", position.alias("position"), "slots") \
        .withColumn("part", slice_of(F.col("position") / float(1 << bits), F.col("slots")))
    return with_running_total(placed, "number", "part", ["position"], F.lit(1)) \
        .select("position", "number", (F.col("before") % F.col("blocks")).alias("block"),
                F.expr("before div blocks").alias("pass"))


def mixed(docs: DataFrame, weights: list[int], total_share: float, most_repeats: int = 2, seed: int = 0,
          id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of `docs`: its id, source, size (words), source_size,
    target (of its source, in words), `taken` (words of it in the mixture,
    repeats counted) and `positions` (the slot where each of its repeats begins).

    The words taken from a source are its target, rounded down, and no document
    is taken more than `most_repeats` times. A null source is a source of its
    own; null and empty texts have no words and no slot; other columns are
    ignored. The same rows give the same mixture, in whatever order they come."""
    sizes = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size"),
                                    F.xxhash64(text_col).alias("content")), docs.sparkSession, "document_sizes")
    sources = materialize(
        targets(sizes, weights, total_share, most_repeats)
        .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.expr("cast(target as bigint) div source_size"))
                    .otherwise(0).cast("long"))
        .withColumn("rest", F.floor("target") - F.col("passes") * F.col("source_size")),
        docs.sparkSession, "mixture_targets")
    of = sources.withColumnRenamed("source", "of_source")
    placed = sizes.join(of, sizes.source.eqNullSafe(of.of_source)).drop("of_source") \
        .withColumn("share", shuffled_share(seed, "id", "content"))
    placed = with_running_total(placed.withColumn("part", slice_of(F.col("share"), F.col("rows"))),
                                "number", "part", ["share", "id", "content"], F.col("size"))
    first, last = F.expr(f"before div {BLOCK_WORDS}"), F.expr(f"(before + size - 1) div {BLOCK_WORDS}")
    kept = ["id", "source", "size", "source_size", "target", "number", "before"]
    pieces = placed.where("size > 0").select(*kept, "passes", "rest", F.explode(F.sequence(first, last)).alias("block"))
    start = F.greatest("before", F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("before") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    words = F.when(F.col("pass") < F.col("passes"), end - start) \
        .when(F.col("pass") == F.col("passes"), F.greatest(F.least(end, "rest") - start, F.lit(0).cast("long"))) \
        .otherwise(0).cast("long")
    begun = [F.min(F.when((F.col("pass") == p) & (F.col("words") > 0), F.col("position"))) for p in range(most_repeats)]
    taken = pieces.join(slots(sources).hint("merge"), ["number", "block"], "left").withColumn("words", words).groupBy(*kept) \
        .agg(F.sum("words").alias("taken"), F.array_compact(F.array(*begun)).alias("positions"))
    empty = placed.where("size = 0").select(*kept, F.lit(0).cast("long").alias("taken"),
                                            F.array().cast("array<long>").alias("positions"))
    return taken.unionByName(empty).select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size",
                                           "source_size", "target", "taken", "positions")
