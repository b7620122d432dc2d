"""Mixes the sources of a corpus to target weights.

Each source's documents are shuffled and laid end to end, as often as a document
may repeat, then cut into blocks of equal word counts, smaller ones for sources
with a small target.  The mix is a row of slots.  Multiples of the golden ratio
spread over [0, 1) more evenly than random numbers; each slot's point falls into
one source's part of the cumulative numbers of blocks wanted, and a source's k-th
slot takes its k-th block.  Any stretch of the mix
thus holds the sources in nearly their target shares.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscope.llm.columns import running_total, word_count
from bidscope.operators.joins import dimension_join
from bidscope.sources.tables import read_table

WEIGHTS = (5, 2, 1)
GOLDEN = (math.sqrt(5) - 1) / 2
SLOTS = 200_000
BLOCK_WORDS = 1_000
LEAST_BLOCKS = 32
CELLS = 4096
ROWS_PER_BUCKET = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float], volume: float, most: int) -> DataFrame:
    """Words to take from each source.

    Sources in code point order, null last, have the given weights in turn and
    share ``volume`` times all words.  None gets more than ``most`` times its
    own words: what it would have over goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("position", F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * most
    filling = Window.orderBy(limit / F.col("weight"), "position")
    full, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # With sources by how soon they are full, the level (words per unit of weight) is highest at the last full one.
    level = (F.sum("source_size").over(everything) * volume - F.coalesce(F.sum(limit).over(full), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sources.withColumn("position", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("level", level)
        .withColumn("target", F.least(F.max("level").over(everything) * F.col("weight"), limit.cast("double")))
        .select("source", "position", "source_size", "target")
    )


def _slots(targets: DataFrame, slots: int) -> DataFrame:
    """``(position, rank, slot)``: which source each slot takes its next block from."""
    order = Window.orderBy("position")
    whole = F.sum("blocks").over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    parts = (
        targets.withColumn("high", F.sum("blocks").over(order) / whole)
        .withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0)))
        .where("low < high")
        .select("position", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell"))
    )
    points = targets.sparkSession.range(1, slots + 1).select(
        F.col("id").alias("slot"), F.floor(F.col("id") / ROWS_PER_BUCKET).alias("stretch"),
        F.pmod(F.col("id") * GOLDEN, F.lit(1.0)).alias("point"), F.lit(1).alias("one"),
    )
    taken = points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(parts, "cell").where("point >= low and point < high")
    return running_total(taken, "one", "position", "stretch", ["slot"], "rank").select("position", "rank", "slot")


def schedule(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = 1.5, most: int = 2, slots: int = SLOTS
) -> DataFrame:
    """The mix, as pieces of documents: ``slot`` tells the order, null for pieces that it leaves out.

    Returns doc_id, source, size, source_size, target, copy, first_word, n_words
    and slot.  Documents without words have one row without a slot.  ``volume``
    must not exceed ``most``.  There are about ``slots`` slots, and more where blocks
    would exceed ``BLOCK_WORDS`` words or a source would get fewer than
    ``LEAST_BLOCKS`` blocks.  Repeated rows count as separate documents.
    Columns other than doc_id, text and source are ignored.
    """
    spark = documents.sparkSession
    sizes = documents.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, volume, most).checkpoint()
    rows, wanted = sizes.count(), targets.agg(F.sum("target")).first()[0] or 0
    largest = min(BLOCK_WORDS, max(1, math.ceil(wanted / slots)))
    block = F.greatest(F.lit(1), F.least(F.lit(largest), F.floor(F.col("target") / LEAST_BLOCKS)))
    # Two slots' width always holds a point, so that a target of a word or less gets a block too.
    blocks = F.when(F.col("target") > 0, F.greatest(F.lit(2.0), F.col("target") / F.col("block"))).otherwise(0.0)
    targets = targets.withColumn("block", block).withColumn("blocks", blocks)
    by_slot = _slots(targets, math.ceil(targets.agg(F.sum("blocks")).first()[0] or 0))
    placed = (
        sizes.join(F.broadcast(targets) if targets.count() <= 100_000 else targets, sizes["source"].eqNullSafe(targets["source"]))
        .drop(targets["source"])
        .withColumn("shuffled", F.xxhash64("doc_id", F.lit("mix")))
        .withColumn("stretch", F.pmod("shuffled", F.lit(rows // ROWS_PER_BUCKET + 1)))
    )
    copies = (
        running_total(placed, "size", "position", "stretch", ["shuffled", "doc_id", "size"], "start")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
        .where("size > 0 or copy = 0")
        .withColumn("start", F.col("start") + F.col("copy") * F.col("source_size"))
    )
    pieces = (
        copies.withColumn("rank", F.explode(F.sequence(F.floor(F.col("start") / F.col("block")), F.floor((F.col("start") + F.greatest("size", F.lit(1)) - 1) / F.col("block")))))
        .withColumn("from", F.greatest("start", F.col("rank") * F.col("block")))
        .withColumn("n_words", F.least(F.col("start") + F.col("size"), (F.col("rank") + 1) * F.col("block")) - F.col("from"))
        .withColumn("first_word", F.col("from") - F.col("start"))
    )
    return pieces.join(by_slot, ["position", "rank"], "left").select(
        "doc_id", "source", "size", "source_size", "target", "copy", "first_word", "n_words",
        F.when(F.col("size") > 0, F.col("slot")).alias("slot"),
    )


def mixed(documents: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = 1.5, most: int = 2) -> DataFrame:
    """The documents of the mix, whole and with all columns, each as often as most of it is taken.

    Documents without words and those with a null ``doc_id`` are left out; of
    repeated rows with one ``doc_id``, each comes as often as they do on average.
    """
    copies = (
        schedule(documents, weights, volume, most)
        .where("size > 0")
        .groupBy("doc_id")
        .agg(F.sum(F.when(F.col("slot").isNotNull(), F.col("n_words"))).alias("taken"), (F.sum("n_words") / most).alias("size"))
        .select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies"))
        .where("_copies > 0")
        .checkpoint()
    )
    return (
        dimension_join(documents, copies, "doc_id", "inner")
        .withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*documents.columns)
    )


def words_taken(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's target."""
    return (
        schedule(read_table(spark, tables_dir, "documents"))
        .groupBy("doc_id", "size", "source_size", "target")
        .agg(F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), F.col("n_words"))), F.lit(0)).alias("taken"))
    )
