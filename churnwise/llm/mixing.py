"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated as often as
its target asks.  A stretch of text is finished when its source has given all
words up to its end; divided by the source's target, that is its virtual finish
time.  Taken in the order of these times, the sources advance together, each at
its own rate, and wherever the order is cut the mix has the wanted weights.

Everything is DataFrame work.  No window holds a whole source: documents are
dealt into slots by a hash, stretches by their finish time, and running totals
start from the totals of the slots before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from churnwise.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
#: Slots of the shuffled order of a source, and of the order of all stretches.
SLOTS = 4096
#: Longer documents are queued in stretches of this many words, so that none of them carries a small source past its target.
STRETCH_WORDS = 512


def sized(docs: DataFrame, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """doc_id, source, size in words and place in the shuffled order of every row."""
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       order.alias("order"), F.pmod(F.shiftrightunsigned(order, 20), F.lit(SLOTS)).cast("int").alias("slot"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """source, source_size and target of every source, and mix_size, the sum of all targets.

    Sources in code point order, null last, take the weights in turn, and share
    `share` times the size of all.  None gets more than most_repeats times its
    own size; what it leaves goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    every = Window.partitionBy()
    cap = F.col("source_size") * float(most_repeats)
    # Filled together at rates given by their weights, sources stop in the order of cap / weight.
    before = Window.orderBy(cap / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(every) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
            .withColumn("level", level)
            .select("source", "source_size", F.least(cap, F.col("weight") * F.max("level").over(every)).alias("target"))
            .withColumn("mix_size", F.round(F.sum("target").over(every)).cast("long")))


def queued(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Every document with its source's size and target and the words queued before it in its source."""
    slots = sizes.groupBy("source", "slot").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slots.select(F.col("source").alias("of_source"), F.col("slot").alias("of_slot"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    offsets = offsets.join(targets, F.col("of_source").eqNullSafe(F.col("source"))).drop("source")
    within = Window.partitionBy("source", "slot").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (sizes.withColumn("through", F.sum("size").over(within))
            .join(offsets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slot") == F.col("of_slot")))
            .select("doc_id", "source", "size", "source_size", "target", "mix_size", (F.col("offset") + F.col("through") - F.col("size")).alias("before")))


def schedule(queue: DataFrame) -> DataFrame:
    """The stretches of the mix in training order: doc_id, source, repeat, first_word, words and finish time.

    The order ends where the targets of all sources are used up; the last
    stretch is cut there.
    """
    repeats = F.ceil(F.col("target") / F.col("source_size")) - 1
    stretches = (queue.where((F.col("size") > 0) & (F.col("target") > 0))
                 .withColumn("repeat", F.explode(F.sequence(F.lit(0).cast("long"), repeats)))
                 .withColumn("first_word", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(STRETCH_WORDS).cast("long"))))
                 .withColumn("length", F.least(F.lit(STRETCH_WORDS), F.col("size") - F.col("first_word")))
                 .withColumn("end", F.col("repeat") * F.col("source_size") + F.col("before") + F.col("first_word") + F.col("length"))
                 # Stretches that begin by their source's target are enough to fill the mix.
                 .where(F.col("end") - F.col("length") < F.col("target"))
                 .withColumn("finish", F.col("end") / F.col("target"))
                 .withColumn("slot", F.floor(F.least(F.col("finish"), F.lit(2.0)) * SLOTS)))
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    # At most 2 * SLOTS + 1 rows.
    offsets = stretches.groupBy("slot").agg(F.sum("length").alias("words")).select("slot", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("slot").orderBy("finish", "source", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("mix_size") - F.col("offset") - F.col("through") + F.col("length")
    return (stretches.repartitionByRange("slot").withColumn("through", F.sum("length").over(within)).join(F.broadcast(offsets), "slot")
            .withColumn("words", F.least("length", left)).where("words > 0")
            .select("doc_id", "source", "repeat", "first_word", "words", "finish"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_repeats: int = 2, seed: int = 42) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it, repeats counted.

    A null or empty text has size 0 and gives nothing.  A null source is a
    source of its own.  Rows that repeat count each by itself.
    """
    sizes = written(sized(docs, seed))
    queue = written(queued(sizes, source_targets(sizes, weights, share, most_repeats)))
    # The mix takes each source's queue from its start, so its words of a document follow from where the source stops.
    reached = schedule(queue).groupBy(F.col("source").alias("of_source")).agg(F.sum("words").alias("reached"))
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), F.coalesce(F.col("reached"), F.lit(0)) - F.col("before") - F.col("source_size") * i))
                 for i in range(most_repeats)), F.lit(0))
    return (queue.join(reached, F.col("source").eqNullSafe(F.col("of_source")), "left")
            .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")))
