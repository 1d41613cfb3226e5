"""Running totals over sorted rows, spread over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.sources.workspace import ensure_checkpoint_dir


def running_total(rows: DataFrame, value: Column, order: Sequence[str], within: Sequence[str] = (), name: str = "before") -> DataFrame:
    """rows with ``name``: the sum of ``value`` over the rows that sort before it in its group.

    Rows are dealt into ranges of the sort order, so a group of any size is
    spread over tasks.  Each range adds up its own rows and starts from the
    total of the ranges before it.  With a ``value`` of 1 the result is a rank
    from 0.  Rows that are equal in ``order`` should be equal altogether, or
    their places are open.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.withColumn("_value", value.cast("long")).repartitionByRange(*within, *order).withColumn("_range", F.spark_partition_id())
    # Where the ranges begin depends on a sample, so they are drawn once and kept.
    dealt = dealt.checkpoint()
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*within, "_range").agg(F.sum("_value").alias("_total"))
              .select(*[F.col(c).alias(f"_{c}") for c in within], F.col("_range").alias("_of"), F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*within, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("_range") == F.col("_of")
    for c in within:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (dealt.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0))).join(starts, same)
            .select(*rows.columns, (F.col("_start") + F.col("_inside")).alias(name)))
