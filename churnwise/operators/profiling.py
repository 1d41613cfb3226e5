"""Profiling reports over a customer table.  Each report is one aggregate
over one scan, whatever the number of columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.config import ID_COLUMN, TARGET_COLUMN
from churnwise.functions.text import number_without_whitespace
from churnwise.operators.running import running_total


def table_preview(df: DataFrame, id_col: str = ID_COLUMN, n: int = 5) -> DataFrame:
    """Row count, column count and the ``n`` smallest ids (repeats kept).
    The ids come from a distributed top-k, never a full sort."""
    first = df.select(id_col).orderBy(F.col(id_col).asc_nulls_last()).limit(n)
    ids = first.agg(F.sort_array(F.collect_list(id_col)).alias("first_ids"))
    size = df.agg(F.count(F.lit(1)).alias("row_count"))
    return _one_row(size, ids, len(df.columns))


def _one_row(size: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    key = F.lit(1).alias("_k")
    return (
        size.select(key, "row_count")
        .join(ids.select(key, "first_ids"), "_k")
        .select("row_count", F.lit(width).cast("int").alias("column_count"), "first_ids")
    )


def class_distribution(df: DataFrame, target: str = TARGET_COLUMN) -> DataFrame:
    """Rows per stored target value (null is a group) and their percentage."""
    counts = df.groupBy(target).agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(F.lit(1)).alias("_total")).select(F.lit(1).alias("_k"), "_total")
    return (
        counts.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .select(target, "n", (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct"))
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Count and percent missing per column (null, or NaN in a floating
    column); only columns with at least one missing value."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("missing"))
        for f in df.schema.fields
    ])
    return (
        wide.select("_rows", F.inline(pairs))
        .filter(F.col("missing") > 0)
        .select("column_name", "missing", (F.lit(100.0) * F.col("missing") / F.col("_rows")).alias("pct"))
    )


def numeric_summary(df: DataFrame, columns=("tenure", "MonthlyCharges", "TotalCharges")) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    Quartiles are exact, linearly interpolated between neighbours (position
    q * (n - 1) of the sorted values)."""
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])))
    value = F.col("value")
    moments = values.groupBy("column_name").agg(
        F.count(value).alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"), F.min(value).alias("min"), F.max(value).alias("max"))
    quartiles = exact_quantiles(values.filter(value.isNotNull()), (0.25, 0.5, 0.75))
    return moments.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", *[F.col("quantiles")[i].alias(q) for i, q in enumerate(("q25", "median", "q75"))], "max")


def exact_quantiles(values: DataFrame, shares: tuple[float, ...]) -> DataFrame:
    """(column_name, quantiles) of (column_name, value) rows.

    Each distinct value is counted and told how many rows sort before it; the
    values at the wanted ranks are picked out.  No task sees all values of a column."""
    counts = running_total(values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")), F.col("n"), ("value",), ("column_name",))
    sizes = counts.groupBy("column_name").agg((F.sum("n") - 1).alias("last"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("before") <= rank) & (rank < F.col("before") + F.col("n")), F.col("value")))

    def quantile(share: float) -> Column:
        place = F.max(F.lit(share) * F.col("last"))
        low, high = at(F.floor(F.lit(share) * F.col("last"))), at(F.ceil(F.lit(share) * F.col("last")))
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    # One row for each column.
    return counts.join(F.broadcast(sizes), "column_name").groupBy("column_name").agg(F.array(*map(quantile, shares)).alias("quantiles"))


def approx_median(df: DataFrame, column: str = "TotalCharges", relative_error: float = 0.0001) -> DataFrame:
    """Approximate median of the exported total charges (whitespace removed,
    junk ignored), within ``relative_error`` of rank.  Null without values."""
    accuracy = int(round(1.0 / relative_error))
    values = number_without_whitespace(column)
    return df.agg(F.percentile_approx(values, 0.5, accuracy).alias("median"))


def validation_report(df: DataFrame, target: str = TARGET_COLUMN) -> DataFrame:
    """Target values, negative monthly charges, tenure range and row count.
    Reports only; drops nothing.  A missing target column is an error."""
    if target not in df.columns:
        raise ValueError(f"target column {target!r} is absent")
    return df.agg(
        F.sort_array(F.collect_set(target)).alias("target_values"),
        F.count_if(F.col("MonthlyCharges") < 0).alias("negative_monthly"),
        F.min("tenure").cast("int").alias("tenure_min"),
        F.max("tenure").cast("int").alias("tenure_max"),
        F.count(F.lit(1)).alias("row_count"),
    )
