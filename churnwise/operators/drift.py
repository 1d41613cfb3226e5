"""Distance between the distributions of two sets of customer profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(rows: DataFrame, values: dict[str, Column], by: tuple[str, ...] = ()) -> DataFrame:
    """(by, column_name, value, n) of all values that are neither null nor NaN."""
    listed = F.array(*[F.struct(F.lit(name).alias("column_name"), value.alias("value")) for name, value in values.items()])
    found = rows.select(*by, F.inline(listed)).filter(F.col("value").isNotNull())
    if found.schema["value"].dataType.typeName() == "double":
        found = found.filter(~F.isnan("value"))
    return found.groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _totals(counts: DataFrame, by: tuple[str, ...], name: str) -> DataFrame:
    return counts.groupBy(*by).agg(F.sum("n").alias(name))


def text_drift(current: DataFrame, reference: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Half the summed differences of the values' shares, for each ``by`` and column.

    That equals one less the shares that both sides have in common, so values
    on one side only need not be joined.  Columns without values on one side
    are left out."""
    key = (*by, "column_name")
    known = reference.withColumnRenamed("n", "m")
    # One row for each column, and one for each column and group.
    sizes = _totals(current, key, "n_values").join(F.broadcast(_totals(reference, ("column_name",), "m_values")), "column_name")
    both = current.join(known, ["column_name", "value"]).join(F.broadcast(sizes), list(key))
    common = both.groupBy(*key).agg(F.sum(F.least(F.col("n") * F.col("m_values").cast("double"), F.col("m") * F.col("n_values").cast("double"))).alias("common"))
    share = F.coalesce("common", F.lit(0.0)) / (F.col("n_values").cast("double") * F.col("m_values"))
    return sizes.join(common, list(key), "left").select(*key, "n_values", (1 - share).alias("drift"))


def _running(counts: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """counts with ``upto``, the rows at or below each value, and ``total``.

    Values are summed within whole units first, then over the units, so no
    task sorts all values of a column."""
    unit = counts.withColumn("_unit", F.floor("value"))
    inside = Window.partitionBy(*by, "_unit").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    lower = Window.partitionBy(*by).orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    units = unit.groupBy(*by, "_unit").agg(F.sum("n").alias("_n"))
    offsets = units.select(*by, "_unit", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_below"),
                           F.sum("_n").over(Window.partitionBy(*by)).alias("total"))
    return (unit.withColumn("_inside", F.sum("n").over(inside)).join(offsets, [*by, "_unit"])
            .select(*by, "value", "n", (F.col("_inside") + F.col("_below")).alias("upto"), "total"))


def number_drift(current: DataFrame, reference: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """The largest difference of the shares at or below any number, for each ``by`` and column.

    Between two current values only the reference share rises, so the largest
    difference is found at a current value or just below one."""
    key = (*by, "column_name")
    places = reference.unionByName(current.select("column_name", "value", F.lit(0).cast("long").alias("n")))
    places = _running(places.groupBy("column_name", "value").agg(F.sum("n").alias("n")), ("column_name",))
    places = places.select("column_name", "value", F.col("n").alias("m"), F.col("upto").alias("m_upto"), F.col("total").alias("m_total"))
    both = _running(current, key).join(places.filter("m_total > 0"), ["column_name", "value"])

    def apart(n: Column, m: Column) -> Column:
        return F.abs(n * F.col("m_total").cast("double") - m * F.col("total").cast("double"))

    largest = F.greatest(apart(F.col("upto"), F.col("m_upto")), apart(F.col("upto") - F.col("n"), F.col("m_upto") - F.col("m")))
    return both.groupBy(*key).agg(F.sum("n").alias("n_values"), F.max(largest / (F.col("total").cast("double") * F.col("m_total"))).alias("drift"))
