"""Cleaning of a customer export: number coercion, fills, de-duplication,
trimming and casts.  Each step is one projection over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.config import ID_COLUMN, TARGET_COLUMN
from churnwise.functions.text import number_trimmed, number_without_whitespace, trim_spaces

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.ShortType, T.ByteType)


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    """One select that replaces the named columns in place, order kept."""
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def coerce_total_charges(df: DataFrame, column: str = "TotalCharges") -> DataFrame:
    """Text total charges to double, whitespace removed; junk becomes null."""
    if column not in df.columns:
        return df
    return _replace(df, {column: number_without_whitespace(column)})


def fill_total_from_monthly(df: DataFrame, total: str = "TotalCharges",
                            monthly: str = "MonthlyCharges") -> DataFrame:
    """A null total charge takes the row's monthly charge."""
    if total not in df.columns or monthly not in df.columns:
        return df
    return _replace(df, {total: F.coalesce(F.col(total), F.col(monthly).cast("double"))})


def fill_nulls_by_type(df: DataFrame, keep=(ID_COLUMN, TARGET_COLUMN),
                       text_fill: str = "Unknown", only=None) -> DataFrame:
    """Numbers: null (and NaN) become 0.  Text: null becomes ``text_fill``.
    Columns in ``keep`` are left as they are; ``only`` limits the fill to
    the named columns."""
    exprs = {}
    for field in df.schema.fields:
        name, kind = field.name, field.dataType
        if name in keep or (only is not None and name not in only):
            continue
        col = F.col(name)
        if isinstance(kind, (T.DoubleType, T.FloatType)):
            exprs[name] = F.when(col.isNull() | F.isnan(col), F.lit(0).cast(kind)).otherwise(col)
        elif isinstance(kind, NUMERIC_TYPES):
            exprs[name] = F.coalesce(col, F.lit(0).cast(kind))
        elif isinstance(kind, T.StringType):
            exprs[name] = F.coalesce(col, F.lit(text_fill))
    return _replace(df, exprs)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column.  The aggregate combines
    copies map-side, so a heavily repeated row never lands whole in one task."""
    return df.dropDuplicates()


def duplicate_audit(before: DataFrame) -> DataFrame:
    """One row: rows before de-duplication, distinct rows after, and removed.
    A single grouped pass over ``before``; copies are combined map-side."""
    groups = before.groupBy(*before.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).select(
        F.coalesce("rows_before", F.lit(0).cast("bigint")).alias("rows_before"),
        "rows_after",
        (F.coalesce("rows_before", F.lit(0).cast("bigint")) - F.col("rows_after")).alias("rows_removed"),
    )


def trim_text_columns(df: DataFrame, only=None) -> DataFrame:
    """Every string column (or those in ``only``) loses leading and trailing
    spaces (U+0020 only)."""
    exprs = {
        f.name: trim_spaces(f.name) for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and (only is None or f.name in only)
    }
    return _replace(df, exprs)


def cast_columns(df: DataFrame) -> DataFrame:
    """SeniorCitizen to int, both charges to double, where present.  Text that
    is not a number gives null, never an error."""
    targets = {"SeniorCitizen": "int", "MonthlyCharges": "double", "TotalCharges": "double"}
    exprs = {}
    for name, kind in targets.items():
        if name not in df.columns:
            continue
        if kind == "double":
            exprs[name] = number_trimmed(name) if isinstance(df.schema[name].dataType, T.StringType) else F.col(name).cast("double")
        else:
            exprs[name] = F.col(name).try_cast(kind)
    return _replace(df, exprs)


def require_target(df: DataFrame, target: str = TARGET_COLUMN) -> DataFrame:
    if target not in df.columns:
        raise ValueError(f"target column {target!r} is absent")
    return df


def clean_export(df: DataFrame, dedupe: bool = True) -> DataFrame:
    """The cleaning chain in its standard order: coerce, fill from monthly,
    fill by type, de-duplicate, trim, cast."""
    out = coerce_total_charges(df)
    out = fill_total_from_monthly(out)
    out = fill_nulls_by_type(out)
    if dedupe:
        out = drop_duplicate_rows(out)
    out = trim_text_columns(out)
    return cast_columns(out)
