"""Text-to-number and text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A decimal number with an optional exponent.  Casts alone would also take "12d", "0x1p3", "NaN" and "Infinity".
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def number_without_whitespace(c) -> Column:
    """Drop every whitespace character (inner ones too), then read a double.

    '1 234.56' gives 1234.56; '', 'n/a', '12d' and '1,234.56' give null, never
    an error, whatever the session's ANSI setting.
    """
    return _decimal(F.regexp_replace(_col(c).cast("string"), r"\s", ""))


def number_trimmed(c) -> Column:
    """Read a double from text without its leading and trailing whitespace and
    control characters; inner spaces or commas give null."""
    return _decimal(F.regexp_replace(_col(c), r"^[\x00-\x20\x7F]+|[\x00-\x20\x7F]+$", ""))


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other spaces stay."""
    return F.trim(_col(c))


def is_missing_number(c) -> Column:
    """Null, or NaN for a floating column."""
    col = _col(c)
    return col.isNull() | F.isnan(col)
