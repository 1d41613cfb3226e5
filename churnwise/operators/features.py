"""Derived customer features, added in one projection.

All eight columns are doubles except the string TenureGroup.  Absent service
columns count as not taken, so the operators also run on partial schemas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.config import (
    HIGH_VALUE_MONTHLY, OVER_LAST_BAND, PREMIUM_COLUMNS, SERVICE_ACTIVE_VALUES,
    SERVICE_COLUMNS, TENURE_EDGES, TENURE_LABELS,
)

DERIVED_COLUMNS = (
    "ChargesPerTenure", "LogMonthlyCharges", "LogTotalCharges", "TotalServices",
    "TenureGroup", "HasPremiumServices", "ChargeRatio", "IsHighValue",
)


def charges_per_tenure(monthly="MonthlyCharges", tenure="tenure") -> Column:
    m, t = F.col(monthly).cast("double"), F.col(tenure)
    return F.when(t > 0, F.try_divide(m, t.cast("double"))).otherwise(m)


def log_charge(charge) -> Column:
    """ln(1 + x); null for x <= -1."""
    x = F.col(charge).cast("double")
    return F.when(x > -1, F.log1p(x))


def service_count(columns, present) -> Column:
    terms = [
        F.when(F.col(c).isin(*SERVICE_ACTIVE_VALUES), F.lit(1.0)).otherwise(F.lit(0.0))
        for c in columns if c in present
    ]
    return reduce(lambda a, b: a + b, terms, F.lit(0.0))


def tenure_group(tenure="tenure", edges=TENURE_EDGES, labels=TENURE_LABELS,
                 above=OVER_LAST_BAND) -> Column:
    """Right-closed bands; anything past the last edge, null included, is
    ``above``.  (Bucketizer is left-closed, hence the explicit chain.)"""
    t = F.col(tenure)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(t <= edge, label) if expr is None else expr.when(t <= edge, label)
    return expr.otherwise(above)


def premium_flag(columns, present) -> Column:
    conds = [F.col(c) == "Yes" for c in columns if c in present]
    if not conds:
        return F.lit(0.0)
    return F.when(reduce(lambda a, b: a | b, conds), F.lit(1.0)).otherwise(F.lit(0.0))


def charge_ratio(total="TotalCharges", monthly="MonthlyCharges", tenure="tenure") -> Column:
    m, t, tot = F.col(monthly).cast("double"), F.col(tenure), F.col(total).cast("double")
    expected = m * t.cast("double")
    return F.when((m > 0) & (t > 0), F.try_divide(tot, expected)).otherwise(F.lit(1.0))


def high_value_flag(monthly="MonthlyCharges", threshold=HIGH_VALUE_MONTHLY) -> Column:
    return F.when(F.col(monthly) > threshold, F.lit(1.0)).otherwise(F.lit(0.0))


def derived_columns(df: DataFrame, tenure_groups: bool = True) -> dict:
    present = set(df.columns)
    cols = {
        "ChargesPerTenure": charges_per_tenure(),
        "LogMonthlyCharges": log_charge("MonthlyCharges"),
        "LogTotalCharges": log_charge("TotalCharges"),
        "TotalServices": service_count(SERVICE_COLUMNS, present),
    }
    if tenure_groups:
        cols["TenureGroup"] = tenure_group()
    cols.update({
        "HasPremiumServices": premium_flag(PREMIUM_COLUMNS, present),
        "ChargeRatio": charge_ratio(),
        "IsHighValue": high_value_flag(),
    })
    return cols


def add_derived_features(df: DataFrame, tenure_groups: bool = True) -> DataFrame:
    """The input columns followed by the derived features, in one select."""
    cols = derived_columns(df, tenure_groups)
    kept = [F.col(c) for c in df.columns if c not in cols]
    return df.select(*kept, *[expr.alias(name) for name, expr in cols.items()])
