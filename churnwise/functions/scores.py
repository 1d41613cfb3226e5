"""Expressions over model scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.config import RiskTiers


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leave_probability(probability) -> Column:
    """Second element of a [stay, leave] probability array; null when the
    array is null or shorter."""
    return F.try_element_at(_col(probability), F.lit(2))


def risk_tier(p, tiers: RiskTiers = RiskTiers()) -> Column:
    """'high' at p >= tiers.high, 'medium' at p >= tiers.medium, else 'low';
    null for a null probability."""
    p = _col(p)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p >= tiers.high, "high")
        .when(p >= tiers.medium, "medium")
        .otherwise("low")
    )


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    day = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(day.cast("int"))


def safe_ratio(num, den) -> Column:
    """num / den as a double, 0.0 when den is 0 or null."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))


def prediction_matches(predicted, label) -> Column:
    """1.0 when the prediction equals the label, else 0.0; a missing
    prediction is not a match, so shares are taken over all pairs."""
    return F.coalesce((_col(predicted) == _col(label)).cast("double"), F.lit(0.0))
