"""Monitoring deployed models: daily accuracy against settled outcomes and
the retraining rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.scores import prediction_matches
from churnwise.functions.scores import utc_date

DAY_MICROS = 86_400_000_000



def daily_accuracy(pairs: DataFrame, threshold: float = 0.80) -> DataFrame:
    """Per model and UTC score date: pairs, accuracy and an alert below
    ``threshold``."""
    g = pairs.groupBy("model_name", utc_date("scored_at").alias("score_date")).agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.avg(prediction_matches("predicted", "label")).alias("accuracy"),
    )
    return g.withColumn("alert", F.col("accuracy") < F.lit(threshold))


def as_of_literal(as_of: dt.datetime):
    return F.lit(as_of).cast("timestamp")


def retrain_due(runs: DataFrame, pairs: DataFrame, as_of: dt.datetime,
                max_age_days: int = 30, min_accuracy: float = 0.80, window_days: int = 30) -> DataFrame:
    """One row per model with a succeeded run trained at or before ``as_of``:
    days since its latest such run (whole days), accuracy over pairs scored
    in the ``window_days`` before ``as_of``, and whether it is due: old
    enough, or accurate too rarely (a null accuracy decides nothing)."""
    t = as_of_literal(as_of)
    trained = (
        runs.filter((F.col("status") == "succeeded") & (F.col("trained_at") <= t))
        .groupBy("model_name").agg(F.max("trained_at").alias("last_trained_at"))
    )
    since = F.floor((F.unix_micros(t) - F.unix_micros("last_trained_at")) / F.lit(DAY_MICROS)).cast("int")
    start = F.lit(as_of - dt.timedelta(days=window_days)).cast("timestamp")
    recent = (
        pairs.filter((F.col("scored_at") >= start) & (F.col("scored_at") < t))
        .groupBy("model_name")
        .agg(F.avg(prediction_matches("predicted", "label")).alias("recent_accuracy"))
    )
    out = trained.join(recent, "model_name", "left").withColumn("days_since_training", since)
    due = (F.col("days_since_training") >= max_age_days) | F.coalesce(
        F.col("recent_accuracy") < min_accuracy, F.lit(False))
    return out.select("model_name", "last_trained_at", "days_since_training", "recent_accuracy",
                      due.alias("retrain"))
