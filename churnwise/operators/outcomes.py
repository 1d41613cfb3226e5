"""Outcomes and scored pairs.

An outcome is settled by its latest known record: non-null ``actual``, the
latest ``recorded_at``, ties to the larger ``outcome_id``.  Settling is a
grouped ``max`` over a struct, which Spark combines map-side, so late rows
and corrections cost no window and no sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.ordering import latest_key
from churnwise.functions.scores import leave_probability


def current_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row per request: the settled record's actual and times, or the
    latest record's times when no record knows the actual; all records count."""
    known = F.when(
        F.col("actual").isNotNull(),
        F.struct("recorded_at", "outcome_id", "actual", "observed_at", "customerID"),
    )
    latest = F.struct("recorded_at", "outcome_id", "observed_at", "customerID")
    g = outcomes.groupBy("request_id").agg(
        F.max(known).alias("_known"),
        F.max(latest).alias("_latest"),
        F.count(F.lit(1)).alias("n_records"),
    )

    def pick(f):
        return F.coalesce(F.col(f"_known.{f}"), F.col(f"_latest.{f}"))

    return g.select(
        "request_id",
        pick("customerID").alias("customerID"),
        F.col("_known.actual").alias("actual"),
        pick("observed_at").alias("observed_at"),
        pick("recorded_at").alias("recorded_at"),
        "n_records",
    )


def settled_labels(outcomes: DataFrame) -> DataFrame:
    """(request_id, label) for requests with a known outcome."""
    return (
        outcomes.filter(F.col("actual").isNotNull())
        .groupBy("request_id")
        .agg(F.max_by("actual", latest_key("recorded_at", "outcome_id")).alias("label"))
    )


def logged_scores(prediction_log: DataFrame) -> DataFrame:
    """Successful logged scores with the leave probability pulled out."""
    return (
        prediction_log.filter(F.col("probability").isNotNull())
        .select(
            "prediction_id", "request_id", "customerID", "model_name", "scored_at",
            leave_probability("probability").alias("score"),
            F.col("prediction").alias("predicted"),
        )
        .filter(F.col("score").isNotNull())
    )


PAIR_COLUMNS = ("model_name", "scored_at", "score", "predicted")


def scored_pairs(prediction_log: DataFrame, outcomes: DataFrame, columns=PAIR_COLUMNS) -> DataFrame:
    """Each distinct successful score with its request's settled label.

    Only ``columns`` (plus the two keys and the label) are carried, so the
    scan reads just those columns.

    The join is on request_id.  Logged copies are identical rows, so they are
    dropped after the join with a plain ``distinct``: when the join shuffles,
    its output is already hash-partitioned by request_id, which satisfies the
    distinct, so de-duplication adds no exchange.
    """
    scores = logged_scores(prediction_log).select("request_id", "prediction_id", *columns)
    joined = scores.join(settled_labels(outcomes), "request_id", "inner")
    return joined.distinct()
