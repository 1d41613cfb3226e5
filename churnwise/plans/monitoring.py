"""Monitoring jobs: settled outcomes, daily accuracy and retraining."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.ordering import latest_key
from churnwise.operators import monitoring as MO
from churnwise.plans import keyed_tables
from churnwise.plans.evaluation import PAIRS_SQL, pairs
from churnwise.sources.tables import read_model_registry, read_outcomes
from churnwise.sources.workspace import Workspace

_MONITOR_COLUMNS = ("model_name", "scored_at", "predicted")
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

ACCURACY_MONITOR_SQL = PAIRS_SQL + """
SELECT model_name, CAST(timezone('UTC', scored_at) AS DATE) AS score_date, count(*) AS n_predictions,
       avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) < 0.80 AS alert
FROM pairs GROUP BY ALL
"""

RETRAIN_DUE_SQL = PAIRS_SQL + """
, trained AS (
  SELECT model_name, max(trained_at) AS last_trained_at FROM model_registry
  WHERE status = 'succeeded' AND trained_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00' GROUP BY model_name
), recent AS (
  SELECT model_name, avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS recent_accuracy FROM pairs
  WHERE scored_at >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND scored_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY model_name
)
SELECT t.model_name, t.last_trained_at,
       (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(t.last_trained_at)) // 86400000000 AS days_since_training,
       r.recent_accuracy,
       ((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(t.last_trained_at)) // 86400000000 >= 30)
         OR coalesce(r.recent_accuracy < 0.80, false) AS retrain
FROM trained t LEFT JOIN recent r USING (model_name)
"""

CURRENT_OUTCOMES_SQL = """
WITH known AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY recorded_at DESC, outcome_id DESC) rn
                 FROM churn_outcomes WHERE actual IS NOT NULL) WHERE rn = 1
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY recorded_at DESC, outcome_id DESC) rn
                 FROM churn_outcomes) WHERE rn = 1
), n AS (SELECT request_id, count(*) AS n_records FROM churn_outcomes GROUP BY request_id)
SELECT l.request_id, coalesce(k.customerID, l.customerID) AS customerID, k.actual,
       coalesce(k.observed_at, l.observed_at) AS observed_at, coalesce(k.recorded_at, l.recorded_at) AS recorded_at,
       n.n_records
FROM latest l LEFT JOIN known k USING (request_id) JOIN n USING (request_id)
"""


def accuracy_monitor(spark: SparkSession, tables: str, threshold: float = 0.80) -> DataFrame:
    return MO.daily_accuracy(pairs(spark, tables, _MONITOR_COLUMNS), threshold)


def retrain_due(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return MO.retrain_due(read_model_registry(spark, tables), pairs(spark, tables, _MONITOR_COLUMNS), as_of)


# ---- the outcomes table -----------------------------------------------------------------

def outcome_state(records: DataFrame) -> DataFrame:
    """One state-shaped row per outcome record."""
    key = latest_key("recorded_at", "outcome_id")
    known = F.col("actual").isNotNull()
    return records.select(
        "request_id",
        F.lit(1).cast("bigint").alias("n_records"),
        F.when(known, key).alias("known_key"),
        F.col("actual"),
        F.when(known, F.col("observed_at")).alias("known_observed_at"),
        F.when(known, F.col("recorded_at")).alias("known_recorded_at"),
        F.when(known, F.col("customerID")).alias("known_customerID"),
        key.alias("any_key"),
        F.col("observed_at").alias("any_observed_at"),
        F.col("recorded_at").alias("any_recorded_at"),
        F.col("customerID").alias("any_customerID"),
    )


def combine_outcomes(rows: DataFrame) -> DataFrame:
    kk, ka = F.col("known_key"), F.col("any_key")
    return rows.groupBy("request_id").agg(
        F.sum("n_records").alias("n_records"),
        F.max(kk).alias("known_key"),
        F.max_by("actual", kk).alias("actual"),
        F.max_by("known_observed_at", kk).alias("known_observed_at"),
        F.max_by("known_recorded_at", kk).alias("known_recorded_at"),
        F.max_by("known_customerID", kk).alias("known_customerID"),
        F.max(ka).alias("any_key"),
        F.max_by("any_observed_at", ka).alias("any_observed_at"),
        F.max_by("any_recorded_at", ka).alias("any_recorded_at"),
        F.max_by("any_customerID", ka).alias("any_customerID"),
    )


def present_outcomes(state: DataFrame) -> DataFrame:
    def pick(f):
        return F.coalesce(F.col(f"known_{f}"), F.col(f"any_{f}")).alias(f)

    return state.select("request_id", pick("customerID"), "actual", pick("observed_at"),
                        pick("recorded_at"), "n_records")


def current_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all outcome records into the outcomes table keyed by request_id;
    the settled record (latest known, ties to the larger outcome_id) wins,
    whatever order late records and corrections arrive in."""
    folder = Workspace(spark, tables).path("outcomes")
    state = keyed_tables.merge(spark, folder, read_outcomes(spark, tables), "outcome_id", "request_id",
                               outcome_state, combine_outcomes)
    return present_outcomes(state)
