"""Scoring jobs: request validation and completion, the customer profile
table, batch and typed-in scoring, and reports over the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import ACTION_THRESHOLD, MODEL_ORDER, PROFILE_COLUMNS, RETENTION_ACTIONS
from churnwise.operators import requests as RQ
from churnwise.operators import scoring as SC
from churnwise.plans.training import ensure_trained, runs_table, saved_model_path, saved_models
from churnwise.sources import sinks
from churnwise.sources.tables import read_model_registry, read_prediction_log, read_scoring_requests
from churnwise.sources.workspace import Workspace

# DuckDB statement of the latest succeeded run with the best AUC.
BEST_MODEL_SQL = """
WITH latest AS (
  SELECT model_name, run_id, auc FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY trained_at DESC, run_id DESC) AS rn
    FROM model_registry WHERE status = 'succeeded'
      AND model_name IN ('logistic_regression', 'random_forest', 'gbt_classifier')) WHERE rn = 1
)
SELECT model_name, run_id, auc FROM latest WHERE auc IS NOT NULL
ORDER BY auc DESC, CASE model_name WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1 ELSE 2 END
LIMIT 1
"""

_SCORES_SQL = """
WITH scores AS (
  SELECT DISTINCT prediction_id, request_id, customerID, model_name, scored_at, probability[2] AS ChurnProbability
  FROM prediction_log
)
"""

POSITIVE_PROBABILITY_SQL = _SCORES_SQL + "SELECT prediction_id, request_id, model_name, ChurnProbability FROM scores"

RISK_TIER_SQL = _SCORES_SQL + """
SELECT prediction_id, customerID, ChurnProbability,
       CASE WHEN ChurnProbability IS NULL THEN NULL WHEN ChurnProbability >= 0.7 THEN 'high'
            WHEN ChurnProbability >= 0.4 THEN 'medium' ELSE 'low' END AS risk_tier
FROM scores
"""

RETENTION_ACTIONS_SQL = _SCORES_SQL + """
SELECT prediction_id, customerID, a.action_rank, a.action
FROM scores, (VALUES (1, 'Offer loyalty discount or contract upgrade'),
                     (2, 'Assign dedicated customer success manager'),
                     (3, 'Proactively resolve any open support tickets')) a(action_rank, action)
WHERE ChurnProbability >= 0.5
"""

LATEST_SCORE_PER_CUSTOMER_SQL = _SCORES_SQL + """
SELECT customerID, model_name, prediction_id, scored_at, ChurnProbability,
       CASE WHEN ChurnProbability >= 0.7 THEN 'high' WHEN ChurnProbability >= 0.4 THEN 'medium' ELSE 'low' END AS risk_tier
FROM (SELECT *, row_number() OVER (PARTITION BY customerID, model_name ORDER BY scored_at DESC, prediction_id DESC) AS rn
      FROM scores WHERE ChurnProbability IS NOT NULL) WHERE rn = 1
"""

RETENTION_CALL_LIST_SQL = _SCORES_SQL + """
, best AS (""" + BEST_MODEL_SQL + """)
SELECT customerID, prediction_id, scored_at, ChurnProbability,
       CASE WHEN ChurnProbability >= 0.7 THEN 'high' ELSE 'medium' END AS risk_tier
FROM (SELECT s.*, row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, prediction_id DESC) AS rn
      FROM scores s JOIN best b ON s.model_name = b.model_name WHERE ChurnProbability IS NOT NULL)
WHERE rn = 1 AND ChurnProbability >= 0.5
"""

VALIDATE_REQUESTS_SQL = """
SELECT DISTINCT request_id, customerID, channel,
  CASE WHEN tenure IS NULL THEN 'missing_tenure' WHEN tenure < 0 THEN 'negative_tenure'
       WHEN MonthlyCharges IS NULL OR isnan(MonthlyCharges) THEN 'missing_monthly_charges'
       WHEN MonthlyCharges < 0 THEN 'negative_monthly_charges' END AS reason,
  (tenure IS NOT NULL AND tenure >= 0 AND MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)
   AND MonthlyCharges >= 0) AS is_valid
FROM scoring_requests
"""

COMPLETE_PROFILES_SQL = """
SELECT DISTINCT request_id, customerID,
  coalesce(gender, 'Male') AS gender, coalesce(SeniorCitizen, 0) AS SeniorCitizen,
  coalesce(Partner, 'No') AS Partner, coalesce(Dependents, 'No') AS Dependents, tenure,
  coalesce(PhoneService, 'Yes') AS PhoneService, coalesce(MultipleLines, 'No') AS MultipleLines,
  coalesce(InternetService, 'DSL') AS InternetService, coalesce(OnlineSecurity, 'No') AS OnlineSecurity,
  coalesce(OnlineBackup, 'No') AS OnlineBackup, coalesce(DeviceProtection, 'No') AS DeviceProtection,
  coalesce(TechSupport, 'No') AS TechSupport, coalesce(StreamingTV, 'No') AS StreamingTV,
  coalesce(StreamingMovies, 'No') AS StreamingMovies, coalesce(Contract, 'Month-to-month') AS Contract,
  coalesce(PaperlessBilling, 'Yes') AS PaperlessBilling, coalesce(PaymentMethod, 'Electronic check') AS PaymentMethod,
  MonthlyCharges,
  coalesce(TRY_CAST(regexp_replace(TotalCharges, '\\s', '', 'g') AS DOUBLE), tenure * MonthlyCharges) AS TotalCharges
FROM scoring_requests
WHERE tenure IS NOT NULL AND MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)
"""

LATEST_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT * FROM scoring_requests),
last AS (
  SELECT customerID, arg_max(request_id, (requested_at, request_id)) AS last_request_id,
         max(requested_at) AS last_requested_at, count(*) AS n_requests
  FROM r GROUP BY customerID
)
SELECT last.*, {columns} FROM last
"""
LATEST_PROFILE_SQL = LATEST_PROFILE_SQL.replace("{columns}", ",\n  ".join(
    f"(SELECT {c} FROM r WHERE r.customerID = last.customerID AND {c} IS NOT NULL "
    f"ORDER BY requested_at DESC, request_id DESC LIMIT 1) AS {c}" for c in PROFILE_COLUMNS))

_COMPLETED = ("request_id", "customerID", *PROFILE_COLUMNS)


# ---- requests -----------------------------------------------------------------------

def validate_and_quarantine_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Check each distinct request and write it once: the valid ones are the
    scoring input, the failing ones, with their reason, the quarantine."""
    checked = RQ.validate_requests(read_scoring_requests(spark, tables))
    sinks.write_split(checked, Workspace(spark, tables).checked_requests, "is_valid")
    return checked_requests(spark, tables).select("request_id", "customerID", "channel", "reason", "is_valid")


def checked_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The stored requests with ``reason`` and ``is_valid``; a filter on
    ``is_valid`` reads only the files of the scoring input or of the quarantine."""
    path = Workspace(spark, tables).checked_requests
    return sinks.read_split(spark, path, RQ.validate_requests(read_scoring_requests(spark, tables)).schema)


def complete_profiles(spark: SparkSession, tables: str) -> DataFrame:
    rows = RQ.complete_profiles(read_scoring_requests(spark, tables))
    return RQ.distinct_requests(rows.select(*_COMPLETED))


def valid_completed_requests(spark: SparkSession, tables: str, channel: str | None = None) -> DataFrame:
    """Valid requests, of one channel or of all, with full profiles.  Copies are
    equal in every column, so rows are chosen before copies are dropped."""
    rows = read_scoring_requests(spark, tables).filter(RQ.failure_reason().isNull())
    return RQ.complete_profiles(RQ.distinct_requests(rows if channel is None else rows.filter(F.col("channel") == channel)))


def latest_profile_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Merge every request's non-missing fields into the profile table keyed
    by customer; see ``profiles.upsert_profiles``."""
    from churnwise.plans.profiles import upsert_profiles
    ws = Workspace(spark, tables)
    return upsert_profiles(spark, ws.path("customer_profiles"), read_scoring_requests(spark, tables))


# ---- prediction log -------------------------------------------------------------------

def best_model(spark: SparkSession, tables: str, metric: str = "auc") -> DataFrame:
    return SC.best_model(read_model_registry(spark, tables), metric)


def positive_probability(spark: SparkSession, tables: str) -> DataFrame:
    s = SC.distinct_scores(read_prediction_log(spark, tables))
    return s.select("prediction_id", "request_id", "model_name", "ChurnProbability")


def risk_tier(spark: SparkSession, tables: str) -> DataFrame:
    s = SC.distinct_scores(read_prediction_log(spark, tables))
    return SC.with_tier(s.select("prediction_id", "customerID", "ChurnProbability"))


def retention_actions(spark: SparkSession, tables: str) -> DataFrame:
    return SC.retention_actions(SC.distinct_scores(read_prediction_log(spark, tables)))


def latest_score_per_customer(spark: SparkSession, tables: str) -> DataFrame:
    latest = SC.latest_scores(SC.logged_scores(read_prediction_log(spark, tables)))
    return SC.with_tier(latest).select(
        "customerID", "model_name", "prediction_id", "scored_at", "ChurnProbability", "risk_tier")


def retention_call_list(spark: SparkSession, tables: str) -> DataFrame:
    """Customers whose latest score from the best recorded model is at least
    one half.  The chosen model is a single row, joined by broadcast."""
    best = SC.best_model(read_model_registry(spark, tables)).select("model_name")
    scores = SC.logged_scores(read_prediction_log(spark, tables)).join(F.broadcast(best), "model_name")
    latest = SC.latest_scores(scores, by=("customerID",)).filter(F.col("ChurnProbability") >= 0.5)
    return latest.select(
        "customerID", "prediction_id", "scored_at", "ChurnProbability",
        F.when(F.col("ChurnProbability") >= 0.7, "high").otherwise("medium").alias("risk_tier"),
    )


# ---- scoring with the saved best model ---------------------------------------------------

def chosen_model(spark: SparkSession, tables: str, metric: str = "auc"):
    """(name, PipelineModel) of the best run recorded by this workspace's
    training, training first when nothing is recorded."""
    if not any(saved_model_path(spark, tables, name) for name in MODEL_ORDER):
        ensure_trained(spark, tables)
    best = SC.best_model(runs_table(spark, tables), metric).first()
    if best is None:
        raise RuntimeError("no recorded training run has a metric to rank by")
    name = best["model_name"]
    return name, saved_models(spark, tables, [name])[name]


def batch_score_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Score every valid request with the saved best model (its own data
    preparation, never refitted) and write the predictions folder, replacing
    the earlier one.  Invalid requests go to the quarantine table."""
    ws = Workspace(spark, tables)
    validate_and_quarantine_requests(spark, tables)
    rows = RQ.complete_profiles(checked_requests(spark, tables).filter("is_valid").drop("reason", "is_valid"))
    name, model = chosen_model(spark, tables)
    scored = SC.score_rows(model, rows, name, keep=("request_id", "customerID"))
    out = scored.select("request_id", "customerID", "model_name", "ChurnProbability", "PredictedChurn", "risk_tier")
    return sinks.write_and_read(spark, out, ws.predictions)


def score_typed_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Score typed-in partial profiles: probability, tier and the number of
    recommended retention actions (three at a probability of one half)."""
    rows = valid_completed_requests(spark, tables, channel="interactive")
    name, model = chosen_model(spark, tables)
    scored = SC.score_rows(model, rows, name, keep=("request_id",))
    return scored.select(
        "request_id", "ChurnProbability", "PredictedChurn", "risk_tier",
        F.when(F.col("ChurnProbability") >= ACTION_THRESHOLD, F.lit(len(RETENTION_ACTIONS)))
        .otherwise(F.lit(0)).alias("n_actions"),
    )
