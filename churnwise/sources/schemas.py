"""Declared schemas of the tables the jobs read.  Scans use these instead of
inferring types, so a column of another type is an error, not a surprise."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _D, _L, _TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.LongType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


_PROFILE = (
    ("gender", _S), ("SeniorCitizen", _I), ("Partner", _S), ("Dependents", _S),
    ("tenure", _I), ("PhoneService", _S), ("MultipleLines", _S),
    ("InternetService", _S), ("OnlineSecurity", _S), ("OnlineBackup", _S),
    ("DeviceProtection", _S), ("TechSupport", _S), ("StreamingTV", _S),
    ("StreamingMovies", _S), ("Contract", _S), ("PaperlessBilling", _S),
    ("PaymentMethod", _S), ("MonthlyCharges", _D), ("TotalCharges", _S),
)

CUSTOMER_EXPORT = _struct(("customerID", _S), *_PROFILE, ("Churn", _S))

SCORING_REQUESTS = _struct(
    ("request_id", _L), ("customerID", _S), ("channel", _S),
    ("requested_at", _TS), ("ingested_at", _TS), *_PROFILE,
)

PREDICTION_LOG = _struct(
    ("prediction_id", _L), ("request_id", _L), ("customerID", _S),
    ("model_name", _S), ("run_id", _L), ("scored_at", _TS),
    ("probability", T.ArrayType(_D, True)), ("prediction", _D),
)

CHURN_OUTCOMES = _struct(
    ("outcome_id", _L), ("request_id", _L), ("customerID", _S), ("actual", _I),
    ("observed_at", _TS), ("recorded_at", _TS), ("source", _S),
)

MODEL_REGISTRY = _struct(
    ("run_id", _L), ("model_name", _S), ("trained_at", _TS),
    ("training_time_sec", _D), ("accuracy", _D), ("auc", _D),
    ("train_rows", _L), ("status", _S),
)

TABLES = {
    "telco_churn": CUSTOMER_EXPORT,
    "scoring_requests": SCORING_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "churn_outcomes": CHURN_OUTCOMES,
    "model_registry": MODEL_REGISTRY,
}
