"""The customer profile table: one current profile per customer, merged from
scoring requests so that each field holds its latest non-missing value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import PROFILE_COLUMNS
from churnwise.functions.ordering import latest_key
from churnwise.operators.requests import distinct_requests
from churnwise.plans import keyed_tables

_K = "__key"


def request_state(requests: DataFrame) -> DataFrame:
    """One state-shaped row per request: the request as its own profile."""
    key = latest_key("requested_at", "request_id")
    cols = [
        "customerID",
        F.lit(1).cast("bigint").alias("n_requests"),
        F.col("request_id").alias("last_request_id"),
        F.col("requested_at").alias("last_requested_at"),
        key.alias("last" + _K),
    ]
    for c in PROFILE_COLUMNS:
        cols += [F.col(c), F.when(F.col(c).isNotNull(), key).alias(c + _K)]
    return requests.select(*cols)


def combine_profiles(rows: DataFrame) -> DataFrame:
    """Latest value per field across state rows of a customer; one grouped
    pass, combined map-side."""
    k = F.col("last" + _K)
    aggs = [
        F.sum("n_requests").alias("n_requests"),
        F.max_by("last_request_id", k).alias("last_request_id"),
        F.max("last_requested_at").alias("last_requested_at"),
        F.max(k).alias("last" + _K),
    ]
    for c in PROFILE_COLUMNS:
        ck = F.col(c + _K)
        aggs += [F.max_by(c, ck).alias(c), F.max(ck).alias(c + _K)]
    return rows.groupBy("customerID").agg(*aggs)


def present(state: DataFrame) -> DataFrame:
    return state.select("customerID", "last_request_id", "last_requested_at", "n_requests", *PROFILE_COLUMNS)


def upsert_profiles(spark: SparkSession, folder: str, requests: DataFrame) -> DataFrame:
    """Merge requests into the profile table at ``folder`` (keyed by
    customerID).  Redeliveries count once; requests merged before are
    skipped, so rerunning on the same input changes nothing; late arrivals
    merge by requested_at, not arrival order."""
    state = keyed_tables.merge(
        spark, folder, distinct_requests(requests), "request_id", "customerID",
        request_state, combine_profiles,
    )
    return present(state)
