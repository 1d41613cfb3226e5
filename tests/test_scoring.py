import datetime as dt

import pytest

from churnwise.functions.scores import risk_tier
from churnwise.plans import scoring as SJ
from churnwise.plans.profiles import upsert_profiles
from churnwise.sources.schemas import SCORING_REQUESTS
from churnwise.sources.tables import read_scoring_requests
from tests.oracle import assert_same


def _request(**over):
    base = {f.name: None for f in SCORING_REQUESTS.fields}
    base.update(request_id=1, customerID="c", channel="api",
                requested_at=dt.datetime(2026, 1, 1), ingested_at=dt.datetime(2026, 1, 1))
    base.update(over)
    return tuple(base[f.name] for f in SCORING_REQUESTS.fields)


def test_profile_merge_is_latest_non_null_and_idempotent(spark, tmp_path):
    rows = [
        _request(request_id=1, requested_at=dt.datetime(2026, 1, 1), tenure=3, Contract="One year"),
        _request(request_id=2, requested_at=dt.datetime(2026, 2, 1), tenure=None, Contract="Two year",
                 ingested_at=dt.datetime(2026, 1, 1)),
        _request(request_id=3, requested_at=dt.datetime(2026, 1, 15), tenure=9, MonthlyCharges=float("nan"),
                 ingested_at=dt.datetime(2026, 3, 1)),
    ]
    df = spark.createDataFrame(rows, SCORING_REQUESTS)
    folder = str(tmp_path / "profiles")
    first = upsert_profiles(spark, folder, df.limit(1)).first()
    assert first.n_requests == 1 and first.tenure == 3
    r = upsert_profiles(spark, folder, df).first()
    assert (r.last_request_id, r.n_requests, r.tenure, r.Contract) == (2, 3, 9, "Two year")
    assert r.MonthlyCharges != r.MonthlyCharges
    again = upsert_profiles(spark, folder, df).first()
    assert again.asDict() == {**r.asDict(), "MonthlyCharges": again.MonthlyCharges} and again.n_requests == 3


@pytest.mark.parametrize("query,sql", [
    ("best_model", SJ.BEST_MODEL_SQL), ("positive_probability", SJ.POSITIVE_PROBABILITY_SQL),
    ("risk_tier", SJ.RISK_TIER_SQL), ("retention_actions", SJ.RETENTION_ACTIONS_SQL),
    ("latest_score_per_customer", SJ.LATEST_SCORE_PER_CUSTOMER_SQL),
    ("retention_call_list", SJ.RETENTION_CALL_LIST_SQL),
    ("validate_and_quarantine_requests", SJ.VALIDATE_REQUESTS_SQL),
    ("complete_profiles", SJ.COMPLETE_PROFILES_SQL),
])
def test_matches_duckdb(spark, sf01, query, sql):
    assert_same(getattr(SJ, query)(spark, sf01), sf01, sql)


def test_profile_table_matches_duckdb(spark, sf01):
    assert_same(SJ.latest_profile_upsert(spark, sf01), sf01, SJ.LATEST_PROFILE_SQL)
    again = SJ.latest_profile_upsert(spark, sf01)
    assert_same(again, sf01, SJ.LATEST_PROFILE_SQL)


def test_quarantine_tables_written(spark, sf001):
    from churnwise.sources.workspace import Workspace
    out = SJ.validate_and_quarantine_requests(spark, sf001)
    ws = Workspace(spark, sf001)
    valid = spark.read.parquet(ws.scoring_input).count()
    bad = spark.read.parquet(ws.quarantine)
    assert valid == out.filter("is_valid").count()
    assert bad.count() == out.filter("NOT is_valid").count() and bad.filter("reason IS NULL").count() == 0
    assert read_scoring_requests(spark, sf001).select("request_id").distinct().count() == out.count()
