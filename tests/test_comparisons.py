from collections import Counter

import numpy as np
import pytest

from churnwise.plans import comparisons, evaluation, features, scoring, segments
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job, sql", [
    (comparisons.channel_score_mix, comparisons.CHANNEL_SCORE_MIX_SQL),
    (comparisons.champion_challenger, comparisons.CHAMPION_CHALLENGER_SQL),
    (comparisons.model_metrics_drift, comparisons.MODEL_METRICS_DRIFT_SQL),
])
def test_same_as_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_churn_by_profile_counts_every_customer(spark, sf001):
    found = comparisons.churn_by_profile(spark, sf001).collect()
    rows = [r for r in features.derived_features(spark, sf001).collect() if r.Churn in ("Yes", "No")]
    contracts = {r.value: (r.n_customers, r.n_left) for r in found if r.column_name == "Contract"}
    everyone, left = Counter(r.Contract for r in rows), Counter(r.Contract for r in rows if r.Churn == "Yes")
    assert contracts == {v: (n, left[v]) for v, n in everyone.items()}
    totals = Counter()
    for r in found:
        totals[r.column_name] += r.n_customers
    assert len(totals) == 19 and set(totals.values()) == {len(rows)}
    assert {r.value for r in found if r.column_name == "IsHighValue"} == {"0", "1"}


def test_training_rows_have_known_outcomes(spark, sf001):
    found = {r.request_id: r for r in comparisons.outcome_training_rows(spark, sf001).collect()}
    settled = {r["request_id"]: r["label"] for r in duck(sf001, evaluation.PAIRS_SQL + "SELECT * FROM settled")}
    valid = {r.request_id: r for r in scoring.valid_completed_requests(spark, sf001).collect()}
    assert set(found) == set(settled) & set(valid)
    assert all(r.Churn == ("Yes" if settled[i] else "No") and r.Contract == valid[i].Contract for i, r in found.items())


def test_segments_are_compact(spark, sf001):
    rows = segments.customer_segments(spark, sf001).collect()
    assert len(rows) == features.derived_features(spark, sf001).count()
    points = np.array([[r[c] for c in segments.TRAITS] for r in rows], dtype=float)
    points /= points.std(axis=0, ddof=1)
    own = np.array([r.segment for r in rows])
    centres = np.array([points[own == s].mean(axis=0) for s in range(4)])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) != own).mean() <= 0.01
    assert distances[np.arange(len(own)), own].sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
