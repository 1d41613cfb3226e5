import datetime as dt

import pytest

from churnwise.operators import monitoring as MO
from churnwise.plans import monitoring as MJ
from tests.oracle import assert_same

UTC = dt.timezone.utc


@pytest.mark.parametrize("days,acc,due", [(29, 0.80, False), (30, 0.80, True), (29, 0.79, True), (29, None, False)])
def test_retrain_rule(spark, days, acc, due):
    as_of = dt.datetime(2027, 1, 1, tzinfo=UTC)
    trained = as_of - dt.timedelta(days=days, hours=1 if days == 29 else 0)
    runs = spark.createDataFrame([("m", trained, "succeeded")], "model_name string, trained_at timestamp, status string")
    if acc is None:
        pairs = spark.createDataFrame([], "model_name string, scored_at timestamp, predicted double, label int")
    else:
        n_ok = int(round(acc * 100))
        pairs = spark.createDataFrame(
            [("m", as_of - dt.timedelta(days=1), 1.0, 1 if i < n_ok else 0) for i in range(100)],
            "model_name string, scored_at timestamp, predicted double, label int")
    r = MO.retrain_due(runs, pairs, as_of).first()
    assert r.retrain is due and r.days_since_training == days


@pytest.mark.parametrize("query,sql", [
    ("accuracy_monitor", MJ.ACCURACY_MONITOR_SQL), ("retrain_due", MJ.RETRAIN_DUE_SQL),
    ("current_outcomes", MJ.CURRENT_OUTCOMES_SQL),
])
def test_matches_duckdb(spark, sf01, query, sql):
    assert_same(getattr(MJ, query)(spark, sf01), sf01, sql)


def test_outcome_table_rerun_changes_nothing(spark, sf001):
    first = sorted(tuple(r) for r in MJ.current_outcomes(spark, sf001).collect())
    second = sorted(tuple(r) for r in MJ.current_outcomes(spark, sf001).collect())
    assert first == second
