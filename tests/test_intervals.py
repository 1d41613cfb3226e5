import numpy as np
import pytest

from churnwise.operators.intervals import difference_intervals

SCHEMA = "model_a string, model_b string, label int, score_a double, score_b double, right_a boolean, right_b boolean"


def _area(labels, scores) -> float:
    leavers, stayers = scores[labels == 1][:, None], scores[labels == 0][None, :]
    return ((leavers > stayers) + (leavers == stayers) / 2).mean()


@pytest.mark.parametrize("n, gain", [(80, 0.0), (600, 0.25)])
def test_intervals_equal_those_of_a_direct_redraw(spark, n, gain):
    chance = np.random.default_rng(n)
    labels = (chance.random(n) < 0.3).astype(int)
    # Rounded scores make ties.
    a, b = (np.round(np.clip(0.35 + lift * labels + chance.normal(0, 0.2, n), 0, 1), 2) for lift in (0.15 + gain, 0.15))
    right = [(s > 0.5) == labels for s in (a, b)]
    rows = [("m1", "m2", int(y), float(x), float(z), bool(p), bool(q)) for y, x, z, p, q in zip(labels, a, b, *right)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.metric: r for r in difference_intervals(df).collect()}
    again = {r.metric: r for r in difference_intervals(df.repartition(5)).collect()}
    assert found == again

    direct = {"accuracy": [], "auc": []}
    for _ in range(4000):
        i = chance.integers(0, n, n)
        direct["accuracy"].append(right[0][i].mean() - right[1][i].mean())
        if 0 < labels[i].sum() < n:
            direct["auc"].append(_area(labels[i], a[i]) - _area(labels[i], b[i]))
    exact = {"accuracy": right[0].mean() - right[1].mean(), "auc": _area(labels, a) - _area(labels, b)}
    for metric, values in direct.items():
        low, high = np.quantile(values, [0.025, 0.975])
        allowed = 0.1 * (high - low) + 1 / n
        r = found[metric]
        assert (r.n_shared, r.difference) == (n, pytest.approx(exact[metric], abs=1e-12))
        assert abs(r.low - low) <= allowed and abs(r.high - high) <= allowed
        assert r.is_significant == (r.low > 0 or r.high < 0)
    assert found["auc"].is_significant == (gain > 0)


def test_one_label_has_no_area(spark):
    rows = [("m1", "m2", 1, 0.6, 0.4, True, False), ("m1", "m2", 1, 0.7, 0.7, True, True)]
    found = {r.metric: r for r in difference_intervals(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found["accuracy"].difference == 0.5
    assert tuple(found["auc"])[3:] == (2, None, None, None, None)
    assert difference_intervals(spark.createDataFrame([], SCHEMA)).count() == 0
