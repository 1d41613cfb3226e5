import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from churnwise.operators import metrics as M
from churnwise.plans import evaluation as EV
from tests.oracle import assert_same

HAND = [(1, .9), (0, .8), (1, .8), (1, .6), (0, .5), (0, .4), (1, .3), (0, .2), (0, .2), (0, .1)]


def _pairs(spark, rows, cut):
    data = [("m", y, s, 1.0 if s > cut else 0.0) for y, s in rows]
    return spark.createDataFrame(data, "model_name string, label int, score double, predicted double")


def test_hand_areas(spark):
    areas = M.area_columns(M.score_points(_pairs(spark, HAND, 0.5))).first()
    assert math.isclose(areas.auc_roc, 0.8125) and math.isclose(areas.auc_pr, 0.769345, abs_tol=1e-6)
    start = [(0, .9), (1, .9), (1, .5), (0, .1)]
    assert math.isclose(M.area_columns(M.score_points(_pairs(spark, start, 0.5))).first().auc_pr, 0.541667,
                        abs_tol=1e-6)


@pytest.mark.parametrize("cut,expected", [
    (0.5, dict(tp=3, fp=1, fn=1, tn=5, accuracy=0.8, precision=0.8, recall=0.8, f1=0.8, sensitivity=0.75,
               specificity=0.833333, mcc=0.583333, revenue_saved=900, campaign_cost=400, revenue_lost=1000,
               net_benefit=500, roi_percentage=125)),
    (0.35, dict(tp=3, fp=3, fn=1, tn=3, accuracy=0.6, precision=0.65, recall=0.6, f1=0.6, sensitivity=0.75,
                specificity=0.5, mcc=0.25, net_benefit=300, roi_percentage=50)),
    (0.95, dict(tp=0, fp=0, fn=4, tn=6, accuracy=0.6, precision=0.36, recall=0.6, f1=0.45, sensitivity=0.0,
                specificity=1.0, mcc=0.0, campaign_cost=0, revenue_lost=4000, net_benefit=0, roi_percentage=0)),
])
def test_hand_thresholds(spark, cut, expected):
    row = M.metric_table(_pairs(spark, HAND, cut)).first().asDict()
    for k, v in expected.items():
        assert math.isclose(row[k], v, abs_tol=1e-6), (k, row[k], v)


def test_buckets_do_not_change_curves(spark):
    rnd = random.Random(7)
    rows = [(rnd.random() < 0.3, round(rnd.random(), rnd.choice([2, 3, 6]))) for _ in range(3000)]
    rows += [(1, 1.0), (0, 0.0), (1, 0.0)]
    df = _pairs(spark, [(int(y), s) for y, s in rows], 0.5)
    one = M.score_points(df, buckets=1).orderBy("score").collect()
    many = M.score_points(df).orderBy("score").collect()
    few = M.score_points(df, buckets=16).orderBy("score").collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in many] == [tuple(r) for r in few]


def test_areas_agree_with_mllib(spark):
    rnd = random.Random(11)
    data = []
    for _ in range(2000):
        y = 1.0 if rnd.random() < 0.35 else 0.0
        s = min(max(rnd.gauss(0.4 + 0.25 * y, 0.2), 0.0), 1.0)
        s = round(s, rnd.choice([2, 8]))
        data.append((y, s, Vectors.dense([1 - s, s])))
    df = spark.createDataFrame(data, ["label", "score", "probability"])
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    roc = ev.evaluate(df, {ev.metricName: "areaUnderROC"})
    pr = ev.evaluate(df, {ev.metricName: "areaUnderPR"})
    pairs = df.select(F.lit("m").alias("model_name"), "label", "score")
    ours = M.area_columns(M.score_points(pairs)).first()
    assert abs(ours.auc_roc - roc) < 1e-9 and abs(ours.auc_pr - pr) < 1e-9


def test_weighted_metrics_agree_with_mllib(spark):
    rnd = random.Random(3)
    data = [(float(rnd.random() < 0.3), float(rnd.random() < 0.4)) for _ in range(500)]
    df = spark.createDataFrame(data, "label double, prediction double")
    conf = M.confusion_counts(df.select(F.lit("m").alias("model_name"), "label",
                                        F.col("prediction").alias("predicted")))
    ours = M.classification_metrics(conf).first()
    for ours_name, mllib_name in [("accuracy", "accuracy"), ("precision", "weightedPrecision"),
                                  ("recall", "weightedRecall"), ("f1", "f1")]:
        ref = MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(df)
        assert abs(ours[ours_name] - ref) < 1e-9, ours_name


def test_mcc_does_not_overflow(spark):
    conf = spark.createDataFrame([("m", 3_000_000_000, 1_000_000_000, 1_000_000_000, 3_000_000_000)],
                                 "model_name string, tn bigint, fp bigint, fn bigint, tp bigint")
    assert math.isclose(M.mcc(conf).first().mcc, 0.5)


def test_one_label_gives_null_areas(spark):
    df = _pairs(spark, [(0, .2), (0, .4)], 0.5)
    r = M.area_columns(M.score_points(df)).first()
    assert r.auc_roc is None and r.auc_pr is None
    assert M.roc_curve(M.score_points(df)).count() == 0


def test_roc_curve_ends_at_one(spark, sf01):
    curve = EV.roc_curve(spark, sf01)
    last = curve.filter(F.col("threshold").isNotNull()).groupBy("model_name").agg(
        F.min("threshold").alias("t")).join(curve, "model_name").filter(F.col("threshold") == F.col("t"))
    assert all(r.fpr == 1.0 and r.tpr == 1.0 for r in last.collect())


def test_best_is_unique(spark, sf01):
    rows = EV.model_comparison(spark, sf01).collect()
    assert sum(r.is_best for r in rows) == 1
    best = [r for r in rows if r.is_best][0]
    assert best.f1 == max(r.f1 for r in rows)


@pytest.mark.parametrize("query,sql", [
    ("confusion_matrix", EV.CONFUSION_MATRIX_SQL), ("classification_metrics", EV.CLASSIFICATION_METRICS_SQL),
    ("sensitivity_specificity", EV.SENSITIVITY_SPECIFICITY_SQL), ("mcc", EV.MCC_SQL),
    ("campaign_roi", EV.CAMPAIGN_ROI_SQL), ("roc_curve", EV.ROC_CURVE_SQL), ("auc_roc", EV.AUC_ROC_SQL),
    ("auc_pr", EV.AUC_PR_SQL), ("pr_curve", EV.PR_CURVE_SQL), ("threshold_sweep", EV.THRESHOLD_SWEEP_SQL),
    ("calibration_bins", EV.CALIBRATION_BINS_SQL), ("risk_tier_outcomes", EV.RISK_TIER_OUTCOMES_SQL),
])
def test_matches_duckdb(spark, sf01, query, sql):
    assert_same(getattr(EV, query)(spark, sf01), sf01, sql)


def test_export_round_trip(spark, sf01):
    out = EV.export_metrics(spark, sf01)
    rows = out.collect()
    assert len(rows) == 3 and all(r.confusion_matrix.tp >= 0 and r.roi is not None for r in rows)
    assert [f.name for f in out.schema.fields][-2:] == ["confusion_matrix", "roi"]


def test_curve_windows_are_partitioned(spark, sf01):
    plan = EV.roc_curve(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "model_name" in line.split("],")[-1] or "_bucket" in line


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    "confusion_matrix", "classification_metrics", "auc_roc", "auc_pr", "pr_curve", "threshold_sweep",
    "calibration_bins", "risk_tier_outcomes", "model_comparison",
])
def test_no_python_evaluation_or_global_window(spark, sf01, query):
    df = getattr(EV, query)(spark, sf01)
    df.count()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    for line in windows:
        if query == "model_comparison" and "row_number()" in line:
            continue  # ranks one row per model
        assert "model_name" in line.split("],")[-1] or "_bucket" in line, line


def test_scans_read_only_needed_columns(spark, sf01):
    plan = EV.auc_roc(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("customerID" not in line for line in scans)
    from churnwise.plans import cleaning as J
    plan = J.coerce_total_charges(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "PaymentMethod" not in read and "TotalCharges" in read
