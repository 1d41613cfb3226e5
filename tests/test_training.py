import math

import pytest
from pyspark.sql import functions as F

from churnwise.config import BoostingSettings, ForestSettings, ModelSettings
from churnwise.plans import training as TJ
from churnwise.sources.workspace import Workspace


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return {r.model_name: r for r in TJ.train_churn_models(spark, sf001).collect()}


def test_three_models_recorded(spark, sf001, trained):
    assert set(trained) == {"logistic_regression", "random_forest", "gbt_classifier"}
    for r in trained.values():
        assert r.training_time_sec > 0 and 0 <= r.accuracy <= 1 and 0 <= r.auc <= 1
    runs = TJ.runs_table(spark, sf001)
    assert runs.count() >= 3 and runs.filter("status = 'succeeded'").count() == runs.count()


def test_weights(spark, sf001):
    w = TJ.class_weights(spark, sf001).first()
    assert math.isclose(w.w_pos, w.n_rows / (2 * w.n_pos)) and math.isclose(w.w_neg, w.n_rows / (2 * w.n_neg))
    rows = TJ.row_weights(spark, sf001)
    assert {r.classWeight for r in rows.filter("label = 0").collect()} == {1.0}
    assert {round(r.classWeight, 9) for r in rows.filter("label = 1").collect()} == {round(w.w_pos, 9)}


def test_missing_model_is_skipped(spark, sf001):
    assert TJ.saved_models(spark, sf001, ["no_such_model"]) == {}


def test_holdout_auc_floor(spark, sf01):
    q = {r.model_name: r for r in TJ.train_churn_models(spark, sf01).collect()}
    assert all(r.auc >= 0.75 for r in q.values()), q
    assert Workspace(spark, sf01).root


def test_a_negative_charge_is_fitted_and_scored(spark, sf001, tmp_path):
    from churnwise.sources.tables import read_table
    tables = str(tmp_path)
    export = read_table(spark, sf001, "telco_churn")
    charge = F.when(F.col("tenure") % 7 == 0, F.lit(-5.0)).otherwise(F.col("MonthlyCharges"))
    export.withColumn("MonthlyCharges", charge).write.parquet(f"{tables}/telco_churn.parquet")
    data = TJ.stored_input(spark, tables)
    assert data.train_rows == TJ.read_features(spark, tables, "train").count()
    assert data.test.count() == TJ.read_features(spark, tables, "test").count()
    fit = TJ.fit_one(spark, tables, "logistic_regression", data)
    scores = TJ.TR.score_pairs(fit.model, data.test, "logistic_regression")
    assert scores.filter(F.isnan("score") | F.col("score").isNull()).count() == 0


def test_training_input_takes_the_class_weight_from_the_stored_features(spark, sf001, monkeypatch):
    expected = TJ.class_weights(spark, sf001).first()["w_pos"]
    TJ.read_features(spark, sf001)

    def cleaned_again(*_):
        raise AssertionError("the export is cleaned a second time")

    monkeypatch.setattr("churnwise.plans.cleaning.cleaned_export", cleaned_again)
    data = TJ.stored_input(spark, sf001)
    assert {r[0] for r in data.train.filter("label = 1").select(TJ.TR.WEIGHT).distinct().collect()} == {expected}
    data.release()


def test_fit_start_is_in_utc(spark, sf001, trained):
    from datetime import datetime, timezone
    newest = TJ.runs_table(spark, sf001).agg(F.max(F.unix_timestamp("trained_at"))).first()[0]
    assert 0 <= datetime.now(timezone.utc).timestamp() - newest < 3600


def test_trees_leave_out_slots_that_are_hardly_ever_filled(spark, monkeypatch):
    from pyspark.ml.linalg import Vectors
    # Slot 0 is filled in one row only, slot 2 says who leaves.
    rows = [(Vectors.sparse(4, {**({0: 1.0} if i == 0 else {}), 1: float(i % 5 + 1), **({2: 1.0} if i % 2 else {}), 3: 1.0}), float(i % 2))
            for i in range(200)]
    train = spark.createDataFrame(rows, ["features", "label"])
    assert TJ.TR.split_slots(train) == [0, 1, 2, 3]
    chosen = TJ.TR.split_slots(train, rows_per_filled_row=100)
    assert chosen == [1, 2, 3]
    monkeypatch.setattr(TJ.TR, "split_slots", lambda _: chosen)
    few = ModelSettings(forest=ForestSettings(num_trees=9, max_depth=3), boosting=BoostingSettings(max_iter=3, max_depth=2))
    for name in ("random_forest", "gbt_classifier"):
        model = TJ.TR.fit(TJ.estimator(name, few), train)
        assert model.stages[-1].numFeatures == 3
        assert TJ.TR.score_pairs(model, train, name).filter("predicted != label").count() == 0
        slots = [(i, f"column{i}", None) for i in range(4)]
        top = TJ.TR.top_importances(model, name, slots, spark, 4).filter("rank = 1").first()
        assert (top.slot, top.source_column) == (2, "column2")


def test_forests_keep_the_nodes_of_rows_and_grow_the_same_trees(spark):
    from pyspark.ml.linalg import Vectors
    rows = [(Vectors.dense([float(i % 7), float(i % 11), float(i * i % 13)]), float(i % 7 + i % 11 > 8)) for i in range(300)]
    train = spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    forest = TJ.estimator("random_forest", ModelSettings(forest=ForestSettings(num_trees=5, max_depth=4)))
    assert forest.getCacheNodeIds()
    walked = forest.copy({forest.cacheNodeIds: False})
    assert forest.fit(train).toDebugString.split("\n")[1:] == walked.fit(train).toDebugString.split("\n")[1:]


def test_a_missing_number_becomes_zero_and_sparse_vectors_stay_sparse(spark):
    from pyspark.ml.linalg import SparseVector, Vectors
    from churnwise.operators.preparation import FiniteFeatures
    rows = [(1, Vectors.sparse(9, {0: float("nan"), 3: 2.0})), (2, Vectors.sparse(9, {3: 2.0})), (3, Vectors.dense([float("nan"), 1.0]))]
    found = dict(FiniteFeatures().transform(spark.createDataFrame(rows, ["id", "features"])).collect())
    assert found[1].toArray().tolist() == [0, 0, 0, 2.0, 0, 0, 0, 0, 0] and found[3].toArray().tolist() == [0.0, 1.0]
    assert isinstance(found[2], SparseVector)
