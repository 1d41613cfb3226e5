"""Class weights, the three churn classifiers and their holdout quality.

The learners are Spark ML's; this module fixes their settings, weights and
column names, and measures fits.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.scores import prediction_matches
from churnwise.config import BoostingSettings, ForestSettings, LogisticSettings
from churnwise.operators import metrics as M

WEIGHT = "classWeight"

#: Tree learners look for split points in some 10,000 sampled rows, and a slot that is 0 in all of them gets no
#: split.  A slot filled in fewer than one of this many rows is hardly ever filled there.
ROWS_PER_FILLED_ROW = 100_000
SPLIT_FEATURES = "split_features"



def class_weights(labelled: DataFrame, label: str = "label") -> DataFrame:
    """n_rows / (2 * n_class) per class; 1.0 for a class without rows."""
    g = labelled.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) == 1).alias("n_pos"),
        F.count_if(F.col(label) == 0).alias("n_neg"),
    )
    n = F.col("n_rows").cast("double")
    return g.select(
        "n_rows", "n_pos", "n_neg",
        F.when(F.col("n_neg") > 0, n / (F.lit(2.0) * F.col("n_neg"))).otherwise(F.lit(1.0)).alias("w_neg"),
        F.when(F.col("n_pos") > 0, n / (F.lit(2.0) * F.col("n_pos"))).otherwise(F.lit(1.0)).alias("w_pos"),
    )


def add_row_weights(labelled: DataFrame, w_pos: float, label: str = "label") -> DataFrame:
    """classWeight: the balanced positive weight for leavers, 1 for stayers."""
    return labelled.withColumn(WEIGHT, F.when(F.col(label) == 1, F.lit(float(w_pos))).otherwise(F.lit(1.0)))


def positive_weight(labelled: DataFrame) -> float:
    """The balanced positive weight: one aggregate row brought to the driver."""
    return float(class_weights(labelled).first()["w_pos"])


def logistic(settings: LogisticSettings = LogisticSettings(), weighted: bool | None = None) -> LogisticRegression:
    weighted = settings.weighted if weighted is None else weighted
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=settings.max_iter,
        regParam=settings.reg_param, elasticNetParam=settings.elastic_net, family="binomial",
    )
    if weighted:
        lr.setWeightCol(WEIGHT)
    return lr


def forest(settings: ForestSettings = ForestSettings()) -> RandomForestClassifier:
    """A forest whose fit keeps each row's node in every tree, instead of walking
    all trees from their roots for every row and level."""
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=settings.num_trees,
        maxDepth=settings.max_depth, minInstancesPerNode=settings.min_instances_per_node,
        featureSubsetStrategy=settings.feature_subset, seed=settings.seed, cacheNodeIds=True,
    )


def boosting(settings: BoostingSettings = BoostingSettings()) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=settings.max_iter,
        maxDepth=settings.max_depth, stepSize=settings.step_size,
        subsamplingRate=settings.subsample, seed=settings.seed, checkpointInterval=10,
    )


def split_slots(train: DataFrame, rows_per_filled_row: int = ROWS_PER_FILLED_ROW) -> list[int]:
    """The slots of the feature vector in which a tree learner can find a split."""
    found = train.select(Summarizer.metrics("count", "numNonZeros").summary(F.col("features")).alias("s")).first()["s"]
    least = found["count"] // rows_per_filled_row
    return [i for i, filled in enumerate(found["numNonZeros"]) if filled >= least]


def fit(estimator, train: DataFrame):
    """The estimator's model of the train rows.

    A tree learner holds every slot of every row in memory and goes over all of
    them for each level of each tree, while rare values make more slots as the
    table grows.  It therefore gets only the slots it can split on, and its model
    is a pipeline that takes them from the whole vector first."""
    if isinstance(estimator, LogisticRegression):
        return estimator.fit(train)
    chosen = VectorSlicer(inputCol="features", outputCol=SPLIT_FEATURES, indices=split_slots(train))
    trees = estimator.copy({estimator.featuresCol: SPLIT_FEATURES}).fit(chosen.transform(train).drop("features"))
    return PipelineModel([chosen, trees])


def stages_of(model) -> list:
    """The stages of a model made by ``fit``; the classifier is the last."""
    return model.stages if isinstance(model, PipelineModel) else [model]


def slots_used(model: PipelineModel, width: int) -> list[int]:
    """For each feature of a saved pipeline's classifier, its slot in the whole vector of ``width`` slots."""
    before = model.stages[-2]
    return before.getIndices() if isinstance(before, VectorSlicer) else list(range(width))


class Fit:
    """A fitted model with its fit start (UTC) and fit seconds."""

    def __init__(self, name, model, started_at, seconds):
        self.name, self.model, self.started_at, self.seconds = name, model, started_at, seconds


def timed_fit(name: str, estimator, train: DataFrame) -> Fit:
    started = datetime.now(timezone.utc)
    t0 = time.perf_counter()
    model = fit(estimator, train)
    return Fit(name, model, started, max(time.perf_counter() - t0, 1e-9))


def score_pairs(model, rows: DataFrame, name: str, keep=()) -> DataFrame:
    """(model_name, label, score, predicted) of a fitted model on ``rows``."""
    scored = model.transform(rows)
    return scored.select(
        F.lit(name).alias("model_name"), *keep, "label",
        vector_to_array("probability")[1].alias("score"),
        F.col("prediction").alias("predicted"),
    )


def holdout_quality(pairs: DataFrame) -> DataFrame:
    """(model_name, accuracy, auc): share of correct predictions and exact
    ROC area of the leave probability."""
    acc = pairs.groupBy("model_name").agg(
        F.avg(prediction_matches("predicted", "label")).alias("accuracy"))
    auc = M.area_columns(M.score_points(pairs)).select("model_name", F.col("auc_roc").alias("auc"))
    return acc.join(auc, "model_name", "left")


def top_importances(model: PipelineModel, name: str, slots: list[tuple], spark, top_n: int = 15) -> DataFrame:
    """The ``top_n`` largest importances (ties to the lower slot), named by
    slot, with each one's share of the listed sum."""
    values = [0.0] * len(slots)
    for slot, value in zip(slots_used(model, len(slots)), model.stages[-1].featureImportances.toArray().tolist()):
        values[slot] = value
    ranked = sorted(range(len(values)), key=lambda i: (-values[i], i))[:top_n]
    listed = sum(values[i] for i in ranked)
    rows = [(name, r + 1, i, float(values[i]), float(values[i] / listed) if listed else 0.0)
            for r, i in enumerate(ranked)]
    top = spark.createDataFrame(rows, "model_name string, rank int, slot int, importance double, share double")
    names = spark.createDataFrame([slots[i] for i in ranked], "slot int, source_column string, level string")
    return top.join(names, "slot", "left").select(
        "model_name", "rank", "slot", "source_column", "level", "importance", "share")
