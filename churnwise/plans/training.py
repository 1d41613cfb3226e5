"""Training jobs: fit the three churn models on the stored feature tables,
save each with its fitted data preparation, and keep a runs table.

Models live in the workspace under the job that made them and their names, so
a report on one job's models is the same whatever ran since; scoring uses the
models saved last.  The runs table is appended to, never rewritten, so the
scoring job can pick the best recorded run.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.scores import prediction_matches
from churnwise.config import MODEL_ORDER, ModelSettings
from churnwise.operators import training as TR
from churnwise.operators.preparation import FiniteFeatures
from churnwise.plans.cleaning import stored_cleaned
from churnwise.plans.features import labelled_rows, preparation_of, read_features, stored_feature_tables
from churnwise.sources.models import load_model, save_model
from churnwise.sources.sinks import saved_at
from churnwise.sources.workspace import Workspace, ensure_checkpoint_dir

#: Jobs that save models: with the given settings, with tuned ones, and on scored customers too.
TRAINING, TUNING, RETRAINING = JOBS = ("training", "tuning", "retraining")

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("training_time_sec", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("status", T.StringType()),
])



def estimator(name: str, settings: ModelSettings = ModelSettings()):
    if name == "logistic_regression":
        return TR.logistic(settings.logistic)
    if name == "random_forest":
        return TR.forest(settings.forest)
    if name == "gbt_classifier":
        return TR.boosting(settings.boosting)
    raise ValueError(f"unknown model {name!r}")


class TrainingInput:
    """All train and test feature rows (vectors restored, NaN slots 0.0),
    weighted for the logistic model by ``w_pos``, the class weight of leavers
    among all labelled customers; persisted across the fits and released
    afterwards."""

    def __init__(self, features: DataFrame, w_pos: float):
        ensure_checkpoint_dir(features.sparkSession)
        rows = FiniteFeatures().transform(features)
        train, test = (rows.filter(F.col("split") == split) for split in ("train", "test"))
        self.train = TR.add_row_weights(train, w_pos).persist(StorageLevel.MEMORY_AND_DISK)
        self.test = test.persist(StorageLevel.MEMORY_AND_DISK)
        self.train_rows = self.train.count()
        self.test.count()

    def release(self):
        self.train.unpersist()
        self.test.unpersist()


def stored_input(spark: SparkSession, tables: str) -> TrainingInput:
    """The stored feature tables as training input.  They hold every labelled
    customer, so the class weight comes from their labels."""
    features = read_features(spark, tables)
    return TrainingInput(features, TR.positive_weight(features))


def preparation(spark: SparkSession, tables: str) -> PipelineModel:
    """The data preparation that gives the stored feature tables."""
    stored_feature_tables(spark, tables)
    return preparation_of(spark.read.parquet(Workspace(spark, tables).slot_names), stored_cleaned(spark, tables))


def fit_one(spark: SparkSession, tables: str, name: str, data: TrainingInput,
            settings: ModelSettings = ModelSettings()) -> TR.Fit:
    return TR.timed_fit(name, estimator(name, settings), data.train)


def holdout(fits, data: TrainingInput) -> DataFrame:
    pairs = None
    for fit in fits:
        p = TR.score_pairs(fit.model, data.test, fit.name)
        pairs = p if pairs is None else pairs.unionByName(p)
    return TR.holdout_quality(pairs)


def train_churn_models(spark: SparkSession, tables: str, settings: ModelSettings = ModelSettings(),
                       names=MODEL_ORDER) -> DataFrame:
    """Fit the models in turn, save each with its data preparation under its
    name, append one record per model to the runs table, and return
    (model_name, training_time_sec, accuracy, auc) of this run."""
    records = _train_and_record(spark, tables, settings, names)
    return records.select("model_name", "training_time_sec", "accuracy", "auc")


def _train_and_record(spark, tables, settings, names) -> DataFrame:
    data = stored_input(spark, tables)
    try:
        return save_and_record(spark, tables, data, [fit_one(spark, tables, name, data, settings) for name in names])
    finally:
        data.release()


def save_and_record(spark: SparkSession, tables: str, data: TrainingInput, fits: list[TR.Fit],
                    prep: PipelineModel | None = None, job: str = TRAINING) -> DataFrame:
    """Save each fitted model with its data preparation (by default that of the
    stored feature tables), replacing the job's earlier one of its name, append
    one record per model to the runs table, and return these records."""
    ws = Workspace(spark, tables)
    prep = prep or preparation(spark, tables)
    quality = {r["model_name"]: r for r in holdout(fits, data).collect()}
    base = time.time_ns() // 1000
    rows = []
    for i, fit in enumerate(fits):
        save_model(PipelineModel([*prep.stages, FiniteFeatures(), *TR.stages_of(fit.model)]), ws.model(fit.name, job))
        q = quality[fit.name]
        rows.append((base + i, fit.name, fit.started_at, float(fit.seconds),
                     q["accuracy"], q["auc"], data.train_rows, "succeeded"))
    records = spark.createDataFrame(rows, RUNS_SCHEMA)
    records.write.mode("append").parquet(ws.runs)
    ids = [r[0] for r in rows]
    return spark.read.parquet(ws.runs).filter(F.col("run_id").isin(ids))


def record_training_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Train the three models and return the records this run appended."""
    records = _train_and_record(spark, tables, ModelSettings(), MODEL_ORDER)
    return records.select("model_name", "trained_at", "training_time_sec", "accuracy", "auc")


def runs_table(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(RUNS_SCHEMA).parquet(Workspace(spark, tables).runs)


def ensure_trained(spark: SparkSession, tables: str, job: str | None = None, names=MODEL_ORDER) -> None:
    """Train and save those of the models that this workspace does not hold yet,
    from the given job or from any.  They become the latest ones."""
    missing = [name for name in names if saved_model_path(spark, tables, name, job) is None]
    if missing:
        _train_and_record(spark, tables, ModelSettings(), missing)


def saved_model_path(spark: SparkSession, tables: str, name: str, job: str | None = None) -> str | None:
    """Where a job saved a model; without a job, where the latest one of the name is."""
    paths = [Workspace(spark, tables).model(name, j) for j in ([job] if job else JOBS)]
    saved = [(at, path) for path in paths if (at := saved_at(spark, path)) is not None]
    return max(saved)[1] if saved else None


def saved_models(spark: SparkSession, tables: str, names=MODEL_ORDER, job: str | None = None) -> dict:
    """{name: PipelineModel} for the names with a saved model; others skipped."""
    paths = {name: saved_model_path(spark, tables, name, job) for name in names}
    return {name: load_model(spark, path) for name, path in paths.items() if path}


def test_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned labelled rows of the test split (input of a full pipeline)."""
    return labelled_rows(stored_cleaned(spark, tables)).filter(F.col("split") == "test")


# ---- single-model training reports ------------------------------------------------

def _single(spark, tables, name, settings=ModelSettings()):
    data = stored_input(spark, tables)
    try:
        fit = fit_one(spark, tables, name, data, settings)
        quality = holdout([fit], data).first()
        extra = {}
        if name == "logistic_regression":
            train_pairs = TR.score_pairs(fit.model, data.train, name)
            extra["iterations"] = int(fit.model.summary.totalIterations)
            extra["training_accuracy"] = float(
                train_pairs.agg(F.avg(prediction_matches("predicted", "label"))).first()[0])
    finally:
        data.release()
    return fit, quality, extra


def train_logistic(spark: SparkSession, tables: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    fit, q, extra = _single(spark, tables, "logistic_regression", settings)
    return spark.createDataFrame(
        [("logistic_regression", extra["iterations"], extra["training_accuracy"], q["accuracy"], q["auc"])],
        "model_name string, iterations int, training_accuracy double, holdout_accuracy double, holdout_auc double",
    )


def train_random_forest(spark: SparkSession, tables: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    fit, q, _ = _single(spark, tables, "random_forest", settings)
    return spark.createDataFrame(
        [("random_forest", int(TR.stages_of(fit.model)[-1].getNumTrees), q["accuracy"], q["auc"])],
        "model_name string, num_trees int, holdout_accuracy double, holdout_auc double",
    )


def train_gbt(spark: SparkSession, tables: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    fit, q, _ = _single(spark, tables, "gbt_classifier", settings)
    return spark.createDataFrame(
        [("gbt_classifier", int(TR.stages_of(fit.model)[-1].getNumTrees), q["accuracy"], q["auc"])],
        "model_name string, rounds int, holdout_accuracy double, holdout_auc double",
    )


# ---- weights ------------------------------------------------------------------------

def _labelled(spark: SparkSession, tables: str) -> DataFrame:
    from churnwise.operators.encoding import encode_label
    from churnwise.plans.cleaning import cleaned_export
    return encode_label(cleaned_export(spark, tables)).filter(F.col("label").isNotNull())


def class_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Balanced class weights over the labelled cleaned rows."""
    return TR.class_weights(_labelled(spark, tables))


def row_weights(spark: SparkSession, tables: str) -> DataFrame:
    labelled = _labelled(spark, tables)
    return TR.add_row_weights(labelled, TR.positive_weight(labelled)).select("customerID", "label", TR.WEIGHT)
