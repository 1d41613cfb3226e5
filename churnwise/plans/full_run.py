"""The full training run: clean, featurise, split, train, evaluate, summarise."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import MODEL_ORDER, ModelSettings
from churnwise.plans.cleaning import clean_customer_export
from churnwise.plans.features import build_feature_tables
from churnwise.plans.model_reports import evaluate_saved_models
from churnwise.plans.training import train_churn_models
from churnwise.sources.workspace import Workspace

SUMMARY_SCHEMA = (
    "cleaned_records bigint, train_records bigint, test_records bigint, num_features int, "
    "models_trained int, total_time_sec double, best_model string"
)


def churn_model_training_run(spark: SparkSession, tables: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Run the cleaning, feature, training and evaluation jobs in order and
    return (and store) a one-row summary of the run."""
    t0 = time.perf_counter()
    cleaned = clean_customer_export(spark, tables)
    cleaned_records = cleaned.count()
    features = build_feature_tables(spark, tables)
    counts = {r["split"]: r["n"] for r in features.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    width = features.select(F.size("features").alias("w")).first()["w"]
    trained = train_churn_models(spark, tables, settings, MODEL_ORDER)
    models_trained = trained.count()
    evaluation = evaluate_saved_models(spark, tables)
    best = evaluation.filter("is_best").select("model_name").first()
    total = time.perf_counter() - t0
    summary = spark.createDataFrame(
        [(cleaned_records, counts.get("train", 0), counts.get("test", 0), int(width), int(models_trained),
          float(total), best["model_name"] if best else None)],
        SUMMARY_SCHEMA,
    )
    summary.write.mode("overwrite").json(Workspace(spark, tables).report("run_summary"))
    return summary
