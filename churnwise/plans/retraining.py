"""Training on the customer export together with customers scored since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import EXPORT_COLUMNS, MODEL_ORDER, ModelSettings
from churnwise.operators import training as TR
from churnwise.operators.cleaning import trim_text_columns
from churnwise.plans.cleaning import stored_cleaned
from churnwise.plans.comparisons import outcome_training_rows
from churnwise.plans.features import FEATURE_COLUMNS, encoded_rows, labelled_rows, preparation_of
from churnwise.plans.training import RETRAINING, TrainingInput, estimator, save_and_record
from churnwise.sources import sinks
from churnwise.sources.workspace import Workspace


def retrain_on_outcomes(spark: SparkSession, tables: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Train the three models on the labelled export and on all scored
    customers whose outcome is known.

    Categories and scales are learned anew.  The models replace the saved ones,
    each with its data preparation and its training record.  Returns their
    quality on the new test split and the number of labelled rows of each origin."""
    ws = Workspace(spark, tables)
    scored = trim_text_columns(outcome_training_rows(spark, tables)).select(*EXPORT_COLUMNS, F.lit(True).alias("scored"))
    rows = stored_cleaned(spark, tables).select(*EXPORT_COLUMNS, F.lit(False).alias("scored")).unionByName(scored)
    rows = sinks.write_and_read(spark, labelled_rows(rows), ws.path("retraining_rows"))
    counts = rows.agg(F.count_if(~F.col("scored")).alias("export_rows"), F.count_if("scored").alias("outcome_rows")).first()
    slots, features = encoded_rows(rows.drop("scored"))
    sinks.write_feature_table(features, ws.path("retraining_features"))
    data = TrainingInput(sinks.read_feature_table(spark, ws.path("retraining_features"), FEATURE_COLUMNS), TR.positive_weight(rows))
    try:
        fits = [TR.timed_fit(name, estimator(name, settings), data.train) for name in MODEL_ORDER]
        records = save_and_record(spark, tables, data, fits, preparation_of(slots, rows), RETRAINING)
    finally:
        data.release()
    return records.select("model_name", F.lit(counts["export_rows"]).cast("long").alias("export_rows"),
                          F.lit(counts["outcome_rows"]).cast("long").alias("outcome_rows"), "accuracy", "auc")
