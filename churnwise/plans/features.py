"""Feature jobs: derived features, encoding reports and the train/test
feature tables that model training reads."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import EXPORT_COLUMNS, ID_COLUMN, TARGET_COLUMN, SplitSettings
from churnwise.operators import encoding as E
from churnwise.operators.features import DERIVED_COLUMNS
from churnwise.operators.preparation import CustomerPreparer
from churnwise.plans.cleaning import CLEANED_EXPORT_SQL as _CLEANED_SQL
from churnwise.plans.cleaning import cleaned_export, stored_cleaned
from churnwise.sources import sinks
from churnwise.sources.workspace import Workspace, ensure_checkpoint_dir

# DuckDB statement of the derived features over cleaned rows (a view "cleaned").
DERIVED_FEATURES_SQL = """
SELECT *,
  CASE WHEN tenure > 0 THEN MonthlyCharges / tenure ELSE MonthlyCharges END AS ChargesPerTenure,
  CASE WHEN MonthlyCharges > -1 THEN ln(1 + MonthlyCharges) END AS LogMonthlyCharges,
  CASE WHEN TotalCharges > -1 THEN ln(1 + TotalCharges) END AS LogTotalCharges,
  ((PhoneService IN ('Yes','DSL','Fiber optic'))::INT + (MultipleLines IN ('Yes','DSL','Fiber optic'))::INT
   + (InternetService IN ('Yes','DSL','Fiber optic'))::INT + (OnlineSecurity IN ('Yes','DSL','Fiber optic'))::INT
   + (OnlineBackup IN ('Yes','DSL','Fiber optic'))::INT + (DeviceProtection IN ('Yes','DSL','Fiber optic'))::INT
   + (TechSupport IN ('Yes','DSL','Fiber optic'))::INT + (StreamingTV IN ('Yes','DSL','Fiber optic'))::INT
   + (StreamingMovies IN ('Yes','DSL','Fiber optic'))::INT)::DOUBLE AS TotalServices,
  CASE WHEN tenure <= 12 THEN '0-1yr' WHEN tenure <= 24 THEN '1-2yr' WHEN tenure <= 48 THEN '2-4yr'
       WHEN tenure <= 72 THEN '4-6yr' ELSE '6+yr' END AS TenureGroup,
  CASE WHEN OnlineSecurity = 'Yes' OR OnlineBackup = 'Yes' OR TechSupport = 'Yes' THEN 1.0 ELSE 0.0 END AS HasPremiumServices,
  CASE WHEN MonthlyCharges > 0 AND tenure > 0 THEN TotalCharges / (MonthlyCharges * tenure) ELSE 1.0 END AS ChargeRatio,
  CASE WHEN MonthlyCharges > 70 THEN 1.0 ELSE 0.0 END AS IsHighValue
FROM cleaned
"""

# DuckDB statement of the level numbering over derived rows (a view "derived").
LEVEL_INDEX_SQL = """
WITH long AS (
  {unpivot}
), counts AS (
  SELECT column_name, level, count(*) AS frequency FROM long WHERE level IS NOT NULL GROUP BY ALL
)
SELECT column_name, level, frequency,
       (row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, level ASC) - 1)::INT AS index
FROM counts
"""
CATEGORICAL = (
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod", "TenureGroup",
)
LEVEL_INDEX_SQL = LEVEL_INDEX_SQL.replace("{unpivot}", "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level FROM derived" for c in CATEGORICAL))

FEATURE_COLUMNS = ("customerID", "split", "features", "label", "Churn")


def enriched(df: DataFrame) -> DataFrame:
    """Cleaned rows plus the eight derived features, in export order."""
    return CustomerPreparer().transform(df).select(*EXPORT_COLUMNS, *DERIVED_COLUMNS)


def derived_features(spark: SparkSession, tables: str) -> DataFrame:
    return enriched(cleaned_export(spark, tables))


def _one_feature(spark, tables, *cols):
    return derived_features(spark, tables).select(ID_COLUMN, *cols)


def charges_per_tenure(spark: SparkSession, tables: str) -> DataFrame:
    return _one_feature(spark, tables, "tenure", "MonthlyCharges", "ChargesPerTenure")


def log_charges(spark: SparkSession, tables: str) -> DataFrame:
    return _one_feature(spark, tables, "LogMonthlyCharges", "LogTotalCharges")


def service_count(spark: SparkSession, tables: str) -> DataFrame:
    return _one_feature(spark, tables, "TotalServices")


def tenure_group(spark: SparkSession, tables: str) -> DataFrame:
    return _one_feature(spark, tables, "tenure", "TenureGroup")


def premium_flag(spark: SparkSession, tables: str) -> DataFrame:
    return _one_feature(spark, tables, "HasPremiumServices")


def charge_ratio(spark: SparkSession, tables: str) -> DataFrame:
    return _one_feature(spark, tables, "ChargeRatio")


def high_value_flag(spark: SparkSession, tables: str) -> DataFrame:
    return _one_feature(spark, tables, "IsHighValue")


# ---- encoding over all enriched rows --------------------------------------------

def column_roles(spark: SparkSession, tables: str) -> DataFrame:
    return E.roles_frame(spark, derived_features(spark, tables))


def string_index(spark: SparkSession, tables: str) -> DataFrame:
    df = derived_features(spark, tables)
    cats, _ = E.split_roles(df)
    return E.level_frequencies(df, cats)


def _all_rows_encoding(spark, tables):
    rows = _kept(derived_features(spark, tables))
    return rows, E.LevelEncoding(rows)


def _kept(rows: DataFrame) -> DataFrame:
    """rows computed once: spreads, levels and encoding each go over all of them."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def one_hot(spark: SparkSession, tables: str) -> DataFrame:
    rows, enc = _all_rows_encoding(spark, tables)
    return enc.positions(rows)


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    rows, enc = _all_rows_encoding(spark, tables)
    return enc.dense(rows, (ID_COLUMN,))


def standard_scale(spark: SparkSession, tables: str) -> DataFrame:
    rows, enc = _all_rows_encoding(spark, tables)
    return enc.dense(rows, (ID_COLUMN,), scaled=True).withColumnRenamed("features", "scaled")


def feature_names(spark: SparkSession, tables: str) -> DataFrame:
    _, enc = _all_rows_encoding(spark, tables)
    return enc.slots().drop("spread")


# ---- labels and splits ------------------------------------------------------------

def encode_label(spark: SparkSession, tables: str) -> DataFrame:
    return E.encode_label(cleaned_export(spark, tables)).select(ID_COLUMN, TARGET_COLUMN, "label")


def labelled_rows(cleaned: DataFrame, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Cleaned rows with a known label, each assigned to train or test."""
    labelled = E.encode_label(cleaned).filter(F.col("label").isNotNull())
    return E.assign_split(labelled, settings, columns=EXPORT_COLUMNS)


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    return labelled_rows(cleaned_export(spark, tables)).select(ID_COLUMN, "label", "split")


def stratified_split(spark: SparkSession, tables: str, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Labelled customers in train and test with the same share of leavers in both."""
    labelled = E.encode_label(cleaned_export(spark, tables)).filter(F.col("label").isNotNull())
    # A row's content goes into the draw; only its digest travels through the sort.
    rows = labelled.select(ID_COLUMN, "label", F.xxhash64(*EXPORT_COLUMNS).alias("content"))
    return E.assign_stratified_split(rows, settings).select(ID_COLUMN, "label", "split")


def split_summary(spark: SparkSession, tables: str) -> DataFrame:
    return E.split_summary(labelled_rows(cleaned_export(spark, tables)))


# ---- feature tables -----------------------------------------------------------------

def build_feature_tables(spark: SparkSession, tables: str, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Labelled cleaned rows to scaled feature vectors, split into train and
    test.  Writes the feature tables (partitioned by split, filled slots only)
    and the slots with their names and spreads; returns the stored feature rows."""
    ws = Workspace(spark, tables)
    store_features(spark, labelled_rows(stored_cleaned(spark, tables), settings), ws)
    return sinks.read_feature_table(spark, ws.features, FEATURE_COLUMNS, as_vectors=False)


def store_features(spark: SparkSession, rows: DataFrame, ws: Workspace) -> None:
    """Write the slots and the feature rows of labelled rows with their split."""
    slots, features = encoded_rows(rows)
    sinks.write_and_read(spark, slots, ws.slot_names)
    sinks.write_feature_table(features, ws.features)


def encoded_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The slots learned from labelled rows with their split (levels over all of
    them, spreads over the train rows), and the feature rows they give."""
    prepared = _kept(_enrich_keep(rows))
    enc = E.LevelEncoding(prepared, "split = 'train'", others=("label", "split"))
    return enc.slots(), enc.sparse(prepared, (ID_COLUMN, "split", "label", TARGET_COLUMN)).select(*FEATURE_COLUMNS)


def preparation_of(slots: DataFrame, rows: DataFrame) -> PipelineModel:
    """The pipeline that gives customer rows, cleaned or not, the features of a slot table."""
    return PipelineModel([CustomerPreparer(), *E.preparation_stages(slots, enriched(rows))])


def _enrich_keep(rows: DataFrame) -> DataFrame:
    """Enriched rows that keep their label and split."""
    return CustomerPreparer().transform(rows).select(*EXPORT_COLUMNS, *DERIVED_COLUMNS, "label", "split")


def stored_feature_tables(spark: SparkSession, tables: str) -> None:
    """Build the feature tables unless this workspace already holds them."""
    ws = Workspace(spark, tables)
    if not (sinks.exists(spark, ws.features) and sinks.exists(spark, ws.slot_names)):
        build_feature_tables(spark, tables)


def read_features(spark: SparkSession, tables: str, split: str | None = None) -> DataFrame:
    """The stored feature rows with vectors restored (model input)."""
    stored_feature_tables(spark, tables)
    df = sinks.read_feature_table(spark, Workspace(spark, tables).features, FEATURE_COLUMNS)
    return df if split is None else df.filter(F.col("split") == split)


def feature_table_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the feature tables, read them back as vectors, and return these
    as arrays, slot order and NaN kept."""
    build_feature_tables(spark, tables)
    path = Workspace(spark, tables).features
    return sinks.slot_arrays(sinks.read_feature_table(spark, path, FEATURE_COLUMNS), path)


# DuckDB statements over the raw export (cleaning included).
DERIVED_FEATURES_ON_EXPORT_SQL = "WITH cleaned AS (" + _CLEANED_SQL + ")" + DERIVED_FEATURES_SQL
LEVEL_INDEX_ON_EXPORT_SQL = (
    "WITH cleaned AS (" + _CLEANED_SQL + "), derived AS (" + DERIVED_FEATURES_SQL + ")"
    + LEVEL_INDEX_SQL.replace("WITH long AS", ", long AS", 1)
)

# DuckDB statements of the label and the class weights over cleaned rows.
ENCODE_LABEL_SQL = ("WITH cleaned AS (" + _CLEANED_SQL + ") SELECT customerID, Churn, CASE WHEN Churn = 'Yes' "
                    "THEN 1.0 WHEN Churn = 'No' THEN 0.0 END AS label FROM cleaned")
CLASS_WEIGHTS_SQL = "WITH l AS (" + ENCODE_LABEL_SQL + """), c AS (
  SELECT count(*) FILTER (WHERE label IS NOT NULL) AS n_rows, count(*) FILTER (WHERE label = 1) AS n_pos,
         count(*) FILTER (WHERE label = 0) AS n_neg FROM l)
SELECT n_rows, n_pos, n_neg,
       CASE WHEN n_neg > 0 THEN n_rows / (2.0 * n_neg) ELSE 1.0 END AS w_neg,
       CASE WHEN n_pos > 0 THEN n_rows / (2.0 * n_pos) ELSE 1.0 END AS w_pos
FROM c
"""
ROW_WEIGHTS_SQL = "WITH l AS (" + ENCODE_LABEL_SQL + "), w AS (" + CLASS_WEIGHTS_SQL + """)
SELECT customerID, label, CASE WHEN label = 1 THEN w.w_pos ELSE 1.0 END AS classWeight
FROM l, w WHERE label IS NOT NULL
"""
