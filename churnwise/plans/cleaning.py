"""Cleaning and profiling jobs over the labelled customer export.

Every job takes the Spark session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnwise.config import EXPORT_COLUMNS, ID_COLUMN
from churnwise.operators import cleaning as C
from churnwise.operators import profiling as P
from churnwise.sources import sinks
from churnwise.sources.schemas import CUSTOMER_EXPORT
from churnwise.sources.tables import read_customer_export
from churnwise.sources.workspace import Workspace

# DuckDB statement of the cleaned export, used as an independent check.
CLEANED_EXPORT_SQL = """
WITH coerced AS (
  SELECT * REPLACE (TRY_CAST(regexp_replace(TotalCharges, '\\s', '', 'g') AS DOUBLE) AS TotalCharges)
  FROM telco_churn
), filled AS (
  SELECT customerID,
         coalesce(gender, 'Unknown') AS gender,
         coalesce(SeniorCitizen, 0) AS SeniorCitizen,
         coalesce(Partner, 'Unknown') AS Partner,
         coalesce(Dependents, 'Unknown') AS Dependents,
         coalesce(tenure, 0) AS tenure,
         coalesce(PhoneService, 'Unknown') AS PhoneService,
         coalesce(MultipleLines, 'Unknown') AS MultipleLines,
         coalesce(InternetService, 'Unknown') AS InternetService,
         coalesce(OnlineSecurity, 'Unknown') AS OnlineSecurity,
         coalesce(OnlineBackup, 'Unknown') AS OnlineBackup,
         coalesce(DeviceProtection, 'Unknown') AS DeviceProtection,
         coalesce(TechSupport, 'Unknown') AS TechSupport,
         coalesce(StreamingTV, 'Unknown') AS StreamingTV,
         coalesce(StreamingMovies, 'Unknown') AS StreamingMovies,
         coalesce(Contract, 'Unknown') AS Contract,
         coalesce(PaperlessBilling, 'Unknown') AS PaperlessBilling,
         coalesce(PaymentMethod, 'Unknown') AS PaymentMethod,
         CASE WHEN MonthlyCharges IS NULL OR isnan(MonthlyCharges) THEN 0.0 ELSE MonthlyCharges END AS MonthlyCharges,
         CASE WHEN coalesce(TotalCharges, MonthlyCharges) IS NULL OR isnan(coalesce(TotalCharges, MonthlyCharges)) THEN 0.0
              ELSE coalesce(TotalCharges, MonthlyCharges) END AS TotalCharges,
         Churn
  FROM coerced
), distinct_rows AS (
  SELECT DISTINCT * FROM filled
)
SELECT {trimmed_all}
FROM distinct_rows
"""

_TEXT = ("gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
         "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
         "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod")
CLEANED_EXPORT_SQL = CLEANED_EXPORT_SQL.replace("{trimmed_all}", ",\n       ".join(
    f"regexp_replace(regexp_replace({c}, '^ +', ''), ' +$', '') AS {c}" if c in _TEXT + ("customerID", "Churn")
    else c for c in EXPORT_COLUMNS))

# DuckDB statement of the total-charges coercion.
TOTAL_CHARGES_AS_NUMBER_SQL = """
SELECT customerID, TRY_CAST(regexp_replace(TotalCharges, '\\s', '', 'g') AS DOUBLE) AS TotalCharges
FROM telco_churn
"""

# DuckDB statement of rows per stored target value.
TARGET_VALUE_COUNTS_SQL = """
SELECT Churn, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM telco_churn) AS pct
FROM telco_churn GROUP BY Churn
"""


# DuckDB statement of the missing-value report over the raw export.
MISSING_REPORT_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c == "MonthlyCharges" else "")
    + f") AS missing, 100.0 * count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c == "MonthlyCharges" else "")
    + ") / count(*) AS pct FROM telco_churn" for c in EXPORT_COLUMNS
) + ") WHERE missing > 0"

# DuckDB statement of the size and first ids of the raw export.
TABLE_PREVIEW_SQL = """
SELECT (SELECT count(*) FROM telco_churn) AS row_count, 21 AS column_count,
       (SELECT list(customerID ORDER BY customerID) FROM
          (SELECT customerID FROM telco_churn ORDER BY customerID LIMIT 5)) AS first_ids
"""

# DuckDB statements over the cleaned export.
NUMERIC_SUMMARY_SQL = "WITH cleaned AS (" + CLEANED_EXPORT_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM cleaned"
    for c in ("tenure", "MonthlyCharges", "TotalCharges"))

VALIDATION_REPORT_SQL = "WITH cleaned AS (" + CLEANED_EXPORT_SQL + """)
SELECT list_sort(list(DISTINCT Churn) FILTER (WHERE Churn IS NOT NULL)) AS target_values,
       count(*) FILTER (WHERE MonthlyCharges < 0) AS negative_monthly,
       min(tenure) AS tenure_min, max(tenure) AS tenure_max, count(*) AS row_count
FROM cleaned
"""


def raw_export(spark: SparkSession, tables: str) -> DataFrame:
    return read_customer_export(spark, tables)


def filled_export(spark: SparkSession, tables: str) -> DataFrame:
    """Coerced and filled, before de-duplication and trimming."""
    df = raw_export(spark, tables)
    return C.fill_nulls_by_type(C.fill_total_from_monthly(C.coerce_total_charges(df)))


def cleaned_export(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned rows as a lazy plan (not stored)."""
    return C.clean_export(C.require_target(raw_export(spark, tables)))


# ---- queries over the raw export -------------------------------------------------

def read_export(spark: SparkSession, tables: str) -> DataFrame:
    """The export with its declared 21-column schema, every value as stored."""
    return raw_export(spark, tables)


def coerce_total_charges(spark: SparkSession, tables: str) -> DataFrame:
    df = C.coerce_total_charges(raw_export(spark, tables))
    return df.select(ID_COLUMN, "TotalCharges")


def fill_total_from_monthly(spark: SparkSession, tables: str) -> DataFrame:
    df = C.fill_total_from_monthly(C.coerce_total_charges(raw_export(spark, tables)))
    return df.select(ID_COLUMN, "MonthlyCharges", "TotalCharges")


def fill_nulls_by_type(spark: SparkSession, tables: str) -> DataFrame:
    return filled_export(spark, tables)


def drop_duplicate_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The filled export without exact copies; the rows before, after and removed are stored as a report."""
    filled = filled_export(spark, tables)
    C.duplicate_audit(filled).write.mode("overwrite").json(Workspace(spark, tables).report("duplicate_rows"))
    return C.drop_duplicate_rows(filled)


def duplicate_audit(spark: SparkSession, tables: str) -> DataFrame:
    return C.duplicate_audit(filled_export(spark, tables))


def trim_text_columns(spark: SparkSession, tables: str) -> DataFrame:
    return C.trim_text_columns(raw_export(spark, tables))


def cast_columns(spark: SparkSession, tables: str) -> DataFrame:
    df = C.cast_columns(raw_export(spark, tables))
    return df.select(ID_COLUMN, "SeniorCitizen", "MonthlyCharges", "TotalCharges")


def table_preview(spark: SparkSession, tables: str) -> DataFrame:
    return P.table_preview(raw_export(spark, tables))


def class_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return P.class_distribution(raw_export(spark, tables))


def missing_report(spark: SparkSession, tables: str) -> DataFrame:
    return P.missing_report(raw_export(spark, tables))


def approx_median(spark: SparkSession, tables: str) -> DataFrame:
    return P.approx_median(raw_export(spark, tables))


def numeric_summary(spark: SparkSession, tables: str) -> DataFrame:
    return P.numeric_summary(cleaned_export(spark, tables))


def validation_report(spark: SparkSession, tables: str) -> DataFrame:
    return P.validation_report(cleaned_export(spark, tables))


# ---- stored cleaned table --------------------------------------------------------

def write_cleaned_table(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write the cleaned rows to ``folder`` (by default the workspace's
    ``cleaned_table``) from many writers, replacing what was there, and
    return the table read back."""
    target = folder or Workspace(spark, tables).path("cleaned_table")
    return sinks.write_and_read(spark, cleaned_export(spark, tables), target)


def clean_customer_export(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaning job: profile the raw rows, clean them, audit duplicates,
    validate, and store the cleaned table (replacing the earlier one).

    Reports land beside the cleaned table under ``reports/``.  Returns the
    cleaned rows read back from storage, so later stages start from a short
    lineage.
    """
    return clean_and_store(spark, raw_export(spark, tables), Workspace(spark, tables))


def clean_and_store(spark: SparkSession, raw: DataFrame, ws: Workspace) -> DataFrame:
    """Clean raw customer rows from any source into a workspace, with all reports."""
    raw = C.require_target(raw)
    sinks.write_report(P.table_preview(raw), ws.report("preview"))
    sinks.write_report(P.class_distribution(raw), ws.report("class_distribution"))
    sinks.write_report(P.missing_report(raw), ws.report("missing_values"))
    filled = C.fill_nulls_by_type(C.fill_total_from_monthly(C.coerce_total_charges(raw)))
    cleaned = C.cast_columns(C.trim_text_columns(C.drop_duplicate_rows(filled)))
    stored = sinks.write_and_read(spark, cleaned.select(*EXPORT_COLUMNS), ws.cleaned)
    before = raw.count()
    after = stored.count()
    audit = spark.createDataFrame(
        [(before, after, before - after)], "rows_before bigint, rows_after bigint, rows_removed bigint"
    )
    sinks.write_report(audit, ws.report("duplicate_audit"))
    sinks.write_report(P.validation_report(stored), ws.report("validation"))
    return stored


CLEANED_SCHEMA = T.StructType([
    T.StructField(f.name, T.DoubleType() if f.name == "TotalCharges" else f.dataType, True)
    for f in CUSTOMER_EXPORT.fields
])


def csv_sink(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Store the cleaned table as CSV with a header (parallel writers,
    replacing the folder) and return it read back with its schema."""
    target = folder or Workspace(spark, tables).path("cleaned_csv")
    sinks.write_csv(cleaned_export(spark, tables), target)
    return sinks.read_csv(spark, target, CLEANED_SCHEMA)


def csv_scan(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Read the stored cleaned CSV with its declared schema (stored first
    when absent); values that do not fit their columns are errors."""
    target = folder or Workspace(spark, tables).path("cleaned_csv")
    if not sinks.exists(spark, target):
        return csv_sink(spark, tables, target)
    return sinks.read_csv(spark, target, CLEANED_SCHEMA)


def stored_cleaned(spark: SparkSession, tables: str) -> DataFrame:
    """The stored cleaned table, built first when it is not there yet."""
    ws = Workspace(spark, tables)
    if sinks.exists(spark, ws.cleaned):
        return spark.read.parquet(ws.cleaned)
    return clean_customer_export(spark, tables)
