"""Declared-schema scans of the input tables.

Each table is a Parquet file or folder named ``<name>.parquet`` inside a
tables folder.  The scan checks the stored schema against the declared one and
selects the declared columns in declared order, so Catalyst still prunes
columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources import schemas


class SchemaMismatch(ValueError):
    """A stored column is missing or has another type than declared."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared, name: str = "table") -> DataFrame:
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``name`` from ``folder`` with its declared schema.

    A missing path raises Spark's AnalysisException; a schema mismatch raises
    SchemaMismatch before any job runs.
    """
    declared = schemas.TABLES[name]
    df = spark.read.parquet(table_path(folder, name))
    return check_schema(df, declared, name)


def read_customer_export(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled customer export, every value as stored."""
    return read_table(spark, folder, "telco_churn")


def read_scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scoring_requests")


def read_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_log")


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "churn_outcomes")


def read_model_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_registry")
