"""Writers for tables, reports and feature tables.

Writes are parallel (one file per task) and replace the target folder; a
read-back returns the stored table, so later stages start from short lineage.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p.suffix("/_SUCCESS")) or fs.exists(p.suffix("/metadata")))


def saved_at(spark: SparkSession, model_path: str) -> int | None:
    """When a model was saved at model_path, or None."""
    if not exists(spark, model_path):
        return None
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{model_path}/metadata")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).getModificationTime()


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was ever written below path, complete or not."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark.catalog.refreshByPath(path)
    out = spark.read.parquet(path)
    if partition_by:
        out = out.select(*df.columns)
    return out


def write_split(df: DataFrame, path: str, flag: str) -> None:
    """One write that keeps the rows with a true and with a false ``flag`` in folders of their own."""
    df.write.mode("overwrite").partitionBy(flag).parquet(path)
    df.sparkSession.catalog.refreshByPath(path)


def read_split(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_split``; one without rows has no files, so the schema is declared."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_report(df: DataFrame, path: str) -> None:
    """Reports are small aggregates; stored as JSON for people to read."""
    df.write.mode("overwrite").json(path)


def write_feature_table(df: DataFrame, path: str, partition_by=("split",)) -> None:
    """Feature rows with vectors in sparse layout: arrays of the filled slots
    and their values, so the stored size follows what a row holds and not how
    many slots there are.  The table is partitioned by split."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    df.sparkSession.catalog.refreshByPath(path)


#: About as many slots as one task gives as arrays.
SLOTS_PER_TASK = 100_000_000


def slot_arrays(vectors: DataFrame, path: str, vector_col: str = "features") -> DataFrame:
    """The vectors read from a feature table at path as arrays of all slots.

    Stored vectors hold their filled slots only, so a part of a file that is
    small on disk can give very large arrays.  Rows are therefore dealt out by
    the number of their slots once that makes more tasks than there are cores."""
    spark = vectors.sparkSession
    slots = spark.read.parquet(path).agg(F.sum(F.col(f"{vector_col}.size").cast("long"))).first()[0] or 0
    tasks = -(-slots // SLOTS_PER_TASK)
    if tasks > spark.sparkContext.defaultParallelism:
        vectors = vectors.repartition(tasks)
    return vectors.withColumn(vector_col, vector_to_array(vector_col))


def read_feature_table(spark: SparkSession, path: str, columns, vector_col: str = "features", as_vectors: bool = True) -> DataFrame:
    """Read a feature table with its vectors restored, or as arrays of all
    slots (cached file listings of the path are dropped first, so a table
    replaced in this session is read afresh)."""
    spark.catalog.refreshByPath(path)
    stored = spark.read.parquet(path).schema
    schema = StructType([StructField(f.name, VectorUDT() if f.name == vector_col else f.dataType) for f in stored])
    df = spark.read.schema(schema).parquet(path).select(*columns)
    return df if as_vectors else slot_arrays(df, path, vector_col)


# CSV options that keep text exactly: no whitespace trimming, quoted empty
# strings stay empty strings, unquoted empty fields are nulls, values may span
# lines.
_CSV_TEXT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
}


# Files whose values span lines are read by one task each, so they stay small.
CSV_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header in files of bounded length, replacing the folder."""
    df.write.mode("overwrite").options(**_CSV_TEXT).option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of the CSV files at path, which must exist."""
    return spark.read.options(**_CSV_TEXT).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema, multi_line: bool = True) -> DataFrame:
    """CSV with a header and a declared schema; a value that does not fit its
    column is an error, not a null.

    With ``multi_line`` values may hold line breaks, and one task reads each
    file.  Without it, large files are read in parts by many tasks."""
    spark.catalog.refreshByPath(path)
    # A mark for nulls that no text holds: with the usual one, "", Spark reads quoted empty strings as nulls too.
    return spark.read.options(**_CSV_TEXT).option("multiLine", multi_line).option("nullValue", "\x01").option("mode", "FAILFAST").schema(schema).csv(path)
