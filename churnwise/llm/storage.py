"""Where intermediate results are kept, and how chosen rows are taken from a table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnwise.sources.workspace import ensure_checkpoint_dir, shared_root


def stored(df: DataFrame) -> DataFrame:
    """df computed once and kept in the shared folder, free of its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Tells rows apart that share an id but not a text; rows that repeat both share a key."""
    return F.concat_ws(":", F.col(id_col).cast("string"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))


def keep_rows(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs whose row_key is in keys.row_key, one for each key, with the columns of docs."""
    key, rank = "_kept_row_key", "_kept_row_rank"
    wanted = keys.select(F.col("row_key").alias(key))
    one = Window.partitionBy(key).orderBy(F.lit(0))
    return (docs.withColumn(key, row_key(id_col, text_col)).join(wanted, key, "left_semi")
            .withColumn(rank, F.row_number().over(one)).where(F.col(rank) == 1).select(*[f"`{c}`" for c in docs.columns]))


def written(df: DataFrame) -> DataFrame:
    """df written once as Parquet to a new place in the shared folder, for results too large to keep uncompressed."""
    path = f"{shared_root(df.sparkSession)}/part-results-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
