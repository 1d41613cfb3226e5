"""Tables kept current by merging new records into a keyed state.

A merge writes the next version of the state to ``state/v=<n>``; the
highest complete version is the current table.  Source record ids already
merged are kept in ``merged_ids`` (one partition per version, replaced if a
version is retried), so rerunning a merge on the same input changes nothing.
Earlier versions stay in place for readers that started before the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.sinks import exists


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, folder: str, below: int | None = None) -> int | None:
    """Highest complete version of the state at ``folder`` (below ``below``
    when given)."""
    root, fs = _fs(spark, f"{folder}/state")
    if not fs.exists(root):
        return None
    versions = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and exists(spark, st.getPath().toString()):
            v = int(name[2:])
            if below is None or v < below:
                versions.append(v)
    return max(versions) if versions else None


def read_state(spark: SparkSession, folder: str) -> DataFrame | None:
    v = current_version(spark, folder)
    return None if v is None else spark.read.parquet(f"{folder}/state/v={v}")


def merge(spark: SparkSession, folder: str, records: DataFrame, record_id: str, key: str,
          to_state, combine) -> DataFrame:
    """Merge ``records`` into the table at ``folder``.

    ``to_state`` turns records into state-shaped rows (one per record) and
    ``combine`` aggregates state-shaped rows by ``key``; it must be
    associative, so old state plus new records combine in one grouped pass.
    Returns the new current state.
    """
    v = current_version(spark, folder)
    fresh = records
    if v is not None:
        seen = spark.read.parquet(f"{folder}/merged_ids").filter(F.col("version") <= v)
        fresh = records.join(seen.select(record_id), record_id, "left_anti")
    rows = to_state(fresh)
    if v is not None:
        rows = spark.read.parquet(f"{folder}/state/v={v}").unionByName(rows)
    state = combine(rows)
    nv = (v or 0) + 1
    (fresh.select(record_id).withColumn("version", F.lit(nv))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("version").parquet(f"{folder}/merged_ids"))
    state.write.mode("overwrite").parquet(f"{folder}/state/v={nv}")
    return spark.read.parquet(f"{folder}/state/v={nv}")
