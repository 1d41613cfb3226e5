"""Where jobs keep what they write: cleaned tables, feature tables, models,
run records, reports and stream progress.

The root is the shared folder the cluster names in ``spark.checkpoint.dir``
(or ``spark.churnwise.workspace`` when set), so every executor sees it.  Only
a local-mode session without either setting gets a fresh temporary folder.
Each tables folder gets its own subfolder, so jobs over different inputs
never overwrite each other's outputs.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.churnwise.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {WORKSPACE_CONF}) to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="churnwise-")
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD checkpoints (used by long boosting runs) have a home."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/rdd-checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def _fingerprint(spark: SparkSession, folder: str) -> str:
    """The folder path plus name, size and modification time of each file of
    the customer export, so models and feature tables of a changed export never mix with
    earlier ones.  Other tables may grow (streams append to them) without
    moving the workspace."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/telco_churn.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [folder.rstrip("/")]
    if fs.exists(path):
        files = fs.listFiles(path, True)
        found = []
        while files.hasNext():
            st = files.next()
            found.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
        parts += sorted(found)
    return "|".join(parts)


class Workspace:
    """Output folders of the jobs run over one tables folder."""

    def __init__(self, spark: SparkSession, tables_folder: str):
        tag = hashlib.sha1(_fingerprint(spark, tables_folder).encode()).hexdigest()[:12]
        self.root = f"{shared_root(spark)}/churnwise/{tag}"
        self.tables_folder = tables_folder

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def cleaned(self) -> str:
        return self.path("cleaned")

    @property
    def features(self) -> str:
        return self.path("features")

    @property
    def slot_names(self) -> str:
        return self.path("slot_names")

    def model(self, name: str, job: str) -> str:
        return self.path("models", job, name)

    @property
    def runs(self) -> str:
        return self.path("training_runs")

    def report(self, name: str) -> str:
        return self.path("reports", name)

    @property
    def predictions(self) -> str:
        return self.path("predictions")

    @property
    def checked_requests(self) -> str:
        return self.path("checked_requests")

    @property
    def scoring_input(self) -> str:
        return f"{self.checked_requests}/is_valid=true"

    @property
    def quarantine(self) -> str:
        return f"{self.checked_requests}/is_valid=false"
