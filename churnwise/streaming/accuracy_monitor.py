"""The daily accuracy table, kept current as scores and outcomes stream in.

Both tables stream in their stored order as events of one query, grouped by
request.  The state store holds each request's scores and outcome records with
the batch that brought them, so a micro-batch looks up only the requests that it
touches.  What such a request counted before the batch is taken from its days
and what it counts now is added, however late an outcome or correction comes.

The monitor table holds counts per model and day.  Each batch writes its next
version from the version before it, so a batch that is run again after a stop
writes the same version again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.scores import leave_probability, prediction_matches, utc_date
from churnwise.plans import keyed_tables
from churnwise.sources.workspace import Workspace
from churnwise.streaming.sources import read_stream

MONITOR = ("model_name", "score_date", "n_predictions", "accuracy", "alert")
#: Requests are remembered for good, so they are kept on disk and not in the executors' memory.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
_KEY = ("model_name", "score_date")
_SCORE = ("prediction_id", "model_name", "score_date", "predicted")
_OUTCOME = ("recorded_at", "outcome_id", "actual")


def request_events(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(request_id, score, outcome): one successful score or one known outcome a row."""
    s = (scores.filter(leave_probability("probability").isNotNull())
         .select("request_id", "prediction_id", "model_name", utc_date("scored_at").alias("score_date"), F.col("prediction").alias("predicted"))
         .select("request_id", F.struct(*_SCORE).alias("score")))
    o = outcomes.filter(F.col("actual").isNotNull()).select("request_id", F.struct(*_OUTCOME).alias("outcome"))
    return s.unionByName(o, allowMissingColumns=True)


def known_requests(events: DataFrame) -> DataFrame:
    """Everything known of each request, each piece with the time of the batch that brought it, and the time of this batch."""
    def pieces(kind: str) -> Column:
        return F.collect_set(F.when(F.col(kind).isNotNull(), F.struct(F.col(kind).alias("of"), "arrived"))).alias(f"{kind}s")

    known = events.withColumn("arrived", F.current_timestamp()).groupBy("request_id").agg(pieces("score"), pieces("outcome"))
    return known.withColumn("now", F.current_timestamp())


def daily_changes(requests: DataFrame) -> DataFrame:
    """How this batch changes the counts of each model and day."""
    def counted(sign: int, taken) -> Column:
        def known(kind: str) -> Column:
            return F.array_distinct(F.transform(F.filter(f"{kind}s", taken), lambda piece: piece["of"]))

        label = F.array_max(known("outcome"))["actual"]
        rows = F.transform(known("score"), lambda s: F.struct(
            s["model_name"].alias("model_name"), s["score_date"].alias("score_date"), F.lit(sign).cast("long").alias("n_predictions"),
            (sign * prediction_matches(s["predicted"], label)).cast("long").alias("n_correct")))
        return F.when(label.isNotNull(), rows).otherwise(F.filter(rows, lambda _: F.lit(False)))

    before = counted(-1, lambda piece: piece["arrived"] != F.col("now"))
    after = counted(1, lambda piece: F.lit(True))
    return _summed(requests.select(F.inline(F.concat(before, after))))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_KEY).agg(F.sum("n_predictions").alias("n_predictions"), F.sum("n_correct").alias("n_correct"))


def update_monitor(spark: SparkSession, root: str, requests: DataFrame, batch_id: int, threshold: float = 0.80) -> None:
    """Write the next version of the monitor table and the alerts of this batch."""
    monitor, version = f"{root}/monitor", batch_id + 1
    counts = daily_changes(requests)
    earlier = keyed_tables.current_version(spark, monitor, below=version)
    if earlier is not None:
        counts = spark.read.parquet(f"{monitor}/state/v={earlier}").select(*counts.columns).unionByName(counts)
    accuracy = F.col("n_correct") / F.col("n_predictions")
    # One row for each model and day.
    current = _summed(counts).filter("n_predictions > 0").withColumn("accuracy", accuracy).withColumn("alert", F.col("accuracy") < threshold)
    current.coalesce(1).write.mode("overwrite").parquet(f"{monitor}/state/v={version}")
    (spark.read.parquet(f"{monitor}/state/v={version}").filter("alert").select(*MONITOR)
     .write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}"))


def start_monitor_stream(spark: SparkSession, tables: str, root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         threshold: float = 0.80):
    events = request_events(
        read_stream(spark, tables, "prediction_log", max_files_per_trigger),
        read_stream(spark, tables, "churn_outcomes", max_files_per_trigger),
    )
    writer = known_requests(events).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: update_monitor(spark, root, batch, batch_id, threshold)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A query takes its settings from the session when it starts.
    usual = {name: spark.conf.get(name) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)


def read_monitor(spark: SparkSession, root: str) -> DataFrame:
    v = keyed_tables.current_version(spark, f"{root}/monitor")
    if v is None:
        return spark.createDataFrame([], "model_name string, score_date date, n_predictions bigint, "
                                         "accuracy double, alert boolean")
    return spark.read.parquet(f"{root}/monitor/state/v={v}").select(*MONITOR)


def stream_accuracy_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Run the monitor stream over everything available and return the
    current daily accuracy table."""
    ws = Workspace(spark, tables)
    root = ws.path("streams", "accuracy")
    query = start_monitor_stream(spark, tables, root, ws.path("streams", "accuracy_checkpoint"))
    query.awaitTermination()
    return read_monitor(spark, root)
