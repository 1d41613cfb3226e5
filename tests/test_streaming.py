import datetime as dt
import os

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnwise.plans import monitoring as MJ
from churnwise.plans.scoring import batch_score_requests
from churnwise.sources.tables import read_table
from churnwise.streaming import accuracy_monitor as AM


def _parts(spark, source, name, parts, order_col):
    """The table cut into ``parts`` slices in stored order (rows unchanged)."""
    df = read_table(spark, source, name).withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    return [df.filter(F.col("_part") == i).drop("_part") for i in range(1, parts + 1)]


def _append(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_monitor_stream_equals_batch_after_restart(spark, sf001, tmp_path):
    tables = str(tmp_path / "tables")
    scores = _parts(spark, sf001, "prediction_log", 3, "scored_at")
    outcomes = _parts(spark, sf001, "churn_outcomes", 3, "recorded_at")
    root, ck = str(tmp_path / "mon"), str(tmp_path / "ck")
    for i in range(3):
        _append(scores[i], os.path.join(tables, "prediction_log.parquet"))
        _append(outcomes[i], os.path.join(tables, "churn_outcomes.parquet"))
        AM.start_monitor_stream(spark, tables, root, ck, max_files_per_trigger=1).awaitTermination()
    streamed = sorted(tuple(r) for r in AM.read_monitor(spark, root).collect())
    batch = sorted(tuple(r) for r in MJ.accuracy_monitor(spark, tables).select(*AM.MONITOR).collect())
    assert streamed == batch


def test_unreadable_stored_counts_are_an_error(spark, tmp_path):
    folder = tmp_path / "monitor" / "state" / "v=1"
    folder.mkdir(parents=True)
    (folder / "_SUCCESS").touch()
    (folder / "part-0.parquet").write_bytes(b"not a table: made up for the test")
    with pytest.raises(Exception):
        AM.read_monitor(spark, str(tmp_path)).count()


LOG = "prediction_id bigint, request_id bigint, customerID string, model_name string, run_id bigint, scored_at timestamp, probability array<double>, prediction double"
OUTCOMES = "outcome_id bigint, request_id bigint, customerID string, actual int, observed_at timestamp, recorded_at timestamp, source string"


def test_monitor_follows_late_outcomes_corrections_and_copies(spark, tmp_path):
    """Made up for the test: each step brings a few rows, and the counts must be those of all rows so far."""
    tables, root, ck = str(tmp_path / "tables"), str(tmp_path / "mon"), str(tmp_path / "ck")
    first, second = dt.datetime(2026, 3, 1, 12), dt.datetime(2026, 3, 2, 12)

    def score(i, request, day, leaves):
        return (i, request, "c", "m", 1, day, None if leaves is None else [1.0 - leaves, float(leaves)], None if leaves is None else float(leaves))

    def outcome(i, request, actual, hour):
        return (i, request, "c", actual, first, dt.datetime(2026, 6, 1, hour), "crm")

    steps = [
        ([score(1, 1, first, 1), score(2, 2, first, 0), score(3, 3, second, 1)], [outcome(1, 1, 1, 5)], [(1, 1.0)]),
        ([score(1, 1, first, 1), score(4, 4, second, None)], [outcome(2, 2, 1, 6), outcome(3, 4, 1, 6)], [(2, 0.5)]),
        ([score(5, 2, second, 1)], [outcome(4, 1, 0, 7), outcome(5, 1, None, 8), outcome(6, 3, 1, 1)], [(2, 0.0), (2, 1.0)]),
        ([score(6, 9, second, 1)], [outcome(7, 1, 1, 2)], [(2, 0.0), (2, 1.0)]),
    ]
    for log, outcomes, expected in steps:
        _append(spark.createDataFrame(log, LOG), os.path.join(tables, "prediction_log.parquet"))
        _append(spark.createDataFrame(outcomes, OUTCOMES), os.path.join(tables, "churn_outcomes.parquet"))
        AM.start_monitor_stream(spark, tables, root, ck).awaitTermination()
        rows = AM.read_monitor(spark, root).orderBy("score_date").collect()
        assert [(r.n_predictions, r.accuracy) for r in rows] == expected
        assert [r.alert for r in rows] == [a < 0.8 for _, a in expected]


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    events = spark.createDataFrame([(1, (1, "m", dt.date(2026, 3, 1), 1.0), None), (1, None, (dt.datetime(2026, 6, 1), 1, 1))],
                                   "request_id bigint, score struct<prediction_id:bigint,model_name:string,score_date:date,predicted:double>, "
                                   "outcome struct<recorded_at:timestamp,outcome_id:bigint,actual:int>")
    for _ in range(2):
        AM.update_monitor(spark, str(tmp_path), AM.known_requests(events), 0)
        assert [(r.n_predictions, r.accuracy) for r in AM.read_monitor(spark, str(tmp_path)).collect()] == [(1, 1.0)]


def test_monitor_keeps_its_requests_on_disk(spark, sf001, tmp_path):
    setting = "spark.sql.streaming.stateStore.providerClass"
    usual, ck = spark.conf.get(setting), tmp_path / "ck"
    AM.start_monitor_stream(spark, sf001, str(tmp_path / "mon"), str(ck)).awaitTermination()
    assert "RocksDBStateStoreProvider" in (ck / "offsets" / "0").read_text()
    assert spark.conf.get(setting) == usual
