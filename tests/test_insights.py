import math

import pytest
from pyspark.sql import functions as F

from churnwise.operators import drift
from churnwise.plans import  training
from churnwise.config import BoostingSettings, ForestSettings, ModelSettings
from churnwise.sources import sinks

SMALL = ModelSettings(forest=ForestSettings(num_trees=5, max_depth=4), boosting=BoostingSettings(max_iter=3, max_depth=3))


@pytest.fixture(scope="module")
def trained(spark, sf001):
    training.train_churn_models(spark, sf001, SMALL)
    return sf001


def test_drift_of_equal_and_of_separate_values(spark):
    def counts(values, kind):
        return drift.value_counts(spark.createDataFrame([(1, v) for v in values], f"g int, v {kind}"), {"v": F.col("v")}, ("g",))

    def reference(values, kind):
        return counts(values, kind).drop("g")

    texts, numbers = ["a", "a", "b", None], [1.25, 1.5, -3.0, math.nan, None]
    assert drift.text_drift(counts(texts, "string"), reference(texts * 3, "string"), ("g",)).first().drift == 0
    assert drift.text_drift(counts(texts, "string"), reference(["c"], "string"), ("g",)).first().drift == 1
    assert drift.text_drift(counts(texts, "string"), reference([None], "string"), ("g",)).count() == 0
    assert drift.number_drift(counts(numbers, "double"), reference(numbers * 3, "double"), ("g",)).first().drift == 0
    # All reference values lie between two current ones.
    row = drift.number_drift(counts([1.0, 9.0], "double"), reference([5.0, 5.5], "double"), ("g",)).first()
    assert (row.n_values, row.drift) == (2, 0.5)
    assert drift.number_drift(counts(numbers, "double"), reference([None], "double"), ("g",)).count() == 0


def test_csv_keeps_nulls_apart_from_empty_text(spark, tmp_path):
    rows = spark.createDataFrame([("a", ""), ("b", None), ("", " x "), (None, 'q"\n,\\')], "k string, v string")
    sinks.write_csv(rows, str(tmp_path / "rows"))
    back = sinks.read_csv(spark, str(tmp_path / "rows"), rows.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))
