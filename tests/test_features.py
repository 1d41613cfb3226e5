import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from churnwise.operators import encoding as E
from churnwise.plans import features as FT
from churnwise.sources import sinks
from churnwise.sources.schemas import CUSTOMER_EXPORT
from tests.oracle import assert_same

HAND_ROWS = [
    # tenure, monthly, total text, expected total, per-tenure, group, ratio, high value
    (0, 50.0, " ", 50.0, 50.0, "0-1yr", 1.0, 0.0),
    (12, 70.0, "840", 840.0, 5.833333, "0-1yr", 1.0, 0.0),
    (13, 70.01, "1 000.5", 1000.5, 5.385385, "1-2yr", 1.099294, 1.0),
    (24, 0.0, "10", 10.0, 0.0, "1-2yr", 1.0, 0.0),
    (48, 20.0, "480", 480.0, 0.416667, "2-4yr", 0.5, 0.0),
    (72, 90.0, "n/a", 90.0, 1.25, "4-6yr", 0.013889, 1.0),
    (73, -5.0, None, -5.0, -0.068493, "6+yr", 1.0, 0.0),
    (None, None, None, 0.0, 0.0, "0-1yr", 1.0, 0.0),
]


def _frame(spark, rows):
    names = [f.name for f in CUSTOMER_EXPORT.fields]
    out = []
    for i, (t, m, tot, *_rest) in enumerate(rows):
        r = dict.fromkeys(names)
        r.update(customerID=f"c{i}", tenure=t, MonthlyCharges=m, TotalCharges=tot, Churn="No")
        out.append(tuple(r[n] for n in names))
    return spark.createDataFrame(out, CUSTOMER_EXPORT)


def test_hand_sized_cleaning_and_features(spark):
    from churnwise.operators.cleaning import clean_export
    got = {r.customerID: r for r in FT.enriched(clean_export(_frame(spark, HAND_ROWS))).collect()}
    for i, (_, _, _, total, per, group, ratio, high) in enumerate(HAND_ROWS):
        r = got[f"c{i}"]
        assert math.isclose(r.TotalCharges, total)
        assert math.isclose(r.ChargesPerTenure, per, abs_tol=1e-6)
        assert r.TenureGroup == group
        assert math.isclose(r.ChargeRatio, ratio, abs_tol=1e-6)
        assert r.IsHighValue == high
    assert got["c6"].LogMonthlyCharges is None and got["c6"].LogTotalCharges is None


def test_service_count_and_premium_are_exact_text(spark):
    from churnwise.operators.features import add_derived_features
    df = spark.createDataFrame(
        [("a", "Yes", "yes", "Fiber optic", "Yes", 1, 10.0, 10.0),
         ("b", "Yes\t", "No", "Fiber optic", "No", 1, 10.0, 10.0)],
        "customerID string, PhoneService string, MultipleLines string, InternetService string, "
        "TechSupport string, tenure int, MonthlyCharges double, TotalCharges double")
    got = {r.customerID: r for r in add_derived_features(df).collect()}
    assert got["a"].TotalServices == 3.0 and got["a"].HasPremiumServices == 1.0
    assert got["b"].TotalServices == 0.0 and got["b"].HasPremiumServices == 0.0


def test_levels_by_frequency_then_code_point(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "x string")
    levels = {r.level: r["index"] for r in E.level_frequencies(df, ["x"]).collect()}
    assert levels == {"b": 0, "a": 1, "c": 2}
    indexer = E.fit_indexer(E.level_frequencies(df, ["x"]), ["x"])
    test = spark.createDataFrame([("a",), ("zzz",), (None,)], "x string")
    enc = E.fit_one_hot(indexer.transform(df), ["x"])
    out = enc.transform(indexer.transform(test)).select("x", vector_to_array("x__vec").alias("v")).collect()
    vec = {r.x: r.v for r in out}
    assert vec["a"] == [0.0, 1.0, 0.0] and vec["zzz"] == [0.0, 0.0, 0.0] and vec[None] == [0.0, 0.0, 0.0]


def test_scaling_without_centring(spark):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.dense([1.0, 5.0]),), (Vectors.dense([3.0, 5.0]),),
                                (Vectors.dense([2.0, 5.0]),)], [E.RAW_FEATURES])
    out = E.fit_scaler(df).transform(df).select(vector_to_array(E.FEATURES).alias("s")).collect()
    assert sorted(r.s for r in out) == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]


def test_split_is_deterministic_under_repartition(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = {r.k: r.split for r in E.assign_split(df, columns=["k"]).collect()}
    b = {r.k: r.split for r in E.assign_split(df.repartition(7), columns=["k"]).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / len(a))


def test_stratified_split_is_exact_within_each_label(spark, sf001):
    rows = [(f"c{i}", 1.0 if i % 17 == 0 else 0.0) for i in range(3001)] + [("twin", 1.0)] * 7 + [("only", 2.0)]
    df = spark.createDataFrame(rows, "customerID string, label double")
    first, again = (sorted(map(tuple, E.assign_stratified_split(d).collect())) for d in (df, df.repartition(11)))
    assert first == again and [r[:2] for r in first] == sorted(rows)
    for label in (0.0, 1.0, 2.0):
        of = [split for _, l, split in first if l == label]
        assert abs(of.count("train") - 0.8 * len(of)) < 1
    stored = FT.stratified_split(spark, sf001)
    shares = {r.split: r.s for r in stored.groupBy("split").agg(F.avg("label").alias("s")).collect()}
    assert abs(shares["train"] - shares["test"]) < 0.01
    assert sorted(r.customerID for r in stored.collect()) == sorted(r.customerID for r in FT.train_test_split(spark, sf001).collect())


def test_split_summary_counts_the_split(spark, sf001):
    rows = FT.train_test_split(spark, sf001).collect()
    for r in FT.split_summary(spark, sf001).collect():
        labels = [x.label for x in rows if x.split == r.split]
        assert r.rows == len(labels) and math.isclose(r.churn_pct, 100 * sum(labels) / len(labels))


def test_derived_and_levels_match_duckdb(spark, sf01):
    assert_same(FT.derived_features(spark, sf01), sf01, FT.DERIVED_FEATURES_ON_EXPORT_SQL)
    assert_same(FT.string_index(spark, sf01), sf01, FT.LEVEL_INDEX_ON_EXPORT_SQL)


def test_slot_names_follow_vector(spark, sf001):
    names = FT.feature_names(spark, sf001).orderBy("slot").collect()
    vec = FT.assemble_features(spark, sf001).first().features
    assert len(names) == len(vec)
    assert [r.source_column for r in names[:3]] == ["SeniorCitizen", "tenure", "MonthlyCharges"]
    assert all(r.level is None for r in names[:11]) and all(r.level is not None for r in names[11:])
    roles = FT.column_roles(spark, sf001).collect()
    assert len(roles) == 27 and sum(r.role == "categorical" for r in roles) == 16


def test_feature_tables_round_trip(spark, sf001):
    key = ["customerID", "split", "label", "Churn"]

    def rows(df):
        return sorted((tuple(r[k] for k in key), tuple("nan" if v != v else v for v in r.features))
                      for r in df.collect())

    built = rows(FT.build_feature_tables(spark, sf001))
    back = rows(FT.feature_table_roundtrip(spark, sf001))
    assert built == back
    assert len({len(features) for _, features in back}) == 1


def test_vectors_and_scaling_match_brute_force(spark, sf001):
    """Assemble and scale in plain Python from the level table and compare."""
    import numpy as np

    rows = FT.derived_features(spark, sf001).collect()
    levels = {}
    for r in FT.string_index(spark, sf001).collect():
        levels.setdefault(r.column_name, {})[r.level] = r["index"]
    cats = list(FT.CATEGORICAL)
    nums = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges", "ChargesPerTenure", "LogMonthlyCharges",
            "LogTotalCharges", "TotalServices", "HasPremiumServices", "ChargeRatio", "IsHighValue"]

    def vector(r):
        v = [float("nan") if r[c] is None else float(r[c]) for c in nums]
        for c in cats:
            block = [0.0] * len(levels[c])
            if r[c] in levels[c]:
                block[levels[c][r[c]]] = 1.0
            v += block
        return v

    expected = sorted(tuple(vector(r)) for r in rows)
    got = sorted(tuple(r.features) for r in FT.assemble_features(spark, sf001).collect())
    assert len(expected) == len(got)
    assert np.allclose(np.array(expected), np.array(got), equal_nan=True)
    mat = np.array(expected)
    clean = mat[~np.isnan(mat).any(axis=1)]
    sd = clean.std(axis=0, ddof=1)
    scaled = np.where(sd > 0, mat / np.where(sd > 0, sd, 1.0), 0.0 * mat)
    ours = np.array(sorted(tuple(r.scaled) for r in FT.standard_scale(spark, sf001).collect()))
    assert np.allclose(np.array(sorted(map(tuple, scaled))), ours, equal_nan=True)


def test_saved_preparation_gives_the_stored_features(spark, sf001):
    """Rows encoded by joins and by the stages of a saved model, and their storage."""
    import numpy as np
    from churnwise.plans.cleaning import stored_cleaned
    from churnwise.plans.training import preparation
    from churnwise.sources.workspace import Workspace

    stored = FT.read_features(spark, sf001)
    rows = FT.labelled_rows(stored_cleaned(spark, sf001))
    width = 11 + E.level_frequencies(FT.enriched(rows), FT.CATEGORICAL).count()
    assert {r.n for r in stored.select(F.size(vector_to_array("features")).alias("n")).distinct().collect()} == {width}
    raw = spark.read.parquet(Workspace(spark, sf001).features).select("features.*")
    assert raw.filter(F.size("indices") > 27).count() == 0 and raw.filter("exists(values, v -> v = 0)").count() == 0

    def listed(df):
        return sorted((r.customerID, r.Churn, *r.f) for r in df.select("customerID", "Churn", F.transform(vector_to_array("features"), lambda x: F.nanvl(x, F.lit(-99.0))).alias("f")).collect())

    ours, theirs = listed(stored), listed(preparation(spark, sf001).transform(rows))
    assert [r[:2] for r in ours] == [r[:2] for r in theirs]
    assert np.allclose(np.array([r[2:] for r in ours]), np.array([r[2:] for r in theirs]), rtol=1e-9)


def test_levels_too_large_to_broadcast_are_joined(spark, monkeypatch):
    monkeypatch.setattr(E, "BROADCAST_BYTES", 0)
    rows = spark.createDataFrame([("a", "x", 1.0), ("b", "y", 2.0), ("c", "x", None), ("d", None, 4.0)], "customerID string, kind string, size double")
    out = {r.customerID: r.features for r in E.LevelEncoding(rows).dense(rows, ("customerID",)).collect()}
    assert out["a"] == [1.0, 1.0, 0.0] and out["b"] == [2.0, 0.0, 1.0] and out["d"] == [4.0, 0.0, 0.0]
    assert math.isnan(out["c"][0]) and out["c"][1:] == [1.0, 0.0]


def test_one_hot_positions_follow_levels(spark, sf001):
    levels = {(r.column_name, r.level): r["index"] for r in FT.string_index(spark, sf001).collect()}
    widths = {}
    for (c, _), i in levels.items():
        widths[c] = max(widths.get(c, 0), i + 1)
    derived = {}
    for r in FT.derived_features(spark, sf001).collect():
        derived.setdefault(r.customerID, []).append(r)
    single = {k: v[0] for k, v in derived.items() if len(v) == 1}
    checked = 0
    for r in FT.one_hot(spark, sf001).collect():
        assert r.width == widths[r.column_name]
        if r.customerID in single:
            value = single[r.customerID][r.column_name]
            assert r.position == levels.get((r.column_name, value))
            checked += 1
    assert checked > 0


def test_label_and_weights_match_duckdb(spark, sf01):
    from churnwise.plans import training as TJ
    assert_same(FT.encode_label(spark, sf01), sf01, FT.ENCODE_LABEL_SQL)
    assert_same(TJ.class_weights(spark, sf01), sf01, FT.CLASS_WEIGHTS_SQL)
    assert_same(TJ.row_weights(spark, sf01), sf01, FT.ROW_WEIGHTS_SQL)


def test_wide_vectors_become_arrays_in_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "SLOTS_PER_TASK", 2000, raising=False)
    stored = spark.range(64, numPartitions=1).selectExpr(
        "id", "named_struct('type', 0Y, 'size', 1000, 'indices', array(int(id)), 'values', array(double(id + 1))) AS features")
    sinks.write_feature_table(stored, str(tmp_path / "wide"), partition_by=())
    back = sinks.read_feature_table(spark, str(tmp_path / "wide"), ("id", "features"), as_vectors=False)
    found = back.withColumn("task", F.spark_partition_id()).collect()
    assert max(sum(r["task"] == task for r in found) for task in range(64)) == 2
    assert sorted(r["id"] for r in found) == list(range(64))
    assert all(r["features"] == [float(r["id"] + 1) if i == r["id"] else 0.0 for i in range(1000)] for r in found)
