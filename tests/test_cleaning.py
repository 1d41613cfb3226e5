import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import cleaning as C
from churnwise.operators import profiling as P
from churnwise.operators.running import running_total
from churnwise.plans import cleaning as J
from churnwise.sources.schemas import CUSTOMER_EXPORT
from churnwise.sources.tables import SchemaMismatch, read_customer_export
from tests.oracle import assert_same


def _row(**over):
    base = {f.name: None for f in CUSTOMER_EXPORT.fields}
    base.update(customerID="c0", Churn="No")
    base.update(over)
    return base


def _frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in CUSTOMER_EXPORT.fields) for r in rows], CUSTOMER_EXPORT)


def test_total_charges_coercion(spark):
    texts = [" 12.30 ", "12.30\t", "1 234.56", "1,234.56", "", " ", "n/a", None, "7\n"]
    df = _frame(spark, [_row(customerID=f"c{i}", TotalCharges=t) for i, t in enumerate(texts)])
    got = {r.customerID: r.TotalCharges for r in C.coerce_total_charges(df).collect()}
    assert got == {"c0": 12.3, "c1": 12.3, "c2": 1234.56, "c3": None, "c4": None, "c5": None,
                   "c6": None, "c7": None, "c8": 7.0}


def test_cast_ignores_outer_whitespace_only(spark):
    df = _frame(spark, [_row(customerID="a", TotalCharges=" 12.30\t"), _row(customerID="b", TotalCharges="1 234.56")])
    got = {r.customerID: r.TotalCharges for r in C.cast_columns(df).collect()}
    assert got == {"a": 12.3, "b": None}


def test_only_decimal_numbers_are_numbers(spark):
    """Made up for the test: text that a cast to double takes for a number, and numbers in unusual spellings."""
    texts = {"12d": None, "1.5f": None, "0x1p3": None, "NaN": None, "Infinity": None, "-inf": None, ".": None, "1e": None,
             "1e3": 1000.0, "-.5": -0.5, "+7.": 7.0, "12\n": 12.0}
    df = _frame(spark, [_row(customerID=t, TotalCharges=t) for t in texts])
    assert {r.customerID: r.TotalCharges for r in C.coerce_total_charges(df).collect()} == texts
    assert {r.customerID: r.TotalCharges for r in C.cast_columns(df).collect()} == texts


def test_fill_by_type_keeps_id_and_target(spark):
    df = _frame(spark, [_row(customerID="a", Churn=None, tenure=None, MonthlyCharges=float("nan"), gender=None,
                             Contract="")])
    out = C.fill_nulls_by_type(df).first()
    assert out.tenure == 0 and out.MonthlyCharges == 0.0 and out.gender == "Unknown"
    assert out.Churn is None and out.Contract == ""


def test_trim_spaces_only(spark):
    df = _frame(spark, [_row(Contract="Month-to-month\t", Churn=" Yes", gender=" Male ")])
    out = C.trim_text_columns(df).first()
    assert out.Contract == "Month-to-month\t" and out.Churn == "Yes" and out.gender == " Male"


def test_duplicates_dropped_before_trim(spark):
    rows = [_row(customerID="a", gender="Male"), _row(customerID="a", gender="Male"), _row(customerID="a", gender="Male ")]
    df = C.fill_nulls_by_type(_frame(spark, rows))
    audit = C.duplicate_audit(df).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_removed) == (3, 2, 1)
    cleaned = C.clean_export(_frame(spark, rows))
    assert cleaned.count() == 2


def test_validation_requires_target(spark):
    df = _frame(spark, [_row()]).drop("Churn")
    with pytest.raises(ValueError):
        P.validation_report(df)


def test_missing_report_counts_nan(spark):
    df = _frame(spark, [_row(MonthlyCharges=float("nan"), TotalCharges=" "), _row(MonthlyCharges=1.0, tenure=3, TotalCharges="5")])
    got = {r.column_name: (r.missing, r.pct) for r in P.missing_report(df).collect()}
    assert got["MonthlyCharges"] == (1, 50.0)
    assert "TotalCharges" not in got and "customerID" not in got
    assert got["tenure"] == (1, 50.0)


def test_numeric_summary_interpolates(spark):
    df = _frame(spark, [_row(tenure=t, MonthlyCharges=1.0, TotalCharges="1") for t in (1, 2, 3, 4)])
    r = {x.column_name: x for x in P.numeric_summary(df).collect()}["tenure"]
    assert (r["count"], r.q25, r.median, r.q75) == (4, 1.75, 2.5, 3.25)
    assert math.isclose(r.std, 1.2909944487358056)


def test_quartiles_equal_those_of_all_sorted_values(spark):
    chance = random.Random(8)
    values = [chance.choice([None, 1.5, 1.5, float(chance.randrange(50)), chance.gauss(0, 9)]) for _ in range(777)]
    df = spark.createDataFrame([(v, None if v is None else 3) for v in values], "a double, b int").repartition(5).withColumn("none", F.lit(None).cast("int"))
    got = {r.column_name: r for r in P.numeric_summary(df, ("a", "b", "none")).collect()}
    known = np.array([v for v in values if v is not None])
    assert np.allclose([got["a"].q25, got["a"].median, got["a"].q75], np.quantile(known, (.25, .5, .75)))
    assert (got["b"].q25, got["b"].median, got["b"].q75, got["b"]["count"]) == (3.0, 3.0, 3.0, len(known))
    assert (got["none"]["count"], got["none"].median) == (0, None)


def test_approx_median_is_near_the_middle_rank(spark):
    texts = [str(v / 4) for v in range(4001)] + ["n/a", " ", None]
    df = _frame(spark, [_row(customerID=str(i), TotalCharges=t) for i, t in enumerate(texts)]).repartition(4)
    assert abs(P.approx_median(df).first()["median"] - 500) <= 1
    assert P.approx_median(df.limit(0)).first()["median"] is None


def test_running_totals_equal_those_of_one_sorted_list(spark):
    chance = random.Random(9)
    rows = [(chance.choice(["big"] * 9 + ["b", None]), i, chance.randrange(5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(6)
    totals, expected = {}, set()
    for g, k, v in sorted(rows, key=lambda r: r[1]):
        expected.add((g, k, v, totals.get(g, 0)))
        totals[g] = totals.get(g, 0) + v
    assert {tuple(r) for r in running_total(df, F.col("v"), ("k",), ("g",)).collect()} == expected
    ranks = running_total(df.select("k"), F.lit(1), ("k",)).collect()
    assert all(r.before == r.k for r in ranks) and len(ranks) == 3000
    assert running_total(df.limit(0), F.lit(1), ("k",)).count() == 0


def test_preview_keeps_repeats(spark):
    df = _frame(spark, [_row(customerID=c) for c in ["b", "a", "a", "d", "c", "e", "f"]])
    r = P.table_preview(df).first()
    assert r.row_count == 7 and r.column_count == 21 and r.first_ids == ["a", "a", "b", "c", "d"]


def test_read_fails_on_missing_path_and_mismatch(spark, tmp_path):
    with pytest.raises(Exception):
        read_customer_export(spark, str(tmp_path / "nowhere")).count()
    bad = spark.createDataFrame([("x", "1")], "customerID string, tenure string")
    bad.write.parquet(str(tmp_path / "telco_churn.parquet"))
    with pytest.raises(SchemaMismatch):
        read_customer_export(spark, str(tmp_path))


@pytest.mark.parametrize("query,sql", [
    ("coerce_total_charges", J.TOTAL_CHARGES_AS_NUMBER_SQL),
    ("class_distribution", J.TARGET_VALUE_COUNTS_SQL),
    ("cleaned_export", J.CLEANED_EXPORT_SQL),
    ("missing_report", J.MISSING_REPORT_SQL),
    ("table_preview", J.TABLE_PREVIEW_SQL),
    ("numeric_summary", J.NUMERIC_SUMMARY_SQL),
    ("validation_report", J.VALIDATION_REPORT_SQL),
])
def test_matches_duckdb(spark, sf01, query, sql):
    assert_same(getattr(J, query)(spark, sf01), sf01, sql)


def test_cleaning_job_stores_table_and_reports(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = J.clean_customer_export(spark, tables)
    assert out.columns == list(J.EXPORT_COLUMNS) and dict(out.dtypes)["TotalCharges"] == "double"
    assert_same(out, tables, J.CLEANED_EXPORT_SQL)
    assert out.filter(F.col("customerID").isNull()).count() == 0
    n = out.count()
    again = J.write_cleaned_table(spark, tables)
    assert again.count() == n and again.dtypes == out.dtypes


def test_csv_round_trip_keeps_text(spark, sf001, tmp_path):
    out = J.csv_sink(spark, sf001, str(tmp_path / "csv"))
    assert out.dtypes == J.cleaned_export(spark, sf001).dtypes
    assert_same(out, sf001, J.CLEANED_EXPORT_SQL)
    assert J.csv_scan(spark, sf001, str(tmp_path / "csv")).count() == out.count()
