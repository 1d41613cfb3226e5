"""Compare a Spark result with a DuckDB statement over the same tables."""

import math
import os

import duckdb

TABLES = ("telco_churn", "scoring_requests", "prediction_log", "churn_outcomes", "model_registry")


def duck(tables_folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, __import__("decimal").Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, bool):
        return ("v", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("v", v)
    if isinstance(v, __import__("datetime").datetime) and v.tzinfo is not None:
        v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return ("v", v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return ("v", v)


def rows_of_spark(df, columns):
    return sorted(tuple(_norm(r[c]) for c in columns) for r in df.collect())


def rows_of_duck(records, columns):
    return sorted(tuple(_norm(r[c]) for c in columns) for r in records)


def assert_same(df, tables_folder, sql, columns=None):
    columns = columns or df.columns
    expected = rows_of_duck(duck(tables_folder, sql), columns)
    got = rows_of_spark(df, columns)
    assert len(got) == len(expected), (len(got), len(expected))
    diffs = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diffs, diffs[:5]
