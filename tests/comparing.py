"""Compare Spark results with SQL that DuckDB runs over the same tables."""

import datetime
import math
import os

import duckdb

TABLES = ("churn_training", "churn_scoring", "score_events", "model_runs", "feature_catalog")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def _key(row):
    return tuple((v is None, str(type(v)), round(v, 4) if isinstance(v, float) else v if v is not None else 0)
                 for v in row)


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, con, sql):
    got = rows_of([tuple(r) for r in spark_df.collect()])
    want = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (a, b)
