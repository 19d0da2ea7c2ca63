"""Shared fixtures: one local Spark session and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from feedlens.session import build_session

PROJECT_TABLES = ("feed_polls", "article_messages", "articles_enriched",
                  "sentiment_lexicon", "lang_samples")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="feedlens-test-ckpt-")
    session = build_session(
        master="local[4]", app_name="feedlens-tests",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.default.parallelism": "8",
              "spark.checkpoint.dir": checkpoints,
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 6))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("num", float(value))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    if value is None:
        return ("null",)
    if hasattr(value, "item"):
        return _norm(value.item())
    return ("v", value)


def normalise_rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def duckdb_rows(sql: str, folder: str, tables=PROJECT_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, folder: str, tolerance: float = 1e-6):
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    left, right = normalise_rows(s_rows), normalise_rows(d_rows)
    for a, b in zip(left, right):
        if a != b:
            for x, y in zip(a, b):
                if x[0] == "num" and y[0] == "num":
                    assert abs(x[1] - y[1]) <= tolerance, (a, b)
                else:
                    assert x == y, (a, b)
