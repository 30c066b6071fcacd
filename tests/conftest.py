"""Shared fixtures: one local Spark session, table folders, a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["meter_readings", "legacy_readings", "buildings", "scoring_requests"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="loadcast-test-checkpoint-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("loadcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoint)
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _sort_key(row, idx):
    return tuple((row[i] is None, str(row[i])) for i in idx)


def assert_same_rows(spark_df, con, sql: str, key: list[str] | None = None, rel=1e-9, abs_tol=1e-9):
    """Compare a Spark result with a DuckDB query: columns, row count, values."""
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    exp_cols = [d[0] for d in res.description]
    exp = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert cols == exp_cols, (cols, exp_cols)
    assert len(got) == len(exp), (len(got), len(exp))
    idx = [cols.index(c) for c in (key or cols)]
    g = sorted(got, key=lambda r: _sort_key(r, idx))
    e = sorted(exp, key=lambda r: _sort_key(r, idx))
    bad = [(a, b) for a, b in zip(g, e) if not _close(a, b, rel, abs_tol)]
    assert not bad, f"{len(bad)} of {len(g)} rows differ, first: {bad[:3]}"
