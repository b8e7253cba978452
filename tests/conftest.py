"""Shared fixtures: a local Spark session, the test tables and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("separator_log", "historian_readings", "separators", "tag_catalog", "tag_map", "lag_spec")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ashsense-test-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("ashsense-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def normalise(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _raw(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return _norm(v, 15) if not isinstance(v, float) else v


def assert_same(spark_df, con, sql: str, places: int = 6):
    """Same rows (as a multiset) and column names; floats equal to a relative 1e-9.

    Rows are put in order by their values rounded to ``places`` decimals.
    """
    got = spark_df.collect()
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert list(spark_df.columns) == names
    assert len(got) == len(want)

    def ordered(rows):
        return [r for _, r in sorted(((normalise([r], places)[0], tuple(_raw(v) for v in r)) for r in rows), key=lambda p: _key(p[0]))]

    g, w = ordered(got), ordered(want)
    bad = [(a, b) for a, b in zip(g, w) if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, bad[:3]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
