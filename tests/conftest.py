"""Shared fixtures: one local Spark session and helpers to compare with DuckDB.

The folder holding the sf0.001, sf0.01 and sf0.1 input tables comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

INPUT_TABLES = ["quote_extracts", "fetch_runs", "price_bars", "forecast_bars", "forecast_log", "watchlists", "split_bars", "share_splits"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


REPO_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers of grouped-map jobs import the library from the repository folder.
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [REPO_DIR, os.environ.get("PYTHONPATH", "")] if p)
    scratch = tempfile.mkdtemp(prefix="barwise-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("barwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="barwise-test-run-")


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, expected: list[tuple], ordered: bool = False):
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    want = [tuple(_norm(x) for x in r) for r in expected]
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
