"""Approximate reports against exact answers, and the versioned table store."""

from __future__ import annotations

import math

import pytest

from barwise.plans import charts, monitoring_jobs
from barwise.plans.sql_parts import norm_symbol
from barwise.sources.tables import TableStore
from tests.conftest import data_dir, duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_symbols_within_tolerance(spark, scale):
    base = data_dir(scale)
    exact = dict(duck_rows(base, f"SELECT CAST(fetched_at AS DATE), count(DISTINCT {norm_symbol()}) FROM quote_extracts GROUP BY 1"))
    got = {r.day: r.symbols for r in monitoring_jobs.distinct_symbols_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_return_quantiles_are_real_returns_near_their_rank(spark):
    base = data_dir("sf0.01")
    returns = {}
    for r in charts.daily_returns(spark, base).where("simple_return IS NOT NULL").collect():
        returns.setdefault(r.symbol, []).append(r.simple_return)
    rows = charts.return_quantiles_approx(spark, base).collect()
    assert {r.symbol for r in rows} == set(returns)
    for r in rows:
        values = sorted(returns[r.symbol])
        n = len(values)
        assert r.n == n
        for q, v in zip([0.01, 0.05, 0.5, 0.95, 0.99], [r.p01, r.p05, r.p50, r.p95, r.p99]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_store_generations_and_idempotent_segments(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert not store.exists("t")
    store.overwrite("t", spark.range(3))
    store.overwrite("t", spark.range(5))
    assert store.generations("t") == [0, 1]
    assert store.read("t").count() == 5
    assert store.append("t", spark.range(2), segment=7) == 7
    assert store.append("t", spark.range(2), segment=7) is None
    assert store.read("t").count() == 7
    assert store.read_segment("t", 7).count() == 2
    assert store.append("u", spark.range(4), segment=3) == 3
    assert store.segments("u") == [3]
