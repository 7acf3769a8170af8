"""Cleaning, eligibility, newest-fetch selection, upserts, and the load jobs' equivalent SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import merge as M
from barwise.plans import charts, loading, monitoring_jobs, snapshot_jobs
from barwise.sources.schemas import BARS, FETCH_RUNS, QUOTE_EXTRACTS
from tests.conftest import assert_same_rows, data_dir, duck_rows

NAN = float("nan")
T = dt.datetime


def extract(run_id, symbol, day, close=10.0, volume=100.0, fetched=T(2024, 7, 2), open_=10.0, hour=0):
    high = None if close is None else close + 1
    low = None if close is None else close - 1
    return (run_id, symbol, T(day.year, day.month, day.day, hour), open_, high, low, close, volume, 0.0, 0.0, fetched)


def run(run_id, status="succeeded", start=dt.date(2024, 1, 1), end=dt.date(2024, 7, 1)):
    return (run_id, "AAA", "desk", T(2024, 7, 1), start, end, status, T(2024, 7, 1), T(2024, 7, 1), None, None)


def test_cleaning_rules(spark):
    # Made-up vendor rows for the test.
    rows = [
        extract(1, " aaa\t", dt.date(2024, 3, 1), close=10.126, volume=2.5, open_=NAN, hour=4),
        extract(1, "AAA", dt.date(2024, 3, 4), close=NAN, volume=3.5, hour=5),
        extract(1, "aAa ", dt.date(2024, 3, 5), close=None, volume=NAN),
    ]
    got = B.clean_extracts(spark.createDataFrame(rows, QUOTE_EXTRACTS)).orderBy("date").collect()
    assert [r.symbol for r in got] == ["AAA"] * 3
    assert [r.date for r in got] == [dt.date(2024, 3, 1), dt.date(2024, 3, 4), dt.date(2024, 3, 5)]
    assert got[0].open is None and got[0].close == 10.13 and got[0].volume == 2
    assert got[1].close is None and got[1].volume == 4
    assert got[2].close is None and got[2].volume is None


def test_eligibility_and_rejections(spark):
    rows = [
        extract(1, "AAA", dt.date(2024, 3, 1)),
        extract(1, "AAA", dt.date(2024, 7, 1)),  # on window_end: outside
        extract(2, "AAA", dt.date(2024, 3, 1)),  # failed run
        extract(3, "AAA", dt.date(2024, 3, 1)),  # run missing from fetch_runs
    ]
    extracts = spark.createDataFrame(rows, QUOTE_EXTRACTS)
    runs = spark.createDataFrame([run(1), run(2, status="failed")], FETCH_RUNS)
    eligible = B.eligible_extracts(extracts, runs).collect()
    rejected = sorted((r.run_id, r.reason) for r in B.rejected_extracts(extracts, runs).collect())
    assert len(eligible) == 1
    assert rejected == [(1, "outside_window"), (2, "run_not_succeeded"), (3, "run_not_succeeded")]
    assert len(eligible) + len(rejected) == len(rows)


def test_newest_fetch_wins(spark):
    day = dt.date(2024, 3, 1)
    rows = [
        extract(1, "AAA", day, close=10.0, fetched=T(2024, 7, 2)),
        extract(2, "AAA", day, close=11.0, fetched=T(2024, 7, 3)),
        extract(3, "AAA", day, close=12.0, fetched=T(2024, 7, 3)),
        extract(3, "AAA", day, close=12.0, fetched=T(2024, 7, 3)),
    ]
    runs = spark.createDataFrame([run(1), run(2), run(3)], FETCH_RUNS)
    got = B.latest_extract_bars(spark.createDataFrame(rows, QUOTE_EXTRACTS), runs).collect()
    assert [(r.run_id, r.close) for r in got] == [(3, 12.0)]


def test_upsert_rules(spark):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    stored = spark.createDataFrame(
        [
            (d1, 1.0, 2.0, 0.5, 1.5, 10, "AAA"),
            (d1, 1.0, 2.0, 0.5, 1.5, 10, "AAA"),
            (d2, 1.0, 2.0, 0.5, 1.5, 10, "AAA"),
            (None, 1.0, 2.0, 0.5, 1.5, 10, "AAA"),
            (d1, 1.0, 2.0, 0.5, 1.5, 10, None),
        ],
        BARS,
    )
    batch = spark.createDataFrame(
        [(d1, "AAA", 1.1, 2.1, 0.6, None, 11), (d3, "AAA", 1.2, 2.2, 0.7, 1.7, 12)],
        "date date, symbol string, open double, high double, low double, close double, volume bigint",
    )
    once = M.upsert(stored, batch)
    twice = M.upsert(once, batch)
    rows = sorted(once.collect(), key=str)
    assert sorted(twice.collect(), key=str) == rows
    assert len(rows) == 6
    d1_rows = [r for r in rows if r.date == d1 and r.symbol == "AAA"]
    assert len(d1_rows) == 2 and all(r.close is None and r.volume == 11 for r in d1_rows)
    assert [r.close for r in rows if r.date == d3] == [1.7]
    assert [r.close for r in rows if r.date == d2] == [1.5]
    split = {r.date: (r.action, r.stored_rows) for r in M.change_split(batch, stored).collect()}
    assert split == {d1: ("update", 2), d3: ("insert", 0)}


EQUIVALENT_SQL = [
    (loading.vendor_normalize, loading.VENDOR_NORMALIZE_SQL),
    (loading.bar_clean, loading.BAR_CLEAN_SQL),
    (loading.latest_extract_bars, loading.LATEST_EXTRACT_BARS_SQL),
    (loading.watchlist_symbols, loading.WATCHLIST_SYMBOLS_SQL),
    (loading.extract_window, loading.EXTRACT_WINDOW_SQL),
    (loading.daily_bar_load, loading.DAILY_BAR_LOAD_SQL),
    (loading.upsert_change_split, loading.UPSERT_CHANGE_SPLIT_SQL),
    (loading.rejected_extract_rows, loading.REJECTED_EXTRACT_ROWS_SQL),
    (loading.bar_revision_history, loading.BAR_REVISION_HISTORY_SQL),
    (loading.bars_as_of, loading.BARS_AS_OF_SQL),
    (loading.bar_revision_audit, loading.BAR_REVISION_AUDIT_SQL),
    (monitoring_jobs.latest_bar_date, monitoring_jobs.LATEST_BAR_DATE_SQL),
    (monitoring_jobs.bar_gap_report, monitoring_jobs.BAR_GAP_REPORT_SQL),
    (monitoring_jobs.stale_symbols, monitoring_jobs.STALE_SYMBOLS_SQL),
    (monitoring_jobs.run_retry_chains, monitoring_jobs.RUN_RETRY_CHAINS_SQL),
    (monitoring_jobs.run_health, monitoring_jobs.RUN_HEALTH_SQL),
    (monitoring_jobs.ticker_spelling_report, monitoring_jobs.TICKER_SPELLING_REPORT_SQL),
    (charts.measure_rollup, charts.MEASURE_ROLLUP_SQL),
    (charts.measures_long, charts.MEASURES_LONG_SQL),
    (charts.chart_strength_momentum, charts.CHART_STRENGTH_MOMENTUM_SQL),
    (charts.chart_volatility_momentum, charts.CHART_VOLATILITY_MOMENTUM_SQL),
    (charts.chart_trend, charts.CHART_TREND_SQL),
    (charts.daily_returns, charts.DAILY_RETURNS_SQL),
    (charts.rsi_zone_days, charts.RSI_ZONE_DAYS_SQL),
    (snapshot_jobs.adx_snapshot, snapshot_jobs.ADX_SNAPSHOT_SQL),
    (snapshot_jobs.soc_snapshot, snapshot_jobs.SOC_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", EQUIVALENT_SQL, ids=[j.__name__ for j, _ in EQUIVALENT_SQL])
def test_jobs_match_equivalent_sql(spark, job, sql, scale):
    base = data_dir(scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(job(spark, base), duck_rows(base, sql))


def test_jobs_never_emit_nan(spark):
    base = data_dir("sf0.001")
    df = loading.bar_clean(spark, base)
    nan_rows = df.where(F.isnan("open") | F.isnan("high") | F.isnan("low") | F.isnan("close")).count()
    assert nan_rows == 0
    assert not any(isinstance(v, float) and math.isnan(v) for r in df.collect() for v in r)


def test_versions_stitch_across_chunks(spark):
    from barwise.operators.history import bar_versions

    day = dt.date(2024, 3, 1)
    cols = "date date, symbol string, open double, high double, low double, close double, volume bigint, fetched_at timestamp_ntz, run_id bigint"
    a, b = (1.0, 2.0, 0.5, 1.5, 10), (1.0, 2.0, 0.5, 1.6, 10)
    fetches = [
        (day, "AAA", *a, T(2024, 7, 1, 9, 10), 1),
        (day, "AAA", *a, T(2024, 7, 1, 10, 5), 2),   # same values, next hour: no new version
        (day, "AAA", *b, T(2024, 7, 1, 10, 40), 3),  # change inside the hour
        (day, "AAA", *a, T(2024, 7, 1, 13, 0), 4),   # change back, first fetch of a later hour
        (day, "AAA", *a, T(2024, 7, 1, 13, 30), 5),
    ]
    got = sorted(bar_versions(spark.createDataFrame(fetches, cols)).collect(), key=lambda r: r.version_no)
    assert [(r.version_no, r.close, r.valid_from, r.valid_to) for r in got] == [
        (1, 1.5, T(2024, 7, 1, 9, 10), T(2024, 7, 1, 10, 40)),
        (2, 1.6, T(2024, 7, 1, 10, 40), T(2024, 7, 1, 13, 0)),
        (3, 1.5, T(2024, 7, 1, 13, 0), None),
    ]


def test_chunked_versions_equal_one_chunk_per_key(spark):
    from barwise.operators.history import bar_versions

    base = data_dir("sf0.01")
    eligible = B.clean_extracts(B.eligible_extracts(
        loading.inputs.quote_extracts(spark, base), loading.inputs.fetch_runs(spark, base)))
    hourly = sorted(bar_versions(eligible, "hour").collect(), key=str)
    whole = sorted(bar_versions(eligible, "year").collect(), key=str)
    assert hourly == whole


def test_versions_of_a_bar_that_spans_sorted_parts(spark):
    from barwise.operators.history import bar_versions

    # An invented bar that one hour's runs fetch 400 times, beside a quiet one.
    fetches = spark.range(400).selectExpr(
        "DATE'2024-03-01' AS date", "'HOT' AS symbol", "1D AS open", "2D AS high", "0.5D AS low",
        "CAST(id DIV 7 % 3 AS DOUBLE) AS close", "10L AS volume",
        "TIMESTAMP_NTZ'2024-07-01 09:00:00' + make_dt_interval(0, 0, 0, id) AS fetched_at", "id AS run_id",
    )
    quiet = fetches.where("run_id = 3").withColumn("symbol", F.lit("CALM"))
    fetches = fetches.unionByName(fetches.where("run_id % 50 = 0")).unionByName(quiet)
    ordered = loading.fetches_in_order(fetches)
    assert ordered.where("symbol = 'HOT'").select("part").distinct().count() > 4
    got = sorted(bar_versions(ordered, F.col("part")).collect(), key=str)
    assert got == sorted(bar_versions(fetches, "year").collect(), key=str)
    assert len(got) == 400 // 7 + 1 + 1
