"""The jobs as they run day after day: upserts by month, snapshots, checks, long histories."""

from __future__ import annotations

import os
import re
import threading

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import indicators as I
from barwise.operators import monitoring
from barwise.plans import charts, forecasting, loading, refresh, replay, snapshot_jobs
from barwise.sources import inputs
from barwise.sources.schemas import BAR_COLUMNS
from barwise.sources.tables import TableStore
from tests.conftest import data_dir


def copied_inputs(spark, folder: str, **changed: DataFrame) -> str:
    """The smallest input tables in a folder of their own, some of them changed."""
    base = data_dir("sf0.001")
    for name in ("quote_extracts", "fetch_runs", "price_bars", "forecast_bars", "watchlists"):
        table = changed[name] if name in changed else getattr(inputs, name)(spark, base)
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_more_than_a_million_retried_runs(spark):
    n = 1_050_000
    run = F.col("id")
    runs = spark.range(3 * n).select(
        run.alias("run_id"), F.when(run % 3 > 0, run - 1).alias("retry_of"), F.lit("succeeded").alias("status"),
        F.lit("aaa").alias("symbol"), F.lit("2024-01-01").cast("timestamp_ntz").alias("requested_at"),
        F.lit("2024-01-02").cast("timestamp_ntz").alias("finished_at"),
    )
    found = monitoring.retry_chains(runs).agg(
        F.count("*"), F.min("attempts"), F.max("attempts"), F.sum(F.col("final_run_id") - F.col("root_run_id"))
    )
    assert tuple(found.first()) == (n, 3, 3, 2 * n)


def test_long_chains_and_loops(spark):
    retries = [(i, i - 1) for i in range(1, 150)] + [(901, 900), (900, 901), (902, 901)]
    rows = monitoring.chain_ends(spark.createDataFrame(retries, "run_id long, retry_of long")).collect()
    assert [tuple(r) for r in rows] == [(0, 149, 150)]


def test_upsert_leaves_other_months_alone(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    stored = inputs.price_bars(spark, data_dir("sf0.001"))
    loading.upsert_by_month(store, "price_bars", stored, stored.limit(0).select(*B.KEY, *B.MEASURES))
    before = {m: store.current_dir(f"price_bars/month={m}") for m in store.months("price_bars")}
    batch = B.dedupe_bars(stored).where("date BETWEEN '2024-09-01' AND '2024-09-30'").withColumn("close", F.lit(1.5))
    after_upsert = loading.upsert_by_month(store, "price_bars", stored, batch)
    changed = {m for m in before if store.current_dir(f"price_bars/month={m}") != before[m]}
    assert changed == {"2024-09"} and "none" in before and len(before) > 12
    assert after_upsert.where("date BETWEEN '2024-09-01' AND '2024-09-30' AND symbol IS NOT NULL AND close <> 1.5").isEmpty()
    assert after_upsert.count() == stored.count()


def test_snapshot_writes_only_months_with_new_versions(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    panel = I.indicator_panel(B.series_bars(inputs.price_bars(spark, data_dir("sf0.001")))).persist()
    snapshot_jobs.take_snapshot(store, "dma", panel.where("date < '2024-09-01'"))
    before = {m: store.current_dir(f"dma_snapshot/month={m}") for m in store.months("dma_snapshot")}
    snapshot_jobs.take_snapshot(store, "dma", panel)
    assert all(store.current_dir(f"dma_snapshot/month={m}") == d for m, d in before.items())
    assert store.read("dma_snapshot").count() == panel.count()
    panel.unpersist()


@pytest.mark.parametrize("clean", [True, False])
def test_daily_refresh(spark, scratch_dir, clean):
    stored = inputs.price_bars(spark, data_dir("sf0.001"))
    bars = B.dedupe_bars(stored).select(*BAR_COLUMNS) if clean else stored
    base = copied_inputs(spark, os.path.join(scratch_dir, "inputs"), price_bars=bars)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    snapshots = [f"{name}_snapshot" for name in snapshot_jobs.SNAPSHOT_SOURCES]
    tables = ["price_bars", "forecast_bars", *I.INDICATOR_TABLES, *(snapshots if clean else [])]
    checks = refresh.daily_refresh(spark, base, store).collect()
    assert len(checks) == 15 and all(c["passed"] for c in checks) == clean
    assert all(store.exists(name) == clean for name in snapshots)
    if clean:
        counts = {name: store.read(name).count() for name in tables}
        refresh.daily_refresh(spark, base, store)
        assert {name: store.read(name).count() for name in tables} == counts


class Met(Exception):
    """Raised by a step once all the steps it should run beside have begun."""


def meeting_steps(monkeypatch, module, *names):
    """Replace the named steps by ones that wait for each other."""
    meeting = threading.Barrier(len(names))

    def step(*_):
        meeting.wait(timeout=10)
        raise Met

    for name in names:
        monkeypatch.setattr(module, name, step)


def test_daily_refresh_runs_independent_steps_side_by_side(spark, monkeypatch):
    meeting_steps(monkeypatch, refresh, "ensure_indicator_tables", "load_batch", "refresh_forecasts")
    with pytest.raises(Met):
        refresh.run_daily(spark, "", None)


def test_outlook_renews_indicators_and_forecasts_side_by_side(spark, scratch_dir, monkeypatch):
    meeting_steps(monkeypatch, charts, "full_refresh", "refresh_forecasts")
    with pytest.raises(Met):
        charts.watchlist_outlook(spark, "", store=TableStore(spark, scratch_dir))


def test_replay_without_landed_rows_is_empty(spark, scratch_dir):
    runs = inputs.fetch_runs(spark, data_dir("sf0.001")).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    base = copied_inputs(spark, os.path.join(scratch_dir, "inputs"), fetch_runs=runs)
    assert replay.incremental_replay(spark, base, TableStore(spark, os.path.join(scratch_dir, "store"))).count() == 0


def test_filters_run_before_joins_and_windows(spark):
    base = data_dir("sf0.001")
    for chart in (charts.chart_trend, charts.chart_volatility_momentum):
        below = plan_of(chart(spark, base)).rsplit("Window", 1)[1]
        assert "scalar-subquery" in below
    assert "fetched_at" in " ".join(re.findall(r"Filter .*fetched_at.*<=.*", plan_of(loading.bars_as_of(spark, base))))
    for report in (forecasting.forecast_accuracy, forecasting.forecast_backtest):
        scans = [line for line in plan_of(report(spark, base)).splitlines() if re.search(r"Filter .*Date#", line)]
        assert scans and all(re.search(r"Date#\d+ >= ", line) for line in scans)


def test_rows_without_symbol_enter_no_window(spark):
    bars = inputs.price_bars(spark, data_dir("sf0.001"))
    panel = I.stored_panel(bars)
    assert panel.count() == bars.count()
    below = plan_of(panel).split("Union")[1].split("Window", 1)[1]
    assert "isnotnull(symbol" in below
