"""Key checks, consistency rules, duplicate counting and type-2 snapshots."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import indicators as I
from barwise.operators.snapshots import snapshot_merge
from barwise.plans import snapshot_jobs
from barwise.sources import inputs
from barwise.sources.tables import TableStore
from tests.conftest import data_dir

D = dt.date


SNAP = "date date, symbol string, close double, updated_at date"


def test_type2_versions(spark):
    cols = ["date", "symbol", "close", "updated_at"]
    key = ["date", "symbol"]
    run1 = spark.createDataFrame([(D(2024, 1, 1), "A", 1.0, D(2024, 1, 1)), (D(2024, 1, 1), "B", 1.0, D(2024, 1, 1))], SNAP)
    h1 = snapshot_merge(None, run1, key, "updated_at", cols)
    run2 = spark.createDataFrame([(D(2024, 1, 1), "A", 2.0, D(2024, 1, 5))], SNAP)
    h2 = snapshot_merge(h1, run2, key, "updated_at", cols).collect()
    a = sorted([r for r in h2 if r.symbol == "A"], key=lambda r: r.valid_from)
    assert [(r.close, r.valid_from, r.valid_to) for r in a] == [
        (1.0, D(2024, 1, 1), D(2024, 1, 5)),
        (2.0, D(2024, 1, 5), None),
    ]
    assert [r.valid_to for r in h2 if r.symbol == "B"] == [None]
    assert len({r.version_id for r in h2}) == len(h2)
    restated = spark.createDataFrame([(D(2024, 1, 1), "B", 9.0, D(2024, 1, 1))], SNAP)
    h3 = snapshot_merge(spark.createDataFrame(h2, h1.schema), restated, key, "updated_at", cols).collect()
    assert sorted(h3, key=str) == sorted(h2, key=str)


def test_snapshot_job_one_open_version_per_key(spark):
    history = snapshot_jobs.adx_snapshot(spark, data_dir("sf0.001"))
    assert history.where("valid_to IS NOT NULL").count() == 0
    assert history.groupBy("date", "symbol").count().where("count > 1").count() == 0
    assert history.select("version_id").distinct().count() == history.count()


def test_snapshot_reads_only_months_whose_keys_changed(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, scratch_dir)
    panel = I.indicator_panel(B.series_bars(inputs.price_bars(spark, data_dir("sf0.001")))).persist()
    snapshot_jobs.take_snapshot(store, "dma", panel.where("date < '2024-08-01' OR date >= '2024-09-01'"))
    read, real = [], store.read_months
    monkeypatch.setattr(store, "read_months", lambda name, months: read.append((name, set(months))) or real(name, months))
    snapshot_jobs.take_snapshot(store, "dma", panel.withColumn("close", F.lit(1.0)))
    assert {m for name, months in read if name == "dma_snapshot" for m in months if len(months) == 1} == {"2024-08"}
    monkeypatch.undo()
    history = store.read("dma_snapshot")
    assert history.count() == panel.count() == history.select("date", "symbol").distinct().count()
    before = store.generations("dma_snapshot_digests")
    snapshot_jobs.take_snapshot(store, "dma", panel)
    assert store.generations("dma_snapshot_digests") == before
    panel.unpersist()


@pytest.mark.parametrize("indicator", list(snapshot_jobs.SNAPSHOT_SOURCES))
def test_later_snapshot_adds_versions_without_shuffling_the_old_ones(spark, scratch_dir, monkeypatch, indicator):
    store = TableStore(spark, scratch_dir)
    stored = inputs.price_bars(spark, data_dir("sf0.001")).where("date >= '2024-07-01'")
    panel = I.indicator_panel(B.series_bars(stored)).persist()
    snapshot_jobs.take_snapshot(store, indicator, panel.where("symbol < 'M'"))
    plans, real = [], store.replace_months
    monkeypatch.setattr(store, "replace_months", lambda name, df, **how: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or real(name, df, **how))
    snapshot_jobs.take_snapshot(store, indicator, panel)
    assert len(plans) == 1 and "Join" not in plans[0]
    columns = snapshot_jobs.SNAPSHOT_SOURCES[indicator]
    want = snapshot_merge(None, panel, ["date", "symbol"], "date", columns)
    assert sorted(map(str, store.read(f"{indicator}_snapshot").select(*want.columns).collect())) == sorted(map(str, want.collect()))
    panel.unpersist()
