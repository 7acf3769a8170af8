"""Jobs that stop half way must be finished by the next run, with the undisturbed result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import indicators as I
from barwise.plans import loading
from barwise.sources import inputs
from barwise.sources.tables import TableStore
from barwise.streaming import bar_stream
from tests.conftest import data_dir


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def recent_inputs(spark, scratch_dir):
    """The input tables with their last months only, so that the tables have few folders."""
    base = data_dir("sf0.001")
    folder = f"{scratch_dir}/recent"
    inputs.quote_extracts(spark, base).where("Date >= '2024-08-01'").write.parquet(f"{folder}/quote_extracts.parquet")
    inputs.price_bars(spark, base).where("date IS NULL OR date >= '2024-07-01'").write.parquet(f"{folder}/price_bars.parquet")
    inputs.fetch_runs(spark, base).write.parquet(f"{folder}/fetch_runs.parquet")
    return folder


class Stopped(Exception):
    """Stands for a lost driver in these tests."""


def stop_after(monkeypatch, renames):
    """Let the given number of renames through and fail the next one."""
    rename, left = TableStore._rename, [renames]

    def limited(self, src, dst):
        if left[0] == 0:
            raise Stopped
        left[0] -= 1
        return rename(self, src, dst)

    monkeypatch.setattr(TableStore, "_rename", limited)


@pytest.mark.parametrize("renames", [0, 1, 4])
def test_stopped_load_is_finished_by_the_next(spark, scratch_dir, recent_inputs, monkeypatch, renames):
    base = recent_inputs
    want = rows_of(loading.daily_bar_load(spark, base, TableStore(spark, f"{scratch_dir}/whole")))
    store = TableStore(spark, f"{scratch_dir}/stopped")
    with monkeypatch.context() as patch:
        stop_after(patch, renames)
        try:
            loading.daily_bar_load(spark, base, store)
            loading.daily_bar_load(spark, base, store)  # the second run replaces single months
        except Stopped:
            pass
    assert rows_of(loading.daily_bar_load(spark, base, store)) == want


def test_stopped_stream_is_finished_by_the_next(spark, scratch_dir, recent_inputs, monkeypatch):
    base = recent_inputs
    whole = TableStore(spark, f"{scratch_dir}/whole")
    want = rows_of(bar_stream.indicator_stream_update(spark, base, whole))
    for renames in (1, 3, 5):  # before the bars, before the panel, between the indicator tables
        store = TableStore(spark, f"{scratch_dir}/stopped-{renames}")
        with monkeypatch.context() as patch:
            stop_after(patch, renames)
            with pytest.raises(Exception):
                bar_stream.indicator_stream_update(spark, base, store)
        assert rows_of(bar_stream.indicator_stream_update(spark, base, store)) == want
        for name in I.INDICATOR_TABLES:
            assert rows_of(store.read(name)) == rows_of(whole.read(name))


def test_latest_bars_of_a_stored_table_are_chosen_before_the_shuffle(spark):
    stored = inputs.price_bars(spark, data_dir("sf0.001"))
    got = B.latest_series_bars(stored, loading.LOOK_BACK)
    assert rows_of(got) == rows_of(B.latest_bars(B.series_bars(stored), loading.LOOK_BACK).select(*got.columns))
    assert "WindowGroupLimit" in got._jdf.queryExecution().optimizedPlan().toString()
