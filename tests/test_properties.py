"""Properties: results do not depend on input order or partitioning, indicators stay in range,
and the presentation order is newest first."""

from __future__ import annotations

from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import indicators as I
from barwise.operators.views import newest_first
from barwise.plans import indicator_tables
from barwise.sources import inputs
from tests.conftest import data_dir


def test_panel_independent_of_input_order_and_partitioning(spark):
    raw = inputs.price_bars(spark, data_dir("sf0.01"))
    a = I.indicator_panel(B.series_bars(raw)).collect()
    shuffled = raw.orderBy(F.rand(3)).repartition(13)
    b = I.indicator_panel(B.series_bars(shuffled)).collect()
    assert sorted(a, key=str) == sorted(b, key=str)


def test_load_batch_independent_of_input_order(spark):
    base = data_dir("sf0.01")
    extracts, runs = inputs.quote_extracts(spark, base), inputs.fetch_runs(spark, base)
    a = B.latest_extract_bars(extracts, runs).collect()
    b = B.latest_extract_bars(extracts.orderBy(F.rand(5)).repartition(11), runs.repartition(3)).collect()
    assert sorted(a, key=str) == sorted(b, key=str)


def test_oscillators_stay_in_range(spark):
    panel = indicator_tables.indicator_panel(spark, data_dir("sf0.01"))
    bad = panel.where(
        (F.col("rsi") < 0) | (F.col("rsi") > 100) | (F.col("adx") < 0) | (F.col("adx") > 100)
        | (F.col("atr") < 0) | (F.col("lowest_low") > F.col("highest_high"))
    )
    assert bad.count() == 0


def test_newest_first(spark):
    rows = newest_first(indicator_tables.moving_average_7(spark, data_dir("sf0.001"))).select("date", "symbol").collect()
    keys = [(r.date, r.symbol) for r in rows]
    assert keys == sorted(keys, key=lambda k: (-k[0].toordinal(), k[1]))


def test_command_line_finds_jobs():
    from barwise.__main__ import find_job

    assert find_job("indicator_panel") is indicator_tables.indicator_panel
    assert find_job("no_such_job") is None


PLAN_CHECKED = [
    indicator_tables.indicator_panel,
    indicator_tables.gain_loss,
    indicator_tables.directional_indicators,
]
