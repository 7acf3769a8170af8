"""Indicator formulas on hand-checkable series, edge cases, and equivalent DuckDB SQL."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest

from barwise.operators import indicators as I
from barwise.plans import indicator_tables as plans
from tests.conftest import assert_same_rows, data_dir, duck_rows

BAR_DDL = "date date, open double, high double, low double, close double, volume bigint, symbol string"


def weekdays(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def series_bars(spark, closes, symbol="AAA", start=dt.date(2024, 1, 1), spread=1.0):
    rows = [
        (d, c, None if c is None else c + spread, None if c is None else c - spread, c, 1000, symbol)
        for d, c in zip(weekdays(start, len(closes)), closes)
    ]
    return spark.createDataFrame(rows, BAR_DDL)


GOLDEN_CLOSES = [10, 11, 13, 12, 12, 15, 14, 16, 19, 18, 17, 20, 22, 21, 25, 23]
GOLDEN = {
    # row: (true_range, ma_7_day, rsi, highest_high, lowest_low, soc, atr, adx)
    1: (None, None, None, 11, 9, 50.00, None, None),
    2: (2, None, None, 12, 9, 66.67, Fraction(2), None),
    3: (3, None, None, 14, 9, 80.00, Fraction(5, 2), None),
    7: (2, 12.43, None, 16, 9, 71.43, Fraction(5, 2), None),
    8: (3, 13.29, None, 17, 9, 87.50, Fraction(18, 7), None),
    12: (4, 17.00, None, 21, 9, 91.67, Fraction(30, 11), None),
    13: (3, 18.00, None, 23, 9, 92.86, Fraction(11, 4), None),
    14: (2, 19.00, 76.19, 23, 9, 85.71, Fraction(35, 13), 52.38),
    15: (5, 20.29, 80.00, 26, 10, 93.75, Fraction(20, 7), 60.00),
    16: (3, 20.86, 73.08, 26, 11, 80.00, Fraction(41, 14), 46.15),
}


def test_golden_series(spark):
    bars = series_bars(spark, [float(c) for c in GOLDEN_CLOSES])
    rows = (
        I.indicator_frame(bars)
        .select("true_range", "ma_7_day", "rsi", "highest_high", "lowest_low", "stochastic_oscillator", "atr", "adx")
        .orderBy(I.F.col("date"))
        .collect()
    )
    for i, want in GOLDEN.items():
        got = rows[i - 1]
        for g, w in zip(got, want):
            if w is None:
                assert g is None, (i, got)
            else:
                assert g == pytest.approx(float(w), abs=1e-9), (i, got, want)


def test_flat_series(spark):
    rows = I.indicator_frame(series_bars(spark, [10.0] * 20, spread=0.0)).orderBy("date").collect()
    for n, r in enumerate(rows, start=1):
        assert r.stochastic_oscillator is None
        assert r.adx is None
        assert r.rsi == (100.0 if n >= 14 else None)
        assert r.atr == (None if n == 1 else 0.0)


@pytest.mark.parametrize("step,rsi_value", [(1.0, 100.0), (-1.0, 0.0)])
def test_trending_series(spark, step, rsi_value):
    closes = [50.0 + step * i for i in range(20)]
    rows = I.indicator_frame(series_bars(spark, closes)).orderBy("date").collect()
    for n, r in enumerate(rows, start=1):
        if n >= 14:
            assert r.rsi == rsi_value and r.adx == 100.0
        else:
            assert r.rsi is None and r.adx is None


def test_short_history_and_null_close(spark):
    short = I.indicator_frame(series_bars(spark, [10.0, 11.0, 12.0, 11.0, 13.0, 12.0])).collect()
    assert all(r.ma_7_day is None and r.rsi is None and r.adx is None for r in short)
    assert all(r.stochastic_oscillator is not None for r in short)
    closes = [10.0 + i for i in range(20)]
    closes[7] = None
    rows = I.indicator_frame(series_bars(spark, closes)).orderBy("date").collect()
    assert all(rows[i].ma_7_day is None for i in range(7, 14))
    assert rows[14].ma_7_day is not None
    assert (rows[7].gain, rows[7].loss, rows[8].gain, rows[8].loss) == (0.0, 0.0, 0.0, 0.0)


def test_equal_expansion_and_gaps(spark):
    rows = [
        (dt.date(2024, 1, 1), 10.0, 11.0, 9.0, 10.0, 1, "EQ"),
        (dt.date(2024, 1, 2), 10.0, 12.0, 8.0, 10.0, 1, "EQ"),
    ]
    r = I.directional_movement(spark.createDataFrame(rows, BAR_DDL)).orderBy("date").collect()[1]
    assert (r.plus_dm, r.minus_dm) == (0.0, 0.0)
    closes = [float(c) for c in GOLDEN_CLOSES]
    gap = series_bars(spark, closes).collect()
    shifted = [r if i < 8 else r.asDict() | {"date": r.date + dt.timedelta(days=35)} for i, r in enumerate(gap)]
    shifted = [tuple(r.values()) if isinstance(r, dict) else tuple(r) for r in shifted]
    a = I.indicator_panel(series_bars(spark, closes)).drop("date").orderBy("close").collect()
    b = I.indicator_panel(spark.createDataFrame(shifted, BAR_DDL)).drop("date").orderBy("close").collect()
    assert sorted(a) == sorted(b)


def test_symbols_are_independent(spark):
    one = series_bars(spark, [float(c) for c in GOLDEN_CLOSES], symbol="AAA")
    other = series_bars(spark, [float(c) * 3 for c in GOLDEN_CLOSES], symbol="BBB")
    both = I.indicator_panel(one.unionByName(other)).where("symbol = 'AAA'").orderBy("date").collect()
    alone = I.indicator_panel(one).orderBy("date").collect()
    assert both == alone


def test_panel_plans_one_exchange(spark):
    plan = I.indicator_panel(series_bars(spark, [1.0, 2.0]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.indicator_panel, plans.INDICATOR_PANEL_SQL),
        (plans.gain_loss, plans.GAIN_LOSS_SQL),
        (plans.true_range, plans.TRUE_RANGE_SQL),
        (plans.directional_movement, plans.DIRECTIONAL_MOVEMENT_SQL),
        (plans.directional_indicators, plans.DIRECTIONAL_INDICATORS_SQL),
    ],
)
def test_matches_equivalent_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same_rows(job(spark, base), duck_rows(base, sql))


def test_written_tables_match_equivalent_sql(spark, scratch_dir):
    from barwise.sources.tables import TableStore

    base = data_dir("sf0.01")
    store = TableStore(spark, scratch_dir)
    for job, sql in [
        (plans.moving_average_7, plans.MOVING_AVERAGE_7_SQL),
        (plans.rsi_14, plans.RSI_14_SQL),
        (plans.stochastic_oscillator, plans.STOCHASTIC_OSCILLATOR_SQL),
        (plans.average_true_range, plans.AVERAGE_TRUE_RANGE_SQL),
        (plans.directional_index, plans.DIRECTIONAL_INDEX_SQL),
    ]:
        assert_same_rows(job(spark, base, store=store), duck_rows(base, sql))
    assert sorted(store.generations("dma")) == [0]
