"""Indicator jobs over the stored bars table.

The five indicator tables (DMA, RSI, SOC, ATR, ADX) are written by their jobs; the
intermediate series (gain and loss, channel, true range, directional movement and
indicators) are returned for inspection and charts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import bars as B
from barwise.operators import indicators as I
from barwise.sources import inputs
from barwise.sources.tables import TableStore
from barwise.plans.sql_parts import STORED_BARS_SQL, round2


def stored_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored bars, one per usable (date, symbol), partitioned for per-symbol windows."""
    return B.series_bars(inputs.price_bars(spark, base_dir))


def _written(spark: SparkSession, table: str, df: DataFrame, store: TableStore | None) -> DataFrame:
    store = store or TableStore.for_run(spark, table)
    store.overwrite(table, df)
    return store.read(table)


def moving_average_7(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write and return the DMA table: 7-bar mean close, NULL until 7 closes are in the frame."""
    return _written(spark, "dma", I.moving_average(stored_bars(spark, base_dir)), store)


def rsi_14(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write and return the RSI table: 14-bar RSI from simple means of gain and loss."""
    return _written(spark, "rsi", I.rsi(stored_bars(spark, base_dir)), store)


def stochastic_oscillator(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write and return the SOC table: 14-bar %K with its price channel."""
    return _written(spark, "soc", I.stochastic_oscillator(stored_bars(spark, base_dir)), store)


def average_true_range(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write and return the ATR table: plain 14-bar mean of the true range."""
    return _written(spark, "atr", I.average_true_range(stored_bars(spark, base_dir)), store)


def directional_index(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write and return the ADX table: the unsmoothed directional movement index."""
    return _written(spark, "adx", I.directional_index(stored_bars(spark, base_dir)), store)


def gain_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bar, the change in close split into gain and loss."""
    return I.gain_loss(stored_bars(spark, base_dir))


def price_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bar, the 14-bar highest high and lowest low (partial frames allowed)."""
    return I.price_channel(stored_bars(spark, base_dir))


def true_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bar, the true range against the previous close."""
    return I.true_range(stored_bars(spark, base_dir))


def directional_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bar, plus and minus directional movement."""
    return I.directional_movement(stored_bars(spark, base_dir))


def directional_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bar, the 14-bar plus and minus directional indicators."""
    return I.directional_indicators(stored_bars(spark, base_dir))


def indicator_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five indicators per (date, symbol) of the stored bars, in one window pass."""
    return I.indicator_panel(stored_bars(spark, base_dir))


# Equivalent SQL (DuckDB dialect), used by the tests for the indicator jobs, over views named after the input
# tables.
INDICATOR_FRAME_SQL = """
WITH bars AS ({bars}),
prev AS (
    SELECT *, lag(high) OVER w AS prev_high, lag(low) OVER w AS prev_low,
           lag(close) OVER w AS prev_close
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
moves AS (
    SELECT *,
        close - prev_close AS price_change,
        CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0 END AS gain,
        CASE WHEN close - prev_close < 0 THEN abs(close - prev_close) ELSE 0 END AS loss,
        CASE WHEN high IS NULL OR low IS NULL OR prev_close IS NULL THEN NULL
             ELSE greatest(abs(high - low), abs(high - prev_close), abs(low - prev_close))
        END AS true_range,
        CASE WHEN high - prev_high > prev_low - low AND high - prev_high > 0
             THEN high - prev_high ELSE 0 END AS plus_dm,
        CASE WHEN prev_low - low > high - prev_high AND prev_low - low > 0
             THEN prev_low - low ELSE 0 END AS minus_dm
    FROM prev
),
frames AS (
    SELECT *,
        count(close) OVER w7 AS closes_7,
        avg(close) OVER w7 AS mean_close_7,
        count(*) OVER w14 AS bars_14,
        avg(gain) OVER w14 AS mean_gain,
        avg(loss) OVER w14 AS mean_loss,
        max(high) OVER w14 AS highest_high,
        min(low) OVER w14 AS lowest_low,
        avg(true_range) OVER w14 AS atr,
        avg(plus_dm) OVER w14 AS mean_plus_dm,
        avg(minus_dm) OVER w14 AS mean_minus_dm
    FROM moves
    WINDOW w7 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
di AS (
    SELECT *,
        CASE WHEN bars_14 = 14 AND atr <> 0 THEN 100 * (mean_plus_dm / atr) END AS plus_di,
        CASE WHEN bars_14 = 14 AND atr <> 0 THEN 100 * (mean_minus_dm / atr) END AS minus_di
    FROM frames
)
SELECT *,
    CASE WHEN closes_7 >= 7 THEN {ma} END AS ma_7_day,
    CASE WHEN bars_14 < 14 THEN NULL
         WHEN mean_loss = 0 THEN 100.0
         ELSE {rsi}
    END AS rsi,
    CASE WHEN highest_high <> lowest_low THEN {soc} END AS stochastic_oscillator,
    CASE WHEN plus_di + minus_di <> 0 THEN {adx} END AS adx
FROM di
"""


def indicator_frame_sql(bars_sql: str, series: str = "symbol") -> str:
    """Equivalent SQL of the whole indicator frame over ``bars_sql``; ``series`` lists the
    columns a series is partitioned by."""
    frame = INDICATOR_FRAME_SQL.format(
        bars=bars_sql,
        ma=round2("mean_close_7"),
        rsi=round2("100 - 100 / (1 + mean_gain / mean_loss)"),
        soc=round2("100 * ((close - lowest_low) / (highest_high - lowest_low))"),
        adx=round2("100 * abs((plus_di - minus_di) / (plus_di + minus_di))"),
    )
    return frame.replace("PARTITION BY symbol", f"PARTITION BY {series}")


def indicator_sql(columns: str, bars_sql: str = STORED_BARS_SQL) -> str:
    """Equivalent SQL selecting ``columns`` from the indicator frame over ``bars_sql``."""
    frame = indicator_frame_sql(bars_sql)
    return f"WITH frame AS ({frame}) SELECT date, symbol, close, {columns} FROM frame"


MOVING_AVERAGE_7_SQL = indicator_sql("ma_7_day")
GAIN_LOSS_SQL = indicator_sql("price_change, gain, loss")
RSI_14_SQL = indicator_sql("rsi")
PRICE_CHANNEL_SQL = indicator_sql("highest_high, lowest_low")
STOCHASTIC_OSCILLATOR_SQL = indicator_sql("highest_high, lowest_low, stochastic_oscillator")
TRUE_RANGE_SQL = indicator_sql("true_range")
AVERAGE_TRUE_RANGE_SQL = indicator_sql("atr")
DIRECTIONAL_MOVEMENT_SQL = indicator_sql("plus_dm, minus_dm")
DIRECTIONAL_INDICATORS_SQL = indicator_sql("plus_di, minus_di")
DIRECTIONAL_INDEX_SQL = indicator_sql("adx")
INDICATOR_PANEL_SQL = indicator_sql(
    "ma_7_day, rsi, highest_high, lowest_low, stochastic_oscillator, atr, adx"
)
