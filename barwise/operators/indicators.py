"""The five technical indicators, computed together over one window partitioning.

All frames are trailing ROWS frames over a symbol's bars in date order, so gaps in the
calendar do not matter and symbols never affect each other. Every average is a simple mean;
the formulas are deliberately not the textbook Wilder or exponential smoothings:

- DMA: ``round(mean7(close), 2)``, NULL unless the 7 bars all have a close.
- RSI: ``100 - 100 / (1 + mean14(gain) / mean14(loss))`` rounded, NULL before bar 14, 100 when
  the mean loss is 0. The first bar's change counts as a gain and loss of 0.
- SOC: %K only, ``round(100 * (close - ll) / (hh - ll), 2)`` over a 14-bar channel, defined
  from the first bar (no warm-up), NULL on a flat channel.
- ATR: ``mean14(true_range)`` of the non-NULL true ranges, no warm-up and no rounding.
- ADX: the *unsmoothed* DX, ``round(100 * |+DI - -DI| / (+DI + -DI), 2)``, where the DIs use
  14-bar means and are NULL unless the frame holds 14 bars.

Spark plans the whole panel as one hash exchange on ``symbol``, one sort on
``(symbol, date)`` and two window operators (the lags, then the frames). A symbol's bars are
one per calendar day, so the largest window partition is bounded by the length of the
calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["date", "symbol"]
INDICATORS = ["ma_7_day", "rsi", "highest_high", "lowest_low", "stochastic_oscillator", "atr", "adx"]
PANEL_COLUMNS = ["date", "symbol", "close", *INDICATORS]


SERIES = ("symbol",)


def _by_symbol(by: tuple[str, ...] = SERIES) -> Window:
    return Window.partitionBy(*by).orderBy("date")


def _trailing(n: int, by: tuple[str, ...] = SERIES) -> Window:
    return _by_symbol(by).rowsBetween(-(n - 1), Window.currentRow)


def _round2(c: Column) -> Column:
    """Two decimals, halves away from zero."""
    return F.round(c, 2)


def with_previous(bars: DataFrame, by: tuple[str, ...] = SERIES) -> DataFrame:
    """Adds the previous bar's high, low and close (NULL on a symbol's first bar)."""
    w = _by_symbol(by)
    return bars.select(
        "*",
        F.lag("high").over(w).alias("prev_high"),
        F.lag("low").over(w).alias("prev_low"),
        F.lag("close").over(w).alias("prev_close"),
    )


def with_moves(df: DataFrame) -> DataFrame:
    """Adds per-bar quantities that need only the previous bar.

    - ``price_change``, ``gain`` and ``loss``; a NULL change gives a gain and loss of 0.
    - ``true_range``: greatest of the bar's range and the two gaps from the previous close,
      NULL when any of the three is NULL (so NULL on the first bar).
    - ``plus_dm`` and ``minus_dm``; ties and NULLs give 0 and 0.
    """
    change = F.col("close") - F.col("prev_close")
    terms = [
        F.abs(F.col("high") - F.col("low")),
        F.abs(F.col("high") - F.col("prev_close")),
        F.abs(F.col("low") - F.col("prev_close")),
    ]
    any_null = terms[0].isNull() | terms[1].isNull() | terms[2].isNull()
    up = F.col("high") - F.col("prev_high")
    down = F.col("prev_low") - F.col("low")
    return df.select(
        "*",
        change.alias("price_change"),
        F.when(change > 0, change).otherwise(F.lit(0.0)).alias("gain"),
        F.when(change < 0, F.abs(change)).otherwise(F.lit(0.0)).alias("loss"),
        F.when(~any_null, F.greatest(*terms)).alias("true_range"),
        F.when((up > down) & (up > 0), up).otherwise(F.lit(0.0)).alias("plus_dm"),
        F.when((down > up) & (down > 0), down).otherwise(F.lit(0.0)).alias("minus_dm"),
    )


def with_frames(df: DataFrame, by: tuple[str, ...] = SERIES) -> DataFrame:
    """Adds the 7- and 14-bar trailing aggregates every indicator is built from."""
    w7, w14 = _trailing(7, by), _trailing(14, by)
    full14 = F.count(F.lit(1)).over(w14) == 14
    return df.select(
        "*",
        F.count("close").over(w7).alias("closes_7"),
        F.avg("close").over(w7).alias("mean_close_7"),
        F.when(full14, F.avg("gain").over(w14)).alias("avg_gain"),
        F.when(full14, F.avg("loss").over(w14)).alias("avg_loss"),
        F.max("high").over(w14).alias("highest_high"),
        F.min("low").over(w14).alias("lowest_low"),
        F.avg("true_range").over(w14).alias("atr"),
        F.when(full14, F.avg("plus_dm").over(w14)).alias("avg_plus_dm"),
        F.when(full14, F.avg("minus_dm").over(w14)).alias("avg_minus_dm"),
        F.when(full14, F.avg("true_range").over(w14)).alias("avg_tr"),
    )


def with_indicators(df: DataFrame) -> DataFrame:
    """Adds the final indicator columns from the frame aggregates."""
    ma7 = F.when(F.col("closes_7") >= 7, _round2(F.col("mean_close_7")))
    rsi = (
        F.when(F.col("avg_gain").isNull() | F.col("avg_loss").isNull(), F.lit(None).cast("double"))
        .when(F.col("avg_loss") == 0, F.lit(100.0))
        .otherwise(_round2(100 - 100 / (1 + F.try_divide(F.col("avg_gain"), F.col("avg_loss")))))
    )
    soc = _round2(
        100 * F.try_divide(F.col("close") - F.col("lowest_low"), F.col("highest_high") - F.col("lowest_low"))
    )
    plus_di = 100 * F.try_divide(F.col("avg_plus_dm"), F.col("avg_tr"))
    minus_di = 100 * F.try_divide(F.col("avg_minus_dm"), F.col("avg_tr"))
    staged = df.select("*", ma7.alias("ma_7_day"), rsi.alias("rsi"), soc.alias("stochastic_oscillator"),
                       plus_di.alias("plus_di"), minus_di.alias("minus_di"))
    dx = _round2(100 * F.abs(F.try_divide(F.col("plus_di") - F.col("minus_di"), F.col("plus_di") + F.col("minus_di"))))
    return staged.select("*", dx.alias("adx"))


def indicator_frame(bars: DataFrame, by: tuple[str, ...] = SERIES) -> DataFrame:
    """Bars with every intermediate and final indicator column.

    ``bars`` should hold one row per date within each series; a series is a symbol unless
    ``by`` names other columns (for example a symbol as of one day). Select the columns you
    need: Catalyst prunes the window expressions nobody reads.
    """
    return with_indicators(with_frames(with_moves(with_previous(bars, by)), by))


def _select(bars: DataFrame, *cols: str) -> DataFrame:
    return indicator_frame(bars).select(*KEY, "close", *cols)


def moving_average(bars: DataFrame) -> DataFrame:
    """The DMA table: date, symbol, close, ma_7_day."""
    return _select(bars, "ma_7_day")


def gain_loss(bars: DataFrame) -> DataFrame:
    return _select(bars, "price_change", "gain", "loss")


def rsi(bars: DataFrame) -> DataFrame:
    """The RSI table: date, symbol, close, rsi."""
    return _select(bars, "rsi")


def price_channel(bars: DataFrame) -> DataFrame:
    return _select(bars, "highest_high", "lowest_low")


def stochastic_oscillator(bars: DataFrame) -> DataFrame:
    """The SOC table: date, symbol, close, highest_high, lowest_low, stochastic_oscillator."""
    return _select(bars, "highest_high", "lowest_low", "stochastic_oscillator")


def true_range(bars: DataFrame) -> DataFrame:
    return _select(bars, "true_range")


def average_true_range(bars: DataFrame) -> DataFrame:
    """The ATR table: date, symbol, close, atr."""
    return _select(bars, "atr")


def directional_movement(bars: DataFrame) -> DataFrame:
    return _select(bars, "plus_dm", "minus_dm")


def directional_indicators(bars: DataFrame) -> DataFrame:
    return _select(bars, "plus_di", "minus_di")


def directional_index(bars: DataFrame) -> DataFrame:
    """The ADX table: date, symbol, close, adx."""
    return _select(bars, "adx")


def indicator_panel(bars: DataFrame) -> DataFrame:
    """All five indicators side by side, one row per bar, related on the full key."""
    return indicator_frame(bars).select(*PANEL_COLUMNS)


def stored_panel(bars: DataFrame) -> DataFrame:
    """The panel over a bars table as it is stored, unusable keys included.

    Rows without a symbol belong to no series: they pass through with NULL indicators instead of
    meeting in one window partition.
    """
    types = indicator_panel(bars).schema
    rest = bars.where("symbol IS NULL").select(*KEY, "close", *[F.lit(None).cast(types[c].dataType).alias(c) for c in INDICATORS])
    return indicator_panel(bars.where("symbol IS NOT NULL")).unionByName(rest)


# The five indicator tables and the panel columns each one keeps.
INDICATOR_TABLES = {
    "dma": ["date", "symbol", "close", "ma_7_day"],
    "rsi": ["date", "symbol", "close", "rsi"],
    "soc": ["date", "symbol", "close", "highest_high", "lowest_low", "stochastic_oscillator"],
    "atr": ["date", "symbol", "close", "atr"],
    "adx": ["date", "symbol", "close", "adx"],
}
