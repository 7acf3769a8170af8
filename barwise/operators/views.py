"""Chart-ready views over the indicator panel, and return statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MEASURES = ["adx", "rsi", "stochastic_oscillator", "atr", "ma_7_day"]


def newest_first(df: DataFrame) -> DataFrame:
    """Presentation order of the indicator tables: newest date first, then symbol.

    A global sort is a range shuffle of the whole result, so it is applied only where rows
    are shown or exported in order, never before a table is stored.
    """
    return df.orderBy(F.desc("date"), F.asc("symbol"))


def busiest_symbol(bars: DataFrame) -> Column:
    """The symbol with the most bars, ties to the smaller symbol, as a scalar subquery."""
    return (
        bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), F.asc("symbol"))
        .limit(1)
        .select("symbol")
        .scalar()
    )


def daily_rollup(panel: DataFrame) -> DataFrame:
    """Per date across symbols: maximum close, sum of ADX and sum of RSI."""
    return panel.groupBy("date").agg(
        F.max("close").alias("max_close"), F.sum("adx").alias("sum_adx"), F.sum("rsi").alias("sum_rsi")
    )


def measures_long(panel: DataFrame, measures: list[str] = DEFAULT_MEASURES) -> DataFrame:
    """Chosen indicator columns folded into (date, symbol, measure, value), NULLs left out."""
    cols = [m.lower() for m in measures]
    return (
        panel.select("date", "symbol", *cols)
        .unpivot(["date", "symbol"], cols, "measure", "value")
        .where(F.col("value").isNotNull())
    )


def strength_momentum(panel: DataFrame, symbol: str | Column, lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """Per date in ``[lo, hi]`` on which ``symbol`` has a bar: its maximum ADX, and the maximum
    RSI over all symbols that date (the chart relates its tables on date alone)."""
    in_range = panel.where(F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    adx = in_range.where(F.col("symbol") == symbol).groupBy("date").agg(F.max("adx").alias("adx"))
    rsi = in_range.groupBy("date").agg(F.max("rsi").alias("rsi"))
    return adx.join(rsi, "date", "left").select("date", "adx", "rsi")


def volatility_momentum(panel: DataFrame) -> DataFrame:
    """Per date with a bar: the sum of the oscillator and of the ATR."""
    return panel.groupBy("date").agg(
        F.sum("stochastic_oscillator").alias("stochastic_oscillator"), F.sum("atr").alias("atr")
    )


def trend(panel: DataFrame) -> DataFrame:
    """The distinct non-NULL 7-bar moving averages with their dates."""
    return panel.where(F.col("ma_7_day").isNotNull()).select("date", "ma_7_day").distinct()


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close simple and log returns; NULL on a first bar or a non-positive close."""
    prev = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    staged = bars.select("date", "symbol", "close", prev.alias("prev_close"))
    ok = (F.col("close") > 0) & (F.col("prev_close") > 0)
    ratio = F.col("close") / F.col("prev_close")
    return staged.select(
        "*", F.when(ok, ratio - 1).alias("simple_return"), F.when(ok, F.ln(ratio)).alias("log_return")
    )


def rsi_zones(rsi: DataFrame, upper: float = 70.0, lower: float = 30.0) -> DataFrame:
    """Per symbol: bars with an RSI, bars in the overbought and oversold zones, latest RSI."""
    latest = F.max(F.when(F.col("rsi").isNotNull(), F.struct("date", "rsi")))
    return (
        rsi.groupBy("symbol")
        .agg(
            F.count("rsi").alias("rsi_days"),
            F.count_if(F.col("rsi") >= upper).alias("overbought_days"),
            F.count_if(F.col("rsi") <= lower).alias("oversold_days"),
            latest.alias("_latest"),
        )
        .where(F.col("rsi_days") > 0)
        .select("symbol", "rsi_days", "overbought_days", "oversold_days", F.col("_latest.rsi").alias("last_rsi"))
    )


QUANTILES = [0.01, 0.05, 0.5, 0.95, 0.99]


def return_quantiles(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate return quantiles per symbol in one bounded-memory pass.

    ``percentile_approx`` keeps a mergeable summary per partial aggregate and answers with
    values that occur in the data, within ``n / accuracy`` ranks of the exact quantile.
    """
    qs = F.percentile_approx("simple_return", QUANTILES, accuracy)
    names = ["p01", "p05", "p50", "p95", "p99"]
    return (
        returns.where(F.col("simple_return").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
        .select("symbol", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
    )


def signal_outcomes(rsi: DataFrame, upper: float, lower: float, horizon: int) -> DataFrame:
    """What the close did ``horizon`` bars after RSI entered a zone, per symbol and zone.

    ``rsi`` has (symbol, date, close, rsi). An entry is scored when the later bar exists and both closes are
    positive. A reversal is a fall out of the overbought zone or a rise out of the oversold one.
    """
    series = Window.partitionBy("symbol").orderBy("date")
    zoned = rsi.withColumn("zone", F.when(F.col("rsi") >= upper, "overbought").when(F.col("rsi") <= lower, "oversold"))
    entry = F.col("zone").isNotNull() & ~F.col("zone").eqNullSafe(F.lag("zone").over(series))
    entries = zoned.select("symbol", "zone", "close", entry.alias("entry"), F.lead("close", horizon).over(series).alias("later")).where("entry")
    change = F.when((F.col("close") > 0) & (F.col("later") > 0), F.col("later") / F.col("close") - 1)
    reversal = F.when(F.col("zone") == "overbought", F.col("later") < F.col("close")).otherwise(F.col("later") > F.col("close"))
    return entries.withColumn("change", change).groupBy("symbol", "zone").agg(
        F.count("*").alias("entries"), F.count("change").alias("scored"), F.avg("change").alias("mean_return"),
        F.count_if(F.col("change").isNotNull() & reversal).alias("reversals"),
    )
