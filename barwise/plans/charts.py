"""Chart-ready views over the indicator panel, and return statistics of the stored bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import next_weekday
from barwise.operators import bars as B
from barwise.operators import indicators as I
from barwise.operators import views as V
from barwise.plans.sql_parts import STORED_BARS_SQL
from barwise.plans.indicator_tables import INDICATOR_PANEL_SQL, indicator_sql
from barwise.plans.forecasting import DEFAULT_AS_OF, refresh_forecasts
from barwise.plans.incremental import full_refresh
from barwise.sources import inputs
from barwise.sources.tables import TableStore, run_concurrently

CHART_FROM = dt.date(2024, 9, 5)
CHART_TO = dt.date(2024, 11, 12)


def _bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.series_bars(inputs.price_bars(spark, base_dir))


def _panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.indicator_panel(_bars(spark, base_dir))


def _symbol(spark: SparkSession, base_dir: str, symbol: str | None) -> str | Column:
    return symbol if symbol is not None else V.busiest_symbol(B.dedupe_bars(inputs.price_bars(spark, base_dir)))


def _panel_of(spark: SparkSession, base_dir: str, symbol: str | None) -> DataFrame:
    """The panel of one symbol; the others are left out before any window runs."""
    bars = inputs.price_bars(spark, base_dir).where(F.col("symbol") == _symbol(spark, base_dir, symbol))
    return I.indicator_panel(B.series_bars(bars))


def measure_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date: maximum close, sum of ADX and sum of RSI across symbols."""
    return V.daily_rollup(_panel(spark, base_dir))


def measures_long(spark: SparkSession, base_dir: str, measures: list[str] = V.DEFAULT_MEASURES) -> DataFrame:
    """Chosen indicators as named series, one row per (date, symbol, measure)."""
    return V.measures_long(_panel(spark, base_dir), measures)


def chart_strength_momentum(
    spark: SparkSession, base_dir: str, symbol: str | None = None, lo=CHART_FROM, hi=CHART_TO
) -> DataFrame:
    """Trend strength (ADX of one symbol) against momentum (maximum RSI of all) per date.

    Without a ``symbol``, the symbol with the most stored bars is charted.
    """
    return V.strength_momentum(_panel(spark, base_dir), _symbol(spark, base_dir, symbol), lo, hi)


def chart_volatility_momentum(spark: SparkSession, base_dir: str, symbol: str | None = None) -> DataFrame:
    """Oscillator and ATR of one symbol per date (default: the symbol with the most bars)."""
    return V.volatility_momentum(_panel_of(spark, base_dir, symbol))


def chart_trend(spark: SparkSession, base_dir: str, symbol: str | None = None) -> DataFrame:
    """The non-NULL 7-bar moving averages of one symbol (default: the symbol with the most bars)."""
    return V.trend(_panel_of(spark, base_dir, symbol))


def watchlist_outlook(
    spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, store: TableStore | None = None
) -> DataFrame:
    """Each desk's morning sheet: the latest indicators of its symbols beside the forecast close.

    The indicators and the forecasts do not depend on each other and are renewed side by side.
    """
    store = store or TableStore.for_run(spark, "watchlist_outlook")
    day = F.lit(as_of).cast("date")
    values = ["close", "ma_7_day", "rsi", "stochastic_oscillator", "atr", "adx"]
    latest = F.max_by(F.struct(F.col("date").alias("last_date"), *values), "date").alias("latest")
    indicators, forecasts = run_concurrently(
        [lambda: full_refresh(spark, base_dir, store), lambda: refresh_forecasts(spark, base_dir, store, as_of)]
    )
    panel = indicators.where(F.col("date") < day).groupBy("symbol").agg(latest).select("symbol", "latest.*")
    target = next_weekday(day, 7)
    ahead = forecasts.where(F.col("date") == target).groupBy("symbol").agg(F.max("close").alias("forecast_close"))
    change = F.try_divide(F.col("forecast_close"), F.col("close")) - 1
    return (
        B.watchlist_symbols(inputs.watchlists(spark, base_dir), as_of)
        .join(panel, "symbol", "left").join(ahead, "symbol", "left")
        .select("desk", "symbol", "last_date", *values, target.alias("forecast_date"), "forecast_close", change.alias("expected_change"))
    )


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close-to-close simple and log returns per bar."""
    return V.daily_returns(_bars(spark, base_dir))


def rsi_zone_days(spark: SparkSession, base_dir: str, upper: float = 70.0, lower: float = 30.0) -> DataFrame:
    """Per symbol, days RSI spent in the overbought and oversold zones, and the latest RSI."""
    return V.rsi_zones(I.rsi(_bars(spark, base_dir)), upper, lower)


def rsi_signal_outcomes(spark: SparkSession, base_dir: str, upper: float = 70.0, lower: float = 30.0, horizon: int = 7) -> DataFrame:
    """Whether entering an RSI zone told anything about the close ``horizon`` bars later."""
    return V.signal_outcomes(I.rsi(_bars(spark, base_dir)), upper, lower, horizon)


def return_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 1/5/50/95/99th percentile daily returns per symbol."""
    return V.return_quantiles(V.daily_returns(_bars(spark, base_dir)))


# Equivalent SQL (DuckDB dialect), used by the tests.
_BUSIEST_SQL = f"SELECT symbol FROM ({STORED_BARS_SQL}) GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1"

MEASURE_ROLLUP_SQL = f"""
SELECT date, max(close) AS max_close, sum(adx) AS sum_adx, sum(rsi) AS sum_rsi
FROM ({INDICATOR_PANEL_SQL}) GROUP BY date
"""

MEASURES_LONG_SQL = f"""
SELECT date, symbol, measure, value FROM (
    UNPIVOT ({INDICATOR_PANEL_SQL}) ON adx, rsi, stochastic_oscillator, atr, ma_7_day
    INTO NAME measure VALUE value)
WHERE value IS NOT NULL
"""

CHART_STRENGTH_MOMENTUM_SQL = f"""
WITH p AS ({INDICATOR_PANEL_SQL}),
r AS (SELECT * FROM p WHERE date BETWEEN DATE '2024-09-05' AND DATE '2024-11-12')
SELECT a.date, a.adx, m.rsi FROM
    (SELECT date, max(adx) AS adx FROM r WHERE symbol = ({_BUSIEST_SQL}) GROUP BY date) a
    LEFT JOIN (SELECT date, max(rsi) AS rsi FROM r GROUP BY date) m ON a.date = m.date
"""

CHART_VOLATILITY_MOMENTUM_SQL = f"""
SELECT date, sum(stochastic_oscillator) AS stochastic_oscillator, sum(atr) AS atr
FROM ({INDICATOR_PANEL_SQL}) WHERE symbol = ({_BUSIEST_SQL}) GROUP BY date
"""

CHART_TREND_SQL = f"""
SELECT DISTINCT date, ma_7_day FROM ({INDICATOR_PANEL_SQL})
WHERE symbol = ({_BUSIEST_SQL}) AND ma_7_day IS NOT NULL
"""

DAILY_RETURNS_SQL = f"""
WITH r AS (SELECT date, symbol, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
           FROM ({STORED_BARS_SQL}))
SELECT date, symbol, close, prev_close,
       CASE WHEN close > 0 AND prev_close > 0 THEN close / prev_close - 1 END AS simple_return,
       CASE WHEN close > 0 AND prev_close > 0 THEN ln(close / prev_close) END AS log_return
FROM r
"""

RSI_ZONE_DAYS_SQL = f"""
SELECT symbol, count(rsi) AS rsi_days, count(*) FILTER (WHERE rsi >= 70) AS overbought_days,
       count(*) FILTER (WHERE rsi <= 30) AS oversold_days, arg_max(rsi, date) FILTER (WHERE rsi IS NOT NULL) AS last_rsi
FROM ({INDICATOR_PANEL_SQL}) GROUP BY symbol HAVING count(rsi) > 0
"""


RSI_SIGNAL_OUTCOMES_SQL = f"""
WITH zoned AS (
    SELECT symbol, date, close, CASE WHEN rsi >= 70 THEN 'overbought' WHEN rsi <= 30 THEN 'oversold' END AS zone
    FROM ({indicator_sql("rsi")})
),
entries AS (
    SELECT symbol, zone, close, lead(close, 7) OVER w AS later, lag(zone) OVER w AS before FROM zoned
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, zone, count(*) AS entries, count(*) FILTER (WHERE close > 0 AND later > 0) AS scored,
       avg(later / close - 1) FILTER (WHERE close > 0 AND later > 0) AS mean_return,
       count(*) FILTER (WHERE close > 0 AND later > 0 AND CASE zone WHEN 'overbought' THEN later < close ELSE later > close END) AS reversals
FROM entries WHERE zone IS NOT NULL AND zone IS DISTINCT FROM before GROUP BY symbol, zone
"""
