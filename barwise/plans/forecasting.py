"""Forecast jobs: the seven-weekday ARIMA(5,1,0) forecast of every watched symbol's five
measures, its upsert into the stored forecasts, and accuracy and backtest reports.

The forecast reads the newest eligible fetch per day with *unrounded* vendor values over the
trailing 90 days before the as-of date, for the symbols watched at that date. Each (symbol,
measure) series has its own model; a task fits many of them side by side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import normalize_symbol, next_weekday
from barwise.operators import bars as B
from barwise.operators import forecast as FC
from barwise.operators.monitoring import drifting_errors
from barwise.plans.loading import upsert_by_month
from barwise.plans.sql_parts import LATEST_SQL, norm_symbol, not_nan, watched_sql
from barwise.sources import inputs
from barwise.sources.schemas import BAR_COLUMNS
from barwise.sources.tables import TableStore, written

DEFAULT_AS_OF = dt.date(2024, 11, 9)
WINDOW_DAYS = 90
BACKTEST_FROM = dt.date(2024, 10, 1)
BACKTEST_TO = dt.date(2024, 10, 31)
RAW = ["Open", "High", "Low", "Close", "Volume"]


def newest_raw_bars(extracts: DataFrame, runs: DataFrame) -> DataFrame:
    """Newest eligible fetch per (date, symbol) with the vendor's unrounded values."""
    eligible = B.eligible_extracts(extracts, runs).select(
        F.to_date("Date").alias("date"), normalize_symbol("symbol").alias("symbol"), *RAW, "fetched_at", "run_id"
    )
    newest = B.newest_per_key(eligible, RAW)
    return newest.select("date", "symbol", *[F.col(v).alias(v.lower()) for v in RAW])


def window_series(
    spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, symbols: DataFrame | None = None
) -> DataFrame:
    """(symbol, measure, date, value) of the given or the watched symbols over the trailing window."""
    extracts = B.trailing_days(inputs.quote_extracts(spark, base_dir), as_of, WINDOW_DAYS)
    raw = newest_raw_bars(extracts, inputs.fetch_runs(spark, base_dir))
    chosen = B.chosen_symbols(inputs.watchlists(spark, base_dir), as_of) if symbols is None else symbols
    return FC.measure_series(raw.join(chosen, "symbol", "left_semi"))


def forecast_rows(
    spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, method: str = "mle", symbols: DataFrame | None = None
) -> DataFrame:
    """Seven forecast bars per given or watched symbol with at least one value."""
    fits = FC.fit_forecasts(window_series(spark, base_dir, as_of, symbols), method)
    return FC.assemble(fits, as_of).select(*BAR_COLUMNS)


def forecast_series(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The forecast's input series in long form."""
    return window_series(spark, base_dir, as_of)


def forecast_css(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The forecast with closed-form conditional-least-squares coefficients (not upserted)."""
    return forecast_rows(spark, base_dir, as_of, "css")


def forecast_fit_report(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """How each forecast series was fitted, to audit the forecast.

    Every chosen symbol with a value in any measure has a row for each of the five.
    """
    series = window_series(spark, base_dir, as_of)
    every = series.select("symbol").distinct().select("symbol", F.explode(F.array(*map(F.lit, FC.MEASURES))).alias("measure"))
    return every.join(FC.report_fits(series), ["symbol", "measure"], "left").fillna({"series_length": 0, "used_fallback": True})


def refresh_forecasts(
    spark: SparkSession, base_dir: str, store: TableStore, as_of: dt.date | str = DEFAULT_AS_OF, symbols: DataFrame | None = None
) -> DataFrame:
    """Upsert the maximum-likelihood forecast into the store's forecasts table."""
    forecasts = forecast_rows(spark, base_dir, as_of, "mle", symbols)
    return upsert_by_month(store, "forecast_bars", inputs.forecast_bars(spark, base_dir), forecasts).select(*BAR_COLUMNS)


def forecast_refresh(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                     store: TableStore | None = None) -> DataFrame:
    """Forecast every watched symbol and return the stored forecasts after the upsert."""
    return refresh_forecasts(spark, base_dir, store or TableStore.for_run(spark, "forecast_refresh"), as_of)


def forecast_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each run day, the next seven weekdays (the dates forecasts are written for)."""
    anchors = inputs.fetch_runs(spark, base_dir).select(F.to_date("requested_at").alias("anchor")).distinct()
    return FC.forecast_dates(anchors).select("anchor", F.col("step").cast("int"), "date")


def bars_between(spark: SparkSession, base_dir: str, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """The newest landed bars dated from ``first`` to ``last``; the bounds reach the scan."""
    extracts = inputs.quote_extracts(spark, base_dir)
    days = (last - first).days + 1 if first else 0
    within = B.trailing_days(extracts, last + dt.timedelta(days=1), days) if days else extracts.limit(0)
    return B.latest_extract_bars(within, inputs.fetch_runs(spark, base_dir))


def forecast_errors(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Mean errors of (forecast, actual) pairs for each key."""
    err = F.col("forecast") - F.col("actual")
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.avg(F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")))).alias("mape"),
    )


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the stored forecasts against the bars that later arrived, per symbol and measure."""
    stored = inputs.forecast_bars(spark, base_dir)
    fc = FC.measure_series(stored).withColumnRenamed("value", "forecast")
    span = stored.agg(F.min("date"), F.max("date")).first()
    actual = FC.measure_series(bars_between(spark, base_dir, *span)).withColumnRenamed("value", "actual")
    return forecast_errors(fc.join(actual, ["symbol", "measure", "date"]), ["symbol", "measure"])


def recorded_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every recorded forecast value beside the bar that later arrived.

    Of runs made twice on one day the later one counts, with its missing values too.
    """
    newest = F.max(F.struct("made_at", *FC.MEASURES)).alias("_n")
    runs = inputs.forecast_log(spark, base_dir).groupBy("as_of", "symbol", "date").agg(newest).select("as_of", "symbol", "date", "_n.*")
    span = runs.agg(F.min("date"), F.max("date")).first()
    fc = FC.measure_series(runs, ["as_of", "symbol"]).withColumnRenamed("value", "forecast")
    actual = FC.measure_series(bars_between(spark, base_dir, *span)).withColumnRenamed("value", "actual")
    return fc.join(actual, ["symbol", "measure", "date"])


def forecast_run_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of every recorded forecast run per symbol and measure."""
    return forecast_errors(recorded_pairs(spark, base_dir), ["as_of", "symbol", "measure"])


def forecast_bands(
    spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, low: float = 0.1, high: float = 0.9
) -> DataFrame:
    """The close forecast of every watched symbol with a band from how far earlier ones missed.

    The band spans the ``low`` to ``high`` quantile of the misses of the same symbol and step that
    were known at ``as_of``; without any it is NULL.
    """
    series = written(window_series(spark, base_dir, as_of), "forecast-series")
    closes = FC.fit_forecasts(series.where("measure = 'close'")).select("symbol", "step", F.round(F.nanvl("value", F.lit(None)), 2).alias("close"))
    days = FC.forecast_dates(series.select("symbol", F.lit(as_of).cast("date").alias("anchor")).distinct())
    day = F.lit(as_of).cast("date")
    past = recorded_pairs(spark, base_dir).where((F.col("measure") == "close") & (F.col("as_of") < day) & (F.col("date") < day))
    rows = days.join(closes, ["symbol", "step"], "left").join(FC.miss_bands(past, low, high), ["symbol", "step"], "left")
    return rows.select(
        "date", "symbol", F.col("step").cast("int").alias("step"), "close", F.coalesce("misses", F.lit(0)).cast("long").alias("misses"),
        (F.col("close") * (1 + F.col("low_miss"))).alias("low"), (F.col("close") * (1 + F.col("high_miss"))).alias("high"),
    )


def forecast_order_search(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """For each forecast series the autoregressive order that fits best, beside the fit of the order in use."""
    return FC.report_orders(window_series(spark, base_dir, as_of))


def forecast_drift_alert(spark: SparkSession, base_dir: str, weeks: int = 4) -> DataFrame:
    """Symbols and measures whose recorded forecast errors grew over the last ``weeks``."""
    return drifting_errors(written(forecast_run_accuracy(spark, base_dir), "run-accuracy"), weeks)


def symbol_refresh(
    spark: SparkSession, base_dir: str, symbols: list[str] | None = None, as_of: dt.date | str = DEFAULT_AS_OF, store: TableStore | None = None
) -> DataFrame:
    """Load the trailing 90 days of the given tickers, renew their forecasts, return the bars.

    Tickers may be typed in any case and with surrounding spaces; the default is every symbol
    in the landed extracts.
    """
    store = store or TableStore.for_run(spark, "symbol_refresh")
    extracts = inputs.quote_extracts(spark, base_dir)
    typed = extracts.select("symbol") if symbols is None else spark.createDataFrame([(s,) for s in symbols], "symbol string")
    chosen = typed.select(normalize_symbol("symbol").alias("symbol")).distinct()
    batch = B.latest_extract_bars(B.trailing_days(extracts, as_of, WINDOW_DAYS), inputs.fetch_runs(spark, base_dir))
    bars = upsert_by_month(store, "price_bars", inputs.price_bars(spark, base_dir), batch.join(chosen, "symbol", "left_semi"))
    refresh_forecasts(spark, base_dir, store, as_of, chosen)
    return bars.select(*BAR_COLUMNS)


def _weekdays(lo: dt.date, hi: dt.date) -> list[dt.date]:
    days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    return [d for d in days if d.weekday() < 5]


def forecast_backtest(spark: SparkSession, base_dir: str, lo: dt.date = BACKTEST_FROM, hi: dt.date = BACKTEST_TO) -> DataFrame:
    """Walk-forward test of the close forecast over every weekday as-of date in ``[lo, hi]``.

    The closes of a symbol are gathered once. Each watchlist row is copied to the as-of dates at
    which it was active, and one model is fitted per (as-of date, symbol), to the closes in its
    trailing window. Forecasts are scored against the newest bars on the forecast dates.
    """
    as_ofs = F.array(*[F.lit(d) for d in _weekdays(lo, hi)])
    extracts = B.trailing_days(inputs.quote_extracts(spark, base_dir), hi + dt.timedelta(days=1), (hi - lo).days + 1 + WINDOW_DAYS)
    raw = newest_raw_bars(extracts, inputs.fetch_runs(spark, base_dir)).select("date", "symbol", "close")
    bars = F.array_sort(F.collect_list(F.struct("date", "close")))
    closes = raw.where(F.col("close").isNotNull() & ~F.isnan("close")).groupBy("symbol").agg(bars.alias("bars"))

    wl = inputs.watchlists(spark, base_dir)
    active = F.filter(
        as_ofs,
        lambda a: (F.col("added_at") <= a.cast("timestamp_ntz"))
        & (F.col("removed_at").isNull() | (F.col("removed_at") > a.cast("timestamp_ntz"))),
    )
    chosen = wl.select(normalize_symbol("symbol").alias("symbol"), F.explode(active).alias("as_of")).distinct()

    trailing = F.filter("bars", lambda b: (b["date"] < F.col("as_of")) & (b["date"] >= F.date_sub("as_of", WINDOW_DAYS)))
    series = closes.join(chosen, "symbol").select("as_of", "symbol", F.transform(trailing, lambda b: b["close"]).alias("values"))
    fits = FC.forecast_rows(series.where(F.size("values") > 0), ["as_of", "symbol"])
    predicted = fits.select(
        "symbol", "step", next_weekday(F.col("as_of"), F.col("step")).alias("date"),
        F.round(F.when(~F.isnan("value"), F.col("value")), 2).alias("forecast"),
    )
    # Seven weekdays after the last as-of date end within eleven days.
    actual = bars_between(spark, base_dir, lo, hi + dt.timedelta(days=11)).select("date", "symbol", F.col("close").alias("actual"))
    both = F.col("forecast").isNotNull() & F.col("actual").isNotNull()
    return (
        predicted.join(actual, ["date", "symbol"])
        .groupBy("symbol", "step")
        .agg(F.count_if(both).alias("n"), F.avg(F.when(both, F.abs(F.col("forecast") - F.col("actual")))).alias("mae"))
        .select("symbol", F.col("step").cast("int"), "n", "mae")
    )


def forecast_upsert_split(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Which new forecast days are new keys and which replace a stored forecast."""
    new = forecast_rows(spark, base_dir, as_of, "css").select("date", "symbol", F.col("close").alias("new_close"))
    stored = inputs.forecast_bars(spark, base_dir).groupBy("date", "symbol").agg(F.max("close").alias("old_close"), F.lit(True).alias("_stored"))
    return new.join(stored, ["date", "symbol"], "left").select(
        "date", "symbol",
        F.when(F.col("_stored"), "replace").otherwise("insert").alias("action"),
        "old_close", "new_close",
    )


# Equivalent SQL (DuckDB dialect), used by the tests.
_NEWEST_RAW_SQL = f"""
SELECT CAST(q."Date" AS DATE) AS date, {norm_symbol('q.symbol')} AS symbol,
       q."Open" AS open, q."High" AS high, q."Low" AS low, q."Close" AS close, q."Volume" AS volume
FROM quote_extracts q JOIN fetch_runs r ON q.run_id = r.run_id
WHERE r.status = 'succeeded' AND CAST(q."Date" AS DATE) >= r.window_start AND CAST(q."Date" AS DATE) < r.window_end
QUALIFY row_number() OVER (PARTITION BY CAST(q."Date" AS DATE), {norm_symbol('q.symbol')}
                           ORDER BY q.fetched_at DESC, q.run_id DESC) = 1
"""

FORECAST_SERIES_SQL = f"""
SELECT symbol, measure, date, value FROM (
    UNPIVOT (SELECT * FROM ({_NEWEST_RAW_SQL})
             WHERE date >= DATE '2024-11-09' - INTERVAL 90 DAY AND date < DATE '2024-11-09'
               AND symbol IN (SELECT symbol FROM ({watched_sql("2024-11-09 00:00:00")})))
    ON open, high, low, close, volume INTO NAME measure VALUE value)
WHERE {not_nan('value')} IS NOT NULL
"""

FORECAST_CALENDAR_SQL = """
WITH anchors AS (SELECT DISTINCT CAST(requested_at AS DATE) AS anchor FROM fetch_runs),
steps AS (SELECT anchor, CAST(s AS INTEGER) AS step, isodow(anchor) - 1 AS wd FROM anchors, range(1, 8) t(s)),
n AS (SELECT anchor, step, wd, least(wd, 4) + step AS n FROM steps)
SELECT anchor, step, CAST(anchor + CAST((n // 5) * 7 + n % 5 - wd AS INTEGER) AS DATE) AS date FROM n
"""

FORECAST_ACCURACY_SQL = f"""
WITH f AS (UNPIVOT (SELECT date, symbol, open, high, low, close, CAST(volume AS DOUBLE) AS volume FROM forecast_bars)
           ON open, high, low, close, volume INTO NAME measure VALUE forecast),
a AS (UNPIVOT (SELECT date, symbol, open, high, low, close, CAST(volume AS DOUBLE) AS volume FROM ({LATEST_SQL}))
      ON open, high, low, close, volume INTO NAME measure VALUE actual)
SELECT f.symbol, f.measure, count(*) AS n, avg(abs(forecast - actual)) AS mae, avg(forecast - actual) AS bias,
       avg(CASE WHEN actual <> 0 THEN abs(forecast - actual) / abs(actual) END) AS mape
FROM f JOIN a ON f.date = a.date AND f.symbol = a.symbol AND f.measure = a.measure
WHERE {not_nan('forecast')} IS NOT NULL AND {not_nan('actual')} IS NOT NULL
GROUP BY f.symbol, f.measure
"""

FORECAST_RUN_ACCURACY_SQL = f"""
WITH runs AS (
    SELECT DISTINCT as_of, symbol, date, open, high, low, close, CAST(volume AS DOUBLE) AS volume FROM forecast_log
    QUALIFY rank() OVER (PARTITION BY as_of, symbol, date ORDER BY made_at DESC) = 1
),
f AS (UNPIVOT runs ON open, high, low, close, volume INTO NAME measure VALUE forecast),
a AS (UNPIVOT (SELECT date, symbol, open, high, low, close, CAST(volume AS DOUBLE) AS volume FROM ({LATEST_SQL}))
      ON open, high, low, close, volume INTO NAME measure VALUE actual)
SELECT f.as_of, f.symbol, f.measure, count(*) AS n, avg(abs(forecast - actual)) AS mae, avg(forecast - actual) AS bias,
       avg(CASE WHEN actual <> 0 THEN abs(forecast - actual) / abs(actual) END) AS mape
FROM f JOIN a ON f.date = a.date AND f.symbol = a.symbol AND f.measure = a.measure
GROUP BY f.as_of, f.symbol, f.measure
"""

FORECAST_DRIFT_ALERT_SQL = f"""
WITH errors AS (SELECT as_of, symbol, measure, mape FROM ({FORECAST_RUN_ACCURACY_SQL}) WHERE mape IS NOT NULL),
parts AS (SELECT *, as_of > (SELECT max(as_of) FROM errors) - 28 AS recent FROM errors),
means AS (
    SELECT symbol, measure, avg(mape) FILTER (WHERE recent) AS recent_error, avg(mape) FILTER (WHERE NOT recent) AS earlier_error
    FROM parts GROUP BY symbol, measure
),
sums AS (
    SELECT symbol, measure, as_of, recent_error, earlier_error,
           sum(mape - earlier_error) OVER (PARTITION BY symbol, measure ORDER BY as_of DESC) AS excess
    FROM parts JOIN means USING (symbol, measure) WHERE recent_error > earlier_error
)
SELECT symbol, measure, recent_error, earlier_error, recent_error / nullif(earlier_error, 0) AS growth, as_of AS drift_start
FROM sums QUALIFY row_number() OVER (PARTITION BY symbol, measure ORDER BY excess DESC, as_of DESC) = 1
"""
