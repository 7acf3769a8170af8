"""Operational reports: bar coverage and gaps, stale watched symbols, fetch-run health,
retry chains, ticker hygiene and fetch coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import monitoring as MON
from barwise.operators.merge import watermark
from barwise.plans.loading import DEFAULT_AS_OF
from barwise.plans.sql_parts import norm_symbol, watched_sql
from barwise.sources import inputs


def latest_bar_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol, first and latest stored bar date and the number of bar days."""
    return MON.bar_coverage(inputs.price_bars(spark, base_dir))


def bar_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekdays missing from each symbol's stored history."""
    return MON.missing_weekdays(inputs.price_bars(spark, base_dir))


def stale_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watched symbols whose stored bars lag the table's latest date, in weekdays."""
    bars = inputs.price_bars(spark, base_dir)
    w = watermark(bars)
    instant = F.date_add(w, 1).cast("timestamp_ntz")
    watched = B.watchlist_symbols(inputs.watchlists(spark, base_dir), instant)
    return MON.stale_watched(watched, bars, w)


def run_retry_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each failed or stopped run followed through its restarts to the final attempt."""
    return MON.retry_chains(inputs.fetch_runs(spark, base_dir))


def fetch_plan(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """The vendor requests still needed for the watched symbols' trailing ``days`` before ``as_of``."""
    symbols = B.chosen_symbols(inputs.watchlists(spark, base_dir), as_of)
    return MON.missing_fetches(inputs.fetch_runs(spark, base_dir), symbols, as_of, days)


def split_basis_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored histories that mix prices from before and after a share split, with the days to restate."""
    return MON.split_basis(inputs.split_bars(spark, base_dir), inputs.share_splits(spark, base_dir))


def run_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily fetch health per desk."""
    return MON.run_health(inputs.fetch_runs(spark, base_dir))


def ticker_spelling_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers typed in more than one way across fetch requests and watchlists."""
    texts = inputs.fetch_runs(spark, base_dir).select(F.col("symbol").alias("raw")).unionByName(
        inputs.watchlists(spark, base_dir).select(F.col("symbol").alias("raw"))
    )
    return MON.spelling_report(texts)


def distinct_symbols_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct tickers fetched per day."""
    return MON.distinct_symbols_per_day(inputs.quote_extracts(spark, base_dir))


# Equivalent SQL (DuckDB dialect), used by the tests.
LATEST_BAR_DATE_SQL = """
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS bar_days
FROM price_bars WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol
"""

BAR_GAP_REPORT_SQL = """
WITH span AS (
    SELECT symbol, min(date) AS lo, max(date) AS hi FROM price_bars
    WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol
),
days AS (
    SELECT symbol, CAST(d AS DATE) AS date
    FROM span, generate_series(lo + 1, hi - 1, INTERVAL 1 DAY) g(d)
)
SELECT symbol, date FROM days
WHERE isodow(date) <= 5
  AND NOT EXISTS (SELECT 1 FROM price_bars p WHERE p.symbol = days.symbol AND p.date = days.date)
"""

_WEEKDAY_ORD = "((datediff('day', DATE '1970-01-05', {d}) // 7) * 5 + least(datediff('day', DATE '1970-01-05', {d}) % 7 + 1, 5))"

STALE_SYMBOLS_SQL = f"""
WITH w AS (SELECT max(date) AS w FROM price_bars),
watched AS ({watched_sql("__W__")}),
last AS (SELECT symbol, max(date) AS last_date FROM price_bars WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol)
SELECT desk, watched.symbol, last_date,
       CASE WHEN last_date IS NOT NULL THEN CAST({_WEEKDAY_ORD.format(d='(SELECT w FROM w)')} - {_WEEKDAY_ORD.format(d='last_date')} AS INTEGER) END AS weekdays_behind
FROM watched LEFT JOIN last ON watched.symbol = last.symbol
WHERE last_date IS NULL OR last_date < (SELECT w FROM w)
""".replace("TIMESTAMP '__W__'", "CAST((SELECT w FROM w) + 1 AS TIMESTAMP)")

RUN_RETRY_CHAINS_SQL = f"""
WITH RECURSIVE chain (root_run_id, run_id, attempts) AS (
    SELECT run_id, run_id, 1 FROM fetch_runs WHERE retry_of IS NULL
    UNION ALL
    SELECT c.root_run_id, r.run_id, c.attempts + 1 FROM chain c JOIN fetch_runs r ON r.retry_of = c.run_id
),
ends AS (
    SELECT root_run_id, arg_max(run_id, attempts * 1e15 + run_id) AS final_run_id, max(attempts) AS attempts
    FROM chain GROUP BY root_run_id HAVING max(attempts) > 1
)
SELECT e.root_run_id, e.final_run_id, CAST(e.attempts AS INTEGER) AS attempts, f.status AS final_status,
       {norm_symbol('r.symbol')} AS symbol,
       CAST(floor(epoch_us(f.finished_at - r.requested_at) / 1000000) AS BIGINT) AS elapsed_seconds
FROM ends e JOIN fetch_runs r ON r.run_id = e.root_run_id JOIN fetch_runs f ON f.run_id = e.final_run_id
"""

RUN_HEALTH_SQL = """
SELECT requested_by, CAST(requested_at AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'started') AS stopped,
       count(retry_of) AS retries,
       count(*) FILTER (WHERE landed_at > finished_at + INTERVAL 24 HOUR) AS late_landings
FROM fetch_runs GROUP BY 1, 2
"""

TICKER_SPELLING_REPORT_SQL = f"""
WITH texts AS (SELECT symbol AS raw FROM fetch_runs UNION ALL SELECT symbol FROM watchlists)
SELECT {norm_symbol('raw')} AS symbol, count(DISTINCT raw) AS spellings,
       count(*) FILTER (WHERE raw <> {norm_symbol('raw')}) AS odd_rows
FROM texts GROUP BY 1 HAVING count(DISTINCT raw) > 1
"""

FETCH_PLAN_SQL = f"""
WITH needed AS (
    SELECT w.symbol, CAST(d AS DATE) AS day
    FROM (SELECT DISTINCT symbol FROM ({watched_sql("2024-11-09 00:00:00")})) w,
         range(TIMESTAMP '2024-11-09' - INTERVAL 90 DAY, TIMESTAMP '2024-11-09', INTERVAL 1 DAY) t(d)
),
lacking AS (
    SELECT symbol, day, day - CAST(row_number() OVER (PARTITION BY symbol ORDER BY day) AS INTEGER) AS stretch
    FROM needed n WHERE NOT EXISTS (
        SELECT 1 FROM fetch_runs r WHERE r.status = 'succeeded' AND {norm_symbol("r.symbol")} = n.symbol
        AND n.day >= r.window_start AND n.day < r.window_end)
)
SELECT symbol, min(day) AS window_start, max(day) + 1 AS window_end, CAST(count(*) FILTER (WHERE isodow(day) < 6) AS INTEGER) AS weekdays
FROM lacking GROUP BY symbol, stretch HAVING count(*) FILTER (WHERE isodow(day) < 6) > 0
"""

SPLIT_BASIS_REPORT_SQL = """
SELECT s.symbol, s.ex_date, s.ratio, count(*) FILTER (WHERE s.ex_date < CAST(b.loaded_at AS DATE)) AS reflected_bars,
       count(*) FILTER (WHERE s.ex_date >= CAST(b.loaded_at AS DATE)) AS pending_bars,
       min(b.date) FILTER (WHERE s.ex_date >= CAST(b.loaded_at AS DATE)) AS first_pending,
       max(b.date) FILTER (WHERE s.ex_date >= CAST(b.loaded_at AS DATE)) AS last_pending
FROM (SELECT DISTINCT symbol, ex_date, ratio FROM share_splits) s JOIN split_bars b ON b.symbol = s.symbol AND b.date < s.ex_date
GROUP BY s.symbol, s.ex_date, s.ratio
"""
