"""Fragments shared by the equivalent SQL (DuckDB dialect) of the jobs.

Each job module states its equivalent SQL as top-level constants next to the job, built from
these fragments. The SQL runs over views named after the input tables.
"""

from __future__ import annotations


def round2(expr: str, places: int = 2) -> str:
    """Round ``expr`` the way Spark's ``round`` does: the shortest decimal text of the double,
    halves away from zero."""
    return f"round(TRY_CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 16)), {places})::DOUBLE"


def norm_symbol(expr: str = "symbol") -> str:
    return f"upper(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'))"


def not_nan(col: str) -> str:
    """``col`` with NaN turned into NULL.

    Tested on the text form: DuckDB's ``isnan`` misses NaN read from Parquet in
    projections and filters."""
    return f"CASE WHEN CAST({col} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {col} END"


def cents(col: str) -> str:
    return round2(not_nan(col))


# Every landed row cleaned into a bar; rows keep their run id and fetch time.
CLEAN_SQL = f"""
SELECT run_id, CAST("Date" AS DATE) AS date,
       {cents('"Open"')} AS open, {cents('"High"')} AS high,
       {cents('"Low"')} AS low, {cents('"Close"')} AS close,
       CAST(round_even({not_nan('"Volume"')}, 0) AS BIGINT) AS volume,
       {norm_symbol()} AS symbol, fetched_at
FROM quote_extracts
"""

# Cleaned rows of succeeded runs inside their run window.
ELIGIBLE_SQL = f"""
SELECT c.* FROM ({CLEAN_SQL}) c JOIN fetch_runs r ON c.run_id = r.run_id
WHERE r.status = 'succeeded' AND c.date >= r.window_start AND c.date < r.window_end
"""

# The load batch: newest eligible fetch per (date, symbol).
LATEST_SQL = f"""
SELECT date, symbol, open, high, low, close, volume, run_id, fetched_at FROM ({ELIGIBLE_SQL})
QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY fetched_at DESC, run_id DESC) = 1
"""

def dedupe_sql(source: str) -> str:
    """Bars of ``source`` with a usable key, one per key (greatest by close, open, high, low,
    volume, NULL lowest)."""
    return f"""
SELECT date, symbol, open, high, low, close, volume
FROM {source}
WHERE date IS NOT NULL AND symbol IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY date, symbol
    ORDER BY close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, volume DESC NULLS LAST) = 1
"""


STORED_BARS_SQL = dedupe_sql("price_bars")


def upsert_sql(target: str, batch: str) -> str:
    """``batch`` (one row per key) merged into ``target`` on (date, symbol)."""
    cols = ["date", "open", "high", "low", "close", "volume", "symbol"]
    picks = ",\n    ".join(f"CASE WHEN b.symbol IS NULL THEN p.{c} ELSE b.{c} END AS {c}" for c in cols)
    return f"SELECT {picks}\nFROM {target} p FULL OUTER JOIN ({batch}) b ON p.date = b.date AND p.symbol = b.symbol"



def watched_sql(instant: str) -> str:
    """(desk, symbol) pairs watched at ``instant`` (a timestamp literal)."""
    return f"""
SELECT DISTINCT desk, {norm_symbol()} AS symbol FROM watchlists
WHERE added_at <= TIMESTAMP '{instant}' AND (removed_at IS NULL OR removed_at > TIMESTAMP '{instant}')
"""


def same_measures(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{m} IS NOT DISTINCT FROM {b}.{m}" for m in ["open", "high", "low", "close", "volume"])


# The stored bars after the daily load.
LOADED_BARS_SQL = upsert_sql("price_bars", LATEST_SQL)
