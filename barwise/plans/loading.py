"""Jobs that turn landed vendor extracts into the stored bars table.

A load reads the landed extracts with a declared schema, keeps rows of succeeded runs inside
their run window, cleans them, keeps the newest fetch per (date, symbol) and upserts the
result into the stored bars. Rows it must not apply go to a quarantine table with a reason,
and every fetch's version of a bar is kept as type-2 history for point-in-time reads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import history as H
from barwise.operators import merge as M
from barwise.sources import inputs
from barwise.sources.schemas import BAR_COLUMNS
from barwise.sources.tables import TableStore, month_of, written
from barwise.plans.sql_parts import (
    CLEAN_SQL,
    ELIGIBLE_SQL,
    LATEST_SQL,
    LOADED_BARS_SQL,
    STORED_BARS_SQL,
    same_measures,
    watched_sql,
)

DEFAULT_AS_OF = dt.date(2024, 11, 9)
DEFAULT_INSTANT = dt.datetime(2024, 11, 9)
HISTORY_INSTANT = dt.datetime(2024, 10, 1)

#: The table of each symbol's last bars, and how many earlier bars an indicator depends on.
LATEST = "latest_bars"
LOOK_BACK = 14


def load_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest eligible cleaned bar per (date, symbol) from the landed extracts."""
    return B.latest_extract_bars(inputs.quote_extracts(spark, base_dir), inputs.fetch_runs(spark, base_dir))


def vendor_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed vendor rows under the project's column names, values untouched."""
    return B.vendor_normalize(inputs.quote_extracts(spark, base_dir))


def bar_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed vendor row cleaned into a bar (repeats kept)."""
    return B.clean_extracts(inputs.quote_extracts(spark, base_dir))


def latest_extract_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The load batch: one bar per (date, symbol) from the newest succeeded fetch."""
    return load_batch(spark, base_dir).select(*B.KEY, *B.MEASURES, "run_id", "fetched_at")


def watchlist_symbols(spark: SparkSession, base_dir: str, instant: dt.datetime | str = DEFAULT_INSTANT) -> DataFrame:
    """The (desk, symbol) pairs watched at ``instant``."""
    return B.watchlist_symbols(inputs.watchlists(spark, base_dir), instant)


def extract_window(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Bars of the watched symbols over the 90 days before ``as_of`` from the newest fetches."""
    return B.extract_window(
        inputs.quote_extracts(spark, base_dir),
        inputs.fetch_runs(spark, base_dir),
        inputs.watchlists(spark, base_dir),
        as_of,
    )


def upsert_by_month(
    store: TableStore, name: str, initial: DataFrame, batch: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame] = M.upsert, touched: DataFrame | None = None,
) -> DataFrame:
    """Merge ``batch`` into a dated table of the store and return the committed table.

    Only the months of the batch and of the rows ``touched`` are read and written. The first call
    starts from ``initial`` and publishes the whole table at once. A run that stops half way is
    finished by running it again: merging the same batch twice gives the same table.
    """
    if not store.exists(name):
        store.replace_months(name, merge(initial, batch))
        return store.read(name)
    batch = written(batch, f"{name}-batch")
    days = batch.select("date") if touched is None else batch.select("date").unionAll(touched.select("date"))
    # One value for each calendar month.
    months = [r[0] for r in days.select(month_of("date")).distinct().collect()]
    if months:
        store.replace_months(name, merge(store.read_months(name, months), batch))
    return store.read(name)


def load_bars(spark: SparkSession, base_dir: str, store: TableStore, batch: DataFrame | None = None) -> DataFrame:
    """Upsert the load batch into the store's bars table and return the committed table.

    Where the store keeps each symbol's latest bars, they take over restated values first.
    """
    if batch is None:
        batch = load_batch(spark, base_dir)
    if store.exists(LATEST):
        latest = store.read(LATEST)
        known = latest.agg(F.max("date")).scalar()
        merged = M.upsert(latest, batch.where(F.col("date") <= known))
        store.overwrite(LATEST, B.latest_bars(merged, LOOK_BACK))
    return upsert_by_month(store, "price_bars", inputs.price_bars(spark, base_dir), batch).select(*BAR_COLUMNS)


def daily_bar_load(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load landed extracts into the stored bars table; returns the whole table after the upsert."""
    return load_bars(spark, base_dir, store or TableStore.for_run(spark, "daily_bar_load"))


def split_adjusted_load(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load landed bars and restate every symbol's whole history for its latest share splits.

    Vendors restate prices at each fetch, so a loaded bar misses the splits after its fetch, and
    a stored bar those after the symbol's latest stored day. The table keeps that day for every row
    in ``basis_on``: a split that lands later restates the months in which the symbol has older bars. Without a
    split in between the result is that of ``daily_bar_load``.
    """
    store = store or TableStore.for_run(spark, "split_adjusted_load")
    splits = written(B.share_splits(B.eligible_extracts(inputs.quote_extracts(spark, base_dir), inputs.fetch_runs(spark, base_dir))), "splits")
    stored = inputs.price_bars(spark, base_dir)
    last_days = stored.groupBy("symbol").agg(F.max("date").alias("basis_on"))
    initial = stored.join(last_days, "symbol", "left").select(*BAR_COLUMNS, "basis_on")
    batch = B.on_newest_basis(load_batch(spark, base_dir).withColumn("basis_on", F.to_date("fetched_at")), splits)

    def merge(bars: DataFrame, loaded: DataFrame) -> DataFrame:
        return M.upsert(B.on_newest_basis(bars, splits), loaded, measures=[*B.MEASURES, "basis_on"])

    behind = B.behind_splits(store.read("price_bars"), splits) if store.exists("price_bars") else None
    return upsert_by_month(store, "price_bars", initial, batch, merge, behind).select(*BAR_COLUMNS)


def upsert_change_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch key, whether merging it inserts, updates or leaves the stored bars unchanged."""
    return M.change_split(load_batch(spark, base_dir), inputs.price_bars(spark, base_dir))


def rejected_extract_rows(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the quarantine table of landed rows a load must not apply, and return it."""
    store = store or TableStore.for_run(spark, "rejected_extract_rows")
    rejected = B.rejected_extracts(inputs.quote_extracts(spark, base_dir), inputs.fetch_runs(spark, base_dir))
    store.overwrite("rejected_extracts", rejected)
    return store.read("rejected_extracts")


def fetches_in_order(cleaned_eligible: DataFrame) -> DataFrame:
    """All fetches sorted by bar and time into parts of about equal size, numbered in ``part``.

    A bar with very many fetches spans several parts. They are written, so that a lost executor
    cannot change where a part ends.
    """
    parts = int(cleaned_eligible.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = H.distinct_fetches(cleaned_eligible).repartitionByRange(parts, *B.KEY, "fetched_at", "run_id")
    return written(ordered.withColumn("part", F.spark_partition_id()), "fetches-in-order")


def revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    eligible = B.eligible_extracts(inputs.quote_extracts(spark, base_dir), inputs.fetch_runs(spark, base_dir))
    return H.bar_versions(fetches_in_order(B.clean_extracts(eligible)), F.col("part"))


def bar_revision_history(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write and return the type-2 history of every bar across vendor fetches."""
    store = store or TableStore.for_run(spark, "bar_revision_history")
    store.overwrite("bar_history", revision_history(spark, base_dir))
    return store.read("bar_history")


def bars_as_of(spark: SparkSession, base_dir: str, instant: dt.datetime | str = HISTORY_INSTANT) -> DataFrame:
    """Each bar as the fetches known at ``instant`` showed it."""
    known = inputs.quote_extracts(spark, base_dir).where(F.col("fetched_at") <= F.lit(instant).cast("timestamp_ntz"))
    eligible = B.eligible_extracts(known, inputs.fetch_runs(spark, base_dir))
    return H.current_versions(B.clean_extracts(eligible))


def bar_revision_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored bars that the newest fetch restates, with the changed measures."""
    return H.revision_audit(load_batch(spark, base_dir), B.dedupe_bars(inputs.price_bars(spark, base_dir)))


# Equivalent SQL (DuckDB dialect), used by the tests for the load jobs.
VENDOR_NORMALIZE_SQL = """
SELECT run_id, "Date" AS date, "Open" AS open, "High" AS high, "Low" AS low, "Close" AS close,
       "Volume" AS volume, symbol, fetched_at
FROM quote_extracts
"""

BAR_CLEAN_SQL = CLEAN_SQL

LATEST_EXTRACT_BARS_SQL = LATEST_SQL

WATCHLIST_SYMBOLS_SQL = watched_sql("2024-11-09 00:00:00")

EXTRACT_WINDOW_SQL = f"""
SELECT date, symbol, open, high, low, close, volume FROM ({LATEST_SQL})
WHERE date >= DATE '2024-11-09' - INTERVAL 90 DAY AND date < DATE '2024-11-09'
  AND symbol IN (SELECT symbol FROM ({watched_sql("2024-11-09 00:00:00")}))
"""

DAILY_BAR_LOAD_SQL = LOADED_BARS_SQL

UPSERT_CHANGE_SPLIT_SQL = f"""
WITH batch AS ({LATEST_SQL}),
s AS (SELECT * FROM price_bars WHERE date IS NOT NULL AND symbol IS NOT NULL)
SELECT b.date, b.symbol,
       CASE WHEN count(s.symbol) = 0 THEN 'insert'
            WHEN count(s.symbol) FILTER (WHERE NOT ({same_measures('b', 's')})) = 0 THEN 'unchanged'
            ELSE 'update' END AS action,
       count(s.symbol) AS stored_rows
FROM batch b LEFT JOIN s ON b.date = s.date AND b.symbol = s.symbol
GROUP BY b.date, b.symbol
"""

REJECTED_EXTRACT_ROWS_SQL = """
SELECT * FROM (
    SELECT q.run_id, q.symbol, q."Date", q."Close", q.fetched_at,
           CASE WHEN r.status IS NULL OR r.status <> 'succeeded' THEN 'run_not_succeeded'
                WHEN CAST(q."Date" AS DATE) < r.window_start
                  OR CAST(q."Date" AS DATE) >= r.window_end THEN 'outside_window'
           END AS reason
    FROM quote_extracts q LEFT JOIN fetch_runs r ON q.run_id = r.run_id
) WHERE reason IS NOT NULL
"""

_VERSIONS_SQL = f"""
WITH fetches AS (
    SELECT DISTINCT date, symbol, open, high, low, close, volume, fetched_at, run_id
    FROM ({ELIGIBLE_SQL})
),
flagged AS (
    SELECT f.*, lag(run_id) OVER w AS prev_run,
           lag(open) OVER w AS open_p, lag(high) OVER w AS high_p, lag(low) OVER w AS low_p,
           lag(close) OVER w AS close_p, lag(volume) OVER w AS volume_p
    FROM fetches f WINDOW w AS (PARTITION BY date, symbol ORDER BY fetched_at, run_id)
),
opened AS (
    SELECT * FROM flagged
    WHERE prev_run IS NULL OR NOT (open IS NOT DISTINCT FROM open_p AND high IS NOT DISTINCT FROM high_p
        AND low IS NOT DISTINCT FROM low_p AND close IS NOT DISTINCT FROM close_p
        AND volume IS NOT DISTINCT FROM volume_p)
)
SELECT date, symbol, CAST(row_number() OVER w AS INTEGER) AS version_no,
       open, high, low, close, volume, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM opened WINDOW w AS (PARTITION BY date, symbol ORDER BY fetched_at, run_id)
"""

BAR_REVISION_HISTORY_SQL = _VERSIONS_SQL

BARS_AS_OF_SQL = f"""
SELECT date, symbol, open, high, low, close, volume, valid_from FROM ({_VERSIONS_SQL})
WHERE valid_from <= TIMESTAMP '2024-10-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-10-01 00:00:00')
"""

BAR_REVISION_AUDIT_SQL = f"""
WITH batch AS ({LATEST_SQL}), s AS ({STORED_BARS_SQL})
SELECT * FROM (
    SELECT b.date, b.symbol,
           concat_ws(',',
               CASE WHEN b.open IS DISTINCT FROM s.open THEN 'open' END,
               CASE WHEN b.high IS DISTINCT FROM s.high THEN 'high' END,
               CASE WHEN b.low IS DISTINCT FROM s.low THEN 'low' END,
               CASE WHEN b.close IS DISTINCT FROM s.close THEN 'close' END,
               CASE WHEN b.volume IS DISTINCT FROM s.volume THEN 'volume' END) AS changed,
           s.close AS stored_close, b.close AS new_close
    FROM batch b JOIN s ON b.date = s.date AND b.symbol = s.symbol
) WHERE changed <> ''
"""
