"""The daily job end to end.

1. Forecast every watched symbol and upsert the forecasts.
2. Load the landed extracts into the stored bars (upsert).
3. Append indicator rows past the watermark to the five indicator tables.
4. Run the fifteen key checks on the five tables and record the results.
5. Take the five snapshots, only when every check passed.

Every step writes through the table store, so a stopped run is finished by running it again:
the upserts converge, the appends find nothing past the new watermark, and the snapshots add
no version for keys they already hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import indicators as I
from barwise.plans.forecasting import DEFAULT_AS_OF, refresh_forecasts
from barwise.plans.incremental import append_indicators, ensure_indicator_tables, incremental_update
from barwise.plans.loading import load_bars, load_batch
from barwise.plans.quality_jobs import check_indicator_tables, write_indicator_tables
from barwise.plans.snapshot_jobs import SNAPSHOT_SOURCES, take_snapshot
from barwise.sources import inputs
from barwise.sources.schemas import BAR_COLUMNS
from barwise.sources.tables import TableStore, run_concurrently, written

CHECKS = "check_results"


def run_daily(spark: SparkSession, base_dir: str, store: TableStore, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Run the daily job against ``store``; returns the committed check results.

    The first indicator tables, the load batch and the forecasts depend on the inputs alone, so they
    are made side by side.
    """
    _, batch, _ = run_concurrently([
        lambda: ensure_indicator_tables(spark, base_dir, store),
        lambda: written(load_batch(spark, base_dir), "load-batch"),
        lambda: refresh_forecasts(spark, base_dir, store, as_of),
    ])
    load_bars(spark, base_dir, store, batch)
    append_indicators(store, batch)
    return check_and_snapshot(spark, store)


def check_and_snapshot(spark: SparkSession, store: TableStore) -> DataFrame:
    """Record the fifteen checks of the indicator tables; take the snapshots if all passed."""
    store.overwrite(CHECKS, check_indicator_tables(spark, store))
    results = store.read(CHECKS)
    if results.where(~F.col("passed")).isEmpty():
        run_concurrently(
            [lambda i=indicator: take_snapshot(store, i, store.read(i)) for indicator in SNAPSHOT_SOURCES]
        )
    return results


def repaired_refresh(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Repair the stored bars, then load, append, check and take the snapshots.

    Rows without a date or symbol and all but the greatest row of a repeated key move from the
    bars to the table ``removed_bars`` with the reason. Returns the five snapshots side by side.
    """
    store = store or TableStore.for_run(spark, "repaired_refresh")
    if not store.exists("price_bars"):
        stored = inputs.price_bars(spark, base_dir)
        store.overwrite("removed_bars", B.removed_bars(stored))
        store.replace_months("price_bars", B.dedupe_bars(stored).select(*BAR_COLUMNS))
    if not all(store.exists(name) for name in I.INDICATOR_TABLES):
        write_indicator_tables(I.indicator_panel(B.series_bars(store.read("price_bars"))), store)
    incremental_update(spark, base_dir, store)
    check_and_snapshot(spark, store)
    snapshots = [store.read(f"{name}_snapshot") for name in ("dma", "rsi", "soc", "atr", "adx")]
    values = ["ma_7_day", "rsi", "highest_high", "lowest_low", "atr", "adx"]
    joined = snapshots[0].select("date", "symbol", "close", "ma_7_day")
    for table in snapshots[1:]:
        joined = joined.join(table.select("date", "symbol", *[c for c in table.columns if c in values]), ["date", "symbol"])
    return joined.select("date", "symbol", "close", *values)


def daily_refresh(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                  as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The daily job end to end; returns the fifteen check results after the append."""
    return run_daily(spark, base_dir, store or TableStore.for_run(spark, "daily_refresh"), as_of)
