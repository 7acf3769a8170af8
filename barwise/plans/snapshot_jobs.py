"""History snapshots of the five indicator tables.

Each snapshot is keyed on (date, symbol) with the bar date as its change time. It runs once
over the stored bars and again after the daily load; because the change time is the bar date
itself, the second run only adds keys the history has not seen, and restated values of an
existing key create no new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import bars as B
from barwise.operators import indicators as I
from barwise.operators.snapshots import month_digests, opening_rows, snapshot_merge
from barwise.plans.loading import load_bars
from barwise.sources import inputs
from barwise.sources.tables import TableStore, by_month, in_months, month_of, written
from barwise.plans.indicator_tables import indicator_sql
from barwise.plans.sql_parts import LOADED_BARS_SQL, STORED_BARS_SQL, dedupe_sql

# Columns each snapshot keeps from its indicator table (the SOC snapshot keeps the channel,
# not the oscillator).
SNAPSHOT_SOURCES = {
    "adx": ["date", "symbol", "close", "adx"],
    "atr": ["date", "symbol", "close", "atr"],
    "dma": ["date", "symbol", "close", "ma_7_day"],
    "rsi": ["date", "symbol", "close", "rsi"],
    "soc": ["date", "symbol", "close", "highest_high", "lowest_low"],
}


def take_snapshot(store: TableStore, indicator: str, panel: DataFrame) -> None:
    """Merge the current indicator rows into ``{indicator}_snapshot``.

    ``panel`` is read several times, so it should be a written table. The change time is part of the
    key: a run opens versions and never closes one, so that new versions join the old ones as they are.

    A digest per month of the source is kept beside the history. A run compares them, reads only
    the months whose digest changed, and writes only those in which a version opens. The digests
    are stored last, so a stopped run compares the same months again.
    """
    name = f"{indicator}_snapshot"
    cols = SNAPSHOT_SOURCES[indicator]
    key = ["date", "symbol"]
    source = panel.select(*cols)
    digests = written(month_digests(source, month_of("date"), key, "date"), f"{name}-digests")
    if store.exists(name):
        changed = digests
        if store.exists(f"{name}_digests"):
            changed = digests.join(store.read(f"{name}_digests"), digests.columns, "left_anti")
        months = [r.month for r in changed.select("month").collect()]
        if not months:
            return
        candidates = source.where(in_months("date", months))
        changes = written(opening_rows(store.read_months(name, months), candidates, key, "date"), f"{name}-changes")
        opened = [r[0] for r in changes.select(month_of("date")).distinct().collect()]
        if opened:
            new = snapshot_merge(None, by_month(changes), key, "date", cols)
            store.replace_months(name, store.read_months(name, opened).unionByName(new), placed=True)
    else:
        store.replace_months(name, snapshot_merge(None, by_month(source), key, "date", cols), placed=True)
    store.overwrite(f"{name}_digests", digests)


def snapshot_twice(spark: SparkSession, base_dir: str, indicator: str, store: TableStore | None = None) -> DataFrame:
    """Snapshot over the stored bars, load the landed extracts, snapshot again; return the history."""
    store = store or TableStore.for_run(spark, f"{indicator}_snapshot")

    def snapshot(bars: DataFrame) -> None:
        panel = I.indicator_panel(B.series_bars(bars)).select(*SNAPSHOT_SOURCES[indicator])
        take_snapshot(store, indicator, written(panel, f"{indicator}-rows"))

    snapshot(inputs.price_bars(spark, base_dir))
    snapshot(load_bars(spark, base_dir, store))
    return store.read(f"{indicator}_snapshot")


def adx_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of the ADX table."""
    return snapshot_twice(spark, base_dir, "adx")


def atr_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of the ATR table."""
    return snapshot_twice(spark, base_dir, "atr")


def dma_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of the DMA table."""
    return snapshot_twice(spark, base_dir, "dma")


def rsi_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of the RSI table."""
    return snapshot_twice(spark, base_dir, "rsi")


def soc_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of the SOC table (its price channel)."""
    return snapshot_twice(spark, base_dir, "soc")


# Equivalent SQL (DuckDB dialect), used by the tests: run 1 over the stored bars, then the keys run 2 adds.
def _snapshot_sql(indicator: str) -> str:
    cols = ", ".join(SNAPSHOT_SOURCES[indicator][3:])
    first = indicator_sql(cols, STORED_BARS_SQL)
    second = indicator_sql(cols, dedupe_sql(f"({LOADED_BARS_SQL})"))
    return f"""
WITH run1 AS ({first}), run2 AS ({second}),
history AS (
    SELECT * FROM run1
    UNION ALL
    SELECT * FROM run2 WHERE NOT EXISTS (
        SELECT 1 FROM run1 WHERE run1.date = run2.date AND run1.symbol = run2.symbol)
)
SELECT *, md5(concat_ws('|', CAST(date AS VARCHAR), symbol, CAST(date AS VARCHAR))) AS version_id,
       date AS updated_at, date AS valid_from, CAST(NULL AS DATE) AS valid_to
FROM history
"""


ADX_SNAPSHOT_SQL = _snapshot_sql("adx")
ATR_SNAPSHOT_SQL = _snapshot_sql("atr")
DMA_SNAPSHOT_SQL = _snapshot_sql("dma")
RSI_SNAPSHOT_SQL = _snapshot_sql("rsi")
SOC_SNAPSHOT_SQL = _snapshot_sql("soc")
