"""The bar load and the indicator update as Structured Streaming queries.

Landed extract files are read as a file stream with the declared schema, and each micro-batch is
handled by ``foreachBatch``:

- rows of runs that did not succeed, or outside their run's window, are skipped;
- the batch's newest fetch per (date, symbol) is merged into the store's bars table;
- the indicator update then recomputes the touched symbols and replaces their rows in the
  indicator panel and the five indicator tables.

Every stored bar remembers the fetch that set it (``applied_fetched_at``, ``applied_run_id``), and
only a newer fetch replaces it. Arrival order and micro-batch boundaries therefore cannot change
the result, and applying a batch again changes nothing. Progress lives in the stream's checkpoint
under ``spark.checkpoint.dir``: after a stop Spark runs the last uncommitted batch again.

A run may still be going when its first rows land. Such rows wait in a table of their own and are
applied by the first update after the run has succeeded. Tables are written by month, so a batch
costs the months it touches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import indicators as I
from barwise.plans.incremental import PANEL
from barwise.plans.loading import LOOK_BACK, upsert_by_month
from barwise.session import checkpoint_dir
from barwise.sources import inputs
from barwise.sources.schemas import BAR_COLUMNS, QUOTE_EXTRACTS
from barwise.sources.tables import TableStore, month_of, run_concurrently, written

BARS = "price_bars"
WAITING = "waiting_extracts"
#: Runs whose waiting rows have been applied.
APPLIED = "applied_runs"


def landed_extracts(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed extract files as a stream, read with the declared schema."""
    reader = spark.readStream.schema(QUOTE_EXTRACTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def default_landing(base_dir: str) -> str:
    """Landed extract files of a deployment: ``quote_extracts*.parquet`` in its folder."""
    return f"{base_dir.rstrip('/')}/quote_extracts*.parquet"


def stream_checkpoint(spark: SparkSession, store: TableStore, name: str) -> str:
    """Checkpoint folder of a stream writing into ``store``, under ``spark.checkpoint.dir``."""
    tag = hashlib.sha1(store.root.encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/barwise-streams/{tag}/{name}"


VERSION = ["applied_fetched_at", "applied_run_id"]


def versioned(bars: DataFrame) -> DataFrame:
    """Bars with the fetch that last set each row (NULL when none has yet)."""
    if set(VERSION) <= set(bars.columns):
        return bars.select(*BAR_COLUMNS, *VERSION)
    return bars.select(
        *BAR_COLUMNS, F.lit(None).cast("timestamp_ntz").alias(VERSION[0]), F.lit(None).cast("long").alias(VERSION[1])
    )


def merge_newest(base: DataFrame, fetched: DataFrame) -> DataFrame:
    """``base`` with the newest fetch of each key applied where it is newer.

    A fetched row replaces every base row of its key (repeats included) when no fetch has set
    the key yet or its fetch is newer than the one that did; new keys are added; everything
    else, NULL keys included, is kept.
    """
    newest = B.newest_per_key(fetched, B.MEASURES)
    b = newest.select(
        *[F.col(c).alias(f"_b_{c}") for c in [*B.KEY, *B.MEASURES, "fetched_at", "run_id"]], F.lit(True).alias("_hit")
    )
    joined = versioned(base).join(b, [F.col(k) == F.col(f"_b_{k}") for k in B.KEY], "full")
    stored = F.struct(F.col(VERSION[0]), F.col(VERSION[1]))
    incoming = F.struct(F.col("_b_fetched_at"), F.col("_b_run_id"))
    take = F.coalesce(F.col("_hit") & (F.col(VERSION[0]).isNull() | (incoming > stored)), F.lit(False))
    return joined.select(
        *[F.when(take, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in BAR_COLUMNS],
        F.when(take, F.col("_b_fetched_at")).otherwise(F.col(VERSION[0])).alias(VERSION[0]),
        F.when(take, F.col("_b_run_id")).otherwise(F.col(VERSION[1])).alias(VERSION[1]),
    )


def reached_rows(bars: DataFrame, changed: DataFrame) -> DataFrame:
    """The bars whose indicators depend on a ``changed`` (date, symbol): each of those and the 14 after it."""
    marks = changed.select("date", "symbol").distinct().withColumn("_changed", F.lit(True))
    before = Window.partitionBy("symbol").orderBy("date").rowsBetween(-LOOK_BACK, Window.currentRow)
    near = bars.join(marks, ["date", "symbol"], "left").withColumn("_near", F.max("_changed").over(before))
    return near.where("_near").select(*bars.columns)


def update_indicators(store: TableStore, touched: DataFrame) -> None:
    """Recompute the symbols of ``touched`` (date, symbol) and replace the indicator rows that change.

    A changed bar affects its own row and the 14 after it, so only their months are written. Tables that
    do not exist yet are built in full.
    """
    bars = store.read(BARS)
    if not store.exists(PANEL):
        store.replace_months(PANEL, I.indicator_panel(B.series_bars(bars)))
        months = store.months(PANEL)
    else:
        symbols = touched.select("symbol").distinct()
        series = B.series_bars(bars.join(symbols, "symbol", "left_semi"))
        # One value for each calendar month.
        months = [r[0] for r in reached_rows(series, touched).select(month_of("date")).distinct().collect()]
        if months:
            fresh = I.indicator_panel(series).where(month_of("date").isin(months))
            kept = store.read_months(PANEL, months).join(symbols, "symbol", "left_anti").select(*I.PANEL_COLUMNS)
            store.replace_months(PANEL, kept.unionByName(fresh))

    def publish(name: str, columns: list[str]) -> None:
        panel = store.read_months(PANEL, months) if store.exists(name) else store.read(PANEL)
        store.replace_months(name, panel.select(*columns), placed=True)

    run_concurrently([lambda n=n, c=c: publish(n, c) for n, c in I.INDICATOR_TABLES.items() if months or not store.exists(n)])


class BarStreamLoad:
    """``foreachBatch`` handler that merges each micro-batch into the store's tables."""

    def __init__(self, store: TableStore, runs: DataFrame, stored_bars: DataFrame, panel: bool = False):
        self.store = store
        self.runs = runs
        self.stored_bars = stored_bars
        self.panel = panel

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        self.store.append(WAITING, rows.join(self.ended(), "run_id", "left_anti"), segment=batch_id)
        self.apply(rows)

    def ended(self) -> DataFrame:
        return self.runs.where("status IN ('succeeded', 'failed')").select("run_id")

    def apply(self, rows: DataFrame) -> None:
        fetched = written(B.latest_extract_bars(rows, self.runs), "stream-batch")
        changes = not fetched.isEmpty()
        if changes or not self.store.exists(BARS):
            upsert_by_month(self.store, BARS, self.stored_bars, fetched, merge_newest)
        if self.panel and (changes or not all(self.store.exists(name) for name in (PANEL, *I.INDICATOR_TABLES))):
            update_indicators(self.store, fetched)

    def apply_waiting(self) -> None:
        """Apply the rows whose run has succeeded since they landed, once."""
        if not self.store.exists(WAITING):
            return
        waiting = self.store.read(WAITING)
        if self.store.exists(APPLIED):
            waiting = waiting.join(self.store.read(APPLIED), "run_id", "left_anti")
        waiting = written(waiting.join(self.ended(), "run_id", "left_semi"), "ended-runs")
        if waiting.isEmpty():
            return
        self.apply(waiting)
        self.store.append(APPLIED, waiting.select("run_id").distinct())


def run_stream(spark: SparkSession, base_dir: str, store: TableStore, name: str, panel: bool,
               landing: str | None = None, max_files_per_trigger: int | None = None,
               checkpoint: str | None = None) -> None:
    """Process every landed file available now, then the rows that waited for their run."""
    handler = BarStreamLoad(store, inputs.fetch_runs(spark, base_dir), inputs.price_bars(spark, base_dir), panel)
    stream = landed_extracts(spark, landing or default_landing(base_dir), max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint or stream_checkpoint(spark, store, name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    handler.apply_waiting()


def bar_stream_load(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                    landing: str | None = None, max_files_per_trigger: int | None = None,
                    checkpoint: str | None = None) -> DataFrame:
    """Stream the landed extracts into the bars table; return the table after the stream."""
    store = store or TableStore.for_run(spark, "bar_stream_load")
    run_stream(spark, base_dir, store, "bar_stream_load", False, landing, max_files_per_trigger, checkpoint)
    return store.read(BARS).select(*BAR_COLUMNS)


def indicator_stream_update(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                            landing: str | None = None, max_files_per_trigger: int | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Stream the landed extracts and keep the indicator tables current; return the panel."""
    store = store or TableStore.for_run(spark, "indicator_stream_update")
    run_stream(spark, base_dir, store, "indicator_stream_update", True, landing, max_files_per_trigger, checkpoint)
    return store.read(PANEL)
