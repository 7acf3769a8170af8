"""From landed vendor rows to one clean bar per (date, symbol).

Landed extracts repeat every bar once per fetch run that covered it, so the hot symbols carry
hundreds of rows per key. Every "newest row per key" here is therefore a ``max`` over a struct
(an aggregate Spark combines map-side before the shuffle), never a ranking window that would
gather a hot key's rows into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import cents, normalize_symbol, whole_volume

KEY = ["date", "symbol"]
MEASURES = ["open", "high", "low", "close", "volume"]
PRICES = ["open", "high", "low", "close"]
VENDOR_MEASURES = ["Open", "High", "Low", "Close", "Volume"]


def _ts(value: dt.datetime | dt.date | str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _date(value: dt.date | str) -> Column:
    return F.lit(value).cast("date")


def vendor_normalize(extracts: DataFrame) -> DataFrame:
    """Vendor columns under the project's names; values untouched, corporate actions dropped."""
    return extracts.select(
        "run_id",
        F.col("Date").alias("date"),
        *[F.col(v).alias(v.lower()) for v in VENDOR_MEASURES],
        "symbol",
        "fetched_at",
    )


def clean_extracts(extracts: DataFrame) -> DataFrame:
    """Every landed row as a bar: calendar day, prices in cents, whole volume, NaN to NULL.

    The bar day is the timestamp's own calendar day (a 04:00 stamp stays on its day); the
    ticker is trimmed and upper-cased. Repeats are kept.
    """
    return extracts.select(
        "run_id",
        F.to_date("Date").alias("date"),
        *[cents(p.capitalize()).alias(p) for p in PRICES],
        whole_volume("Volume").alias("volume"),
        normalize_symbol("symbol").alias("symbol"),
        "fetched_at",
    )


def succeeded_runs(runs: DataFrame) -> DataFrame:
    """Windows of the fetch runs whose rows a load may apply."""
    return runs.where(F.col("status") == "succeeded").select("run_id", "window_start", "window_end")


def in_run_window(day: Column) -> Column:
    """The run window is half open: the unfinished bar dated on ``window_end`` is outside."""
    return (day >= F.col("window_start")) & (day < F.col("window_end"))


def eligible_extracts(extracts: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed rows of succeeded runs inside their run's window, with raw vendor values.

    Rows whose run is missing from ``runs`` are not eligible (inner join). The fetch-run side
    holds one row per run; adaptive execution broadcasts it when its measured size is below
    the broadcast threshold and keeps a shuffle join otherwise.
    """
    joined = extracts.join(succeeded_runs(runs), "run_id")
    return joined.where(in_run_window(F.to_date("Date"))).drop("window_start", "window_end")


def rejected_extracts(extracts: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed rows a load must not apply, each with its reason; repeats kept."""
    windows = runs.select("run_id", "status", "window_start", "window_end")
    day = F.to_date("Date")
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != "succeeded"), F.lit("run_not_succeeded"))
        .when(~in_run_window(day), F.lit("outside_window"))
    )
    return (
        extracts.join(windows, "run_id", "left")
        .select("run_id", "symbol", "Date", "Close", "fetched_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def newest_per_key(rows: DataFrame, values: list[str]) -> DataFrame:
    """One row per (date, symbol): the latest ``fetched_at``, then the larger ``run_id``.

    ``max`` over a struct orders by its fields left to right, so the winning fetch carries its
    own values along; exact repeats collapse. Partial aggregation keeps hot keys cheap.
    """
    newest = F.max(F.struct("fetched_at", "run_id", *values)).alias("_n")
    return rows.groupBy(*KEY).agg(newest).select(
        *KEY, *[F.col(f"_n.{v}").alias(v) for v in values], "_n.run_id", "_n.fetched_at"
    )


def latest_extract_bars(extracts: DataFrame, runs: DataFrame) -> DataFrame:
    """The load batch: one cleaned bar per (date, symbol) from the newest eligible fetch.

    Cleaning a value does not change which fetch wins, so the newest fetch is picked on the
    raw vendor values and only the winners are rounded: after the shuffle, in parallel, and
    on one row per key instead of one per landed row.
    """
    keyed = eligible_extracts(extracts, runs).select(
        F.to_date("Date").alias("date"), normalize_symbol("symbol").alias("symbol"),
        *VENDOR_MEASURES, "fetched_at", "run_id",
    )
    newest = newest_per_key(keyed, VENDOR_MEASURES)
    return newest.select(
        *KEY,
        *[cents(p.capitalize()).alias(p) for p in PRICES],
        whole_volume("Volume").alias("volume"),
        "run_id",
        "fetched_at",
    )


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """Stored bars with a usable key, one per (date, symbol).

    Rows with a NULL date or symbol are dropped; among repeats of a key the greatest by
    (close, open, high, low, volume) wins, NULL lowest.
    """
    best = F.max(F.struct("close", "open", "high", "low", "volume")).alias("_b")
    return (
        bars.where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
        .groupBy(*KEY)
        .agg(best)
        .select(*KEY, *[F.col(f"_b.{m}").alias(m) for m in MEASURES])
    )


def removed_bars(bars: DataFrame) -> DataFrame:
    """The rows that :func:`dedupe_bars` leaves out, each with its reason."""
    columns = bars.columns
    lost = F.when(F.col("date").isNull(), "date_missing").when(F.col("symbol").isNull(), "symbol_missing")
    unkeyed = bars.where("date IS NULL OR symbol IS NULL").select(*columns, lost.alias("reason"))
    of_key = F.count(F.lit(1)).over(Window.partitionBy(*KEY))
    repeated = bars.where("date IS NOT NULL AND symbol IS NOT NULL").withColumn("_rows", of_key).where("_rows > 1").drop("_rows")
    counted = repeated.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    kept = dedupe_bars(repeated).select(*[F.col(c).alias(f"_k_{c}") for c in columns])
    stays = F.when(F.col("_k_symbol").isNotNull(), 1).otherwise(0)
    repeats = (
        counted.join(kept, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in columns], "left")
        .withColumn("_copies", F.col("_copies") - stays).where("_copies > 0")
        .select(*columns, F.lit("repeated_key").alias("reason"), F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    )
    return unkeyed.unionByName(repeats.drop("_copy"))


def share_splits(extracts: DataFrame) -> DataFrame:
    """(symbol, splits): each symbol's share splits as (day, ratio), from the newest fetch."""
    split = F.col("Splits") > 0
    days = extracts.where(split & ~F.isnan("Splits")).select(
        normalize_symbol("symbol").alias("symbol"), F.to_date("Date").alias("day"), "fetched_at", "run_id", F.col("Splits").alias("ratio")
    )
    newest = days.groupBy("symbol", "day").agg(F.max(F.struct("fetched_at", "run_id", "ratio")).alias("_n"))
    return newest.groupBy("symbol").agg(F.collect_list(F.struct("day", F.col("_n.ratio").alias("ratio"))).alias("splits"))


def on_newest_basis(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Bars restated for the splits that their values do not reflect yet.

    ``basis_on`` is the day up to which a bar's values reflect the splits of its symbol; it moves on to
    the newest split. A split of ratio r divides earlier prices by r and multiplies earlier volumes
    by it.
    """
    missed = F.filter("splits", lambda s: (s["day"] > F.col("basis_on")) & (s["day"] > F.col("date")))
    factor = F.coalesce(F.aggregate(missed, F.lit(1.0), lambda f, s: f * s["ratio"]), F.lit(1.0))
    prices = {p: F.when(factor == 1, F.col(p)).otherwise(F.round(F.col(p) / factor, 2)) for p in PRICES}
    volume = F.when(factor == 1, F.col("volume")).otherwise(F.round(F.col("volume") * factor).cast("long"))
    newest = F.greatest("basis_on", F.array_max("splits.day"))
    return bars.join(splits, "symbol", "left").withColumns(prices | {"volume": volume, "basis_on": newest}).select(*bars.columns)


def behind_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """The bars with a split that their values do not reflect."""
    missed = F.exists("splits", lambda s: (s["day"] > F.col("basis_on")) & (s["day"] > F.col("date")))
    return bars.join(splits, "symbol").where(missed).select(*bars.columns)


def latest_bars(bars: DataFrame, count: int, until: str | None = None) -> DataFrame:
    """Each symbol's last ``count`` bars and, if ``until`` names a column with a date, those after it.

    With ``until`` only bars up to that date count towards ``count``.
    """
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("date"))
    counted = F.lit(True) if until is None else F.col(until).isNotNull() & (F.col("date") <= F.col(until))
    return bars.withColumn("_rank", F.count_if(counted).over(newest_first)).where(F.col("_rank") <= count).drop("_rank")


def latest_series_bars(bars: DataFrame, count: int) -> DataFrame:
    """The last ``count`` bars of each symbol of a stored table, as :func:`latest_bars` of :func:`series_bars`.

    Older days are left out by rank before the rows are shuffled, and repeats merged after it.
    """
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("date"))
    keyed = bars.where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
    return dedupe_bars(keyed.withColumn("_rank", F.dense_rank().over(newest_first)).where(F.col("_rank") <= count).drop("_rank"))


def series_bars(bars: DataFrame) -> DataFrame:
    """``dedupe_bars`` laid out for per-symbol windows.

    Stored bars hold at most a few repeats per key, so a map-side combine buys nothing;
    hash-partitioning on ``symbol`` first lets the de-duplication and every later window on
    ``symbol`` reuse one exchange instead of shuffling the bars twice.
    """
    return dedupe_bars(bars.repartition("symbol"))


def watchlist_symbols(watchlists: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """(desk, symbol) pairs watched at ``instant``; typed tickers normalized, repeats merged."""
    t = _ts(instant)
    active = (F.col("added_at") <= t) & (F.col("removed_at").isNull() | (F.col("removed_at") > t))
    return watchlists.where(active).select("desk", normalize_symbol("symbol").alias("symbol")).distinct()


def chosen_symbols(watchlists: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The distinct symbols a load for ``as_of`` fetches: those watched at its midnight."""
    return watchlist_symbols(watchlists, as_of).select("symbol").distinct()


def trailing_days(rows: DataFrame, as_of: dt.date | str, days: int = 90, column: str = "Date") -> DataFrame:
    """Rows whose timestamp falls on a day in ``[as_of - days, as_of)``.

    Written against the raw timestamp so the bound reaches the Parquet scan as a pushed
    filter; for zone-less timestamps ``day >= d`` is the same as ``ts >= d 00:00``.
    """
    lo = F.date_sub(_date(as_of), days).cast("timestamp_ntz")
    hi = _date(as_of).cast("timestamp_ntz")
    return rows.where((F.col(column) >= lo) & (F.col(column) < hi))


def extract_window(
    extracts: DataFrame, runs: DataFrame, watchlists: DataFrame, as_of: dt.date | str, days: int = 90
) -> DataFrame:
    """Newest eligible bars of the watched symbols over the trailing ``days`` before ``as_of``."""
    batch = latest_extract_bars(trailing_days(extracts, as_of, days), runs)
    return batch.join(chosen_symbols(watchlists, as_of), "symbol", "left_semi").select(*KEY, *MEASURES)
