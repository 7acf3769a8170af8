"""Operational reports over the stored bars, fetch runs and watchlists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.columns import normalize_symbol, weekdays_after
from barwise.operators.merge import watermark
from barwise.sources.tables import written


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("date").isNotNull() & F.col("symbol").isNotNull())


def bar_coverage(bars: DataFrame) -> DataFrame:
    """Per symbol (as stored), the first and latest bar date and the number of bar days."""
    return _keyed(bars).groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("bar_days"),
    )


def missing_weekdays(bars: DataFrame) -> DataFrame:
    """Weekdays strictly between a symbol's first and latest bar that have no bar.

    Only the gaps are expanded: each bar is paired with the symbol's previous bar date and
    the weekdays between the two are generated, so the work is proportional to the bars plus
    the missing days. Holidays are not known, so they count as missing.
    """
    days = _keyed(bars).select("symbol", "date").distinct()
    prev = F.lag("date").over(Window.partitionBy("symbol").orderBy("date"))
    pairs = days.select("symbol", "date", prev.alias("prev")).where(F.datediff("date", "prev") > 1)
    gap = F.sequence(F.date_add("prev", 1), F.date_sub("date", 1))
    return (
        pairs.select("symbol", F.explode(gap).alias("date"))
        .where(F.weekday("date") < 5)
    )


def stale_watched(watched: DataFrame, bars: DataFrame, as_of: Column) -> DataFrame:
    """Watched (desk, symbol) pairs whose latest bar is before ``as_of`` (or missing)."""
    last = _keyed(bars).groupBy("symbol").agg(F.max("date").alias("last_date"))
    return (
        watched.join(last, "symbol", "left")
        .where(F.col("last_date").isNull() | (F.col("last_date") < as_of))
        .select(
            "desk", "symbol", "last_date",
            F.when(F.col("last_date").isNotNull(), weekdays_after(F.col("last_date"), as_of)).alias("weekdays_behind"),
        )
    )


def chain_ends(retries: DataFrame) -> DataFrame:
    """(root_run_id, final_run_id, attempts) from (run_id, retry_of) rows.

    Every retry first points to the run it restarts, and each turn doubles how far back it
    points, so a chain of n attempts takes log2(n) joins and chains of any number are followed
    together. A chain that leads back into itself has no root and is left out.
    """
    back = written(retries.select("run_id", F.col("retry_of").alias("root_run_id"), F.lit(1).alias("steps")).distinct(), "retries")
    unfinished = -1
    while True:
        earlier = back.select(F.col("run_id").alias("root_run_id"), F.col("root_run_id").alias("_root"), F.col("steps").alias("_steps"))
        far = back.join(earlier, "root_run_id", "left").select(
            "run_id", F.coalesce("_root", "root_run_id").alias("root_run_id"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"), F.col("_root").isNotNull().alias("_moved"),
        )
        back = written(far, "retries")
        moved = back.where("_moved").count()
        if moved in (0, unfinished):
            break
        unfinished, back = moved, back.drop("_moved")
    return back.where("NOT _moved").groupBy("root_run_id").agg(
        F.max_by("run_id", F.struct("steps", "run_id")).alias("final_run_id"), (F.max("steps") + 1).alias("attempts")
    )


def retry_chains(runs: DataFrame) -> DataFrame:
    """Each chain of restarts from a root run (no ``retry_of``) to its final attempt.

    Only chains with more than one attempt are returned, and only they are followed.
    """
    r = runs.select("run_id", "retry_of", "status", "symbol", "requested_at", "finished_at")
    chains = chain_ends(r.where("retry_of IS NOT NULL"))
    root = r.where("retry_of IS NULL").select(
        F.col("run_id").alias("root_run_id"), normalize_symbol("symbol").alias("symbol"),
        F.col("requested_at").alias("_started"),
    )
    final = r.select(F.col("run_id").alias("final_run_id"), F.col("status").alias("final_status"), F.col("finished_at").alias("_ended"))
    micros = F.expr("timestampdiff(MICROSECOND, _started, _ended)")
    elapsed = F.floor(micros / 1_000_000).cast("long")
    return (
        chains.join(root, "root_run_id")
        .join(final, "final_run_id")
        .select("root_run_id", "final_run_id", F.col("attempts").cast("int"), "final_status", "symbol",
                elapsed.alias("elapsed_seconds"))
    )


def run_health(runs: DataFrame) -> DataFrame:
    """Per desk and request day: runs asked for, failed, stopped, retried and landed late."""
    late = F.col("landed_at") > F.col("finished_at") + F.expr("INTERVAL 24 HOURS")
    return runs.groupBy("requested_by", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "started").alias("stopped"),
        F.count("retry_of").alias("retries"),
        F.count_if(late).alias("late_landings"),
    )


def spelling_report(texts: DataFrame) -> DataFrame:
    """Tickers typed in more than one way: distinct raw texts, and rows whose text is not the
    normalized ticker. ``texts`` has one ``raw`` column, one row per typed ticker."""
    return (
        texts.select("raw", normalize_symbol("raw").alias("symbol"))
        .groupBy("symbol")
        .agg(F.count_distinct("raw").alias("spellings"), F.count_if(F.col("raw") != F.col("symbol")).alias("odd_rows"))
        .where(F.col("spellings") > 1)
    )


def distinct_symbols_per_day(extracts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct tickers per fetch day from mergeable HLL sketches.

    A sketch with ``2**lg_k`` slots counts exactly while the day holds few tickers and
    stays within about 0.8% (one standard error at ``lg_k`` 14) beyond; per-day sketches can
    be stored and unioned for longer periods.
    """
    sketch = F.hll_sketch_agg(normalize_symbol("symbol"), lg_k)
    return extracts.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.hll_sketch_estimate(sketch).alias("symbols")
    )


def missing_fetches(runs: DataFrame, symbols: DataFrame, as_of: dt.date | str, days: int) -> DataFrame:
    """The requests still needed so that succeeded runs cover the ``days`` before ``as_of`` for ``symbols``.

    One row for each unbroken stretch of uncovered calendar days that has a weekday. Run windows are cut
    to the needed days and repeated ones merged before they are opened up, so a symbol never has more
    than ``days`` squared of them, however often it was fetched.
    """
    end = F.lit(as_of).cast("date")
    start = F.date_sub(end, days)
    windows = runs.where("status = 'succeeded'").select(
        normalize_symbol("symbol").alias("symbol"), F.greatest("window_start", start).alias("first"), F.least("window_end", end).alias("end")
    )
    windows = windows.where("first < end").distinct()
    covered = windows.select("symbol", F.explode(F.sequence("first", F.date_sub("end", 1))).alias("day")).groupBy("symbol").agg(F.collect_set("day").alias("covered"))
    needed = F.sequence(start, F.date_sub(end, 1))
    uncovered = F.filter(needed, lambda day: ~F.coalesce(F.array_contains("covered", day), F.lit(False)))
    lacking = symbols.join(covered, "symbol", "left").select("symbol", F.posexplode(uncovered).alias("place", "day"))
    # Consecutive days keep their distance to their place in the list.
    stretches = lacking.groupBy("symbol", F.date_sub("day", F.col("place")).alias("stretch")).agg(
        F.min("day").alias("window_start"), F.date_add(F.max("day"), 1).alias("window_end"), F.count_if(F.weekday("day") < 5).cast("int").alias("weekdays")
    )
    return stretches.where("weekdays > 0").drop("stretch")


def split_basis(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Per split, how many earlier bars of its symbol reflect it, and which days still have to be restated.

    A bar reflects the splits that took effect before the day it was loaded.
    """
    known = splits.select("symbol", "ex_date", "ratio").distinct()
    pending = F.col("ex_date") >= F.to_date("loaded_at")
    day = F.when(pending, F.col("date"))
    earlier = bars.join(known, "symbol").where("date < ex_date")
    return earlier.groupBy("symbol", "ex_date", "ratio").agg(
        F.count_if(~pending).alias("reflected_bars"), F.count_if(pending).alias("pending_bars"),
        F.min(day).alias("first_pending"), F.max(day).alias("last_pending"),
    )


def drifting_errors(errors: DataFrame, weeks: int) -> DataFrame:
    """Models whose forecast error grew, from (as_of, symbol, measure, mape).

    The errors after the last ``weeks`` began are compared with all earlier ones of the same model. The
    drift starts on the run day from which the errors exceed the earlier mean by the greatest sum: a
    running sum of excess errors, read from the end.
    """
    known = errors.where("mape IS NOT NULL").select("as_of", "symbol", "measure", "mape")
    latest = known.agg(F.max("as_of")).scalar()
    recent = F.col("as_of") > F.date_sub(latest, 7 * weeks)
    # One row for each run day, so a model's rows are bounded by the calendar.
    model = Window.partitionBy("symbol", "measure")
    mean = lambda rows: F.avg(F.when(rows, F.col("mape"))).over(model)
    compared = known.withColumn("_recent", recent).select("*", mean(F.col("_recent")).alias("recent_error"), mean(~F.col("_recent")).alias("earlier_error"))
    excess = F.sum(F.col("mape") - F.col("earlier_error")).over(model.orderBy(F.desc("as_of")))
    grown = compared.withColumn("_excess", excess).where("recent_error > earlier_error")
    return grown.groupBy("symbol", "measure", "recent_error", "earlier_error").agg(
        F.try_divide("recent_error", "earlier_error").alias("growth"), F.max(F.struct("_excess", "as_of"))["as_of"].alias("drift_start")
    )
