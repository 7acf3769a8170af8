"""Replay of the scheduled job, one landing day at a time, and its drift from a rebuild.

The daily job loads the extracts that landed that day and appends indicator rows dated after
its watermark. Replaying it exactly shows what the incremental tables really hold, and
comparing that with a full rebuild measures what the global watermark lost.

The replay keeps its state in the store:

- ``replay_batches``: every landing day's load batch (newest fetch per key within the
  day), computed in one pass;
- ``replay_appends``: the appended rows, one segment per group of landing days, numbered by the
  group's last day.

The bars as of day ``i`` are the stored bars overridden, key by key, by the newest batch
landed up to day ``i``. Only keys of day ``i``'s batch dated after the watermark can be
appended that day, so each watermark is a running maximum of the per-day batch maxima,
known before the loop starts. A restarted replay goes on after the last committed day, with
groups of any size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import indicators as I
from barwise.operators.merge import watermark
from barwise.plans.incremental import INDICATOR_FULL_REFRESH_SQL, full_refresh
from barwise.plans.indicator_tables import indicator_frame_sql
from barwise.plans.sql_parts import ELIGIBLE_SQL, STORED_BARS_SQL
from barwise.sources import inputs
from barwise.sources.tables import TableStore, written

BATCHES = "replay_batches"
APPENDS = "replay_appends"


def landing_batches(extracts: DataFrame, runs: DataFrame) -> DataFrame:
    """Each landing day's load batch: eligible rows of succeeded runs that landed that day,
    newest fetch per (date, symbol) within the day."""
    landed = runs.where(F.col("landed_at").isNotNull()).select("run_id", F.to_date("landed_at").alias("landed_day"))
    rows = B.clean_extracts(B.eligible_extracts(extracts, runs)).join(landed, "run_id")
    newest = F.max(F.struct("fetched_at", "run_id", *B.MEASURES)).alias("_n")
    return rows.groupBy("landed_day", *B.KEY).agg(newest).select(
        "landed_day", *B.KEY, *[F.col(f"_n.{m}").alias(m) for m in B.MEASURES]
    )


def day_watermarks(batches: DataFrame, initial: F.Column) -> DataFrame:
    """(landed_day, mark, appends): the watermark before each landing day (the running
    maximum of earlier batch maxima and the stored bars' latest date) and whether the day's
    batch has any key past it. The frame is one row per landing day, so its single-partition
    window is bounded by the calendar."""
    per_day = batches.groupBy("landed_day").agg(F.max("date").alias("day_max"))
    w = Window.orderBy("landed_day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("day_max").over(w)
    mark = F.greatest(before, initial)
    return per_day.select(
        "landed_day", mark.alias("mark"), (mark.isNull() | (F.col("day_max") > mark)).alias("appends")
    )


def replay(spark: SparkSession, base_dir: str, store: TableStore, days_per_job: int = 30) -> DataFrame:
    """Replay every landing day in order, resuming after the last committed group of days.

    The bars as of each day are kept as the stored bars plus the landed batches up to that
    day (``replay_batches``); the appended rows of each group of ``days_per_job`` landing days
    are computed by one Spark job with :func:`replayed_rows` and committed as one segment of
    ``replay_appends``. With ``days_per_job=1`` every
    landing day is its own job and segment. Days whose batch has no key past the watermark
    append nothing and are skipped.
    """
    if not store.exists(BATCHES):
        batches = landing_batches(inputs.quote_extracts(spark, base_dir), inputs.fetch_runs(spark, base_dir))
        store.overwrite(BATCHES, batches)
    batches = store.read(BATCHES)
    base = inputs.price_bars(spark, base_dir)
    marks = day_watermarks(batches, watermark(base))
    # One row per landing day: the schedule the replay walks through.
    schedule = marks.orderBy("landed_day").collect()
    done = max(store.segments(APPENDS), default=-1)
    active = [i for i, day in enumerate(schedule) if day.appends and i > done]
    for start in range(0, len(active), days_per_job):
        group = active[start : start + days_per_job]
        days = [schedule[i].landed_day for i in group]
        affected = batches.where(F.col("landed_day").isin(days)).select("symbol").distinct()
        landed = batches.where(F.col("landed_day") <= F.lit(days[-1]))
        rows = replayed_rows(base.join(affected, "symbol", "left_semi"), landed.join(affected, "symbol", "left_semi"), marks, days)
        store.append(APPENDS, rows, segment=group[-1])
    if not store.exists(APPENDS):
        store.append(APPENDS, I.indicator_panel(base.limit(0)).select(*I.PANEL_COLUMNS), segment=0)
    return store.read(APPENDS)


def indicator_panel_as_of(spark: SparkSession, base_dir: str, landing_day: dt.date | str = dt.date(2024, 10, 15)) -> DataFrame:
    """The indicator panel as the daily job held it after ``landing_day``, to reproduce past charts."""
    landed = F.to_date("landed_at") <= F.lit(landing_day).cast("date")
    batches = written(landing_batches(inputs.quote_extracts(spark, base_dir), inputs.fetch_runs(spark, base_dir).where(landed)), BATCHES)
    base = inputs.price_bars(spark, base_dir)
    appended = replayed_rows(base, batches, day_watermarks(batches, watermark(base)))
    return I.indicator_panel(B.series_bars(base)).unionByName(appended)


def incremental_replay(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                       days_per_job: int = 30) -> DataFrame:
    """All indicator rows the day-by-day job appended, with the values they had then."""
    return replay(spark, base_dir, store or TableStore.for_run(spark, "incremental_replay"), days_per_job)


def drift(replayed: DataFrame, rebuilt: DataFrame, after) -> DataFrame:
    """Rebuilt rows dated after ``after`` (all when it is NULL) that the replay lacks or holds
    with other values."""
    values = ["close", *I.INDICATORS]
    r = replayed.select(*B.KEY, *[F.col(c).alias(f"_r_{c}") for c in values], F.lit(True).alias("_present"))

    def differs(c):
        a, b = F.col(c), F.col(f"_r_{c}")
        close_enough = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
        return ~(a.eqNullSafe(b) | (a.isNotNull() & b.isNotNull() & close_enough))

    stale = differs(values[0])
    for c in values[1:]:
        stale = stale | differs(c)
    status = F.when(F.col("_present").isNull(), "missing").when(stale, "stale")
    return (
        rebuilt.where(after.isNull() | (F.col("date") > after))
        .join(r, B.KEY, "left")
        .select(*B.KEY, status.alias("status"), F.col("close").alias("full_close"), F.col("_r_close").alias("replay_close"))
        .where(F.col("status").isNotNull())
    )


# Earlier bars a new row needs: 13 for its 14-bar frames, one for the previous close of the
# oldest of them, and one to spare.
HALO = 15


def replayed_rows(base: DataFrame, batches: DataFrame, marks: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """Every row the day-by-day job appends on ``days`` (default: all), with the value it had then.

    Only keys of a day's batch dated after that day's watermark are appended, each exactly
    once. An append event (landing day, symbol) needs the symbol's bars as of that day from
    ``HALO`` bars before its first new date. Each of those bars is a request, answered in one
    ordered pass over the bar's landed copies and requests that carries the newest copy along;
    one window per event then computes the indicators. Bars before a symbol's first request are
    left out as early as they are read.
    """
    appended = (
        batches.join(marks.where("appends"), "landed_day")
        .where(F.col("mark").isNull() | (F.col("date") > F.col("mark")))
        .select("landed_day", *B.KEY)
    )
    due = appended if days is None else appended.where(F.col("landed_day").isin(days))
    events = due.groupBy("landed_day", "symbol").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))

    keyed = base.where("date IS NOT NULL AND symbol IS NOT NULL").select(*B.KEY)
    first = keyed.unionByName(batches.select(*B.KEY)).groupBy("symbol").agg(F.min("date").alias("first"))
    ranges = written(look_back_ranges(events, keyed.distinct().unionByName(appended.select(*B.KEY)), first), "look-back")
    reach = written(ranges.groupBy("symbol").agg(F.min("lo").alias("reach")), "reach")

    def near(bars: DataFrame) -> DataFrame:
        return bars.join(reach, "symbol").where("date >= reach").select(*bars.columns)

    stored, batches = B.dedupe_bars(near(base)), near(batches)
    never = F.lit("0001-01-01").cast("date")
    copies = stored.select(*B.KEY, never.alias("day"), F.struct(*B.MEASURES).alias("bar")).unionByName(
        batches.select(*B.KEY, F.col("landed_day").alias("day"), F.struct(*B.MEASURES).alias("bar"))
    )
    known = copies.groupBy(*B.KEY).agg(F.min("day").alias("since")).withColumn("month", F.trunc("date", "month"))
    months = ranges.select(
        "*", F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    requests = months.join(known, ["symbol", "month"]).where(
        F.col("date").between(F.col("lo"), F.col("hi")) & (F.col("since") <= F.col("landed_day"))
    )

    # A day's copy comes before the requests of that day. One bar has at most one of each a day.
    in_order = Window.partitionBy(*B.KEY).orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asked = requests.select(*B.KEY, F.col("landed_day").alias("day"), F.lit(None).cast(copies.schema["bar"].dataType).alias("bar"), F.lit(True).alias("asked"))
    answered = copies.withColumn("asked", F.lit(False)).unionByName(asked).withColumn("bar", F.last("bar", ignorenulls=True).over(in_order))
    resolved = answered.where("asked").select(F.col("day").alias("landed_day"), *B.KEY, "bar.*")
    panel = I.indicator_frame(resolved, by=("landed_day", "symbol")).select("landed_day", *I.PANEL_COLUMNS)
    return panel.join(appended, ["landed_day", *B.KEY], "left_semi").select(*I.PANEL_COLUMNS)


def look_back_ranges(events: DataFrame, keys: DataFrame, first: DataFrame) -> DataFrame:
    """``events`` with ``lo`` moved back by ``HALO`` bars, or to the symbol's ``first`` known date.

    ``keys`` are the stored and the appended bars. Those dated before an event's first new date
    were all known on its landing day, since watermarks only rise. A running count over the bars
    and events in date order finds the bar to start from. A symbol with fewer of them may have
    other history: bars that landed after the watermark had passed them, which were not appended.
    """
    bars = keys.select("symbol", "date", F.lit(1).alias("is_bar"), F.lit(None).cast("date").alias("landed_day"), F.lit(None).cast("date").alias("hi"))
    merged = bars.unionByName(events.select("symbol", F.col("lo").alias("date"), F.lit(0).alias("is_bar"), "landed_day", "hi"))
    running = Window.partitionBy("symbol").orderBy("date", "is_bar").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = merged.withColumn("n", F.sum("is_bar").over(running))
    numbered = counted.where("is_bar = 1").select("symbol", "n", F.col("date").alias("start"))
    wanted = counted.where("is_bar = 0").select(
        "symbol", "landed_day", "hi", (F.col("n") - HALO + 1).alias("n")
    )
    found = wanted.join(numbered, ["symbol", "n"], "left").join(first, "symbol")
    return found.select("landed_day", "symbol", F.coalesce("start", "first").alias("lo"), "hi")


def replay_in_one_pass(spark: SparkSession, base_dir: str, store: TableStore) -> DataFrame:
    """The replay's appended rows from :func:`replayed_rows`, committed as one table."""
    if not store.exists(BATCHES):
        batches = landing_batches(inputs.quote_extracts(spark, base_dir), inputs.fetch_runs(spark, base_dir))
        store.overwrite(BATCHES, batches)
    batches = store.read(BATCHES)
    base = inputs.price_bars(spark, base_dir)
    marks = day_watermarks(batches, watermark(base))
    store.overwrite("replay_rows", replayed_rows(base, batches, marks))
    return store.read("replay_rows")


def replay_drift_report(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Indicator rows the day-by-day job got wrong compared with a full rebuild.

    The replayed rows come from the one-pass formulation, which appends exactly what the
    day-by-day loop appends without a job per landing day.
    """
    store = store or TableStore.for_run(spark, "replay_drift_report")
    replayed = replay_in_one_pass(spark, base_dir, store)
    rebuilt = full_refresh(spark, base_dir, store)
    return drift(replayed, rebuilt, watermark(inputs.price_bars(spark, base_dir)))


# Equivalent SQL (DuckDB dialect), used by the tests: each append event's bars are resolved as
# of its landing day over the symbol's whole history, and the windows run per (day, symbol).
_BATCHES_SQL = f"""
SELECT CAST(r.landed_at AS DATE) AS landed_day, e.date, e.symbol, e.open, e.high, e.low, e.close, e.volume
FROM ({ELIGIBLE_SQL}) e JOIN fetch_runs r ON e.run_id = r.run_id
WHERE r.landed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CAST(r.landed_at AS DATE), e.date, e.symbol
                           ORDER BY e.fetched_at DESC, e.run_id DESC) = 1
"""

_APPENDED_SQL = f"""
WITH batches AS ({_BATCHES_SQL}),
days AS (SELECT landed_day, max(date) AS day_max FROM batches GROUP BY landed_day),
marks AS (
    SELECT landed_day, greatest(
        max(day_max) OVER (ORDER BY landed_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        (SELECT max(date) FROM price_bars)) AS mark
    FROM days
)
SELECT b.landed_day, b.date, b.symbol FROM batches b JOIN marks m ON b.landed_day = m.landed_day
WHERE m.mark IS NULL OR b.date > m.mark
"""

_RESOLVED_SQL = f"""
WITH batches AS ({_BATCHES_SQL}),
events AS (SELECT DISTINCT landed_day, symbol FROM ({_APPENDED_SQL})),
stored AS ({STORED_BARS_SQL}),
candidates AS (
    SELECT e.landed_day, s.date, s.symbol, s.open, s.high, s.low, s.close, s.volume, DATE '0001-01-01' AS src
    FROM events e JOIN stored s ON s.symbol = e.symbol
    UNION ALL
    SELECT e.landed_day, b.date, b.symbol, b.open, b.high, b.low, b.close, b.volume, b.landed_day AS src
    FROM events e JOIN batches b ON b.symbol = e.symbol AND b.landed_day <= e.landed_day
)
SELECT landed_day, date, symbol, open, high, low, close, volume FROM candidates
QUALIFY row_number() OVER (PARTITION BY landed_day, date, symbol ORDER BY src DESC) = 1
"""

INCREMENTAL_REPLAY_SQL = f"""
SELECT f.date, f.symbol, f.close, f.ma_7_day, f.rsi, f.highest_high, f.lowest_low,
       f.stochastic_oscillator, f.atr, f.adx
FROM ({indicator_frame_sql(_RESOLVED_SQL, "landed_day, symbol")}) f
JOIN ({_APPENDED_SQL}) a ON f.landed_day = a.landed_day AND f.date = a.date AND f.symbol = a.symbol
"""


def _differs(col: str) -> str:
    return (f"NOT (f.{col} IS NOT DISTINCT FROM r.{col} OR "
            f"abs(f.{col} - r.{col}) <= 1e-9 * greatest(abs(f.{col}), abs(r.{col})))")


REPLAY_DRIFT_REPORT_SQL = f"""
SELECT * FROM (
    SELECT f.date, f.symbol,
           CASE WHEN r.symbol IS NULL THEN 'missing'
                WHEN {' OR '.join(_differs(c) for c in ['close', *I.INDICATORS])} THEN 'stale' END AS status,
           f.close AS full_close, r.close AS replay_close
    FROM ({INDICATOR_FULL_REFRESH_SQL}) f
    LEFT JOIN ({INCREMENTAL_REPLAY_SQL}) r ON f.date = r.date AND f.symbol = r.symbol
    WHERE (SELECT max(date) FROM price_bars) IS NULL OR f.date > (SELECT max(date) FROM price_bars)
) WHERE status IS NOT NULL
"""
