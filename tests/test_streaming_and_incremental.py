"""Streaming loads, incremental appends and the day-by-day replay."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import indicators as I
from barwise.operators import merge as M
from barwise.plans import loading, replay
from barwise.plans.indicator_tables import indicator_sql
from barwise.plans.sql_parts import ELIGIBLE_SQL, dedupe_sql
from barwise.sources import inputs
from barwise.sources.tables import TableStore
from barwise.streaming import bar_stream
from tests.conftest import INPUT_TABLES, assert_same_rows, data_dir
from tests.test_indicators import GOLDEN_CLOSES, series_bars


def land_in_pieces(spark, base, landing, pieces, seed):
    """Writes the extracts as ``pieces`` files per call, in a shuffled order."""
    extracts = inputs.quote_extracts(spark, base).orderBy(F.rand(seed))
    extracts.repartition(pieces).write.mode("append").parquet(landing)


def test_stream_equals_batch_load_in_any_order(spark, scratch_dir):
    base = data_dir("sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    land_in_pieces(spark, base, landing, 4, seed=1)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    got = bar_stream.bar_stream_load(spark, base, store, landing=landing + "/*.parquet", max_files_per_trigger=1)
    want = loading.daily_bar_load(spark, base, TableStore(spark, os.path.join(scratch_dir, "batch")))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    published = store.read("price_bars").select(*got.columns)
    assert sorted(published.collect(), key=str) == sorted(want.collect(), key=str)


def test_rows_of_a_run_that_succeeds_later_are_applied(spark, scratch_dir):
    base = data_dir("sf0.001")
    folder = os.path.join(scratch_dir, "inputs")
    for name in ("quote_extracts", "price_bars"):
        getattr(inputs, name)(spark, base).write.parquet(f"{folder}/{name}.parquet")
    runs = inputs.fetch_runs(spark, base)
    late = F.when((F.col("run_id") % 2 == 0) & (F.col("status") == "succeeded"), "started").otherwise(F.col("status"))
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    runs.withColumn("status", late).write.parquet(f"{folder}/fetch_runs.parquet")
    want = sorted(loading.daily_bar_load(spark, base, TableStore(spark, os.path.join(scratch_dir, "batch"))).collect(), key=str)
    assert sorted(bar_stream.bar_stream_load(spark, folder, store).collect(), key=str) != want
    runs.write.mode("overwrite").parquet(f"{folder}/fetch_runs.parquet")
    assert sorted(bar_stream.bar_stream_load(spark, folder, store).collect(), key=str) == want


def test_reapplied_and_stale_batches_change_nothing(spark):
    base = data_dir("sf0.001")
    stored = inputs.price_bars(spark, base)
    batch = B.latest_extract_bars(inputs.quote_extracts(spark, base), inputs.fetch_runs(spark, base))
    once = bar_stream.merge_newest(stored, batch)
    rows = sorted(once.collect(), key=str)
    assert sorted(bar_stream.merge_newest(once, batch).collect(), key=str) == rows
    older = batch.withColumn("fetched_at", F.col("fetched_at") - F.expr("INTERVAL 1 DAY")).withColumn("close", F.lit(-1.0))
    assert sorted(bar_stream.merge_newest(stored, batch.unionByName(older)).collect(), key=str) == rows
    assert sorted(bar_stream.merge_newest(once, older).collect(), key=str) == rows


def test_incremental_build_equals_full_build(spark):
    closes = [float(c) for c in GOLDEN_CLOSES]
    full = series_bars(spark, closes)
    first = series_bars(spark, closes[:14])
    appended = M.after_watermark(I.indicator_panel(full), first)
    built = I.indicator_panel(first).unionByName(appended)
    assert sorted(built.collect()) == sorted(I.indicator_panel(full).collect())


def test_global_watermark_drops_late_symbol(spark):
    stored = series_bars(spark, [float(c) for c in GOLDEN_CLOSES], symbol="AAA")
    late = series_bars(spark, [5.0, 6.0, 7.0], symbol="NEW", start=dt.date(2024, 1, 2))
    bars = stored.unionByName(late)
    assert M.after_watermark(I.indicator_panel(bars), stored).count() == 0
    assert M.after_symbol_watermark(I.indicator_panel(bars), stored).count() == 3


def brute_force_replay(base_dir: str) -> list[tuple]:
    """The scheduled job replayed literally: upsert each landing day, rebuild, append."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    con.execute("CREATE TABLE bars AS SELECT * FROM price_bars")
    con.execute(f"""
        CREATE TABLE batches AS
        SELECT CAST(r.landed_at AS DATE) AS landed_day, e.* FROM ({ELIGIBLE_SQL}) e JOIN fetch_runs r ON e.run_id = r.run_id
        WHERE r.landed_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY CAST(r.landed_at AS DATE), e.date, e.symbol
                                   ORDER BY e.fetched_at DESC, e.run_id DESC) = 1""")
    mark = con.execute("SELECT max(date) FROM price_bars").fetchone()[0]
    panel_sql = indicator_sql("ma_7_day, rsi, highest_high, lowest_low, stochastic_oscillator, atr, adx", dedupe_sql("bars"))
    out = []
    for (day,) in con.execute("SELECT DISTINCT landed_day FROM batches ORDER BY 1").fetchall():
        con.execute(f"CREATE OR REPLACE TABLE b AS SELECT * FROM batches WHERE landed_day = DATE '{day}'")
        con.execute("""UPDATE bars SET open = b.open, high = b.high, low = b.low, close = b.close, volume = b.volume
                       FROM b WHERE bars.date = b.date AND bars.symbol = b.symbol""")
        con.execute("""INSERT INTO bars SELECT date, open, high, low, close, volume, symbol FROM b
                       WHERE NOT EXISTS (SELECT 1 FROM bars x WHERE x.date = b.date AND x.symbol = b.symbol)""")
        new = con.execute(f"SELECT * FROM ({panel_sql}) WHERE date > DATE '{mark}'").fetchall()
        if new:
            out.extend(new)
            mark = max(r[0] for r in new)
    return out


def test_replay_matches_brute_force(spark, scratch_dir):
    base = data_dir("sf0.001")
    want = brute_force_replay(base)
    for days in (1, 7):
        store = TableStore(spark, f"{scratch_dir}/{days}")
        got = replay.incremental_replay(spark, base, store, days_per_job=days)
        assert_same_rows(got, want)
        again = replay.incremental_replay(spark, base, store, days_per_job=days)
        assert sorted(again.collect(), key=str) == sorted(got.collect(), key=str)


@pytest.mark.parametrize("days", [1, 7])
def test_replay_resumes_after_committed_days(spark, scratch_dir, days):
    base = data_dir("sf0.001")
    store = TableStore(spark, scratch_dir)
    full = sorted(replay.incremental_replay(spark, base, store, days_per_job=3).collect(), key=str)
    first_segment = store.segments(replay.APPENDS)[0]
    resumed = TableStore(spark, scratch_dir + "-resumed")
    resumed.overwrite(replay.BATCHES, store.read(replay.BATCHES))
    resumed.append(replay.APPENDS, store.read_segment(replay.APPENDS, first_segment), segment=first_segment)
    again = replay.incremental_replay(spark, base, resumed, days_per_job=days)
    assert sorted(again.collect(), key=str) == full


def test_one_pass_replay_matches_brute_force(spark, scratch_dir):
    base = data_dir("sf0.001")
    got = replay.replay_in_one_pass(spark, base, TableStore(spark, scratch_dir))
    assert_same_rows(got, brute_force_replay(base))


def test_one_pass_replay_matches_day_loop(spark, scratch_dir):
    base = data_dir("sf0.01")
    loop = replay.incremental_replay(spark, base, TableStore(spark, scratch_dir + "/loop"), days_per_job=1)
    one_pass = replay.replay_in_one_pass(spark, base, TableStore(spark, scratch_dir + "/pass"))
    assert_same_rows(one_pass, [tuple(r) for r in loop.collect()])


def test_load_batch_is_one_row_per_key(spark):
    batch = loading.latest_extract_bars(spark, data_dir("sf0.01"))
    assert batch.groupBy(*B.KEY).count().where("count > 1").count() == 0


def test_replay_and_drift_match_equivalent_sql(spark, scratch_dir):
    from tests.conftest import duck_rows

    base = data_dir("sf0.001")
    assert_same_rows(replay.incremental_replay(spark, base, TableStore(spark, scratch_dir + "/r")),
                     duck_rows(base, replay.INCREMENTAL_REPLAY_SQL))
    assert_same_rows(replay.replay_drift_report(spark, base, TableStore(spark, scratch_dir + "/d")),
                     duck_rows(base, replay.REPLAY_DRIFT_REPORT_SQL))


def test_look_back_counts_appended_bars_and_falls_back_to_the_first_known_one(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    keys = spark.createDataFrame([("OLD", day(n)) for n in range(40)] + [("NEW", day(30))], "symbol string, date date")
    first = spark.createDataFrame([("OLD", day(0)), ("NEW", day(3))], "symbol string, first date")
    events = [(day(31), "OLD", day(30), day(31)), (day(40), "OLD", day(39), day(39)), (day(31), "NEW", day(30), day(30))]
    got = replay.look_back_ranges(spark.createDataFrame(events, "landed_day date, symbol string, lo date, hi date"), keys, first)
    assert {(r.symbol, r.landed_day, r.lo, r.hi) for r in got.collect()} == {
        ("OLD", day(31), day(30 - replay.HALO), day(31)), ("OLD", day(40), day(39 - replay.HALO), day(39)), ("NEW", day(31), day(3), day(30)),
    }


def test_replay_leaves_out_bars_before_the_first_request_early(spark):
    base = data_dir("sf0.001")
    stored = inputs.price_bars(spark, base)
    batches = replay.landing_batches(inputs.quote_extracts(spark, base), inputs.fetch_runs(spark, base))
    rows = replay.replayed_rows(stored, batches, replay.day_watermarks(batches, M.watermark(stored)))
    merged = rows._jdf.queryExecution().optimizedPlan().toString().split("max(struct(close")[1]
    assert "reach#" in merged.split("Relation")[0]
