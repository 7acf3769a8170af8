"""Type-2 history of vendor bars across fetches, and point-in-time reads of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import rows_equal
from barwise.operators.bars import KEY, MEASURES


def _same(prefix_a: str, prefix_b: str):
    return rows_equal([(f"{prefix_a}{m}", f"{prefix_b}{m}") for m in MEASURES])


def distinct_fetches(cleaned_eligible: DataFrame) -> DataFrame:
    """The fetches of every bar, exact repeats once."""
    return cleaned_eligible.select(*KEY, *MEASURES, "fetched_at", "run_id").distinct()


def bar_versions(fetches: DataFrame, chunk: str | Column = "hour") -> DataFrame:
    """Versions of every (date, symbol) across fetches.

    Fetches of a key are ordered by ``fetched_at`` then ``run_id``. The first opens version
    1; each later fetch whose measures differ from the previous fetch (NULL equal to NULL)
    opens the next version; identical fetches and repeated rows add nothing. ``valid_to`` is
    the next version's ``valid_from``.

    A hot symbol is fetched by every desk, so one key can collect very many fetches. The
    ordered comparison therefore runs inside (key, chunk) groups, and one summary row per chunk
    (its first and last fetch and how many versions open inside it) is stitched across chunks
    with a per-key window over the summaries. ``chunk`` is a unit of ``fetched_at`` or a column
    that grows with the order of a key's fetches, such as the number of a sorted part of the
    table; with the latter no window holds more than one part.
    """
    number = F.date_trunc(chunk, "fetched_at") if isinstance(chunk, str) else chunk
    fetches = fetches.select(*KEY, *MEASURES, "fetched_at", "run_id", number.alias("_chunk"))
    in_chunk = Window.partitionBy(*KEY, "_chunk").orderBy("fetched_at", "run_id")
    staged = fetches.select(
        "*",
        F.lag("run_id").over(in_chunk).alias("_prev_run"),
        *[F.lag(m).over(in_chunk).alias(f"_p_{m}") for m in MEASURES],
    )
    inner_open = F.col("_prev_run").isNotNull() & ~_same("", "_p_")
    staged = staged.withColumn("_inner_open", inner_open)

    fetch = F.struct("fetched_at", "run_id", *MEASURES)
    summary = staged.groupBy(*KEY, "_chunk").agg(
        F.min(fetch).alias("_first"),
        F.max(fetch).alias("_last"),
        F.count_if("_inner_open").alias("_inner_opens"),
        F.min(F.when(F.col("_inner_open"), F.col("fetched_at"))).alias("_first_inner_at"),
    )
    across = Window.partitionBy(*KEY).orderBy("_chunk")
    prev_last = F.lag("_last").over(across)
    linked = summary.select(
        *KEY, "_chunk", "_first", "_inner_opens", "_first_inner_at",
        *[prev_last[m].alias(f"_pl_{m}") for m in MEASURES],
        prev_last.isNull().alias("_key_start"),
        *[F.col("_first")[m].alias(f"_f_{m}") for m in MEASURES],
    )
    first_opens = F.col("_key_start") | ~_same("_f_", "_pl_")
    opens = first_opens.cast("long") + F.col("_inner_opens")
    chunk_open_at = F.when(first_opens, F.col("_first.fetched_at")).otherwise(F.col("_first_inner_at"))
    chunks = linked.select(
        *KEY, "_chunk", first_opens.alias("_first_opens"),
        F.coalesce(F.sum(opens).over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        chunk_open_at.alias("_open_at"),
    ).select(
        "*",
        F.first("_open_at", ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_next_open_at"),
    ).drop("_open_at")

    versions = (
        staged.join(chunks, [*KEY, "_chunk"])
        .where((F.col("_prev_run").isNull() & F.col("_first_opens")) | F.col("_inner_open"))
    )
    numbered = Window.partitionBy(*KEY, "_chunk").orderBy("fetched_at", "run_id")
    return versions.select(
        *KEY,
        (F.col("_offset") + F.row_number().over(numbered)).cast("int").alias("version_no"),
        *MEASURES,
        F.col("fetched_at").alias("valid_from"),
        F.coalesce(F.lead("fetched_at").over(numbered), F.col("_next_open_at")).alias("valid_to"),
    )


def current_versions(fetches: DataFrame) -> DataFrame:
    """The newest version of each bar, with the time of the fetch that opened it.

    It opened with the first fetch after the last one that showed other values. Two maxima and a
    minimum tell, all combined before their shuffle, so that the fetches of a bar need no order.
    """
    newest = fetches.groupBy(*KEY).agg(F.max(F.struct("fetched_at", "run_id", *MEASURES)).alias("_newest"))
    compared = fetches.join(newest, KEY).select(
        *KEY, *MEASURES, F.struct("fetched_at", "run_id").alias("_at"), *[F.col("_newest")[m].alias(f"_n_{m}") for m in MEASURES]
    )
    other = compared.where(~_same("", "_n_")).groupBy(*KEY).agg(F.max("_at").alias("_other"))
    since = compared.where(_same("", "_n_")).join(other, KEY, "left").where(F.col("_other").isNull() | (F.col("_at") > F.col("_other")))
    return since.groupBy(*KEY, *MEASURES).agg(F.min("_at")["fetched_at"].alias("valid_from"))


def revision_audit(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored bars the batch restates: which measures change, and the old and new close."""
    s = stored.select(*KEY, *[F.col(m).alias(f"_s_{m}") for m in MEASURES])
    changed = F.concat_ws(",", *[F.when(~F.col(m).eqNullSafe(F.col(f"_s_{m}")), F.lit(m)) for m in MEASURES])
    return (
        batch.join(s, KEY)
        .select(*KEY, changed.alias("changed"), F.col("_s_close").alias("stored_close"), F.col("close").alias("new_close"))
        .where(F.col("changed") != "")
    )
