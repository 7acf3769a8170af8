"""Set-based merges on the (date, symbol) key and the high-watermark filters.

Upserts are one full outer join, so a batch of any size costs one shuffle of the target and
the batch on the key instead of one statement per row. The global watermark is a scalar
subquery (``DataFrame.scalar``): Spark evaluates it once and the filter compares against a
literal, with no join.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import rows_equal
from barwise.operators.bars import KEY, MEASURES


def _keyed(df: DataFrame) -> Column:
    return F.col("date").isNotNull() & F.col("symbol").isNotNull()


def upsert(target: DataFrame, batch: DataFrame, key: list[str] = KEY, measures: list[str] = MEASURES) -> DataFrame:
    """Merge ``batch`` (one row per key) into ``target`` on ``key``.

    Every target row whose key is in the batch takes the batch row's measures, NULLs
    included (repeats of that key all change); batch keys missing from the target are added;
    every other target row, NULL keys and repeats included, is kept as it is. Applying the
    same batch twice gives the same table. The output keeps the target's column order.
    """
    b = batch.select(
        *[F.col(c).alias(f"_b_{c}") for c in key + measures], F.lit(True).alias("_hit")
    )
    cond = [F.col(k) == F.col(f"_b_{k}") for k in key]
    joined = target.join(b, cond, "full")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        *[F.when(hit, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in target.columns]
    )


def change_split(batch: DataFrame, stored: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Per batch key: how many stored rows share it and whether merging inserts, updates or
    leaves it unchanged (every stored row equal to the batch row, NULL equal to NULL)."""
    s = stored.where(_keyed(stored)).select(
        *KEY, *[F.col(m).alias(f"_s_{m}") for m in measures], F.lit(1).alias("_s")
    )
    same = rows_equal([(m, f"_s_{m}") for m in measures])
    per_key = batch.join(s, KEY, "left").groupBy(*KEY).agg(
        F.count("_s").alias("stored_rows"),
        F.count_if(F.col("_s").isNotNull() & ~same).alias("differing"),
    )
    action = (
        F.when(F.col("stored_rows") == 0, "insert").when(F.col("differing") == 0, "unchanged").otherwise("update")
    )
    return per_key.select(*KEY, action.alias("action"), F.col("stored_rows").cast("long"))


def watermark(table: DataFrame) -> Column:
    """The greatest non-NULL date of ``table``, one value for all symbols (NULL if none)."""
    return table.where(F.col("date").isNotNull()).agg(F.max("date")).scalar()


def after_watermark(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Rows dated strictly after the target's global watermark; all rows when it is NULL."""
    w = watermark(target)
    return rows.where(w.isNull() | (F.col("date") > w))


def after_symbol_watermark(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Rows dated after their own symbol's latest date in the target.

    The per-symbol watermarks are one row per symbol, an aggregate far smaller than the rows
    it filters; a symbol the target has never seen keeps all its rows.
    """
    marks = target.where(_keyed(target)).groupBy("symbol").agg(F.max("date").alias("_mark"))
    return (
        rows.join(marks, "symbol", "left")
        .where(F.col("_mark").isNull() | (F.col("date") > F.col("_mark")))
        .select(*rows.columns)
    )


def lowest_watermarks(targets: list[DataFrame], per_symbol: bool = False) -> DataFrame:
    """(symbol, mark): how far every one of the targets reaches, one date or one for each symbol.

    Targets written together can differ after a stopped run; the one that is furthest behind decides.
    A symbol that some target does not have has no mark. Without ``per_symbol`` the result is one row, whose
    mark is NULL when a target is empty.
    """
    if not per_symbol:
        tops = functools.reduce(DataFrame.unionAll, [t.agg(F.max("date").alias("top")) for t in targets])
        return tops.agg(F.when(F.count("top") == len(targets), F.min("top")).alias("mark")).select(F.lit(None).cast("string").alias("symbol"), "mark")
    tops = functools.reduce(DataFrame.unionAll, [t.where(_keyed(t)).groupBy("symbol").agg(F.max("date").alias("top")) for t in targets])
    return tops.groupBy("symbol").agg(F.min("top").alias("mark"), F.count("*").alias("_targets")).where(F.col("_targets") == len(targets)).drop("_targets")


def late_bars(batch: DataFrame, stored: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Batch bars at or before the global watermark that are not stored identically.

    The reason is ``new_symbol`` when the symbol has no stored row, ``missing_day`` when the
    key is not stored, and ``restated`` when no stored row of the key equals the batch row.
    """
    w = watermark(stored)
    keyed = stored.where(_keyed(stored))
    s = keyed.select(*KEY, *[F.col(m).alias(f"_s_{m}") for m in measures], F.lit(1).alias("_s"))
    same = rows_equal([(m, f"_s_{m}") for m in measures])
    per_key = (
        batch.where(F.col("date") <= w)
        .join(s, KEY, "left")
        .groupBy(*KEY, "close")
        .agg(F.count("_s").alias("_stored"), F.count_if(F.col("_s").isNotNull() & same).alias("_equal"))
    )
    known = keyed.select("symbol").distinct().withColumn("_known", F.lit(True))
    reason = (
        F.when(F.col("_known").isNull(), "new_symbol")
        .when(F.col("_stored") == 0, "missing_day")
        .when(F.col("_equal") == 0, "restated")
    )
    return (
        per_key.join(known, "symbol", "left")
        .select(*KEY, reason.alias("reason"), "close")
        .where(F.col("reason").isNotNull())
    )
