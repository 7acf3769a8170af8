"""Reproducible global shuffle of a table into equal shards.

Every row gets a global row number; a keyed Feistel network permutes the numbers, and the
permuted number gives shard and slot by plain division. No row has to move to learn its place,
the same rows always land in the same places, and any slot can be computed back to its row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.frames import read_documents

#: Rows are numbered within hash buckets, then by the running total of the buckets before.
NUMBERING_BUCKETS = 4096
ROUNDS = 4


def number_rows(rows: DataFrame) -> DataFrame:
    """Add ``row_number``, 0 to n - 1, which depends only on the rows' values.

    Equal rows are interchangeable, so they are counted before the shuffle and numbered as a
    range; a value that fills a third of the table stays one row until the last step.
    """
    columns = rows.columns
    counted = (
        rows.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(NUMBERING_BUCKETS)))
    )
    in_bucket = Window.partitionBy("_bucket").orderBy(*columns)
    numbered = counted.withColumn("_before", F.sum("_copies").over(in_bucket) - F.col("_copies"))
    totals = counted.groupBy("_bucket").agg(F.sum("_copies").alias("_total"))
    # One row for each bucket: 4,096 at most, whatever the table's size.
    starts = totals.select("_bucket", (F.sum("_total").over(Window.orderBy("_bucket")) - F.col("_total")).alias("_start"))
    first = F.col("_start") + F.col("_before")
    return (
        numbered.join(F.broadcast(starts), "_bucket")
        .select(*columns, F.explode(F.sequence(first, first + F.col("_copies") - 1)).alias("row_number"))
    )


def permute(number: Column, n: int, seed: int) -> Column:
    """A pseudo-random permutation of 0 to ``n`` - 1, keyed by ``seed``.

    The Feistel network mixes a rectangle of sides a and b that holds at least ``n`` numbers.
    A result outside the range is permuted again until it falls inside (cycle walking). Fewer
    than a numbers lie outside, so a walk never needs more than that many steps.
    """
    a = max(1, math.isqrt(max(n, 1) - 1) + 1)
    b = max(1, -(-n // a))

    def mix(value: Column) -> Column:
        left, right = value % a, F.call_function("div", value, F.lit(a))
        for turn in range(ROUNDS):
            side = F.lit(b if turn % 2 else a)
            left, right = right, (left + F.pmod(F.xxhash64(right, F.lit(seed + turn)), side)) % side
        return right * a + left

    once = mix(number.cast("long"))
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(a * b - n + 1)),
        once,
        lambda value, _: F.when(value < n, value).otherwise(mix(value)),
    )
    return F.when(once < n, once).otherwise(walked)


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``: shard sizes differ by one row at most, slots have no gaps.

    Nulls are values like any other, repeated rows get slots of their own, and an empty table
    stays empty.
    """
    place = permute(F.col("row_number"), rows.count(), seed)
    return (
        number_rows(rows)
        .withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.call_function("div", F.col("_place"), F.lit(shards)))
        .drop("_place")
    )


def document_shards(spark: SparkSession, base_dir: str, shards: int = 24, seed: int = 20240607) -> DataFrame:
    """Shard and slot of every document, with its size and text checksum.

    A missing text counts as no bytes. ``grown_shard`` is null: with another number of shards
    rows move freely, because the law kept is that row counts are equal.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_documents(spark, base_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(rows, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
