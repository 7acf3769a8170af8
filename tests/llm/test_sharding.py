"""Shards must be equal, gapless and reproducible."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from barwise.llm.sharding import permute, shard_rows
from tests.llm.odd_rows import ODD_TEXTS, SCHEMA, document_rows


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 1000, 4099])
def test_permutation_hits_every_number_once(spark, n):
    got = [r[0] for r in spark.range(n).select(permute(F.col("id"), n, seed=7)).collect()]
    assert sorted(got) == list(range(n))
    if n > 90:
        assert got != sorted(got)


def test_shards_are_equal_and_slots_have_no_gaps(spark):
    rows = spark.range(1003).select((F.col("id") % 400).alias("doc_id"), F.lit(1).alias("size"))
    placed = shard_rows(rows, 24, seed=1).collect()
    slots: dict[int, list[int]] = {}
    for r in placed:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(placed) == 1003 and set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter(r["doc_id"] for r in placed) == Counter(i % 400 for i in range(1003))


def test_same_rows_in_another_order_get_the_same_places(spark):
    rows = spark.range(500).select(F.col("id").alias("doc_id"))
    first = {r["doc_id"]: (r["shard"], r["slot"]) for r in shard_rows(rows, 7, seed=3).collect()}
    shuffled = rows.orderBy(F.xxhash64("doc_id")).repartition(5)
    assert {r["doc_id"]: (r["shard"], r["slot"]) for r in shard_rows(shuffled, 7, seed=3).collect()} == first


def test_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame(document_rows(ODD_TEXTS), SCHEMA).select("doc_id", "text", "n_chars")
    placed = shard_rows(docs, 5, seed=3).collect()
    assert sorted(r["shard"] + 5 * r["slot"] for r in placed) == list(range(len(ODD_TEXTS)))
    assert shard_rows(docs.limit(0), 5, seed=3).count() == 0
