"""Mixes must meet their targets, spread every source evenly, and come out the same again."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barwise.llm.source_mixing import document_mix, mix, source_targets
from tests.llm.odd_rows import ODD_TEXTS, SCHEMA, document_rows


def level_targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, and share again what lies above the limits, until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed: dict = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = sum(weight[s] for s in names if s not in fixed)
        over = [s for s in names if s not in fixed and left * weight[s] / free > most * sizes[s]]
        if not over:
            return {s: fixed.get(s, left * weight[s] / free if free else 0) for s in names}
        fixed |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, "c": 10}, {"a": 1, "b": 2, "c": 3, "d": 900, None: 5}, {"x": 7}, {"a": 0, "b": 4}, {"a": 0}])
def test_targets(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(level_targets(sizes))


def documents(spark, n=3000):
    """A source with most documents, three small ones, and one without a name."""
    source = F.when(F.col("id") % 10 < 6, "hot").when(F.col("id") % 10 == 9, None).otherwise(F.concat(F.lit("s"), (F.col("id") % 3).cast("string")))
    return spark.range(n).select((F.col("id") % (n - 5)).alias("doc_id"), source.alias("source"), (F.xxhash64("id") % 40 + 40).alias("size"))


def test_mix_meets_targets_and_is_spread(spark):
    docs = documents(spark)
    placed, taken = mix(docs, seed=1)
    rows = {(r["source"], r["start"]): r for r in placed.where("size > 0").collect()}
    total = sum(r["size"] for r in rows.values())
    words, early, parts = defaultdict(int), defaultdict(int), defaultdict(list)
    for r in taken.collect():
        key = (r["source"], r["start"])
        words[r["source"]] += r["words"]
        early[r["source"]] += r["words"] * (r["slot"] < 1 << 13)
        parts[key].append(r["words"])
        assert 0 <= r["offset"] and r["offset"] + r["words"] <= rows[key]["size"]
    for (source, _), r in rows.items():
        assert abs(words[source] - r["target"]) <= 5
        assert abs(early[source] - r["target"] / 8) <= 0.002 * total  # the first eighth of the slots
    assert all(sum(p) <= 3 * rows[k]["size"] for k, p in parts.items())
    assert placed.count() == docs.count()


def test_same_rows_in_another_order_give_the_same_mix(spark):
    docs = documents(spark, 400)
    first = sorted(map(tuple, mix(docs, seed=2)[1].drop("source").collect()))
    assert sorted(map(tuple, mix(docs.orderBy("size").repartition(5), seed=2)[1].drop("source").collect())) == first


def test_odd_rows_and_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame(document_rows(ODD_TEXTS), SCHEMA)
    docs.write.parquet(f"{scratch_dir}/odd/documents.parquet")
    rows = document_mix(spark, f"{scratch_dir}/odd").collect()
    sizes = sorted(((i is None, i or 0), len((t or "").encode().split())) for i, t in ODD_TEXTS)
    assert sorted(((r["doc_id"] is None, r["doc_id"] or 0), r["size"]) for r in rows) == sizes
    # One source: all of it is taken once.
    assert all(r["taken"] == r["size"] and r["target"] == r["source_size"] for r in rows)
    docs.limit(0).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert document_mix(spark, f"{scratch_dir}/none").count() == 0
