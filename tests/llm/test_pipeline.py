"""The stages of the corpus pipeline one by one and together."""

from __future__ import annotations

import random

import corpus_pipeline
from barwise.llm.tokenizers import load_ranks, tokenizer_path
from tests.llm.odd_rows import ODD_TEXTS, SCHEMA, document_rows

SYLLABLES = "ka lo mi tu re sa no vi pe du".split()


def invented(rng, n):
    """Invented prose without repeated sequences."""
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n))


def test_each_stage_takes_effect(spark, scratch_dir):
    rng = random.Random(9)
    clean = [(i, invented(rng, 120)) for i in range(40)]
    passage = invented(rng, 30)
    texts = [
        *[(i, f"Accept all cookies\n{t}" if i < 12 else t) for i, t in clean],
        (100, clean[20][1] + " end"), (101, clean[20][1]), (102, f"{invented(rng, 60)} {passage} {invented(rng, 60)}"), (103, "12 34 56"),
    ]
    spark.createDataFrame(document_rows(texts), SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(40)) and all(r["decodes"] for r in rows)
    with open(tokenizer_path("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoding = load_ranks(file.read())
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {i: len(encoding.encode_ordinary(t)) for i, t in clean}


def test_stages_keep_columns_of_odd_and_empty_tables(spark, scratch_dir):
    spark.createDataFrame([(1, "dog")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame(document_rows(ODD_TEXTS), SCHEMA)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch_dir)
        assert [f.simpleString() for f in out.schema] == [f.simpleString() for f in docs.schema]
        left[name] = out.count()
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0
    n = len(ODD_TEXTS)
    assert left["line_dedup"] == n and left["benchmark_decontamination"] == n - 1
    assert left["simhash_near_dedup"] == n - 3  # the texts without words are one group, as are the repeated rows
    assert corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir).count() == n
