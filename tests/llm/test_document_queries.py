"""The queries over a folder of tables, with all their columns, against plain Python."""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections import Counter

import pytest

from barwise.llm import (
    byte_bpe,
    decontamination,
    language_id,
    line_dedup,
    quality_ranking,
    repetition,
    sharding,
    simhash,
    token_counts,
    token_files,
)
from barwise.llm.tokenizers import load_json, load_ranks, tokenizer_path
from tests.llm import test_decontamination, test_line_dedup, test_repetition, test_simhash
from tests.llm.odd_rows import ODD_TEXTS, SCHEMA, document_rows

ITEMS = [(1, "the quick brown fox jumps over the lazy dog"), (2, "own words of number 3"), (10, "number 3")]
TEXTS = [t if t is None or len(t) < 20_000 else t[:20_000] for _, t in ODD_TEXTS]
TEXTS += [f"Shared header\nown words of number {i}\n{' '.join(f'w{i}x{k}' for k in range(60))}" for i in range(14)]
DOCS = list(enumerate(TEXTS, start=3))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(document_rows(DOCS), SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, i % 2, 0) for i, _ in DOCS]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{path}/labels.parquet")
    return path


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def packed(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def content(name):
    with open(tokenizer_path(name), "rb") as file:
        return file.read()


def test_shards(spark, folder):
    rows = sharding.document_shards(spark, folder).collect()
    size = {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in DOCS}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == size
    counts = Counter(r["shard"] for r in rows)
    assert max(counts.values()) - min(counts.get(s, 0) for s in range(24)) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in counts.items())


def test_token_files(spark, folder):
    tokenizer, start, want = load_json(content("byte_bpe_50k.json")), 0, []
    for doc_id, text in DOCS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert rows_of(token_files.document_token_files(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == want


def test_near_duplicates(spark, folder):
    values = [test_simhash.plain_fingerprint(t) for _, t in DOCS]
    group = test_simhash.plain_groups(values)
    first = {group[v]: i for (i, _), v in reversed(list(zip(DOCS, values)))}
    want = [(i, f"{v:016x}", first[group[v]]) for (i, _), v in zip(DOCS, values)]
    assert rows_of(simhash.document_near_duplicates(spark, folder), "doc_id", "fingerprint", "component_id") == want


def test_lines(spark, folder):
    want = [(i, n, dropped, sha(kept.encode())) for i, n, dropped, kept in test_line_dedup.expected(DOCS, 10)]
    assert rows_of(line_dedup.document_line_dedup(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256") == want


def test_byte_bpe(spark, folder):
    encoding = load_ranks(content("byte_bpe_multi_50k.tiktoken"))
    ids = {i: encoding.encode_ordinary(t or "") for i, t in DOCS}
    want = [(i, len(ids[i]), sha(packed(ids[i])), sha((t or "").encode())) for i, t in DOCS]
    assert rows_of(byte_bpe.document_byte_bpe(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_token_counts(spark, folder):
    tokenizer = load_json(content("word_bpe_49k.json"))
    counts = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in DOCS]
    found = rows_of(token_counts.document_token_counts(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert found == [(*c, c[2] > 2048) for c in counts]


def test_repeats(spark, folder):
    want = []
    for i, text in DOCS:
        found = test_repetition.plain(text)
        n_words, n_repeat = found[0], found[4]
        want.append((i, *found[:5], n_words < 50 or 100 * n_repeat > 50 * n_words))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rows = repetition.document_repetition(spark, folder).cache()
    assert rows_of(rows, *columns) == want
    assert rows.where("base_failed AND kept").isEmpty() and not rows.where("kept").isEmpty()


def test_contamination(spark, folder):
    want = [(i, n, hit, len(items), sha(",".join(sorted(map(str, items))).encode()), hit > 0) for i, n, hit, items in test_decontamination.expected(DOCS, ITEMS)]
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert rows_of(decontamination.document_contamination(spark, folder), *columns) == want


def test_classifiers(spark, folder):
    bucket = {i: zlib.crc32(str(i).encode()) for i, _ in DOCS}
    quality = quality_ranking.document_quality(spark, folder).collect()
    assert {r["doc_id"]: r["held_out"] for r in quality} == {i: b % 5 == 0 for i, b in bucket.items()}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in quality)
    languages = language_id.document_languages(spark, folder).collect()
    assert {r["doc_id"]: r["held_out"] for r in languages} == {i: b % 4 == 2 for i, b in bucket.items()}
    letters = {i: any(map(str.isalpha, t or "")) for i, t in DOCS}
    assert all(r["lang_pred"] == ("en" if letters[r["doc_id"]] else "und") and 0 <= r["score"] <= 1 for r in languages)
