"""Line removal against a plain Python version."""

from __future__ import annotations

import string
from collections import Counter

from barwise.llm import line_dedup
from barwise.llm.line_dedup import keep_bitmaps, without_shared_lines
from tests.llm.odd_rows import ODD_TEXTS, SCHEMA, document_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key_of(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def expected(texts, min_documents):
    """(id, lines, dropped lines, kept text) of each row, counting equal rows once."""
    counts = Counter(k for _, t in set(texts) for k in {key_of(line) for line in (t or "").split("\n")})
    out = []
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key_of(x) or counts[key_of(x)] < min_documents]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def result(spark, texts, min_documents):
    docs = spark.createDataFrame(document_rows(texts), SCHEMA)
    rows = without_shared_lines(docs, min_documents).select("row.doc_id", "n_lines", "n_dropped", "kept").collect()
    return [tuple(r) for r in rows]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


def test_odd_rows(spark):
    for min_documents in (1, 2, 3, 4):
        assert in_order(result(spark, ODD_TEXTS, min_documents)) == in_order(expected(ODD_TEXTS, min_documents))


def test_runs_of_shared_lines_at_every_place(spark):
    texts = [(i, "\n".join(f"Menu {k}" if (i >> k) & 1 else f"own {i} {k}" for k in range(7))) for i in range(128)]
    assert in_order(result(spark, texts, 10)) == in_order(expected(texts, 10))


def test_larger_tables_have_more_slices(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "DOCUMENTS_PER_SLICE", 1)
    texts = [(i, f"Menu\nown {i}\nhalf {i % 2}") for i in range(150)]
    assert in_order(result(spark, texts, 10)) == in_order(expected(texts, 10))


def test_bitmaps_only_for_documents_that_lose_lines(spark):
    texts = [(1, "a\nb\nb\nc"), (2, "B \nx"), (3, "y")]
    docs = spark.createDataFrame(document_rows(texts), SCHEMA)
    assert {r["doc_id"]: r["runs"] for r in keep_bitmaps(docs, 2).collect()} == {1: [1, 2], 2: [0, 1]}


def test_empty_table(spark):
    assert result(spark, [], 2) == []
