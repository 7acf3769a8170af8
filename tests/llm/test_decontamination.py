"""Benchmark passages in documents against a plain Python search."""

from __future__ import annotations

import random
import re
import string

from barwise.llm import decontamination
from barwise.llm.decontamination import covered_words, find_windows
from tests.llm.odd_rows import ODD_TEXTS, SCHEMA, document_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(texts, items, size=10):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(len(w) - size, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).update({item_id} - {None})
    out = []
    for doc_id, text in texts:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if (ids := windows.get(tuple(w[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= ids
        out.append((doc_id, len(w), len(hit), sorted(found)))
    return out


def result(spark, texts, items):
    docs = spark.createDataFrame(document_rows(texts), SCHEMA)
    bench = spark.createDataFrame([(i, t, "z") for i, t in items], "item_id long, text string, words string")
    found = find_windows(docs, bench).select("doc_id", "n_words", covered_words("spans").alias("hit"), "items", "copies")
    return [(r["doc_id"], r["n_words"], r["hit"], sorted(r["items"])) for r in found.collect() for _ in range(r["copies"])]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


ITEMS = [
    (1, "the quick, brown FOX jumps over the lazy dog"),
    (2, "again many words again and AGAIN many words again and again many words"),
    (3, "Ärger"),
    (4, "second text"),
    (5, "words never seen anywhere in these documents at all, not even once"),
    (6, None),
    (7, " ... "),
    (None, "one id, first text"),
    (8, "second text"),
]


def test_odd_rows(spark):
    assert in_order(result(spark, ODD_TEXTS, ITEMS)) == in_order(expected(ODD_TEXTS, ITEMS))


def test_item_without_id_is_found_but_not_named(spark):
    assert result(spark, [(5, "one id, first text")], [(None, "one id, first text")]) == [(5, 4, 4, [])]


def test_random_texts_from_few_words(spark, monkeypatch):
    random.seed(5)
    text = lambda n: " ".join(random.choices("a b c the of".split(), k=n))
    items = [(i, text(random.choice([1, 2, 3, 9, 10, 11, 14]))) for i in range(12)]
    texts = [(i, text(random.randrange(60)) + " " + random.choice(items)[1]) for i in range(60)]
    want = in_order(expected(texts, items))
    assert in_order(result(spark, texts, items)) == want
    monkeypatch.setattr(decontamination, "WINDOWS_PER_PASS", 4)
    assert in_order(result(spark, texts, items)) == want


def test_long_text(spark):
    rng = random.Random(3)
    invented = [f"w{rng.randrange(5000)}" for _ in range(300_000)]
    items = [(i, " ".join(invented[at : at + 12])) for i, at in enumerate([0, 57, 64, 150_001, 299_988])]
    assert result(spark, [(1, " ".join(invented))], items) == expected([(1, " ".join(invented))], items)


def test_empty_tables(spark):
    assert result(spark, [], ITEMS) == []
    assert result(spark, [(1, "some words")], []) == [(1, 2, 0, [])]
