"""Repetition counts against a version that builds every n-gram."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pytest

from barwise.llm import repetition as module
from barwise.llm.repetition import NGRAM_LIMITS, measure, repetition
from tests.llm.odd_rows import ODD_TEXTS, SCHEMA, document_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def covered(words, n):
    grams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(grams)
    return {i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(n)}


def plain(text):
    words = WORD.findall(text or "")
    seen, repeated = set(), []
    for line in (text or "").split("\n"):
        if WORD.search(line):
            if line in seen:
                repeated.append(line)
            seen.add(line)
    chars = lambda places: sum(len(words[i]) for i in places)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(repeated), len(covered(words, 3)),
        sum(len(w) for line in repeated for w in WORD.findall(line)), *(chars(covered(words, n)) for n in NGRAM_LIMITS),
    )


def test_odd_rows(spark):
    rows = repetition(spark.createDataFrame(document_rows(ODD_TEXTS), SCHEMA)).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted([tuple(r) for r in rows], key=key) == sorted([(i, *plain(t)) for i, t in ODD_TEXTS], key=key)


@pytest.mark.parametrize("at_once", [(7, 3), (64, 20), (1_000_000, 250_000)])
def test_random_texts_in_blocks_of_any_size(monkeypatch, at_once):
    monkeypatch.setattr(module, "BYTES_AT_ONCE", at_once[0])
    monkeypatch.setattr(module, "WORDS_AT_ONCE", at_once[1])
    rng = random.Random(8)
    piece = ["a", "b", "ab", "ba", "é", "#", "\n", "\n", "  ", "\t", "x\x0by"]
    texts = [" ".join(rng.choices(piece, k=rng.randrange(120))) for _ in range(400)]
    order = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars", *(f"chars_{n}" for n in NGRAM_LIMITS)]
    got = measure([t.encode() for t in texts])[order]
    assert list(got.itertuples(index=False, name=None)) == [plain(t) for t in texts]


def test_memory_of_a_long_text():
    text = " ".join(str(i * i % 999_983) for i in range(1_500_000)).encode()
    tracemalloc.start()
    found = measure([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["n_words"].tolist() == [1_500_000]
    assert peak < 10 * len(text)


def test_empty_table(spark):
    assert repetition(spark.createDataFrame([], SCHEMA)).count() == 0
