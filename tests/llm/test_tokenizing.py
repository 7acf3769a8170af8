"""Encoding operators against the tokenizer libraries applied to whole texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from barwise.llm import tokenizers
from barwise.llm.byte_bpe import encode_documents, encode_text, safe_parts
from barwise.llm.token_counts import count_tokens
from barwise.llm.tokenizers import PieceMemory, load_json, load_ranks, spaced_pieces, tokenizer_path
from tests.llm.odd_rows import ODD_TEXTS, SCHEMA, document_rows

TEXTS = ODD_TEXTS + [
    (30, "a  b   c \n d  e  f \x1c g\x85 h  "),
    (31, " lead, it's we'll <|endoftext|> and<|startoftext|> <|endoftext|>  x"),
    (32, "́ combining é ΣΣ 123 4567 !?! \t\t tab"),
]


def content(name):
    with open(tokenizer_path(name), "rb") as file:
        return file.read()


def random_text(rng, n):
    return "".join(rng.choice(["a", "b'", "s", " ", " ", "\n", "\t", "é", "1", "!", " ", "\x1c", " ", "世"]) for _ in range(n))


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


def test_pieces_encode_like_the_whole_text():
    tokenizer = load_json(content("byte_bpe_50k.json"))
    rng = random.Random(2)
    for text in [t or "" for _, t in TEXTS] + [random_text(rng, 80) for _ in range(500)]:
        first, *rest = spaced_pieces(text)
        ids = [i for p in [first, *(" " + r for r in rest)] for i in tokenizer.encode(p, add_special_tokens=False).ids]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_safe_parts_encode_like_the_whole_text():
    encoding = load_ranks(content("byte_bpe_multi_50k.tiktoken"))
    rng = random.Random(4)
    for text in [t or "" for _, t in TEXTS] + [random_text(rng, 200) for _ in range(300)]:
        parts = list(safe_parts(text, 7))
        assert "".join(parts) == text
        assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_long_white_space():
    ranks = content("byte_bpe_multi_50k.tiktoken")
    encoding = load_ranks(ranks)
    for text in ["a" + " " * 20_000 + "b", "\n" * 15_000, "7" + "\n" * 12_000 + "'s" + " " * 10_001, "a " + " \n" * 9_000 + "é", "\x1c" * 12_000 + " y"]:
        assert np.frombuffer(encode_text(text, ranks), "<u4").tolist() == encoding.encode_ordinary(text)
    for space in " \n":  # more than the split pattern survives
        text = f"go{space * 2_000_000}on"
        assert encoding.decode_bytes(np.frombuffer(encode_text(text, ranks), "<u4").tolist()) == text.encode()


def test_byte_bpe_round_trip(spark):
    encoding = load_ranks(content("byte_bpe_multi_50k.tiktoken"))
    docs = spark.createDataFrame(document_rows(TEXTS), SCHEMA)
    rows = encode_documents(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken")).collect()
    got = [(r["row"]["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["decoded"])) for r in rows]
    assert by_id(got) == by_id([(i, encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in TEXTS])


def test_token_counts_and_cache(spark, scratch_dir):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = load_json(content("word_bpe_49k.json"))
    rng = random.Random(6)
    texts = TEXTS + [(100 + i, random_text(rng, 60)) for i in range(100)]
    docs = spark.createDataFrame(document_rows(texts), SCHEMA)
    want = by_id([(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in texts])
    cache = f"{scratch_dir}/counts"
    assert by_id([tuple(r) for r in count_tokens(docs.limit(5), path, cache).collect()]) != want
    assert by_id([tuple(r) for r in count_tokens(docs, path, cache).collect()]) == want
    stored = spark.read.parquet(cache).count()
    assert by_id([tuple(r) for r in count_tokens(docs, path, cache).collect()]) == want
    assert spark.read.parquet(cache).count() == stored == spark.read.parquet(cache).select("digest").distinct().count()


def test_tokenizer_that_keeps_white_space_is_refused(spark, scratch_dir):
    with pytest.raises(ValueError):
        count_tokens(spark.createDataFrame([], SCHEMA), tokenizer_path("byte_bpe_50k.json"), f"{scratch_dir}/counts")


def test_full_memory_still_counts_every_piece(monkeypatch):
    monkeypatch.setattr(tokenizers, "REMEMBERED", 3)
    memory = PieceMemory(lambda pieces: [len(p) for p in pieces])
    assert memory.of([["a", "bb"], ["a"]]) == [[1, 2], [1]]
    assert memory.of([["ccc", "a", "dd"], []]) == [[3, 1, 2], []]
    assert len(memory) == 2


@pytest.mark.parametrize("name", ["byte", "count"])
def test_empty_table(spark, scratch_dir, name):
    docs = spark.createDataFrame([], SCHEMA)
    if name == "byte":
        assert encode_documents(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken")).count() == 0
    else:
        assert count_tokens(docs, tokenizer_path("word_bpe_49k.json"), f"{scratch_dir}/empty").count() == 0
