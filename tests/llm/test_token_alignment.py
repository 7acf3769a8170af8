"""Alignments against encoding whole texts and comparing the bytes before every token end."""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barwise.llm import token_alignment
from barwise.llm.token_alignment import align_documents, document_alignment
from barwise.llm.tokenizers import tokenizer_path
from tests.llm.odd_rows import ODD_TEXTS, SCHEMA, document_rows

TEXTS = [
    *ODD_TEXTS, (20, " leading, and trailing "), (21, "two  spaces   three\n\n x \t y"), (22, "<|endoftext|> <s> </s> <0x0A>"), (23, "a▁b"),
    (24, "🙂🙃 é é 你好吗 ​ x\x1c y"), (25, " "), (26, "\n"), (27, "Grüße, 'tis don't we'll 12345 6"), (28, "ﬁ ² ½ ﻿bom"), (29, "a" * 30 + " " * 3000 + "b"),
]


def plain(texts):
    """The contract's columns, from whole texts."""
    first = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    with open(tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as file:  # the same vocabulary, as bytes
        entries = {int(i): base64.b64decode(t) for t, i in map(bytes.split, file)}
    rows, counts = [], Counter()
    for doc_id, text in texts:
        data = f" {text}".encode()
        one = first.encode(f" {text}", add_special_tokens=False)
        ids_a = one.ids
        tokens_a = [entries[i] for i in ids_a]
        ids = second.encode(text or "")
        names = [second.id_to_piece(i) for i in ids]
        tokens_b = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids, names)]
        if not text or b"".join(tokens_a) != data or b"".join(tokens_b) != data:
            rows.append((doc_id, 0, 0, 0, "", []))
            continue
        ends_a, ends_b = list(accumulate(map(len, tokens_a))), list(accumulate(map(len, tokens_b)))
        common = sorted(set(ends_a) & set(ends_b))
        within = lambda values, ends, low, high: ",".join(map(str, values[bisect_right(ends, low) : bisect_right(ends, high)]))
        groups = [f"{within(ids_a, ends_a, *span)}|{within(ids, ends_b, *span)}" for span in zip([0, *common], common)]
        links = [(ids_a[bisect_left(ends_a, e)], ids[bisect_left(ends_b, e)]) for e in common]
        rows.append((doc_id, len(ids_a), len(ids), len(common), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
        counts.update(links)
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    return [(*r[:5], len(r[5]), sum(counts[x] == top[x[1]] for x in r[5]), sum(counts[x] for x in r[5])) for r in rows]


@pytest.mark.parametrize("common_pairs", [500_000, 20])
def test_odd_rows(spark, common_pairs):
    docs = spark.createDataFrame(document_rows(TEXTS), SCHEMA)
    found = align_documents(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"), common_pairs)
    got = found.select("row.doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum").collect()
    key = lambda r: (r[0] is None, r)
    want = plain(TEXTS)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert document_alignment(spark, scratch_dir).count() == 0


def test_new_words_are_encoded_together(monkeypatch):
    texts = []

    class Counting:
        """A tokenizer that records what it encodes."""

        def __init__(self, content):
            self.real = Tokenizer.from_buffer(content)
            self.get_vocab = self.real.get_vocab

        from_buffer = classmethod(lambda cls, content: cls(content))

        def encode_batch_fast(self, batch, **settings):
            texts.extend(batch)
            return self.real.encode_batch_fast(batch, **settings)

        encode_batch = encode_batch_fast

    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(tokenizer_path(name), "rb") as file:
            files.append(file.read())
    monkeypatch.setattr(token_alignment, "Tokenizer", Counting)
    encode = token_alignment.word_memory.__wrapped__(*files).encode
    # Made-up words; the mark in one of them is lost by the second tokenizer.
    words = [*(f"wörd{i}x" for i in range(500)), "a▁b", "🙂🙃", "end\n"]
    found = encode(words)
    assert len(texts) < 50
    assert found == [encode([w])[0] for w in words]
    assert [w for w, word in zip(words, found) if word == token_alignment.CHANGED] == ["a▁b"]
