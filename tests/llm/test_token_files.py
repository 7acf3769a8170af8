"""Token files must give back exactly what was written."""

from __future__ import annotations

import numpy as np
import pytest

from barwise.llm import token_files
from barwise.llm.token_files import pack, read_token_files, unpack, write_token_files
from barwise.llm.tokenizers import load_json, tokenizer_path
from tests.llm.odd_rows import ODD_TEXTS, SCHEMA, document_rows


@pytest.mark.parametrize("n", [0, 1, 5, 4095, 4096, 4097, 9000])
@pytest.mark.parametrize("top", [1, 2, 300, 50_257, 2**32])
def test_blocks_round_trip(n, top):
    rng = np.random.default_rng(n + top)
    ids = np.minimum(rng.geometric(0.01, n), top - 1).astype("<u4")
    rare = rng.random(n) < 0.03
    ids[rare] = rng.integers(0, top, rare.sum())
    packed = pack(ids)
    assert (unpack(packed) == ids).all() and len(unpack(packed)) == n
    assert (unpack(packed, n // 3, n // 2) == ids[n // 3 : n // 2]).all()


def test_packing_saves_space():
    ids = np.random.default_rng(1).geometric(0.01, 50_000).astype("<u4")
    assert len(pack(ids)) < 0.4 * ids.nbytes


@pytest.mark.parametrize("segment", [131_072, 10])
def test_documents_round_trip(spark, scratch_dir, monkeypatch, segment):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", segment)
    texts = ODD_TEXTS + [(2**62 + 1, "a very large id")]
    with open(tokenizer_path("byte_bpe_50k.json"), "rb") as file:
        tokenizer = load_json(file.read())
    write_token_files(spark.createDataFrame(document_rows(texts), SCHEMA), tokenizer_path("byte_bpe_50k.json"), 2, f"{scratch_dir}/ids")
    rows = sorted(read_token_files(spark, f"{scratch_dir}/ids").collect(), key=lambda r: r["start"])
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]
    want = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in texts]
    key = lambda r: (r[0] is not None, r)
    assert sorted(got, key=key) == sorted(want, key=key)
    assert [i for i, _ in got] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(ids) for _, ids in got)])[:-1].tolist()


def test_empty_table(spark, scratch_dir):
    write_token_files(spark.createDataFrame([], SCHEMA), tokenizer_path("byte_bpe_50k.json"), 2, f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0
