"""Fingerprints, links and groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
import xxhash

from barwise.llm import simhash
from barwise.llm.simhash import connected_components, fingerprint, near_duplicates
from tests.llm.odd_rows import ODD_TEXTS, SCHEMA, document_rows


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance=3):
    """Least member of each value's group, by comparing all pairs."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in root:
        for b in root:
            if a < b and (a ^ b).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in root}


@pytest.mark.parametrize("text", [t for _, t in ODD_TEXTS[:9]] + ["one", "one two", "A b C d"])
def test_fingerprint(text):
    assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def near_values(seed, centres, members, flips):
    rng = random.Random(seed)
    out = {rng.getrandbits(64) for _ in range(200)}
    for _ in range(centres):
        centre = rng.getrandbits(64)
        out |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(flips + 1))}) for _ in range(members)}
    return out


@pytest.mark.parametrize("limit", [20_000, 5])
def test_groups_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "PART_LIMIT", limit)
    values = near_values(3, 12, 25, 6) | {0, 1, 7, 15, (1 << 64) - 1}
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint long"))
    roots = {r["node"] % (1 << 64): r["root"] % (1 << 64) for r in connected_components(links).collect()}
    got = {}
    for v in values:
        got.setdefault(roots.get(v, v), set()).add(v)
    want = {}
    for v, r in plain_groups(values).items():
        want.setdefault(r, set()).add(v)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


@pytest.mark.parametrize("parts", [[1], [40], [40, 3, 1, 17], [1, 1, 30]])
@pytest.mark.parametrize("rows", [1, 4, 100])
def test_parts_spread_over_batches(parts, rows):
    frame = pd.DataFrame({
        "part": np.repeat(np.arange(len(parts)), parts), "shared": 0,
        "fingerprint": np.concatenate([np.arange(n) << 1 for n in parts]).astype("int64"),
    })
    batches = [frame[i : i + rows] for i in range(0, len(frame), rows)]
    got = pd.concat(simhash._links_of_parts(iter(batches)))
    want = pd.concat(simhash._links_of_parts(iter([frame])))
    assert sorted(got.itertuples(index=False)) == sorted(want.itertuples(index=False))
    assert len(got) >= max(parts) - 1


def test_long_chains_are_one_component(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    roots = connected_components(links).collect()
    assert {r["root"] for r in roots} == {0} and sorted(r["node"] for r in roots) == list(range(1, 300))


def test_odd_rows(spark):
    texts = ODD_TEXTS + [(20, "the same row TWICE\n shared LINE \nend")]
    rows = near_duplicates(spark.createDataFrame(document_rows(texts), SCHEMA)).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in texts]
    root = plain_groups({f for _, f in prints})
    least = {}
    for i, f in prints:
        if i is not None:
            least[root[f]] = min(i, least.get(root[f], i))
    want = [(i, f, least.get(root[f])) for i, f in prints]
    key = lambda r: (r[0] is None, r[0], r[1])
    assert sorted(((r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in rows), key=key) == sorted(want, key=key)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
