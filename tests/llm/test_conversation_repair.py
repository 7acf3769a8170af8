"""Repairs against a search over all edit lists. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from barwise.llm.conversation_repair import repair, transcript_digests

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, place string, block string, fault int"


def plain(rows):
    """(faults, illegal, gaps, cost, audit, lines) of one conversation of (turn, role, text)."""
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    rows = sorted(((t is not None, t or 0, r or (" " if r is None else ""), " " if x is None else x) for t, r, x in rows))
    seen, turns, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role, text, fault))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))

    @lru_cache(None)
    def best(i, last, inserted):
        """Least (cost, audit, lines) of what follows ``i`` turns read with ``last`` written."""
        options = [(0, "", ())] if i == len(turns) and last in "-a" else []

        def add(cost, edit, line, i, last, inserted=0):
            rest = best(i, last, inserted)
            options.append((cost + rest[0], edit + rest[1], line + rest[2]))

        follows = "a" if last == "u" else "u"
        full = {"u": "user", "a": "assistant"}[follows]
        if inserted < 2:
            add(2, "I", (f"{full}:",), i, follows, inserted + 1)
        if i < len(turns):
            role, text, fault = turns[i]
            add(3, "D", (), i + 1, last)
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                add(2 + late, "R", (f"{full}:{text}",), i + 1, follows)
                if role[:1] == follows or (role[:1] == "s" and last == "-"):
                    add(late, "K", (f"{role}:{text}",), i + 1, role[:1])
        return min(options, default=(10**6, "", ()))

    for i in range(len(turns), 0, -1):  # from the end, to keep the recursion flat
        for last in "-sua":
            best(i, last, 0)
    cost, audit, lines = best(0, "-", 0)
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    return (*counts.values(), illegal, gaps, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def invented(seed, conversations, longest):
    rng = random.Random(seed)
    texts = ["Hi.", "Yes?", "no end", "well", "", " \n", "Ä!", "so. \t", "fine", "a.b", None, *[f"line {i}." for i in range(30)]]
    roles = ["user", "assistant"] * 5 + ["system", "tool", "", None, "User"]
    for conv_id in range(conversations):
        for _ in range(rng.randrange(1, longest)):
            yield conv_id if conv_id else None, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)


@pytest.mark.parametrize("block_bits", [12, 2])
def test_cheapest_least_repairs(spark, block_bits):
    rows = list(invented(block_bits, 120, 14)) + list(invented(5, 2, 200))
    summary, kept = repair(spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA), block_bits)
    digests = {r[0]: r[1] for r in transcript_digests(kept).collect()}
    names = ["blank", "duplicate", "truncated", "illegal", "gaps", "cost", "audit"]
    found = {r["conv_id"]: tuple(r[n] for n in names) for r in summary.collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert set(found) == {r[0] for r in rows}
    for conv_id in found:
        want = plain([r[1:] for r in rows if r[0] == conv_id])
        assert (*found[conv_id], digests.get(conv_id, empty)) == want, conv_id


def test_empty_table(spark):
    summary, kept = repair(spark.createDataFrame([], SCHEMA))
    assert summary.count() == kept.count() == transcript_digests(kept).count() == 0
