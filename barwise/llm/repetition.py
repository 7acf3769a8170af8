"""Quality rules on repetition: how much of a text lies in repeated word sequences and lines.

Word, line and n-gram hashes are rolling: they come from running sums over all bytes or words of
many texts at once, so no n-gram is ever built as a string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.frames import read_documents

#: Words per n-gram, and the largest share of a text's word characters that repeated n-grams of
#: that length may cover.
NGRAM_LIMITS = {5: 0.15, 7: 0.13, 10: 0.10}
#: Largest share of word characters in lines that repeat an earlier line.
LINE_LIMIT = 0.20
#: Texts are measured together up to this size, and longer ones in blocks of it.
BYTES_AT_ONCE = 1_000_000
WORDS_AT_ONCE = 250_000

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LINE_FEED = np.arange(256) == 10
SYMBOLS = b"#*$%&|<>"
#: Bytes that start a code point which is no white space.
CHARACTER = ((np.arange(256) & 0xC0) != 0x80) & ~SPACE

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, line_chars long, " + ", ".join(
    f"chars_{n} long" for n in NGRAM_LIMITS
)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSES = (_powers(base, BYTES_AT_ONCE + 1) for base in (BASE, INVERSE))


def _running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values."""
    out = np.zeros(len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64)
    np.cumsum(values, out=out[1:])
    return out


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole hash, so that sums of hashes keep words apart."""
    for shift in (30, 27):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(INVERSE)
    return hashes ^ (hashes >> np.uint64(31))


def _of_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same text."""
    return _mixed(hashes) + owner.astype(np.uint64) * np.uint64(BASE)


def _runs(data: np.ndarray, divides: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and word characters of all runs of bytes between dividers, and the number of runs up
    to the end of each text.

    Works block by block; a run that a block cuts is carried into the next one. The last byte of
    ``data`` must be a divider.
    """
    hashes, chars, until = [], [], np.zeros(len(ends), np.int64)
    cut_hash, cut_chars, cut_bytes = np.uint64(0), 0, 0
    for at in range(0, len(data), BYTES_AT_ONCE):
        block = data[at : at + BYTES_AT_ONCE]
        edges = np.diff(np.concatenate([[True], divides[block], [True]]).astype(np.int8))
        start, end = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        if cut_bytes and divides[block[0]]:
            start, end = np.insert(start, 0, 0), np.insert(end, 0, 0)
        sums = _running((block.astype(np.uint64) + np.uint64(1)) * POWERS[: len(block)])
        counts = _running(CHARACTER[block])
        found, size = (sums[end] - sums[start]) * INVERSES[start], (counts[end] - counts[start]).astype(np.int32)
        if cut_bytes:
            found[:1] = found[:1] * np.uint64(pow(BASE, cut_bytes, 1 << 64)) + cut_hash
            size[0] += cut_chars
        if divides[block[-1]]:
            cut_bytes = 0
        else:
            cut_bytes = int(end[-1] - start[-1]) + (cut_bytes if len(start) == 1 else 0)
            cut_hash, cut_chars = found[-1], size[-1]
            found, size, end = found[:-1], size[:-1], end[:-1]
        hashes.append(found)
        chars.append(size)
        until += np.searchsorted(end + at, ends, side="right")
    return np.concatenate(hashes), np.concatenate(chars), until


def _repeated_lines(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the lines with a word that equal an earlier line, and their word characters."""
    lines, chars, until = _runs(data, LINE_FEED, ends)
    full = np.flatnonzero(chars)
    owner = np.searchsorted(until, full, side="right")
    keys = _of_text(lines[full], owner)
    order = np.argsort(keys)
    later = order[1:][keys[order[1:]] == keys[order[:-1]]]
    return np.bincount(owner[later], minlength=len(ends)), np.bincount(owner[later], chars[full[later]], minlength=len(ends)).astype(np.int64)


def _ngrams(words: np.ndarray, until: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First word and key of every n-gram inside a text, block by block."""
    for at in range(0, len(words) - n + 1, WORDS_AT_ONCE):
        block = words[at : at + WORDS_AT_ONCE + n - 1]
        sums = _running(block * POWERS[: len(block)])
        hashes = (sums[n:] - sums[:-n]) * INVERSES[: len(block) - n + 1]
        first = np.arange(at, at + len(hashes))
        owner = np.searchsorted(until, first, side="right")
        inside = first + n <= until[owner]
        yield first[inside], _of_text(hashes, owner)[inside]


def _in_repeated_ngrams(words: np.ndarray, until: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in an n-gram that their text holds more than once.

    The keys are sorted once to find the repeated ones, and computed again to find their places,
    so that no place has to be kept.
    """
    keys, filled = np.empty(len(words), np.uint64), 0
    for _, found in _ngrams(words, until, n):
        keys[filled : filled + len(found)] = found
        filled += len(found)
    keys = keys[:filled]
    keys.sort()
    repeated = np.unique(keys[1:][keys[1:] == keys[:-1]])
    del keys
    covered = np.zeros(len(words), bool)
    if len(repeated):
        for first, found in _ngrams(words, until, n):
            order = np.argsort(found)  # neighbours are looked up much faster
            first, found = first[order], found[order]
            again = first[repeated[np.searchsorted(repeated, found).clip(max=len(repeated) - 1)] == found]
            for step in range(n):
                covered[again + step] = True
    return covered


def measure(texts: list[bytes]) -> pd.DataFrame:
    """Counts for each text; the columns are those of ``MEASURES``.

    Beside the texts themselves this keeps about 25 bytes for each word.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    dup_lines, line_chars = _repeated_lines(data, ends)
    words, chars, until = _runs(data, SPACE, ends)
    words = _mixed(words)
    per_text = lambda values: np.diff(_running(values)[until], prepend=0)
    out = {
        "n_words": np.diff(until, prepend=0), "word_chars": per_text(chars),
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts], "n_dup_lines": dup_lines, "line_chars": line_chars,
        "n_repeat_words": per_text(_in_repeated_ngrams(words, until, 3)),
    }
    for n in NGRAM_LIMITS:
        out[f"chars_{n}"] = per_text(chars * _in_repeated_ngrams(words, until, n))
    return pd.DataFrame(out)


def _measure_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in MEASURES.split(", ")]
    for batch in batches:
        frames, group, size = [], [], 0
        for text in batch:
            group.append(text or b"")
            size += len(group[-1])
            if size > BYTES_AT_ONCE:
                frames.append(measure(group))
                group, size = [], 0
        if group:
            frames.append(measure(group))
        yield pd.concat(frames, ignore_index=True)[names] if frames else pd.DataFrame(columns=names, dtype="int64")


def repetition(docs: DataFrame) -> DataFrame:
    """(doc_id, measures...) for every document; a missing text has no words.

    ``chars_n`` counts the word characters inside n-grams that the text holds more than once,
    and ``line_chars`` those in lines that repeat an earlier one. Repeated rows are each measured.
    """
    udf = F.pandas_udf(_measure_all, MEASURES)
    return docs.select("doc_id", udf(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")


def document_repetition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it passes the rules.

    Texts under 50 words, or with over half of their words in repeated three-word sequences, fail
    first; the rest pass if repeated n-grams and lines stay under their limits.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    passes = F.col("line_chars") <= LINE_LIMIT * F.col("word_chars")
    for n, limit in NGRAM_LIMITS.items():
        passes &= F.col(f"chars_{n}") <= limit * F.col("word_chars")
    return repetition(read_documents(spark, base_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & passes).alias("kept"),
    )
