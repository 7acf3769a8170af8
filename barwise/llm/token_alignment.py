"""Aligns the tokens of two tokenizers over the same texts, and counts which ids go together.

A byte-level BPE and a SentencePiece model cut a text in different places. Where both end a token
at the same byte, the text falls into groups of tokens that cover the same bytes. Tokens are placed by
the bytes they decode to, which must give back the text; so those that end inside a character, such
as the bytes of an emoji, have their place too.

Neither tokenizer joins a visible character to a following space, so a text is aligned word by word
and every worker remembers the words it has seen. New words are joined and aligned in one go, because
a large corpus has far more different words than fit in memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barwise.llm.frames import read_documents
from barwise.llm.tokenizers import PieceMemory, in_groups, shipped, tokenizer_path
from barwise.sources.tables import written

#: A single space between visible characters belongs to the word after it.
WORD_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Words that each Python worker remembers, about 400 bytes each.
REMEMBERED = 250_000
#: New words encoded in one call.
WORDS_AT_ONCE = 1_000
#: At most this many pairs of ids are broadcast, each held by at least that fraction of all
#: (document, pair) rows; all other pairs are joined by a shuffle.
COMMON_PAIRS = 500_000


class Word(NamedTuple):
    """Counts, groups and links of one word. A link is id A * 2**32 + id B, as packed integers."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


def byte_decoder() -> dict[str, int]:
    """The byte for each character in the entries of a byte-level vocabulary: printable bytes stand
    for themselves and the others take the code points from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def align(ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray, words: np.ndarray) -> list[Word]:
    """Group two token lists over the same bytes at their common ends, for each word that ends at ``words``."""
    common, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    links = (ids_a[last_a] << 32 | ids_b[last_b]).tobytes()
    to_a, to_b, to_group = (np.searchsorted(ends, words, "right") for ends in (ends_a, ends_b, common))

    # Each group lists its A tokens and then its B tokens; what follows a token tells where it stands.
    after_a, after_b = np.full(len(ids_a), ","), np.full(len(ids_b), ",")
    after_a[last_a], after_b[last_b], after_b[to_b - 1] = "|", ";", "\n"
    order = np.argsort(np.concatenate([2 * np.searchsorted(common, ends_a), 2 * np.searchsorted(common, ends_b) + 1]), kind="stable")
    ids, after = np.concatenate([ids_a, ids_b])[order], np.concatenate([after_a, after_b])[order]
    groups = "".join(chain.from_iterable(zip(map(str, ids.tolist()), after.tolist()))).split("\n")

    n_a, n_b, n_groups = (np.diff(to, prepend=0).tolist() for to in (to_a, to_b, to_group))
    parts = pairwise([0, *(8 * to_group).tolist()])
    return [Word(*row, links[start:end]) for *row, (start, end) in zip(n_a, n_b, n_groups, groups, parts)]


#: A word that one of the tokenizers does not give back byte by byte.
CHANGED = Word(-1, 0, 0, "", b"")


@lru_cache(maxsize=2)
def word_memory(json_file: bytes, model_file: bytes) -> PieceMemory[Word]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    first = Tokenizer.from_buffer(json_file)
    first.encode_special_tokens = True
    decode = byte_decoder()
    bytes_a = {i: bytes(decode[c] for c in entry) for entry, i in first.get_vocab(with_added_tokens=False).items() if all(c in decode for c in entry)}
    second = SentencePieceProcessor(model_proto=model_file)
    piece = second.id_to_piece
    bytes_b = [bytes([int(piece(i)[1:-1], 16)]) if second.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(len(second))]

    def align_joined(words: list[str]) -> list[Word]:
        """Words that may stand side by side in one text, encoded in one call."""
        joined = " ".join(words)
        data = f" {joined}".encode()
        ids_a, ids_b = first.encode_batch_fast([f" {joined}"], add_special_tokens=False)[0].ids, second.encode(joined)
        tokens_a, tokens_b = [bytes_a[i] for i in ids_a], [bytes_b[i] for i in ids_b]
        if b"".join(tokens_a) != data or b"".join(tokens_b) != data:
            half = len(words) // 2
            return align_joined(words[:half]) + align_joined(words[half:]) if half else [CHANGED]
        sizes = map(len, words) if joined.isascii() else (len(w.encode()) for w in words)
        ends_a, ends_b, ends = (np.fromiter(accumulate(lengths), np.int64) for lengths in (map(len, tokens_a), map(len, tokens_b), (n + 1 for n in sizes)))
        return align(np.array(ids_a), ends_a, np.array(ids_b), ends_b, ends)

    def align_all(words: list[str]) -> list[Word]:
        # White space at the end of a word would run into the space before the next one.
        alone = {w: align_joined([w])[0] for w in words if w.strip() != w or not w}
        joined = [w for w in words if w not in alone]
        found = alone | dict(zip(joined, chain.from_iterable(align_joined(list(part)) for part in batched(joined, WORDS_AT_ONCE)), strict=True))
        return [found[w] for w in words]

    return PieceMemory(align_all, REMEMBERED)


ALIGNED = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"


def aligner(spark: SparkSession, json_file: str, model_file: str) -> Callable[[Column], Column]:
    """A column function from text to its token groups and linked pairs of ids.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. A missing or empty text has no tokens, nor has
    one that a tokenizer changes (SentencePiece's word mark U+2581, for example).
    """
    first, second = shipped(spark, json_file), shipped(spark, model_file)

    def whole(words: list[Word]) -> tuple:
        n_a, n_b, n_groups, groups, links = zip(*words, strict=True)
        if min(n_a) < 0:
            return 0, 0, 0, "", [], []
        pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        return sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), pairs, times

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memory = word_memory(first.value, second.value)
        names = [c.split()[0] for c in ALIGNED.split(", ")]
        for texts in batches:
            rows = []
            for group in in_groups(texts):
                found = memory.of([WORD_CUT.split(t) if t else [] for t in group])
                rows += [whole(words) if words else (0, 0, 0, "", [], []) for words in found]
            yield pd.DataFrame(rows, columns=names)

    return F.pandas_udf(run, ALIGNED)


def pair_counts(links: DataFrame) -> DataFrame:
    """(pair, count, best, holders) from (pair, times): how often the whole corpus links a pair, whether
    no other pair with the same B id is linked more often, and how many rows hold it."""
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"), F.count("*").alias("holders"))
    # A B id has at most as many partners as vocabulary A has entries.
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_b))


def align_documents(docs: DataFrame, json_file: str, model_file: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """(row, n_a, n_b, n_groups, groups_sha256, n_links, n_best, count_sum) for every document.

    ``n_best`` counts links whose pair is its B id's most frequent one in the corpus, ties included;
    ``count_sum`` adds up the corpus counts of the document's links. Repeated rows are documents of
    their own and an empty table stays empty.
    """
    found = aligner(docs.sparkSession, json_file, model_file)("text")
    aligned = docs.select(F.struct("*").alias("row"), found.alias("found")).select(
        "row", F.monotonically_increasing_id().alias("place"), "found.n_a", "found.n_b", "found.n_groups", "found.pairs", "found.times",
        F.when(F.col("found.n_groups") > 0, F.sha2("found.groups", 256)).otherwise("").alias("groups_sha256"),
    )
    aligned = written(aligned.withColumn("row", F.col("row").dropFields("text") if len(docs.columns) > 1 else F.col("row")), "aligned-documents")
    links = aligned.select("place", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    counts = written(pair_counts(links), "pair-counts")
    held = counts.agg(F.sum("holders")).first()[0] or 0
    common = F.col("holders") * common_pairs >= held
    often = links.join(F.broadcast(counts.where(common)), "pair")
    seldom = links.join(F.broadcast(counts.where(common).select("pair")), "pair", "left_anti").join(counts.where(~common), "pair")
    sums = often.unionByName(seldom).groupBy("place").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return aligned.join(sums, "place", "left").select("row", "n_a", "n_b", "n_groups", "groups_sha256", *numbers)


def document_alignment(spark: SparkSession, base_dir: str, json_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Every document's alignment; by default of the English byte-level and the SentencePiece vocabulary."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    found = align_documents(docs, json_file or tokenizer_path("byte_bpe_50k.json"), model_file or tokenizer_path("piece_bpe_32k.model"))
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
