"""Loading tokenizer files and encoding with a memory of pieces already seen."""

from __future__ import annotations

import base64
import gc
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import TypeVar

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No token of that pattern runs from a visible character into a space, so texts can be cut here.
CUT = re.compile(r"(?<=\S)(?= )")
#: A space that follows other white space, where ``CUT`` does not cut.
SPACE_RUN = re.compile(r"\s ")

#: Pieces remembered in each Python worker, about 200 bytes each. Texts are encoded in full
#: whether or not their pieces are remembered.
REMEMBERED = 700_000

#: Characters encoded in one call.
CHARS_AT_ONCE = 500_000

Value = TypeVar("Value")


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shipped(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """A tokenizer file's bytes for the executors, which need not have the file. At most a few MB."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@lru_cache(maxsize=4)
def load_json(content: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(content)


@lru_cache(maxsize=4)
def load_ranks(content: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=4)
def load_whole_pieces(content: bytes) -> tiktoken.Encoding:
    """Ranks that merge a whole text as one piece, without splitting it first."""
    ranks = load_ranks(content)._mergeable_ranks
    return tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


def spaced_pieces(text: str) -> list[str]:
    """Cut a text before spaces where byte-level BPE never merges.

    All pieces but the first come without the space they start with.
    """
    if SPACE_RUN.search(text):
        first, *rest = CUT.split(text)
        return [first, *(piece[1:] for piece in rest)]
    return text.split(" ")


def in_groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``CHARS_AT_ONCE`` characters; missing ones are empty."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= CHARS_AT_ONCE:
            yield group
            group, size = [], 0
    yield group


class PieceMemory(dict[str, Value]):
    """Results for pieces of text; new pieces of many texts are encoded in one call.

    When full it keeps what it has: frequent pieces came first.
    """

    def __init__(self, encode: Callable[[list[str]], list[Value]], remembered: int | None = None):
        self.encode = encode
        self.remembered = remembered or REMEMBERED
        self.new: dict[str, None] = {}

    def __missing__(self, piece: str) -> None:
        self.new[piece] = None

    def of(self, texts: list[list[str]]) -> list[list[Value]]:
        """The results for the pieces of each text."""
        # Nothing here forms cycles, and each collection would walk through the whole memory.
        collects = gc.isenabled()
        gc.disable()
        try:
            return self._of(texts)
        finally:
            if collects:
                gc.enable()

    def _of(self, texts: list[list[str]]) -> list[list[Value]]:
        found = [list(map(self.__getitem__, pieces)) for pieces in texts]
        if not self.new:
            return found
        fresh = dict(zip(self.new, self.encode(list(self.new)), strict=True))
        self.new = {}
        if len(self) + len(fresh) <= self.remembered:
            self.update(fresh)
        return [
            [fresh[p] if value is None else value for p, value in zip(pieces, values, strict=True)] if None in values else values
            for pieces, values in zip(texts, found, strict=True)
        ]
