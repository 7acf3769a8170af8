"""Byte-level BPE encoding and decoding with a local rank file.

Token ids travel as packed little-endian unsigned 32-bit integers, the layout that training
loaders map into memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from barwise.llm.frames import read_documents
from barwise.llm.tokenizers import load_ranks, load_whole_pieces, shipped, tokenizer_path

#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 200_000
#: Between a visible character and a space or line feed no token of the split pattern continues.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
#: What the split pattern takes for white space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Longer runs would exhaust the stack of the split pattern.
LONG_WHITE = re.compile(rf"(?<![{WHITE}])[{WHITE}]{{10000,}}")


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text where encoding the parts gives the same ids as encoding the whole."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str, ranks: bytes) -> bytes:
    """Packed ids of a text of any length.

    The split pattern makes one piece of a run of white space, up to its last character if a visible
    one follows. Very long runs are merged as that piece, past the pattern.
    """
    ids, start = [], 0
    for run in LONG_WHITE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [load_ranks(ranks).encode_ordinary(part) for part in safe_parts(text[start : run.start()])]
        ids.append(load_whole_pieces(ranks).encode_ordinary(text[run.start() : end]))
        start = end
    ids += [load_ranks(ranks).encode_ordinary(part) for part in safe_parts(text[start:])]
    return b"".join(np.array(part, dtype="<u4").tobytes() for part in ids)


def encoder(spark: SparkSession, rank_file: str) -> Callable[[Column], Column]:
    """A column function from text to packed ids. A missing text encodes like an empty one."""
    ranks = shipped(spark, rank_file)

    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: encode_text(text or "", ranks.value))

    return F.pandas_udf(encode, BinaryType())


def decoder(spark: SparkSession, rank_file: str) -> Callable[[Column], Column]:
    """A column function from packed ids to the bytes of the text."""
    ranks = shipped(spark, rank_file)

    def decode(ids: pd.Series) -> pd.Series:
        encoding = load_ranks(ranks.value)
        return ids.map(lambda packed: encoding.decode_bytes(np.frombuffer(packed, dtype="<u4").tolist()))

    return F.pandas_udf(decode, BinaryType())


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """(row, ids, decoded) for every document: its columns, its packed token ids and the bytes
    that they stand for."""
    spark = docs.sparkSession
    encoded = docs.select(F.struct("*").alias("row"), encoder(spark, rank_file)("text").alias("ids"))
    return encoded.select("row", "ids", decoder(spark, rank_file)("ids").alias("decoded"))


def digests(encoded: DataFrame) -> DataFrame:
    """Token counts and checksums of encoded documents."""
    return encoded.select(
        "row.doc_id", F.call_function("div", F.octet_length("ids"), F.lit(4)).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_byte_bpe(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again; ``rank_file`` defaults to the multilingual ranks."""
    return digests(encode_documents(read_documents(spark, base_dir), rank_file or tokenizer_path("byte_bpe_multi_50k.tiktoken")))
