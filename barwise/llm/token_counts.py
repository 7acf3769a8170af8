"""Token counts of documents, kept in a cache between runs.

Each distinct text is encoded once in the cache's life: texts are looked up by the digest of
their content and of the tokenizer file, and only those not found are encoded and appended.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from barwise.llm.frames import read_documents
from barwise.llm.tokenizers import PieceMemory, in_groups, load_json, shipped, tokenizer_path
from barwise.session import checkpoint_dir
from barwise.sources.tables import written

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


@lru_cache(maxsize=2)
def _word_counts(content: bytes) -> PieceMemory[int]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = load_json(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceMemory(lambda pieces: [len(e) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])


def counter(spark: SparkSession, tokenizer_file: str) -> Callable[[Column], Column]:
    """A column function from text to its number of tokens.

    For tokenizers that drop white space, so that no token crosses a space: the count of a text
    is the sum over its space-separated pieces.
    """
    content = shipped(spark, tokenizer_file)

    def count(texts: pd.Series) -> pd.Series:
        memory = _word_counts(content.value)
        return pd.Series([sum(c) for group in in_groups(texts) for c in memory.of([t.split(" ") for t in group])], dtype="int64")

    return F.pandas_udf(count, LongType())


def drops_white_space(tokenizer: Tokenizer) -> bool:
    """Whether words are encoded by themselves, however many spaces part them."""
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in ("one", "two", "one two", " one   two ")]
    return ids[0] + ids[1] == ids[2] == ids[3]


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every document; new texts are appended to ``cache_dir``.

    Texts that differ only in the number of spaces between words count as one, which changes no
    count for tokenizers that drop white space; others are refused. A missing text counts as empty.
    Repeated rows each get the count. A cache that stops half way through an append keeps its earlier
    rows, and the next run encodes what is missing.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    if not drops_white_space(load_json(content)):
        raise ValueError(f"{tokenizer_file} keeps white space, so texts cannot be counted word by word")
    version = hashlib.sha256(content).hexdigest()
    text = F.coalesce("text", F.lit(""))
    normal = F.regexp_replace(text, "  +", " ")
    digested = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.unhex(F.sha2(normal, 256)).alias("digest"))
    digested = written(digested, "text-digests")
    texts = docs.select(normal.alias("text")).select("text", F.unhex(F.sha2("text", 256)).alias("digest"))

    def cached() -> DataFrame:
        try:
            rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
        except AnalysisException:
            rows = spark.createDataFrame([], CACHE_SCHEMA)
        return rows.where(F.col("tokenizer") == version).groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))

    # Copies are combined before they are shuffled, so that no task receives all of them.
    misses = texts.groupBy("digest").agg(F.first("text").alias("text")).join(cached(), "digest", "left_anti")
    misses.select("digest", F.lit(version).alias("tokenizer"), counter(spark, tokenizer_file)("text").alias("n_tokens")).write.mode("append").parquet(cache_dir)

    # Texts that fill over a thousandth of the table are fewer than a thousand: broadcast their counts.
    most = digested.count() / 1000
    often = F.broadcast(written(digested.groupBy("digest").count().where(F.col("count") > most).join(cached(), "digest").drop("count"), "frequent-texts"))
    rest = digested.join(often.select("digest"), "digest", "left_anti").join(cached(), "digest")
    return digested.join(often, "digest").unionByName(rest).select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, base_dir: str, limit: int = 2048, tokenizer_file: str | None = None, cache_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Without ``cache_dir`` the counts are cached for this run only.
    """
    cache = cache_dir or f"{checkpoint_dir(spark)}/token-counts-{uuid.uuid4().hex}"
    counted = count_tokens(read_documents(spark, base_dir), tokenizer_file or tokenizer_path("word_bpe_49k.json"), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
