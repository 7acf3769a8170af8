"""What several text operators share: inputs, staged tables and column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``doc_id`` and ``text_hash``, where a missing id equals a missing id."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_hash"] == right["text_hash"])


def text_hash(text: Column) -> Column:
    """Tells apart the texts of rows that repeat a ``doc_id``."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """CRC-32 of the id written as text, modulo ``buckets``; null for a missing id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets
