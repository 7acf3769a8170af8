"""From crawled documents to training tokens, in five stages.

Each stage reads the documents that the one before it kept, and its result is written as Parquet
in the shared checkpoint folder before the next one starts. Run it with
``corpus_pipeline.run(spark, base_dir)``, where ``base_dir`` holds ``documents.parquet`` and
``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import byte_bpe, decontamination, language_id, line_dedup, simhash
from barwise.llm.frames import read_documents
from barwise.llm.tokenizers import tokenizer_path
from barwise.sources.tables import written


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language cannot be told."""
    found = language_id.identify(docs, language_id.learn_dictionaries(docs))
    return found.where("accepted").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that ten documents or more share out of every text."""
    return line_dedup.with_own_lines(docs, min_documents=10)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the exact text."""
    encoded = byte_bpe.encode_documents(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    return encoded.select(
        "row.doc_id", F.call_function("div", F.octet_length("ids"), F.lit(4)).alias("n_tokens"), "ids", (F.col("decoded") == text).alias("decodes")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's result."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
