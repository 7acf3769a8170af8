"""Language identification by compression.

A text compresses best with a dictionary in its own language. Each language gets a zstandard
dictionary of raw sample text; every document is compressed with each of them, and the smallest
size names the language. When the two smallest sizes are too close, the choice is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.frames import id_bucket, read_documents
from barwise.sources.tables import written

UNDETERMINED = "und"
LEVEL = 6
#: Long texts are compressed in blocks, each with the fresh dictionary, so that a text cannot
#: serve as its own dictionary.
BLOCK_BYTES = 8192
#: Characters that one text adds to a sample, that fill a language's sample, and of all samples.
PIECE_CHARS = 4_000
SAMPLE_CHARS = 100_000
ALL_SAMPLES_CHARS = 20_000_000
#: Least lead of the best language, as a share of the compressed size. Of held-out prose in four
#: languages, 99.9 % leads by more; in a language that was not learned, about 90 % by less.
MIN_MARGIN = 0.02


def learn_dictionaries(labelled: DataFrame, texts_per_language: int = 1024) -> dict[str, bytes]:
    """Sample text for each language from (doc_id, text, lang), the commonest language first.

    Texts of every length teach: a long one gives a piece from its middle, and short ones are
    joined until the sample is full. With very many languages each gets a smaller sample. Texts
    are picked by the hash of their ids; rows without letters, language or id are not used.
    """
    usable = labelled.where("doc_id is not null and lang is not null").where(F.col("text").rlike(r"\p{L}"))
    draw, length = F.xxhash64("doc_id"), F.char_length("text")
    first = F.min(F.struct(draw.alias("draw"), "doc_id", length.alias("length")))
    picks = usable.groupBy("lang", F.pmod(draw, F.lit(texts_per_language)).alias("cell")).agg(first.alias("pick"), F.count("*").alias("texts"))
    picks = written(picks.select("lang", "pick.*", "texts"), "language-picks")
    totals = picks.groupBy("lang").agg(F.sum("texts").alias("total"))
    sample = max(min(SAMPLE_CHARS, ALL_SAMPLES_CHARS // max(totals.count(), 1)), 1)
    piece = min(PIECE_CHARS, sample)
    # At most texts_per_language rows for a language.
    earlier = Window.partitionBy("lang").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum(F.least("length", F.lit(piece))).over(earlier), F.lit(0))
    chosen = picks.withColumn("filled", filled).where(F.col("filled") < sample).join(totals, "lang").select("lang", "doc_id", "total")
    middle = F.substring("text", F.greatest(F.shiftright(length - piece, 1), F.lit(0)) + 1, F.lit(piece))
    texts = usable.join(F.broadcast(chosen), ["lang", "doc_id"]).groupBy("lang", "total", "doc_id").agg(F.min(middle).alias("text"))
    samples: dict[str, list[str]] = {}
    for row in texts.orderBy(F.desc("total"), "lang", "doc_id").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(dict.fromkeys(found)).lower().encode() for lang, found in samples.items()}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    raw = [(lang, zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for lang, text in dictionaries]
    return [(lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False)) for lang, d in raw]


def classify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float, float]:
    """(language, score, margin): the language of one text.

    The score reads sizes as code lengths: one byte more halves a language's share. The margin
    is the distance to the second smallest size as a share of the smallest. Of equal sizes the
    commoner language wins. A text without letters is ``und`` with score 0.
    """
    if not text or not dictionaries or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, 0.0
    data = text.lower().encode()
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = [sum(len(c.compress(b)) for b in blocks) for _, c in _compressors(dictionaries)]
    best = min(sizes)
    margin = sorted(sizes)[1] - best if len(sizes) > 1 else best
    return dictionaries[sizes.index(best)][0], 1 / sum(2.0 ** max(best - s, -1000) for s in sizes), margin / best


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """(row, lang_pred, score, accepted) for every document; ``row`` has the document's columns.

    ``accepted`` is false for ``und`` and when the margin is under ``min_margin``. Where no language was
    learned, every text is ``und`` and those with letters are accepted, since nothing speaks against
    them. Repeated rows each get the language of their text.
    """
    known = docs.sparkSession.sparkContext.broadcast(tuple(dictionaries.items()))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = pd.DataFrame([classify(t, known.value) for t in texts], columns=["lang_pred", "score", "margin"])
            yield found.astype({"lang_pred": str, "score": float, "margin": float})

    prediction = F.pandas_udf(predict, "lang_pred string, score double, margin double")
    accepted = (F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.margin") >= min_margin)
    if not dictionaries:
        accepted = F.coalesce(F.col("row.text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.struct("*").alias("row"), prediction("text").alias("found")).select(
        "row", "found.lang_pred", "found.score", accepted.alias("accepted")
    )


def is_held_out(doc_id: Column) -> Column:
    """Documents kept for measuring: a fixed quarter by the checksum of the id."""
    return F.coalesce(id_bucket(doc_id, 4) == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_documents(spark, base_dir)
    dictionaries = learn_dictionaries(docs.where(~is_held_out(F.col("doc_id"))))
    doc_id = F.col("row.doc_id")
    return identify(docs, dictionaries).select(doc_id.alias("doc_id"), is_held_out(doc_id).alias("held_out"), "lang_pred", "score", "accepted")
