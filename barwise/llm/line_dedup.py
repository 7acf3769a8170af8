"""Removal of lines that many documents share, such as menus, licences and notices.

Only hashes travel. Line hashes are range-partitioned and sorted by document and position, the
first occurrence in each document is counted, and each document that loses lines gets a
run-length bitmap of them. The text meets its bitmap once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.frames import ASCII_SPACE, ascii_lower, read_documents, same_document, text_hash
from barwise.sources.tables import written

#: A line that very many documents hold is spread over sorted runs of at most about this many
#: documents each, and over 64 runs at least.
DOCUMENTS_PER_SLICE = 100_000


def lines_of(text: Column) -> Column:
    """The lines of a text; a missing or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keep_bitmaps(docs: DataFrame, min_documents: int, min_length: int = 1) -> DataFrame:
    """One row (doc_id, text_hash, runs) for each document that loses lines.

    A line counts by its key: stripped of ASCII white space and with A-Z lower-cased. Keys of
    ``min_length`` code points or more in ``min_documents`` documents or more lose all their
    lines. ``runs`` holds the lengths of alternating runs of lines, kept ones first; lines after
    the last run are kept. Rows equal in id and text are one document.
    """
    slices = max(64, docs.count() // DOCUMENTS_PER_SLICE)
    key = ascii_lower(F.btrim("line", F.lit(ASCII_SPACE)))
    hashed = (
        docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
        .select("doc_id", "text_hash", "position", key.alias("key"))
        .where(F.char_length("key") >= min_length)
        .select(
            F.unhex(F.md5("key")).alias("key"),
            F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(slices)).alias("slice"),
            "doc_id", "text_hash", "position",
        )
    )
    # Range partitioning samples its input first; written hashes spare a second pass over the text.
    lines = (
        written(hashed, "line-hashes")
        .repartitionByRange("key", "slice")
        .sortWithinPartitions("key", "slice", "doc_id", "text_hash", "position")
    )
    in_document = Window.partitionBy("key", "slice", "doc_id", "text_hash").orderBy("position")
    shared = (
        lines.withColumn("occurrence", F.row_number().over(in_document))
        .where("occurrence = 1")
        .groupBy("key", "slice").agg(F.count("*").alias("documents"))
        .withColumn("documents", F.sum("documents").over(Window.partitionBy("key")))
        .where(F.col("documents") >= min_documents)
        .select("key", "slice")
    )
    dropped = lines.join(shared, ["key", "slice"]).groupBy("doc_id", "text_hash").agg(
        F.array_distinct(F.sort_array(F.collect_list("position"))).alias("dropped")
    )
    return dropped.select("doc_id", "text_hash", _runs(F.col("dropped")).alias("runs"))


def _runs(positions: Column) -> Column:
    """Alternating run lengths (kept, dropped, kept, ...) for sorted dropped positions."""
    starts = F.filter(positions, lambda x, i: F.coalesce(F.get(positions, i - 1) != x - 1, F.lit(True)))
    ends = F.filter(positions, lambda x, i: F.coalesce(F.get(positions, i + 1) != x + 1, F.lit(True)))
    before = F.concat(F.array(F.lit(-1)), ends)
    spans = F.arrays_zip(starts.alias("start"), ends.alias("end"), before.alias("before"))
    return F.flatten(
        F.transform(
            F.filter(spans, lambda s: s["start"].isNotNull()),
            lambda s: F.array(s["start"] - s["before"] - 1, s["end"] - s["start"] + 1),
        )
    )


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """(row, n_lines, n_dropped, kept): each document's row with the text that its bitmap leaves."""
    rows = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), F.struct("*").alias("row"))
    keep = F.flatten(F.transform("runs", lambda length, i: F.array_repeat(i % 2 == 0, length)))
    lines = lines_of(F.col("row.text"))
    kept = F.zip_with(lines, F.coalesce(keep, F.array().cast("array<boolean>")), lambda line, k: F.when(F.coalesce(k, F.lit(True)), line))
    n_dropped = F.aggregate(
        F.transform("runs", lambda length, i: F.when(i % 2 == 1, length).otherwise(0)), F.lit(0), lambda total, x: total + x
    )
    return rows.join(bitmaps, same_document(rows, bitmaps), "left").select(
        "row",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("kept"),
    )


def without_shared_lines(docs: DataFrame, min_documents: int, min_length: int = 1) -> DataFrame:
    """(row, n_lines, n_dropped, kept) for every document; see the two steps above."""
    return drop_lines(docs, keep_bitmaps(docs, min_documents, min_length))


def with_own_lines(docs: DataFrame, min_documents: int, min_length: int = 1) -> DataFrame:
    """The documents with shared lines taken out of ``text``, and ``n_chars`` to match.

    Every document stays, with an empty text if all its lines were shared. A missing text stays
    missing.
    """
    text = F.when(F.col("row.text").isNotNull(), F.col("kept"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    columns = [new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns]
    return without_shared_lines(docs, min_documents, min_length).select(*columns)


def document_line_dedup(spark: SparkSession, base_dir: str, min_documents: int = 10) -> DataFrame:
    """What every document keeps when lines shared by ten documents or more go."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    return without_shared_lines(docs, min_documents).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )
