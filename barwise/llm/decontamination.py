"""Finds passages of a benchmark inside documents: a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A window occurs in a document only if
every shingle of the window does, so its rarest shingle alone is a sufficient probe: documents
are joined on that one, positions and lengths bound where the window can lie, and the words there
are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.frames import ascii_lower, read_documents, same_document, text_hash
from barwise.sources.tables import written

#: Everything in ASCII that is neither a digit nor a lower-case letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
SHINGLE = 3
#: Documents are searched in blocks of this many words, so that the work grows with their length.
BLOCK_WORDS = 64
#: Windows probed in one pass over the documents. About 300 bytes each, so a pass broadcasts
#: 60 MB at most; a larger benchmark takes several passes.
WINDOWS_PER_PASS = 200_000


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def shingles_of(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, in order. ``words`` must be a plain column."""
    last = F.size(words) - length
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))
    return F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>"))


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows (words, items): the word runs to look for and the items that hold them.

    An item shorter than a window is one window. Items without a word give none. Items without an id
    are searched too, but cannot be named in ``items``.
    """
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("words"))
        .groupBy("words").agg(F.collect_set("item_id").alias("items"))
    )


def _whole(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), words_of(F.col("text")).alias("doc_words"))


def _blocks(docs: DataFrame, window: int) -> DataFrame:
    """Every document's words in blocks, each with the start of the next one, so that a window which
    starts in a block lies in it. A document without words has one empty block."""
    words = _whole(docs)
    firsts = F.sequence(F.lit(0), F.greatest(F.size("doc_words") - 1, F.lit(0)), F.lit(BLOCK_WORDS))
    parts = F.transform(firsts, lambda first: F.struct(first.alias("first"), F.slice("doc_words", first + 1, BLOCK_WORDS + window - 1).alias("part")))
    return words.select("doc_id", "text_hash", F.size("doc_words").alias("n_words"), F.inline(parts)).withColumnRenamed("part", "doc_words")


def _occurrences(words: DataFrame, lengths: list[int]) -> DataFrame:
    """One row for every shingle of ``doc_words``; the row at position -1 has no shingle, so
    that a row without any still appears."""
    nothing = F.array(F.struct(F.lit(-1).alias("position"), F.lit(None).cast("bigint").alias("shingle")))
    if len(lengths) == 1:
        probes = F.concat(F.array(F.lit(None).cast("bigint")), shingles_of(F.col("doc_words"), lengths[0]))
        return words.select("*", F.posexplode(probes).alias("place", "shingle")).withColumn("position", F.col("place") - 1).drop("place")
    each = [F.transform(shingles_of(F.col("doc_words"), n), lambda h, i: F.struct(i.alias("position"), h.alias("shingle"))) for n in lengths]
    return words.select("*", F.inline(F.concat(nothing, *each)))


def probes_of(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Windows with their rarest shingle: (words, items, shingle, offset).

    Rarity is the number of occurrences in all documents.
    """
    sized = windows.withColumn("size", F.least(F.size("words"), F.lit(SHINGLE)))
    lengths = [r["size"] for r in sized.select("size").distinct().collect()] or [SHINGLE]  # 1 to 3 values
    each = F.lit(None).cast("array<bigint>")
    for n in lengths:
        each = F.when(F.col("size") == n, shingles_of(F.col("words"), n)).otherwise(each)
    shingles = written(sized.select("words", "items", F.posexplode(each).alias("offset", "shingle")), "benchmark-shingles")
    wanted = shingles.select("shingle").distinct()
    if wanted.count() <= WINDOWS_PER_PASS * WINDOW:
        wanted = F.broadcast(wanted)
    frequency = _occurrences(_whole(docs), lengths).join(wanted, "shingle").groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest = F.min_by(F.struct("shingle", "offset"), F.struct("frequency", "shingle", "offset"))
    # A shingle that no document has rules its window out.
    return (
        shingles.join(frequency, "shingle", "left")
        .groupBy("words").agg(rarest.alias("probe"), F.first("items").alias("items"), F.count("frequency").alias("present"), F.count("*").alias("all"))
        .where("present = all")
        .select("words", "items", "probe.*")
    )


def find_windows(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for each document: (doc_id, text_hash, copies, n_words, spans, items).

    ``spans`` lists the (start, end) word positions where benchmark windows occur and ``items``
    the distinct ids of their items. Rows equal in id and text are one document of ``copies``
    rows. A missing text has no words.
    """
    probes = written(probes_of(item_windows(benchmark, window), docs), "benchmark-probes")
    lengths = [r[0] for r in probes.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()] or [SHINGLE]
    passes = max(1, -(-probes.count() // WINDOWS_PER_PASS))
    found = None
    for k in range(passes):
        block = probes.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == k)
        at = F.col("position") - F.col("offset")
        fits = (at >= 0) & (at < BLOCK_WORDS) & (at + F.size("words") <= F.size("doc_words"))
        same = F.slice("doc_words", F.greatest(at, F.lit(0)) + 1, F.size("words")) == F.col("words")
        places = _occurrences(_blocks(docs, window), lengths).withColumnRenamed("shingle", "probed")
        hits = (
            places.join(F.broadcast(block), (F.col("probed") == F.col("shingle")) & fits & same, "left")
            .where(((F.col("position") == -1) & (F.col("first") == 0)) | F.col("words").isNotNull())
            .select(
                "doc_id", "text_hash", "items",
                F.when(F.col("position") == -1, F.col("n_words")).alias("n_words"),
                F.when(F.col("position") >= 0, F.struct((F.col("first") + at).alias("start"), (F.col("first") + at + F.size("words")).alias("end"))).alias("span"),
            )
        )
        found = hits if found is None else found.unionAll(hits.where("span is not null"))
    return found.groupBy("doc_id", "text_hash").agg(
        F.count("n_words").alias("copies"),
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )


def covered_words(spans: Column) -> Column:
    """Number of words inside sorted, possibly overlapping spans."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(
        spans,
        start,
        lambda acc, s: F.struct(
            (acc["total"] + F.greatest(s["end"] - F.greatest(s["start"], acc["reach"]), F.lit(0))).alias("total"),
            F.greatest(acc["reach"], s["end"]).alias("reach"),
        ),
        lambda acc: acc["total"],
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no benchmark window occurs."""
    found = find_windows(docs, benchmark, window).where(F.size("spans") > 0).select("doc_id", "text_hash")
    rows = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), F.struct("*").alias("row"))
    return rows.join(found, same_document(rows, found), "left_anti").select("row.*")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    found = find_windows(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    items = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        covered_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")
