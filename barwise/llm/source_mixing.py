"""Mixes the documents of several sources to target weights, as a reproducible schedule.

The mix is a row of slots of equal size in words. A van der Corput point for each slot, looked up in
the cumulative shares of the sources, says which source fills it: any stretch of slots then holds
every source close to its share. Within a source the documents lie in a fixed random order, cut
into blocks of one slot each; the n-th slot of a source takes its n-th block. A source that is asked
for more than it has is read again from its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.frames import read_documents
from barwise.sources.tables import written

WEIGHTS = (1, 2, 3)
#: A source is read this many times at most.
MAX_PASSES = 3
#: Words in a slot. Corpora too small to fill ``LEAST_SLOTS`` of them get smaller slots.
SLOT_WORDS = 4096
LEAST_SLOTS = 1 << 16
#: Running totals are formed within buckets of a source, then over the buckets.
BUCKETS = 4096
#: Points listed by one task at a time.
POINTS_AT_ONCE = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """(source, source_size, target, low, high) from (source, source_size).

    Sources in code point order, a missing one last, take the weights in turn and share the total
    size by them. No target exceeds ``max_passes`` times the source's size; what lies above is
    shared again by weight. ``low`` and ``high`` bound the source's part of the unit interval.

    All of this runs over one row for each source.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(ordered) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[place])
    weighed = weighed.withColumn("most", (F.col("source_size") * max_passes).cast("double"))
    # Sources reach their limit in the order of limit per weight. The shared level rises as long as
    # the next source lies below it, so the highest level is the final one.
    everyone, earlier = Window.partitionBy(), Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    left = F.sum("source_size").over(everyone) - before("most")
    level = F.greatest(left, F.lit(0.0)) / (F.sum("weight").over(everyone) - before("weight"))
    target = F.least("most", F.col("weight") * F.max("level").over(everyone))
    shared = weighed.withColumn("level", level).select("source", "source_size", target.alias("target"))
    upto = F.sum("target").over(ordered)
    whole = F.sum("target").over(everyone)
    part = lambda c: F.coalesce(F.try_divide(c, whole), F.lit(0.0))
    return shared.select("*", part(upto - F.col("target")).alias("low"), part(upto).alias("high"))


def with_running_total(rows: DataFrame, value: str, series: str, bucket: str, order: list[str], name: str) -> DataFrame:
    """Add the total of ``value`` over the earlier rows of the same series.

    Buckets are ordered parts of a series, so that no task holds a whole series.
    """
    inside = Window.partitionBy(series, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(F.col(series).alias("_series"), F.col(bucket).alias("_part")).agg(F.sum(value).alias("_sum"))
    ahead = Window.partitionBy("_series").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("_series", "_part", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_start"))
    within = rows.withColumn("_within", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    same = F.col(series).eqNullSafe(F.col("_series")) & (F.col(bucket) == F.col("_part"))
    return within.join(starts, same).select(*rows.columns, (F.col("_start") + F.col("_within")).alias(name))


def schedule(targets: DataFrame, bits: int) -> DataFrame:
    """(source, slot, rank) for 2 ** ``bits`` slots; ``rank`` counts the earlier slots of the source.

    The van der Corput points of that many slots are the multiples of 2 ** -bits, each slot's being
    its number with the bits reversed. Every source therefore lists the multiples in its part and
    reverses them, which needs no search.
    """
    slots = 1 << bits
    first, end = F.ceil(F.col("low") * slots), F.ceil(F.col("high") * slots)
    starts = F.sequence(first, end - 1, F.lit(POINTS_AT_ONCE).cast("long"))
    parts = targets.where(end > first).select("source", end.alias("end"), F.explode(starts).alias("first")).repartition("source", "first")
    points = parts.select("source", F.explode(F.sequence("first", F.least(F.col("first") + POINTS_AT_ONCE, "end") - 1)).alias("point"))
    backwards = F.reverse(F.lpad(F.bin("point"), bits, "0"))
    listed = points.select("source", F.conv(backwards, 2, 10).cast("long").alias("slot"), F.lit(1).alias("one"))
    listed = listed.withColumn("bucket", F.call_function("div", F.col("slot"), F.lit(max(slots // BUCKETS, 1))))
    return with_running_total(listed, "one", "source", "bucket", ["slot"], "rank").select("source", "slot", "rank")


def slot_bits(total: int) -> int:
    """How many slots, as a power of two, a mix of ``total`` words has."""
    return max(-(-total // SLOT_WORDS) - 1, LEAST_SLOTS - 1, 1).bit_length()


def mix(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> tuple[DataFrame, DataFrame]:
    """Documents with their place in the mix, and the mix itself.

    ``docs`` has ``source``, ``size`` and any other columns. The first table has the document as
    ``row``, its ``source``, ``size``, ``source_size`` and ``target``, and ``start``, the words before it in
    its source. The second has a row for each part of a document in a slot: (slot, source, start,
    offset, words), where ``offset`` counts from the document's first word . The same rows give the same mix, whatever their order.

    A missing source is a source like any other, repeated rows are mixed one by one, documents
    without words take no part, and an empty table gives an empty mix.
    """
    draw = F.xxhash64(F.lit(seed), F.struct("*"))
    rows = docs.select(F.struct("*").alias("row"), "source", F.col("size").cast("long").alias("size"), draw.alias("draw"))
    rows = written(rows.withColumn("bucket", F.pmod("draw", F.lit(BUCKETS))), "mixed-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    bits = slot_bits(total)
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_passes)
    targets = written(targets, "source-targets")
    placed = with_running_total(rows, "size", "source", "bucket", ["draw", "row"], "start")
    shares = targets.select(F.col("source").alias("_source"), "source_size", "target")
    placed = placed.join(shares, F.col("source").eqNullSafe(F.col("_source")))
    placed = written(placed.select("row", "source", "size", "source_size", "target", "start"), "placed-rows")

    width = total / (1 << bits)

    def edge(rank: Column) -> Column:
        return F.ceil(rank * F.lit(width))

    asked = F.least(F.lit(max_passes - 1), F.call_function("div", F.ceil("target") + F.lit(int(width) + 1), F.col("source_size")))
    passes = placed.where("size > 0").select(
        "source", "start", "size", F.explode(F.sequence(F.lit(0).cast("long"), asked.cast("long"))).alias("turn"), "source_size"
    ).withColumn("from", F.col("turn") * F.col("source_size") + F.col("start"))
    ranks = F.sequence(
        F.greatest(F.floor(F.col("from") / F.lit(width or 1.0)) - 1, F.lit(0)), F.floor((F.col("from") + F.col("size")) / F.lit(width or 1.0)) + 1
    )
    begin = F.greatest("from", edge(F.col("rank")))
    words = F.least(F.col("from") + F.col("size"), edge(F.col("rank") + 1)) - begin
    blocks = passes.select("source", "start", "size", "from", F.explode(ranks).alias("rank"))
    blocks = blocks.select("source", "start", "rank", (begin - F.col("from")).alias("offset"), words.alias("words")).where("words > 0")
    slots = schedule(targets, bits).select(F.col("source").alias("_source"), F.col("rank").alias("_rank"), "slot")
    taken = blocks.join(slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("rank") == F.col("_rank")))
    return placed, taken.select("slot", "source", "start", "offset", "words")


def document_mix(spark: SparkSession, base_dir: str, seed: int = 20240607) -> DataFrame:
    """How many words of every document a mix of all sources takes, repeats counted.

    A word is a run of characters other than ASCII white space.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    docs = read_documents(spark, base_dir).select("doc_id", "source", words.cast("long").alias("size"))
    placed, taken = mix(docs, seed)
    sums = taken.groupBy(F.col("source").alias("_source"), F.col("start").alias("_start")).agg(F.sum("words").alias("taken"))
    # Documents without words share their place with the next one.
    same = (F.col("size") > 0) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("start") == F.col("_start"))
    return placed.join(sums, same, "left").select("row.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")
