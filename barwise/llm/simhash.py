"""SimHash near-duplicates: groups of documents whose fingerprints differ in few bits.

Fingerprints are searched with a Gray-order hierarchical index. Sorted by Gray rank, neighbours
share most of their bits; a node of the index holds the bits that all fingerprints below it have
in common. Two nodes whose common bits already differ too much are dropped with everything below
them, so only near groups are compared one by one. To spread the index over a cluster, each
fingerprint goes to the parts of the table that agree with it on some blocks of bits; two
fingerprints within the distance always meet in one part at least.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from barwise.llm.frames import read_documents, same_document, text_hash
from barwise.sources.tables import written

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
BITS = 64
#: Fingerprints in one part of the index; larger parts are divided by further blocks of bits.
PART_LIMIT = 20_000
#: Children of an index node, and node pairs opened at once.
FAN_OUT = 8
PAIRS_AT_ONCE = 20_000
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z count as lower case and words end at ASCII white space. A text shorter than a shingle is
    one shingle. A bit is set if over half of the shingle hashes have it.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    count = max(len(words) - shingle_words + 1, 1)
    ones = np.zeros(BITS, dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, count, HASHES_AT_ONCE):
        stop = min(start + HASHES_AT_ONCE, count)
        hashes = np.array([digest(join(words[i : i + shingle_words]), SEED) for i in range(start, stop)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint, na_action=None).astype("int64")


def _agreement_masks(bits: list[int], distance: int) -> list[int]:
    """Bit masks such that two values within ``distance`` on ``bits`` agree on one mask at least.

    The bits form ``distance`` + 2 blocks. Differences touch ``distance`` blocks at most, so two
    blocks always agree.
    """
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(bits, distance + 2)]
    return [x | y for x, y in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _gray_rank(value: Column) -> Column:
    """Position of a bit pattern in the Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def index_parts(distinct: DataFrame, distance: int) -> DataFrame:
    """(part, shared, fingerprint): the parts of the index that each fingerprint belongs to.

    All fingerprints of a part agree on the bits of its mask. A part over ``PART_LIMIT`` is
    divided again by the bits outside its mask, so a large group of near copies never meets in
    one task.
    """
    masks = _agreement_masks(list(range(BITS)), distance)
    entries = [F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("shared")) for i, m in enumerate(masks)]
    parts = distinct.select("fingerprint", F.inline(F.array(*entries)))
    crowded = parts.groupBy("part", "shared").agg(F.count("*").alias("members")).where(F.col("members") > PART_LIMIT)
    marked = parts.join(crowded, ["part", "shared"], "left")
    finer = F.lit(None).cast("array<struct<part:int,shared:bigint>>")
    for i, mask in enumerate(masks):
        rest = _agreement_masks([b for b in range(BITS) if not mask >> b & 1], distance)
        inner = F.array(*[
            F.struct(F.lit(len(masks) * (j + 1) + i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask | m))).alias("shared"))
            for j, m in enumerate(rest)
        ])
        finer = F.when(F.col("part") == i, inner).otherwise(finer)
    own = F.array(F.struct("part", "shared"))
    return marked.select("fingerprint", F.when(F.col("members").isNull(), own).otherwise(finer).alias("places")).select("fingerprint", F.inline("places"))


def _levels(values: np.ndarray, group: np.ndarray, near: np.ndarray) -> list[dict[str, np.ndarray]]:
    """The index from the single fingerprints up to one node for each group.

    ``near`` tells which values are linked to the next one; such neighbours share a run label.
    A node has the bits that are 1 in all (``ones``) and in any (``any``) of its fingerprints,
    the range of run labels below it and the place of its first child.
    """
    runs = np.cumsum(np.r_[True, ~near])
    levels = [{"group": group, "ones": values, "any": values, "low": runs, "high": runs}]
    while len(levels[-1]["group"]) > len(np.unique(levels[-1]["group"])):
        below = levels[-1]
        owner = below["group"]
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        rank = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
        starts = np.flatnonzero(rank % FAN_OUT == 0)
        levels.append({
            "group": owner[starts], "first": starts, "last": np.r_[starts[1:], len(owner)],
            "ones": np.bitwise_and.reduceat(below["ones"], starts), "any": np.bitwise_or.reduceat(below["any"], starts),
            "low": np.minimum.reduceat(below["low"], starts), "high": np.maximum.reduceat(below["high"], starts),
        })
    return levels


def near_links(values: np.ndarray, group: np.ndarray, distance: int = MAX_DISTANCE) -> np.ndarray:
    """Links (n x 2 values) that connect all values of a group within ``distance`` of each other.

    ``values`` are unsigned and sorted by group and Gray rank. Neighbours in that order are
    linked first; pairs inside one run of linked neighbours need no further link, so the result
    grows with the number of values and not with the number of pairs.
    """
    if len(values) < 2:
        return np.empty((0, 2), dtype=values.dtype)
    near = (group[1:] == group[:-1]) & (np.bitwise_count(values[1:] ^ values[:-1]) <= distance)
    found = [np.stack([values[:-1][near], values[1:][near]], axis=1)]
    levels = _levels(values, group, near)
    top = len(levels) - 1
    nodes = np.arange(len(levels[top]["group"]))
    open_pairs = [(top, nodes[i : i + PAIRS_AT_ONCE], nodes[i : i + PAIRS_AT_ONCE]) for i in range(0, len(nodes), PAIRS_AT_ONCE)]
    linked: set[tuple[int, int]] = set()
    while open_pairs:
        depth, a, b = open_pairs.pop()
        level = levels[depth]
        differ = (level["ones"][a] & ~level["any"][b]) | (level["ones"][b] & ~level["any"][a])
        one_run = (level["low"][a] == level["high"][a]) & (level["low"][b] == level["high"][b]) & (level["low"][a] == level["low"][b])
        keep = (np.bitwise_count(differ) <= distance) & ~one_run
        a, b = a[keep], b[keep]
        if not len(a):
            continue
        if depth == 0:
            runs = np.stack([level["low"][a], level["low"][b]], axis=1)
            runs.sort(axis=1)
            runs, at = np.unique(runs, axis=0, return_index=True)
            new = [i for i, r in zip(at, map(tuple, runs.tolist()), strict=True) if r not in linked and not linked.add(r)]
            found.append(np.stack([values[a[new]], values[b[new]]], axis=1))
            continue
        i, j = (x.ravel() for x in np.meshgrid(np.arange(FAN_OUT), np.arange(FAN_OUT), indexing="ij"))
        left, right = level["first"][a][:, None] + i, level["first"][b][:, None] + j
        real = (left < level["last"][a][:, None]) & (right < level["last"][b][:, None]) & (left <= right)
        left, right = left[real], right[real]
        open_pairs += [(depth - 1, left[k : k + PAIRS_AT_ONCE], right[k : k + PAIRS_AT_ONCE]) for k in range(0, len(left), PAIRS_AT_ONCE)]
    return np.concatenate(found)


def _links_of_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Search the sorted parts as they arrive; a part cut by a batch border waits for the rest."""
    waiting: list[pd.DataFrame] = []

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        change = (frame["part"].diff() != 0) | (frame["shared"].diff() != 0)
        links = near_links(frame["fingerprint"].to_numpy().view(np.uint64), change.cumsum().to_numpy())
        return pd.DataFrame(links.view(np.int64), columns=["a", "b"])

    for frame in frames:
        if frame.empty:
            continue
        last = (frame["part"] == frame["part"].iat[-1]) & (frame["shared"] == frame["shared"].iat[-1])
        if not last.all():
            yield search(pd.concat([*waiting, frame[~last]]))
            waiting = []
        elif waiting and (waiting[0]["part"].iat[0], waiting[0]["shared"].iat[0]) != (frame["part"].iat[0], frame["shared"].iat[0]):
            yield search(pd.concat(waiting))
            waiting = []
        waiting.append(frame[last])
    if waiting:
        yield search(pd.concat(waiting))


def link_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between fingerprints that connect all pairs within ``distance`` bits."""
    parts = index_parts(distinct, distance).withColumn("rank", _gray_rank(F.col("fingerprint")))
    ordered = parts.repartition("part", "shared").sortWithinPartitions("part", "shared", "rank").drop("rank")
    return ordered.mapInPandas(_links_of_parts, "a long, b long").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` but the roots; a root is its component's least node.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the least neighbour it knows. The number of turns grows with the logarithm
    of the longest path.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    state = None
    while True:
        both = pairs.unionAll(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (
            both.join(least, "node").where("root > node")
            .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        ends = [F.struct(F.col(end).alias("node"), F.col("least").alias("root")) for end in ("node", "root")]
        moved = larger.join(least, "node").select(F.inline(F.array(*ends)))
        pairs = written(moved.where("node != root").distinct(), "components")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs
        state = now


def near_duplicates(docs: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component, component_id) for every document.

    ``component`` names the group of documents that are linked, directly or through others, and
    ``component_id`` is its smallest id (null if no member has one). Documents without words
    have fingerprint 0. Repeated rows appear as often as they were given.
    """
    marked = written(docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), fingerprints("text").alias("fingerprint")), "fingerprints")
    classes = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = connected_components(link_fingerprints(classes.select("fingerprint"), distance))
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("component")
    )
    ids = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(ids, "component").drop("first_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id"
    )


def one_of_each_group(docs: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near duplicates of each other: each group keeps its smallest id.

    Documents without an id stay only if no member of the group has one. Of repeated rows one
    stays.
    """
    order = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    first = near_duplicates(docs, distance).groupBy("component").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_hash")
    rows = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), F.struct("*").alias("row"))
    return rows.join(first, same_document(rows, first), "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near copies."""
    return near_duplicates(read_documents(spark, base_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
