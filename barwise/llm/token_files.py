"""Token-id files in patched frame-of-reference blocks.

A file set is a folder of Parquet files whose rows are segments of the token stream, in ascending
document order. Ids are packed in blocks: a block stores its minimum and the differences from it
at a width that suits most of them; the few that need more bits keep their high bits in an
exception list. Each segment starts with an index of its blocks, so a reader can decode one
block, one document or everything.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from barwise.llm.frames import read_documents, text_hash
from barwise.llm.tokenizers import PieceMemory, in_groups, load_json, shipped, spaced_pieces, tokenizer_path
from barwise.session import checkpoint_dir

BLOCK = 4096
#: Share of a block's values that the packed width must hold; the rest are exceptions.
COVERED = 0.95
#: A segment closes once it holds this many ids. A document is never split.
SEGMENT_IDS = 131_072

#: ``first`` counts the ids before the segment in its file part, ``starts`` those before each
#: document in the segment.
SEGMENTS = "part int, segment int, first long, size int, doc_ids array<long>, starts array<int>, packed binary"
INDEX = np.dtype([("start", "<u4"), ("low", "<u4"), ("exceptions", "<u2"), ("width", "u1")])
EXCEPTION = np.dtype([("place", "<u2"), ("high", "<u4")])


def pack(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids: their number, the block index, then each block's data."""
    n_blocks = -(-len(ids) // BLOCK)
    index = np.zeros(n_blocks, INDEX)
    padded = np.full(n_blocks * BLOCK, ids[-1] if len(ids) else 0, dtype="<u4")
    padded[: len(ids)] = ids
    blocks = padded.reshape(n_blocks, BLOCK)
    index["low"] = blocks.min(axis=1, initial=np.iinfo("u4").max) if n_blocks else 0
    gaps = blocks - index["low"][:, None]
    covered = np.partition(gaps, int(COVERED * (BLOCK - 1)), axis=1)[:, int(COVERED * (BLOCK - 1))]
    index["width"] = np.ceil(np.log2(covered.astype(np.float64) + 1))
    body: list[bytes] = [b""] * n_blocks
    for width in np.unique(index["width"]):
        at = np.flatnonzero(index["width"] == width)
        part = gaps[at]
        bits = np.unpackbits(part.view(np.uint8).reshape(len(at), BLOCK, 4), axis=2, bitorder="little")[:, :, :width]
        packed = np.packbits(bits.reshape(len(at), -1), axis=1, bitorder="little")
        high = part >> np.uint32(width) if width < 32 else np.zeros_like(part)
        for i, data, more in zip(at, packed, high, strict=True):
            places = np.flatnonzero(more)
            patches = np.empty(len(places), EXCEPTION)
            patches["place"], patches["high"] = places, more[places]
            index["exceptions"][i] = len(places)
            body[i] = data.tobytes() + patches.tobytes()
    index["start"] = np.cumsum([0, *map(len, body)])[:-1]
    return b"".join([np.uint32(len(ids)).tobytes(), index.tobytes(), *body])


def unpack(packed: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from position ``first`` to ``last`` of a packed segment; reads only their blocks."""
    total = int(np.frombuffer(packed, "<u4", 1)[0])
    last = total if last is None else min(last, total)
    index = np.frombuffer(packed, INDEX, -(-total // BLOCK), 4)
    data = 4 + index.nbytes
    wanted = np.arange(first // BLOCK, -(-last // BLOCK))
    out = np.zeros((len(wanted), BLOCK), dtype="<u4")
    for row, i in enumerate(wanted):
        start, low, exceptions, width = index[i].tolist()
        size = BLOCK * width // 8
        if width:
            bits = np.unpackbits(np.frombuffer(packed, np.uint8, size, data + start), bitorder="little").reshape(BLOCK, width)
            whole = np.zeros((BLOCK, 32), np.uint8)
            whole[:, :width] = bits
            out[row] = np.packbits(whole, axis=1, bitorder="little").view("<u4")[:, 0]
        patches = np.frombuffer(packed, EXCEPTION, exceptions, data + start + size)
        out[row, patches["place"]] |= patches["high"] << np.uint32(width)
        out[row] += np.uint32(low)
    skipped = first // BLOCK * BLOCK
    return out.ravel()[first - skipped : last - skipped]


@lru_cache(maxsize=2)
def _piece_ids(content: bytes) -> tuple[PieceMemory[bytes], PieceMemory[bytes]]:
    """Packed ids of pieces at the start of a text, and of pieces that follow a space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = load_json(content)

    def ids(pieces: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceMemory(ids), PieceMemory(lambda pieces: ids([" " + p for p in pieces]))


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> None:
    """Encode all texts with a byte-level BPE tokenizer and write them to ``folder``.

    Each document ends with ``end_id``; a missing text is only that. Documents are ordered by id,
    missing ids first, and texts that share an id by their hash.
    """
    content = shipped(docs.sparkSession, tokenizer_file)
    end = np.uint32(end_id).tobytes()

    def segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts, spaced = _piece_ids(content.value)

        def encode(texts: pd.Series) -> Iterator[bytes]:
            for group in in_groups(texts):
                pieces = [spaced_pieces(text) for text in group]
                for first_ids, ids in zip(starts.of([p[:1] for p in pieces]), spaced.of([p[1:] for p in pieces]), strict=True):
                    yield b"".join([*first_ids, *ids, end])

        part = TaskContext.get().partitionId()
        number, first, size = 0, 0, 0
        doc_ids: list[int | None] = []
        encoded: list[bytes] = []

        def close() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            row = (part, number, first, size, doc_ids, np.cumsum([0, *(len(e) // 4 for e in encoded[:-1])]), pack(ids))
            return pd.DataFrame([row], columns=["part", "segment", "first", "size", "doc_ids", "starts", "packed"])

        for frame in frames:
            for doc_id, missing, ids in zip(frame["doc_id"], frame["missing"], encode(frame["text"]), strict=True):
                encoded.append(ids)
                doc_ids.append(None if missing else doc_id)
                size += len(encoded[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield close()
                    number, first, size = number + 1, first + size, 0
                    doc_ids, encoded = [], []
        if encoded:
            yield close()

    order = ["doc_id", "text_hash"]
    ordered = docs.select("doc_id", "text", text_hash(F.col("text")).alias("text_hash")).repartitionByRange(*order).sortWithinPartitions(*order)
    # An id column with nulls would reach pandas as floating point numbers.
    whole_ids = F.coalesce("doc_id", F.lit(0)).alias("doc_id")
    ordered.select(whole_ids, F.isnull("doc_id").alias("missing"), "text").mapInPandas(segments, SEGMENTS).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) for every document: where it starts in the whole stream, and its ids
    as little-endian unsigned 32-bit integers."""
    stored = spark.read.schema(SEGMENTS).parquet(folder)
    sizes = stored.groupBy("part").agg(F.sum("size").alias("size"))
    # One row for each written file part.
    offsets = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("offset"))

    def documents(packed: pd.Series, starts: pd.Series) -> pd.Series:
        def cut(segment: bytes, at: np.ndarray) -> list[bytes]:
            ids = unpack(segment).tobytes()
            return [ids[4 * a : 4 * b] for a, b in pairwise([*at.tolist(), len(ids) // 4])]

        return pd.Series([cut(*row) for row in zip(packed, starts, strict=True)], dtype=object)

    ids = F.pandas_udf(documents, ArrayType(BinaryType()))("packed", "starts").alias("ids")
    segments = stored.join(F.broadcast(offsets), "part").select((F.col("offset") + F.col("first")).alias("before"), "doc_ids", "starts", ids)
    return segments.select("before", F.inline(F.arrays_zip("doc_ids", "starts", "ids"))).select(
        F.col("doc_ids").alias("doc_id"), (F.col("before") + F.col("starts")).alias("start"), "ids"
    )


def document_token_files(
    spark: SparkSession, base_dir: str, folder: str | None = None, tokenizer_file: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write all documents as token files and describe what the files hold.

    ``folder`` defaults to a new one under the shared checkpoint folder.
    """
    target = folder or f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_documents(spark, base_dir), tokenizer_file or tokenizer_path("byte_bpe_50k.json"), end_id, target)
    return read_token_files(spark, target).select(
        "doc_id", "start", F.call_function("div", F.octet_length("ids"), F.lit(4)).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
