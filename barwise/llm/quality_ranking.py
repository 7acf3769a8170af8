"""Document quality learned from preference pairs (Bradley-Terry ranking).

A pair says that one document is better than another. The chance of that is the logistic
function of the difference of their scores, and a score is a weighted sum of features of the
text; the weights are those under which the observed preferences are likeliest. The threshold
is a quantile of the training scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from barwise.llm.frames import id_bucket, read_documents
from barwise.sources.tables import written

SPACES = [9, 10, 11, 12, 13, 32]
N_FEATURES = 256 + 6
BYTES_AT_ONCE = 1 << 20
#: Score at which a document counts as good; the learned threshold is placed here.
CUT_SCORE = 0.3


def features(text: str | None) -> np.ndarray:
    """Features of a whole text: square roots of its byte shares, word and line shape, length."""
    data = (text or "").encode()
    counts = np.zeros(256)
    for start in range(0, len(data), BYTES_AT_ONCE):
        counts += np.bincount(np.frombuffer(data, np.uint8, min(BYTES_AT_ONCE, len(data) - start), start), minlength=256)
    size = max(len(data), 1)
    words = data.split()
    lines = data.split(b"\n")
    shape = [
        np.log1p(len(words)) / 10,
        min(len(data) / max(len(words), 1), 50) / 50,
        len(set(words)) / max(len(words), 1),
        len(set(lines)) / len(lines),
        counts[65:91].sum() / max(counts[65:91].sum() + counts[97:123].sum(), 1),
        counts[SPACES].sum() / size,
    ]
    return np.concatenate([np.sqrt(counts / size), shape])


@dataclass(frozen=True)
class Ranking:
    """Feature weights, and the raw score that separates good documents from bad ones."""

    weights: np.ndarray
    threshold: float

    def score(self, matrix: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; documents at the threshold get ``CUT_SCORE``."""
        shift = np.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(matrix @ self.weights - self.threshold + shift, -500, 500)))


@dataclass(frozen=True)
class Measured:
    """The ``doc_id`` and ``features`` (32-bit floats) of all documents with one label."""

    rows: DataFrame
    count: int

    def __len__(self) -> int:
        return self.count


def matrix_of(found: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(found), "<f4").reshape(-1, N_FEATURES).astype(float)


def preference_pairs(better: np.ndarray, worse: np.ndarray, fewest: int, seed: int = 0) -> np.ndarray:
    """Feature differences of at least ``fewest`` random pairs, in which every document takes part."""
    rng = np.random.default_rng(seed)
    n = max(fewest, len(better), len(worse))
    drawn = [np.concatenate([rng.permutation(len(side)) for _ in range(-(-n // len(side)))])[:n] for side in (better, worse)]
    return better[drawn[0]] - worse[drawn[1]]


def likeliest_weights(gaps: np.ndarray, ridge: float) -> np.ndarray:
    """Minimize the logistic loss of preference pairs by Newton steps."""
    weights = np.zeros(gaps.shape[1])
    for _ in range(30):
        wrong = 1 / (1 + np.exp(np.clip(gaps @ weights, -500, 500)))
        slope = ridge * weights - gaps.T @ wrong / len(gaps)
        curve = (gaps * (wrong * (1 - wrong))[:, None]).T @ gaps / len(gaps) + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def in_blocks(better: Measured, worse: Measured, block: int) -> DataFrame:
    """Deal all documents to blocks of about ``block`` with both labels in each.

    Documents of the commoner label are in one block each, those of a rare one in as many as it
    takes to give every block about 100 of them.
    """
    blocks = -(-max(len(better), len(worse)) // block)

    def dealt(side: Measured, quality: int) -> DataFrame:
        copies = min(blocks, -(-100 * blocks // len(side)))
        first = F.pmod(F.xxhash64("doc_id"), F.lit(blocks))
        places = F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda i: (first + i) % blocks)
        return side.rows.select(F.explode(places).alias("block"), "doc_id", F.lit(quality).alias("quality"), "features")

    return dealt(better, 1).unionAll(dealt(worse, 0))


def fit(better: Measured, worse: Measured, block: int = 6_000, pairs: int = 40_000, ridge: float = 1e-3) -> Ranking:
    """Learn from all good and all bad documents.

    Every block of documents finds the weights under which its preference pairs, ``pairs`` or more,
    are likeliest; the ranking has their mean, where a block counts by its documents. The threshold leaves
    the share of bad documents below it among the scores of all (to a ten-thousandth of their
    number). Without documents of both kinds every document scores ``CUT_SCORE``.
    """
    if not len(better) or not len(worse):
        return Ranking(np.zeros(N_FEATURES), 0.0)

    def weights_of(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc_id")
        good, bad = (matrix_of(frame["features"][frame["quality"] == q]) for q in (1, 0))
        found = [likeliest_weights(preference_pairs(good, bad, pairs), ridge)] if len(good) and len(bad) else []
        return pd.DataFrame({"weights": found, "documents": [len(frame)] * len(found)})

    found = in_blocks(better, worse, block).groupBy("block").applyInPandas(weights_of, "weights array<double>, documents long")
    place = found.select("documents", F.posexplode("weights").alias("place", "weight"))
    means = place.groupBy("place").agg((F.sum(F.col("weight") * F.col("documents")) / F.sum("documents")).alias("weight")).orderBy("place")
    weights = np.array([r["weight"] for r in means.collect()])

    def weigh(found: pd.Series) -> pd.Series:
        return pd.Series(matrix_of(found) @ weights)

    scores = better.rows.unionAll(worse.rows).select(F.pandas_udf(weigh, DoubleType())("features").alias("score"))
    share = len(worse) / (len(better) + len(worse))
    below = scores.agg(F.percentile_approx("score", F.lit(share), F.lit(10_000))).first()[0]
    above = scores.where(F.col("score") > below).agg(F.min("score")).first()[0]
    return Ranking(weights, below if above is None else (below + above) / 2)


def learn(docs: DataFrame, labels: DataFrame, block: int = 6_000) -> Ranking:
    """Fit on every document labelled with ``quality`` 1 or 0, comparing about ``block`` at a time.

    Ids with contradictory labels, missing ids and missing labels are not used.
    """
    agreed = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where("quality = other").select("doc_id", "quality")
    )

    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype("<f4").tobytes() for t in texts], dtype=object)

    # Features are far smaller than texts, so they are what the join moves.
    measured = docs.select("doc_id", F.pandas_udf(measure, BinaryType())("text").alias("features")).join(agreed, "doc_id")
    # One text for each id, however many documents repeat it.
    measured = written(measured.groupBy("doc_id", "quality").agg(F.min("features").alias("features")), "quality-features")
    totals = dict(measured.groupBy("quality").count().collect())
    worse, better = (Measured(measured.where(F.col("quality") == q).select("doc_id", "features"), totals.get(q, 0)) for q in (0, 1))
    return fit(better, worse, block)


def score_documents(docs: DataFrame, ranking: Ranking, columns: list[Column | str]) -> DataFrame:
    """``columns`` of every document, then its score; a missing text scores like an empty one."""

    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series(dtype=float)
        return pd.Series(np.concatenate([ranking.score(features(t)[None]) for t in texts]))

    return docs.select(*columns, F.pandas_udf(score, DoubleType())("text").alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """Documents kept for measuring: a fixed fifth by the checksum of the id."""
    return F.coalesce(id_bucket(doc_id, 5) == 0, F.lit(False))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, learned from labels that are not held out."""
    docs = read_documents(spark, base_dir)
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    scored = score_documents(docs, learn(docs, labels), ["doc_id", is_held_out(F.col("doc_id")).alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int"))
