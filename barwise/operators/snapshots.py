"""Type-2 snapshots with the timestamp strategy.

A snapshot keeps every version of a row: a key seen for the first time opens a version; a
later ``updated_at`` for an open key closes that version and opens a new one; keys that
vanish from the source stay open. The merge is one full outer join of the source with the
open versions on the key, which yields the kept and the new version of each key together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ["version_id", "updated_at", "valid_from", "valid_to"]


def _version_id(key: list[str], updated_at: str) -> F.Column:
    return F.md5(F.concat_ws("|", *[F.col(k).cast("string") for k in key], F.col(updated_at).cast("string")))


def snapshot_merge(history: DataFrame | None, source: DataFrame, key: list[str], updated_at: str, columns: list[str]) -> DataFrame:
    """The history after one snapshot run of ``source`` (one row per key).

    ``columns`` are the tracked source columns (the key included); ``updated_at`` names the
    source column that orders versions. The result has ``columns`` plus ``version_id``,
    ``updated_at``, ``valid_from`` and ``valid_to`` (NULL while open); a tracked column named
    ``updated_at`` is the change time itself.
    """
    columns = [c for c in columns if c != "updated_at"]
    src = source.select(*columns, F.col(updated_at).alias("updated_at"))
    fresh = src.select(
        *columns, _version_id(key, "updated_at").alias("version_id"), "updated_at",
        F.col("updated_at").alias("valid_from"), F.lit(None).cast(src.schema["updated_at"].dataType).alias("valid_to"),
    )
    if history is None:
        return fresh

    out_cols = [*columns, *SNAPSHOT_COLUMNS]
    closed = history.where(F.col("valid_to").isNotNull()).select(*out_cols)
    open_ = history.where(F.col("valid_to").isNull())
    old, new = open_.select(F.struct(*out_cols).alias("old")), fresh.select(F.struct(*out_cols).alias("new"))
    same_key = [F.col(f"old.{k}") == F.col(f"new.{k}") for k in key]
    newer = F.col("new.updated_at") > F.col("old.updated_at")
    kept = F.when(F.col("old").isNotNull(), F.col("old").withField("valid_to", F.when(newer, F.col("new.updated_at"))))
    opened = F.when(F.col("new").isNotNull() & (F.col("old").isNull() | newer), F.col("new"))
    versions = old.join(new, same_key, "full").select(F.inline(F.filter(F.array(kept, opened), lambda v: v.isNotNull())))
    return closed.unionByName(versions.toDF(*out_cols))


def month_digests(source: DataFrame, month: F.Column, key: list[str], updated_at: str) -> DataFrame:
    """Per month the number of rows and two digests of their keys and change times.

    Neither depends on the order of the rows. A month whose digests stay the same opens no
    version, since versions follow from keys and change times alone.
    """
    row = F.xxhash64(*dict.fromkeys([*key, updated_at]))
    return source.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("total"), F.bit_xor(row).alias("mixed")
    )


def opening_rows(history: DataFrame, source: DataFrame, key: list[str], updated_at: str) -> DataFrame:
    """The source rows that open a version: keys without an open one, or with an older one."""
    held = history.where("valid_to IS NULL").select(*key, F.col("updated_at").alias("_held"))
    return (
        source.join(held, key, "left")
        .where(F.col("_held").isNull() | (F.col(updated_at) > F.col("_held")))
        .select(*source.columns)
    )
