"""A versioned Parquet table store for the tables the jobs write.

Plain Parquet folders give no atomic replace and no safe read-modify-write: Spark refuses to
overwrite a path it is reading, and a job that dies half way leaves half a table. The store
keeps each table as a folder of *generations*, and each generation as a folder of immutable
*segments*::

    {root}/{table}/g=000003/segment=000000/part-*.parquet
    {root}/{table}/g=000003/segment=000001/part-*.parquet   <- an append

- ``overwrite`` writes a complete new generation; an upsert reads generation N and writes
  N + 1, so it never writes over what it reads.
- ``append`` adds one segment to the current generation. A caller may name the segment
  (for example after a load day or a micro-batch id); appending a segment that already
  exists is a no-op, which makes re-running a stopped job safe.
- Every write goes to a hidden ``_staging-*`` folder (Spark's file listing skips names that
  start with ``_``) and is renamed into place after Spark commits it, so readers only ever see
  whole generations and whole segments.

- ``replace_months`` keeps a dated table in one folder of generations per month
  (``{root}/{table}/month=2024-09/g=000001``) and writes only the months it is given. One rename
  publishes the first build of a table, so a table that exists is complete. Later each month
  changes as a whole; a job that stops between two months is finished by re-running it.

Older generations stay on disk; removing them is left to the operator's retention policy.
The root must be shared storage with an atomic folder rename (HDFS, or a mounted file system),
and each table has one writer at a time. It comes from ``barwise.store.dir`` or, when unset, lies
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.session import checkpoint_dir

STORE_DIR_CONF = "barwise.store.dir"
CODEC = "zstd"

_GEN = re.compile(r"^g=(\d+)$")
_SEG = re.compile(r"^segment=(\d+)$")
_MONTH = re.compile(r"^month=(.+)$")


def store_root(spark: SparkSession) -> str:
    """The configured root of written tables."""
    root = spark.conf.get(STORE_DIR_CONF, None) or f"{checkpoint_dir(spark)}/barwise-tables"
    return root.rstrip("/")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the configured root and read back.

    Use it where a result is read several times or a loop would grow the lineage.
    """
    path = f"{store_root(df.sparkSession)}/work/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def month_of(day: str) -> Column:
    """The month folder of a date; rows without a date share one."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))


def by_month(df: DataFrame, day: str = "date") -> DataFrame:
    """``df`` with the rows of a month together, in parts of about equal size."""
    return df.withColumn("_month", F.trunc(day, "month")).hint("rebalance", "_month").drop("_month")


def in_months(day: str, months: list[str]) -> Column:
    """Rows of the given months. The first and the last day reach the scan as pushed filters."""
    dated = sorted(m for m in months if m != "none")
    if len(dated) < len(months) or not dated:
        return month_of(day).isin(months)
    first, last = (F.lit(dt.date.fromisoformat(f"{m}-01")) for m in (dated[0], dated[-1]))
    return F.col(day).between(first, F.last_day(last)) & month_of(day).isin(months)


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "TableStore":
        """A fresh store for one run of ``job`` under the configured root."""
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return cls(spark, f"{store_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}")

    # -- paths -----------------------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _folders(self, path: str, pattern: re.Pattern) -> list[str]:
        p = self._path_cls(path)
        if not self._fs.exists(p):
            return []
        found = [pattern.match(s.getPath().getName()) for s in self._fs.listStatus(p) if s.isDirectory()]
        return sorted(m.group(1) for m in found if m)

    def _children(self, path: str, pattern: re.Pattern) -> list[int]:
        return sorted(map(int, self._folders(path, pattern)))

    def generations(self, name: str) -> list[int]:
        return self._children(self.table_dir(name), _GEN)

    def months(self, name: str) -> list[str]:
        """The months of a table that is kept by month."""
        return self._folders(self.table_dir(name), _MONTH)

    def exists(self, name: str) -> bool:
        return bool(self.generations(name) or self.months(name))

    def current_dir(self, name: str) -> str:
        gens = self.generations(name)
        if not gens:
            raise FileNotFoundError(f"table {name!r} has no committed generation in {self.root}")
        return f"{self.table_dir(name)}/g={gens[-1]:06d}"

    def segments(self, name: str) -> list[int]:
        if not self.exists(name):
            return []
        return self._children(self.current_dir(name), _SEG)

    # -- reads -----------------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The current generation of a table, all of its segments or months."""
        if months := self.months(name):
            return self.read_months(name, months)
        return self.spark.read.parquet(self.current_dir(name)).drop("segment")

    def read_months(self, name: str, months: list[str]) -> DataFrame:
        """Only the given months; those that the table does not have hold no rows."""
        stored = self.months(name)
        there = [self.current_dir(f"{name}/month={m}") for m in stored if m in set(months)]
        if there:
            return self.spark.read.parquet(*there)
        return self.spark.read.parquet(self.current_dir(f"{name}/month={stored[0]}")).limit(0)

    # -- writes ----------------------------------------------------------------------------
    def _stage(self, name: str, df: DataFrame, segment: int) -> str:
        staging = f"{self.table_dir(name)}/_staging-{uuid.uuid4().hex}"
        df.write.parquet(f"{staging}/segment={segment:06d}", compression=CODEC)
        return staging

    def _rename(self, src: str, dst: str) -> bool:
        dst_path = self._path_cls(dst)
        if self._fs.exists(dst_path):
            return False
        return bool(self._fs.rename(self._path_cls(src), dst_path))

    def overwrite(self, name: str, df: DataFrame) -> str:
        """Publish ``df`` as the table's new generation and return its folder."""
        staging = self._stage(name, df, 0)
        while True:
            gens = self.generations(name)
            target = f"{self.table_dir(name)}/g={(gens[-1] + 1 if gens else 0):06d}"
            if self._rename(staging, target):
                return target

    def replace_months(self, name: str, df: DataFrame, day: str = "date", placed: bool = False) -> list[str]:
        """Replace the months that ``df`` has rows for and leave all others alone.

        Rows that come from :func:`by_month` or from a table kept by month are ``placed``: they are
        written where they are, without another shuffle.
        """
        staging = f"{self.root}/_staging-{uuid.uuid4().hex}"
        rows = df if placed else by_month(df, day)
        foldered = rows.withColumns({"month": month_of(day), "g": F.lit(f"{0:06d}")})
        # Neighbouring bars of a symbol compress well, here and when they are shuffled later.
        order = [c for c in ("symbol", day) if c in df.columns]
        foldered.sortWithinPartitions("month", "g", *order).write.partitionBy("month", "g").parquet(staging, compression=CODEC)
        months = self._folders(staging, _MONTH)
        if not self.exists(name):
            if not months:
                df.write.parquet(f"{staging}/month=none/g={0:06d}")
            self._publish(staging, self.table_dir(name))
            return months
        for month in months:
            new, folder = f"{staging}/month={month}", f"{name}/month={month}"
            if found := self.generations(folder):
                self._publish(f"{new}/g={0:06d}", f"{self.table_dir(folder)}/g={found[-1] + 1:06d}")
            else:
                self._publish(new, self.table_dir(folder))
        return months

    def _publish(self, src: str, dst: str) -> None:
        if not self._rename(src, dst):
            raise RuntimeError(f"another job writes {dst}")

    def append(self, name: str, df: DataFrame, segment: int | None = None) -> int | None:
        """Add ``df`` as one segment of the current generation and return its number.

        With an explicit ``segment`` number the append is idempotent: it returns None and
        writes nothing when that segment is already committed. A table that does not exist
        yet is created with ``df`` as segment 0 (or ``segment``) of its first generation.
        """
        number = 0 if segment is None else segment
        if not self.exists(name):
            staging = self._stage(name, df, number)
            gens = self.generations(name)
            if self._rename(staging, f"{self.table_dir(name)}/g={(gens[-1] + 1 if gens else 0):06d}"):
                return number
        current = self.current_dir(name)
        if segment is not None and segment in self.segments(name):
            return None
        staging = self._stage(name, df, 0)
        while True:
            number = segment if segment is not None else (max(self.segments(name), default=-1) + 1)
            if self._rename(f"{staging}/segment=000000", f"{current}/segment={number:06d}"):
                return number
            if segment is not None:
                return None

    def read_segment(self, name: str, segment: int) -> DataFrame:
        """One committed segment of the current generation."""
        return self.spark.read.parquet(f"{self.current_dir(name)}/segment={segment:06d}")


def run_concurrently(tasks: list[Callable[[], object]], max_workers: int = 8) -> list[object]:
    """Run independent table writes as concurrent Spark jobs and return their results.

    Spark schedules jobs submitted from several threads of one application side by side,
    so writing N small tables costs about as long as the largest one instead of the sum.
    The first failure is raised after all tasks finish.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
    return [f.result() for f in futures]
