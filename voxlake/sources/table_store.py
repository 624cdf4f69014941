"""Folders of numbered table versions, for upserts without a table format.

A table is a folder ``<root>/v=<n>`` per committed version; readers take the
newest version that finished writing (it has a ``_SUCCESS`` marker). An
upsert reads the current version, merges the new rows and commits the result
as the next version, so readers never see a half-written table and a failed
write leaves the previous version in place. Writing a given version number
again replaces only that version, which makes a replayed streaming
micro-batch idempotent.

``BatchLog`` is the append-only form used by streaming state: each
micro-batch writes only its own partitions.

Listing goes through Hadoop's FileSystem API, so any shared store Spark can
write to works (HDFS, object stores, a shared mount).
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


class VersionedTable:
    """A table stored as numbered, immutable versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = list(partition_by)

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        fs, root, jvm = _fs_and_path(self.spark, self.root)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    out.append(int(name[2:]))
        return sorted(out)

    def path_of(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def current_version(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.path_of(version))

    def read_before(self, version: int) -> DataFrame | None:
        """The newest committed version older than ``version`` (None if none)."""
        older = [v for v in self.versions() if v < version]
        return self.read(older[-1]) if older else None

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: the next number) and return it."""
        if version is None:
            current = self.current_version()
            version = 1 if current is None else current + 1
        writer = df.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.path_of(version))
        return version

    def upsert(self, updates: DataFrame,
               merge: Callable[[DataFrame | None, DataFrame], DataFrame],
               version: int | None = None) -> int:
        """Commit ``merge(current, updates)`` as the next version.

        When ``version`` is given and already committed, the merge starts from
        the version before it, so replaying the same batch gives the same table.
        """
        base_version = None
        for v in self.versions():
            if version is None or v < version:
                base_version = v
        base = self.read(base_version) if base_version is not None else None
        return self.commit(merge(base, updates), version)


def grouped_for_write(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with equal ``columns`` brought together, so that not every task
    writes a file for every partition. Large groups are split over tasks."""
    return df.hint("rebalance", *[F.col(c) for c in columns])


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet (optionally partitioned) to a new folder and
    return the path; an existing folder is refused, never replaced."""
    if partition_by:
        df = grouped_for_write(df, partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def default_buckets(spark: SparkSession) -> int:
    """Key buckets of a state log: the session's parallelism, within 4..1024."""
    return max(4, min(1024, spark.sparkContext.defaultParallelism))


class BatchLog:
    """An append-only table partitioned by key bucket and batch number.

    Batch ``n`` writes only partitions ``batch=n`` (dynamic partition
    overwrite), so replaying a batch replaces exactly what it wrote before
    and no batch ever rewrites another batch's files: the cost of a write is
    the size of the batch, not of the table. Readers may restrict to the
    buckets of given keys (partition pruning) and to batches up to a number.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self._wanted = buckets or default_buckets(spark)

    @functools.cached_property
    def buckets(self) -> int:
        """The bucket count of all logs beside this one. It is saved as the name
        of a folder when the first of them is used and holds from then on,
        whatever later sessions ask for: their keys must be found again."""
        parent = self.root.rpartition("/")[0]
        fs, pattern, jvm = _fs_and_path(self.spark, f"{parent}/_buckets-*")
        saved = [int(f.getPath().getName().rpartition("-")[2]) for f in fs.globStatus(pattern) or ()]
        if not saved:
            fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{parent}/_buckets-{self._wanted}"))
        return min(saved, default=self._wanted)

    def bucket_of(self, key_col: Column) -> Column:
        return F.pmod(F.xxhash64(key_col), F.lit(self.buckets))

    def exists(self) -> bool:
        fs, path, _ = _fs_and_path(self.spark, self.root)
        return fs.exists(path)

    def write(self, df: DataFrame, batch: int) -> None:
        out = df.withColumn("bucket", self.bucket_of(F.col(self.key))).withColumn(
            "batch", F.lit(batch))
        # A batch without rows leaves no file to read the columns from.
        out.limit(0).write.mode("ignore").parquet(f"{self.root}/_schema")
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "batch").parquet(self.root))

    def key_set(self, keys: DataFrame) -> "KeySet":
        """The distinct ``keys`` and the buckets that hold them, found in one small job."""
        distinct = keys.select(self.key).distinct()
        used = distinct.select(self.bucket_of(F.col(self.key)).alias("b")).distinct().collect()
        return KeySet(distinct, sorted(r["b"] for r in used))

    def read(self, upto: int | None = None, keys: "KeySet | None" = None) -> DataFrame | None:
        """Rows of batches up to ``upto``; with ``keys`` only the rows of
        those keys, reading only their buckets."""
        if not self.exists():
            return None
        schema = self.spark.read.parquet(f"{self.root}/_schema").schema
        df = self.spark.read.schema(schema).parquet(self.root)
        if upto is not None:
            df = df.where(F.col("batch") <= upto)
        if keys is not None:
            df = (df.where(F.col("bucket").isin(keys.buckets))
                  .join(keys.frame, self.key, "left_semi"))
        return df


class KeySet:
    """Distinct keys (a DataFrame of one column) and their buckets."""

    def __init__(self, frame: DataFrame, buckets: list[int]):
        self.frame = frame
        self.buckets = buckets
