"""Dealing documents to shards of nearly equal size."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voxlake.llm.frames import checkpointed

# Parcels per shard that small groups travel in; also the share of a shard from
# which a group counts as large.
PARCELS_PER_SHARD = 500
ROWS_PER_RUN = 100_000
ROW_OVERHEAD = 8


def longest_first(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size: from the largest on, each goes to the shard with
    the least so far, which a heap keeps on top."""
    heap = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        load, shard = heap[0]
        placed[i] = shard
        heapq.heapreplace(heap, (load + sizes[i], shard))
    return placed


def shard_by_size(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Deal all rows of ``docs`` (``doc_id``, ``text``; other columns are not
    read) to ``shards`` shards of nearly equal bytes; equal texts stay together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 8 per row), ``text_crc32``,
    ``shard`` and ``slot`` (gapless from 0 in each shard). NULL is the empty text.

    Groups of equal texts go by size, longest first, to the least-loaded shard.
    Only groups above a small share of a shard are placed one by one, and no
    more of them can exist than shards times ``PARCELS_PER_SHARD``. All smaller groups
    travel in as many parcels, so the heap's input is bounded whatever the
    number of documents, and shards differ by about a parcel. A group larger
    than a shard's share can't be split and has a shard nearly for itself.
    """
    text = F.coalesce("text", F.lit(""))
    rows = checkpointed(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_OVERHEAD).cast("bigint")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("group")))
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    parcels = shards * PARCELS_PER_SHARD
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = groups.where(F.col("bytes") * parcels > total).withColumn("parcel", F.lit(-1))
    parcel = F.pmod(F.xxhash64("group"), F.lit(parcels)).cast("int")
    small = groups.where(F.col("bytes") * parcels <= total).groupBy(parcel.alias("parcel")).agg(F.sum("bytes").alias("bytes"))
    units = (large.select("group", "parcel", "bytes")
             .union(small.select(F.lit(None).cast("binary"), "parcel", "bytes")).orderBy("group", "parcel").collect())
    placed = longest_first([u.bytes for u in units], shards)
    spark = docs.sparkSession
    own = [(bytes(u.group), s) for u, s in zip(units, placed) if u.group is not None]
    shard_of_parcel = dict.fromkeys(range(parcels), 0) | {u.parcel: s for u, s in zip(units, placed) if u.group is None}
    own_shards = spark.createDataFrame(own, "group binary, own_shard int")
    in_parcel = F.element_at(F.lit([shard_of_parcel[p] for p in range(parcels)]), parcel + 1)
    # At most ``parcels`` rows, a fixed number.
    dealt = (rows.join(F.broadcast(own_shards), "group", "left")
             .withColumn("shard", F.coalesce("own_shard", in_parcel).cast("int")))
    return numbered(dealt.select("doc_id", "size", "text_crc32", "shard"), "shard", "slot", "doc_id")


def numbered(rows: DataFrame, key: str, number: str, order: str) -> DataFrame:
    """Add ``number``: gapless from 0 within each ``key``. A key's rows are
    sorted by ``order`` and numbered in runs of bounded length, each starting where the one before
    ends, so that no task sorts all rows of a key."""
    runs = max(1, -(-rows.count() // ROWS_PER_RUN))
    rows = checkpointed(rows.withColumn("run", F.floor(F.rand(0) * runs)))
    before = Window.partitionBy(key).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(key, "run").agg(F.count("*").alias("n"))
              .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    place = F.row_number().over(Window.partitionBy(key, "run").orderBy(order))
    return (rows.withColumn("place", place).join(starts, [key, "run"])
            .withColumn(number, F.col("start") + F.col("place") - 1).drop("run", "start", "place"))
