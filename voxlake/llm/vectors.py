"""Near-duplicate embedding vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxlake.llm.frames import checkpointed, connected_components

# Each table concatenates PROJECTIONS hashes of bucket width WIDTH (unit vectors
# are at most 2 apart). A pair at cosine 0.95 meets in one of the tables with a
# probability of 0.995, at 0.97 with 0.9997.
TABLES = 24
PROJECTIONS = 12
WIDTH = 2.0
SEED = 20_250
# Most vectors on each side of one comparison; larger buckets are cut into tiles.
TILE = 1_000
ROWS_PER_TASK = 5_000


def _bucket_keys(unit: np.ndarray) -> np.ndarray:
    """p-stable hashing: floor((a . v + b) / width) for Gaussian a, per table the
    combination of its projections as one 32-bit number."""
    draw = np.random.default_rng((SEED, unit.shape[1]))
    directions = draw.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    shifts = draw.uniform(0, WIDTH, TABLES * PROJECTIONS)
    factors = draw.integers(1, 1 << 62, (TABLES, PROJECTIONS)) * 2 + 1
    steps = np.floor((unit @ directions + shifts) / WIDTH).astype(np.int64).reshape(-1, TABLES, PROJECTIONS)
    return ((steps * factors).sum(axis=2) >> 32).astype(np.int32)


def bucket_keys(vector: Column | str) -> Column:
    """The vector's bucket in each of the ``TABLES`` hash tables. It must be
    finite and not zero."""
    @F.arrow_udf("array<int>")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            keys: list = [None] * len(batch)
            sizes = batch.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                found = _bucket_keys(_unit(batch.take(pa.array(at))))
                for i, row in zip(at.tolist(), found.tolist()):
                    keys[i] = row
            yield pa.array(keys, pa.list_(pa.int32()))

    return hashed(vector)


def _unit(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaled first, so that squares neither overflow nor vanish.
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``; other columns are not
    read): ``n_links``, the other rows whose cosine with it was found to be at
    least ``min_cosine``; ``component_id``, the smallest ``vec_id`` that links
    reach; ``kept``, whether that is its own.

    Vectors that are NULL, empty or zero, or hold NULL or non-finite components link
    with nothing, and neither do vectors of different lengths. Equal vectors are
    compared once and counted as often as they occur.

    Vectors that share a bucket in any table are compared exactly. A task
    compares whole buckets and returns, for each vector, the number of its links
    and the smallest vector connected to it there, never pairs. A pair that meets
    in several tables counts in the first. Buckets over ``TILE`` vectors are cut
    into blocks, and each two blocks meet in a task of their own.
    """
    usable = (F.col("embedding").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select("vec_id", "embedding").where(F.coalesce(usable, F.lit(False)))
    distinct = checkpointed(rows.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                            .where("first_id IS NOT NULL").withColumn("keys", bucket_keys("embedding")))
    counted = checkpointed(_links_by_bucket(distinct, min_cosine))
    linked = connected_components(counted.select(F.col("first_id").alias("a"), F.col("lowest").alias("b")))
    links = counted.groupBy("first_id").agg(F.sum("n_links").alias("n_links"))
    classes = checkpointed(distinct.join(links, "first_id", "left").join(linked, F.col("first_id") == F.col("node"), "left")
                           .select("embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                   F.coalesce("component", "first_id").alias("component_id")))
    unusable = vectors.select("vec_id", "embedding").where(~F.coalesce(usable, F.lit(False)))
    return (rows.join(classes, "embedding", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                                                   F.coalesce("component_id", "vec_id").alias("component_id"))
            .union(unusable.select("vec_id", F.lit(0).cast("bigint"), "vec_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _links_by_bucket(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """(``first_id``, ``n_links``, ``lowest``) for each vector with a link in a bucket."""
    dimensions = F.size("embedding").alias("dimensions")
    members = distinct.select("first_id", dimensions, F.posexplode("keys").alias("bucket_table", "bucket"))
    bucket = ["dimensions", "bucket_table", "bucket"]
    sizes = checkpointed(members.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
                         .withColumn("blocks", F.ceil(F.col("n") / TILE).cast("int")))
    block = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int").alias("block")
    tiles = (members.join(sizes.drop("n"), bucket).select("first_id", *bucket, "blocks", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("tile", F.array("dimensions", "bucket_table", "bucket", F.least("block", "other"), F.greatest("block", "other"))))
    # Every vector is compared once for each block of its bucket.
    tasks = max(1, (sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0) // ROWS_PER_TASK)
    compared = (tiles.select("first_id", "tile", "block", F.pmod(F.xxhash64("tile"), F.lit(tasks)).alias("task"))
                .join(distinct, "first_id"))

    def compare(table: pa.Table) -> pa.Table:
        return _compare_tiles(table, min_cosine)

    return compared.groupBy("task").applyInArrow(compare, "first_id bigint, n_links bigint, lowest bigint")


def _compare_tiles(table: pa.Table, min_cosine: float) -> pa.Table:
    table = table.combine_chunks()
    tiles = np.array(table["tile"].combine_chunks().flatten()).reshape(-1, 5)
    order = np.lexsort(tiles.T)
    tiles = tiles[order]
    cuts = [0, *(np.flatnonzero((tiles[1:] != tiles[:-1]).any(axis=1)) + 1).tolist(), len(tiles)]
    ids, copies, blocks = (table[c].to_numpy()[order] for c in ("first_id", "copies", "block"))
    keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(-1, TABLES)[order]
    vectors = table["embedding"].combine_chunks()
    found = []
    for a, b in zip(cuts, cuts[1:]):
        if b - a < 2:
            continue
        unit = _unit(vectors.take(pa.array(order[a:b])))
        near = unit @ unit.T >= min_cosine
        np.fill_diagonal(near, False)
        _, in_table, _, low, high = tiles[a]
        if low != high:
            near &= blocks[a:b, None] != blocks[None, a:b]
        one, two = np.nonzero(near)
        if not len(one):
            continue
        own, k = ids[a:b], keys[a:b, :in_table]
        new = np.concatenate([~(k[i] == k[j]).any(axis=1) for i, j in
                              ((one[s:s + 100_000], two[s:s + 100_000]) for s in range(0, len(one), 100_000))])
        n_links = np.bincount(one, np.where(new, copies[a:b][two], 0), minlength=b - a).astype(np.int64)
        lowest, before = own.copy(), None
        while before is None or (lowest != before).any():
            before = lowest.copy()
            np.minimum.at(lowest, one, before[two])
        linked = near.any(axis=1)
        found.append((own[linked], n_links[linked], lowest[linked]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], dtype=np.int64)] * 3
    return pa.table(dict(zip(("first_id", "n_links", "lowest"), columns)))
