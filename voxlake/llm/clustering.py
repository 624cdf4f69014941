"""Clusters of embedding vectors, found with compressed vectors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxlake.llm.frames import checkpointed

# Cells per component: 6 bits.
CELLS = 64
# Vectors that the cells' borders are taken from. They bound the work saved, not the result.
GRID_SAMPLE = 2_000
# Larger components count as this, so that squared distances stay whole numbers of 64 bits.
LARGEST = 1 << 27


class Grid(NamedTuple):
    """Borders of each component's cells: cell i goes from ``borders[i]`` up to,
    and without, ``borders[i + 1]``. Shape: dimensions x (CELLS + 1)."""
    borders: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of every component; ``CELLS`` marks one outside the grid."""
        found = np.empty(vectors.shape, dtype=np.uint8)
        for d, borders in enumerate(self.borders):
            at = np.searchsorted(borders, vectors[:, d], side="right") - 1
            found[:, d] = np.where(at < 0, CELLS, at)
        return found

    def bounds(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables (dimension, cell, centroid) of the least and the greatest
        squared difference between a component in the cell and the centroid's."""
        low, high = self.borders[:, :-1, None], self.borders[:, 1:, None] - 1
        at = centroids.T[:, None, :]
        least = np.maximum(np.maximum(low - at, at - high), 0) ** 2
        greatest = np.maximum(np.abs(low - at), np.abs(high - at)) ** 2
        # Nothing is known of components outside the grid.
        outside = np.zeros_like(least[:, :1]), np.full_like(greatest[:, :1], 4 * LARGEST ** 2)
        return np.concatenate([least, outside[0]], axis=1), np.concatenate([greatest, outside[1]], axis=1)


def grid_of(sample: np.ndarray) -> Grid:
    """Equally wide cells from the least to the greatest component of ``sample``,
    and a wide one on either side."""
    low, high = sample.min(axis=0), sample.max(axis=0) + 1
    inner = np.floor(np.linspace(low, high, CELLS - 1, axis=1)).astype(np.int64)
    margin = (high - low)[:, None]
    return Grid(np.concatenate([low[:, None] - margin, inner, high[:, None] + margin], axis=1))


def nearest(vectors: np.ndarray, cells: np.ndarray, centroids: np.ndarray, bounds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The nearest centroid of each vector, the first of several.

    The cells give an interval for the distance to each centroid. Only centroids
    whose interval reaches below all others' upper ends can be the nearest, and only
    for vectors with several of those are the components themselves read.
    """
    low, high = np.zeros((2, len(vectors), len(centroids)), dtype=np.int64)
    for d, (least, greatest) in enumerate(zip(*bounds)):
        low += least[cells[:, d]]
        high += greatest[cells[:, d]]
    possible = low <= high.min(axis=1, keepdims=True)
    found = possible.argmax(axis=1)
    unsure = possible.sum(axis=1) > 1
    distance = np.full((len(vectors), len(centroids)), np.iinfo(np.int64).max)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, c] & unsure)
        distance[rows, c] = ((vectors[rows] - centroid) ** 2).sum(axis=1)
    return np.where(unsure, distance.argmin(axis=1), found)


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: components times ``scale``, rounded down. Leaves
    out vectors of other lengths and those with NULL or non-finite components."""
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    return vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("vector"))


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Lloyd's algorithm over the whole-number vectors of ``vectors`` (``vec_id``,
    ``embedding``; other columns are not read), see ``whole_vectors``.

    Returns (``vec_id``, ``cluster``, ``distance``) of every usable vector, and the centroids.
    Centroids start as the vectors whose ids come first by SHA-256 of
    ``seed:vec_id``. Each round assigns all vectors and moves every centroid
    to the mean of its vectors, rounded down; one without vectors stays. Distances are squared.
    Of equally near centroids the first wins. Repeated rows count each. With
    fewer vectors than ``clusters`` there are as many centroids as vectors.

    Vectors are stored beside their cells, a byte a component. A task goes through its
    vectors batch by batch and returns one sum per cluster, so that a
    round moves no vectors, whatever the size of a cluster.
    """
    whole = whole_vectors(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = np.array([r.vector for r in whole.orderBy(order, "vector").limit(max(clusters, GRID_SAMPLE)).collect()],
                     dtype=np.int64).reshape(-1, dimensions)
    centroids = first[:clusters]
    if not len(first):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    grid = grid_of(first)
    stored = checkpointed(whole.withColumn("cells", _cells("vector", grid)))
    for _ in range(rounds):
        centroids = _moved(stored, centroids, grid)
    return stored.select("vec_id", _assigned("vector", "cells", centroids, grid).alias("found")).select("vec_id", "found.*"), centroids


def _cells(vector: Column | str, grid: Grid) -> Column:
    @F.arrow_udf("binary")
    def compressed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([row.tobytes() for row in grid.cells(_matrix(batch, len(grid.borders)))], pa.binary())

    return compressed(vector)


def _from_cells(cells: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(cells.to_pylist()), dtype=np.uint8).reshape(-1, dimensions)


def _moved(stored: DataFrame, centroids: np.ndarray, grid: Grid) -> np.ndarray:
    dimensions = len(grid.borders)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = grid.bounds(centroids)
        total, count = np.zeros(centroids.shape, dtype=np.int64), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch["vector"], dimensions)
            cluster = nearest(vectors, _from_cells(batch["cells"], dimensions), centroids, bounds)
            count += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                total[c] += vectors[cluster == c].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(len(centroids)), pa.int32()), "n": count, "total": total.tolist()})

    parts = stored.select("vector", "cells").mapInArrow(sums, "cluster int, n bigint, total array<bigint>").where("n > 0")
    added = (parts.select("cluster", "n", F.posexplode("total").alias("d", "total")).groupBy("cluster", "d")
             .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
    moved = centroids.copy()
    for r in added:
        moved[r.cluster, r.d] = r.total // r.n
    return moved


def _assigned(vector: Column | str, cells: Column | str, centroids: np.ndarray, grid: Grid) -> Column:
    @F.arrow_udf("struct<cluster:int,distance:bigint>")
    def assign(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        bounds = grid.bounds(centroids)
        for vector, cells in batches:
            vectors = _matrix(vector, len(grid.borders))
            cluster = nearest(vectors, _from_cells(cells, len(grid.borders)), centroids, bounds)
            distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    return assign(vector, cells)
