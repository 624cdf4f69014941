import hashlib
import math

import numpy as np
import pytest

from voxlake.llm import clustering, jobs


def _stated(rows, clusters, rounds, dimensions=64):
    """The same clusters by comparing every vector with every centroid."""
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = np.array([v for _, v in order[:clusters]])
    vectors = np.array([v for _, v in kept])
    for turn in range(rounds + 1):
        distance = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([vectors[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    return sorted(zip([i for i, _ in kept], cluster.tolist(), distance.min(axis=1).tolist())), centroids.tolist()


def _table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 3) for i, v in rows], "vec_id long, embedding array<float>, vector string, cluster int")


def test_clusters_equal_comparing_everything(spark, small):
    rows = [(r.vec_id, r.embedding) for r in jobs.table(spark, small, "embeddings").collect()]
    base, nan, inf = rows[3][1], float("nan"), float("inf")
    rows += [(1_000 + i, base) for i in range(50)] + [rows[5]] * 3
    rows += [(2_000, None), (2_001, []), (2_002, [0.0] * 64), (2_003, [nan] + base[1:]), (2_004, [-inf] + base[1:]),
             (2_005, [None] + base[1:]), (2_006, [1.0, 2.0]), (2_007, [40.0] * 64), (2_008, [-1000.5] + base[1:])]
    for clusters, rounds in ((16, 3), (1, 1), (5, 0)):
        found, centroids = clustering.cluster_vectors(_table(spark, rows), clusters, rounds)
        assert (sorted(map(tuple, found.collect())), centroids.tolist()) == _stated(rows, clusters, rounds)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5] * 64), (2, [0.5] * 64), (3, [-0.25] * 64)]])
def test_fewer_vectors_than_clusters(spark, rows):
    found, centroids = clustering.cluster_vectors(_table(spark, rows))
    expected = _stated(rows, 16, 3) if len(rows) > 1 else ([], [])
    assert (sorted(map(tuple, found.collect())), centroids.tolist()) == expected


def test_intervals_hold_the_distance_and_spare_most_vectors():
    rng = np.random.default_rng(5)
    centroids = rng.normal(0, 40, (6, 64)).astype(np.int64)
    vectors = (centroids[rng.integers(0, 6, 3_000)] + rng.normal(0, 8, (3_000, 64))).astype(np.int64)
    vectors[0, 0] = 10**6
    grid = clustering.grid_of(vectors[1:500])
    cells = grid.cells(vectors)
    assert cells.max() == clustering.CELLS and (cells[1:] < clustering.CELLS).all()
    low, high = (sum(table[d][cells[:, d]] for d in range(64)) for table in grid.bounds(centroids))
    exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (low <= exact).all() and (exact <= high).all()
    assert ((low <= high.min(axis=1, keepdims=True)).sum(axis=1) == 1).mean() > 0.9
