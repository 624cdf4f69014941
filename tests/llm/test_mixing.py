from collections import Counter

import numpy as np

from tests.llm.texts import ODD_TEXTS
from voxlake.llm import jobs, mixing


def _docs(spark, rows):
    """``size`` and ``copies`` are extra columns with clashing names."""
    return spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, source string, size int, copies string")


def test_targets_share_what_a_full_source_leaves():
    assert mixing.mix_targets([100, 100], [1, 1], 200, 3) == [100, 100]
    # The first may hold 30; the other 170 go 2 to 1.
    assert mixing.mix_targets([10, 100, 90], [5, 2, 1], 200, 3) == [30, 170 * 2 / 3, 170 / 3]
    # Sharing again fills the second as well.
    assert mixing.mix_targets([10, 30, 160], [5, 2, 1], 200, 3) == [30, 90, 80]
    assert mixing.mix_targets([0, 5], [1, 0], 5, 3) == [0, 0] and mixing.mix_targets([], [], 0, 3) == []


def test_mix_meets_its_targets(spark, small, monkeypatch):
    monkeypatch.setattr(mixing, "DOCS_PER_BLOCK", 40)
    texts = [r.text for r in jobs.table(spark, small, "documents").collect()]
    rng = np.random.default_rng(3)
    rows = [(i, t, ["a", "b", "c", None][int(k)]) for i, (t, k) in enumerate(zip(texts * 2, rng.choice(4, 2 * len(texts), p=[.1, .4, .3, .2])))]
    rows += [(10_000 + i, t, "odd") for i, t in enumerate(ODD_TEXTS)] + [rows[0]] * 5 + [(None, "of no id", "b"), (20_000, "left out", "unknown")]
    weights = {"a": 15, "b": 2, "c": 1, None: 5, "odd": 2}
    mix = mixing.mix_documents(_docs(spark, rows), weights, words_per_shard=40_000)
    found = mix.collect()
    assert Counter((r.doc_id, r.text, r.source) for r in found) == Counter(rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        assert r.size == len((r.text or "").encode().split()) and len(r.copies) <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * len(r.copies)
        targets[r.source] = r.target
    assert all(r.source_size == sizes[r.source] for r in found)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    assert [targets[s] for s in names] == mixing.mix_targets([sizes[s] for s in names], [weights.get(s, 0) for s in names], sum(sizes.values()), 3)
    assert taken["unknown"] == 0 and taken["a"] == 3 * sizes["a"]
    # Documents have up to 20,000 words here, yet a source misses its target by few.
    assert all(0 <= targets[s] - taken[s] < 100 for s in ("a", "b", "c", None))
    again = mixing.mix_documents(_docs(spark, rows[::-1]).repartition(5), weights, words_per_shard=40_000).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))

    shards = mixing.mixed_shards(mix)
    laid_out = shards.collect()
    assert Counter(r.doc_id for r in laid_out) == Counter({i: n for i, n in Counter(r.doc_id for r in found for _ in r.copies).items() if n})
    for part in shards.rdd.glom().map(lambda rows: [(r.shard, r.position) for r in rows]).collect():
        assert part == sorted(part)


def test_shards_get_equal_disjoint_random_parts():
    quotas = [500, 300, 7, 0, 193]
    tree = mixing.SplittingTree(quotas, 8, seed=4)
    source = np.repeat(np.arange(5), quotas)
    place = np.concatenate([np.arange(q) for q in quotas])
    shard = tree.shard_of(source, place)
    assert np.bincount(shard).tolist() == [125] * 8
    for s in range(5):
        assert (np.diff(shard[source == s]) >= 0).all()
    share = np.array([np.bincount(source[shard == k], minlength=5)[0] for k in range(8)])
    assert share.std() > 0 and abs(share - 62.5).max() < 25
    backwards = mixing.SplittingTree(quotas, 8, seed=4).shard_of(source[::-1], place[::-1])
    assert (backwards[::-1] == shard).all()
    assert np.bincount(mixing.SplittingTree([10, 1], 3, 0).shard_of(np.repeat([0, 1], [10, 1]), np.array([*range(10), 0]))).max() == 4


def test_mix_of_nothing(spark):
    assert mixing.mix_documents(_docs(spark, []), {"a": 1}).count() == 0
    empty = mixing.mix_documents(_docs(spark, [(1, None, "a"), (2, "", None)]), {"a": 1, None: 2}).collect()
    assert [(r.size, r.target) for r in empty] == [(0, 0.0)] * 2
