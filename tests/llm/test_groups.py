from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.texts import ODD_TEXTS, by_id, documents
from voxlake.llm import frames, jobs, sharding, simhash, url_rules, vectors


def _components(nodes, links):
    label = {n: n for n in nodes}

    def root(n):
        while label[n] != n:
            n = label[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    chain = np.random.default_rng(2).permutation(60).tolist()
    links = [*zip(chain, chain[1:]), *((500, n) for n in range(501, 900)), (1000, 1000), (None, 3)]
    found = frames.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == dict.fromkeys(range(60), 0) | dict.fromkeys(range(500, 900), 500)
    assert frames.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _stated_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, tiny):
    texts = ODD_TEXTS + [r.text for r in jobs.table(spark, tiny, "documents").collect()]
    prints = [_stated_fingerprint(t) for t in texts]
    close = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    expected = _components(range(len(texts)), close)
    found = by_id(simhash.near_duplicates(documents(spark, texts)))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{p:016x}", expected[i]) for i, p in enumerate(prints)}


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("crowded", [1, 8, 1_000])
def test_crowded_signatures_lose_no_link(spark, max_bits, crowded):
    rng = np.random.default_rng(7)
    centre = int(rng.integers(0, 1 << 62))
    values = {centre} | {centre ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(1, 6)))) for _ in range(400)}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = [tuple(r) for r in simhash.fingerprint_links(table, max_bits, crowded).collect()]
    assert set(found) <= set(close)
    assert _components(values, found) == _components(values, close)


def test_vector_links_equal_all_pairs(spark, small, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 7)
    rows = [(r.vec_id, r.embedding) for r in jobs.table(spark, small, "embeddings").collect()]
    base = rows[3][1]
    nan, inf = float("nan"), float("inf")
    rng = np.random.default_rng(1)
    rows += [(10_000 + i, (np.array(base) + rng.normal(0, 0.005, len(base))).tolist()) for i in range(40)]
    rows += [(20_000 + i, base) for i in range(20)] + [(20_100, [2 * x for x in base]), (20_200, [3e37 * x for x in base])]
    rows += [(30_000, None), (30_001, []), (30_002, [0.0] * 64), (30_003, [nan] + base[1:]), (30_004, [inf] + base[1:]),
             (30_005, [None] + base[1:]), (30_006, [1.0, 2.0]), (30_007, [1.0, 2.01])]
    found = by_id(vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), "vec_id")
    full = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([v / np.linalg.norm(v) for _, v in full])
    near = unit @ unit.T >= 0.95
    links = [(full[i][0], full[j][0]) for i, j in zip(*np.nonzero(near)) if i != j] + [(30_006, 30_007), (30_007, 30_006)]
    count, component = Counter(a for a, _ in links), _components([i for i, _ in rows], links)
    assert len(found) == len(rows)
    exact = sum((r.n_links, r.component_id) == (count[i], component[i]) for i, r in found.items())
    assert exact >= 0.99 * len(rows)
    assert sum(r.n_links for r in found.values()) <= len(links)
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert all(found[i].n_links == 0 and found[i].kept for i in range(30_000, 30_006))


def test_a_dense_cluster_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 20)
    monkeypatch.setattr(vectors, "ROWS_PER_TASK", 500)
    rows_of_tasks = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    compare = vectors._compare_tiles

    def counted(table, min_cosine):
        rows_of_tasks[0].add(1)
        rows_of_tasks[1].add(len(table))
        return compare(table, min_cosine)

    monkeypatch.setattr(vectors, "_compare_tiles", counted)
    rng = np.random.default_rng(6)
    rows = [(i, (1 + rng.normal(0, 0.001, 64)).tolist()) for i in range(200)]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert all(r.n_links == 199 and r.component_id == 0 for r in found)
    assert 0 < rows_of_tasks[1].value <= 1_500 * rows_of_tasks[0].value


def test_empty_vectors_and_pages(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    rules = spark.createDataFrame([("com/", "allow")], "rule string, verdict string")
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, small):
    texts = ODD_TEXTS + [r.text for r in jobs.table(spark, small, "documents").collect()] * 2
    rows = by_id(sharding.shard_by_size(documents(spark, texts), 6))
    assert len(rows) == len(texts)
    load, slots, home = Counter(), {}, {}
    for i, r in rows.items():
        assert r.size == len((texts[i] or "").encode()) + 8
        load[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        assert home.setdefault(texts[i] or "", r.shard) == r.shard
    assert set(load) == set(range(6)) and max(load.values()) <= 1.01 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_size(documents(spark, []), 6).count() == 0


def test_slots_are_gapless_over_several_runs(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RUN", 100)
    rows = sharding.numbered(spark.range(2_000).selectExpr("id", "id % 3 AS shard"), "shard", "slot", "id").collect()
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def _judge(url, rules):
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    host_end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:host_end])
    path = rest[host_end:].split("?")[0].split("#")[0]
    fits = [(len(rule), rule, verdict) for rule, verdict in rules if host and
            f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith(rule[len(rule.partition("/")[0]):])]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_verdicts_equal_trying_every_rule(spark, small):
    urls = [r.url for r in jobs.table(spark, small, "pages").collect()]
    urls += [None, "", "no scheme/com/", "http://", "http://com", "http://COM/", "HTTP://WWW.Example.COM/en/x?q=/es/#f", "a://b.net/es/", "a://net?x/es/",
             "x://example.com/en", "x://example.com/en/", "x://badexample.com/en/", "x://a..com/", "x://.com/", "x://example.com:80/en/", "x://É.com/\n/a"]
    extra = [("ththre.example.com/fr/", "block"), ("ththre.example.com/fr/8", "allow"), ("example.org/", "block"), ("org/en/", "allow"), ("b.net", "block")]
    for rules in (jobs.URL_RULES, [*jobs.URL_RULES, *extra], []):
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' AS host", "'y' AS rule")
        found = by_id(url_rules.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")), "page_id")
        assert {i: tuple(r)[1:] for i, r in found.items()} == {i: _judge(u, rules) for i, u in enumerate(urls)}
