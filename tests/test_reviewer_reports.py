"""Scores over time, sessions, phrases and distinct reviewers against plain Python, on made-up reviews."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np

from tests.brute_reviews import percent
from voxlake.operators import phrases, review_insights as I, reviewers
from voxlake.operators.score_phases import best_division, score_phases

VERSIONS = "recommendationid string, app_id string, author string, timestamp timestamp, recommended boolean, content string"
START = dt.datetime(2025, 1, 1)


def _versions(spark, rows):
    return spark.createDataFrame(rows, VERSIONS)


def _some(n, seed=1, seconds=20 * 86_400):
    rng = random.Random(seed)
    return [(f"r{i}", rng.choice("112"), rng.choice(["a", "b", "c", "Unknown", None]),
             START + dt.timedelta(seconds=rng.randrange(0, seconds, 1_800)), rng.random() < 0.6, None) for i in range(n)]


def test_score_when_written_counts_strictly_earlier_reviews(spark):
    rows = _some(400)
    found = {r.recommendationid: r for r in I.score_when_written(_versions(spark, rows)).collect()}
    assert len(found) == len(rows)
    for rid, app, _, at, verdict, _ in rows:
        before = [r for r in rows if r[1] == app and r[3] < at]
        positive = sum(r[4] for r in before)
        got = found[rid]
        assert (got.app_id, got.timestamp, got.recommended) == (app, at, verdict)
        assert (got.earlier_reviews, got.earlier_recommended) == (len(before), positive)
        assert got.score_before == (percent(positive, len(before)) if before else None)
    assert any(r.earlier_reviews == 0 and r.score_before is None for r in found.values())


def test_alerts_are_unbroken_runs(spark):
    days = [(a, START.date() + dt.timedelta(days=d), 9, n, b, s) for a, d, n, b, s in [
        ("1", 0, 5, 1, True), ("1", 1, 6, 6, True), ("1", 2, 1, 12, False), ("1", 3, 7, 13, True), ("1", 5, 8, 20, True), ("2", 1, 5, 0, True)]]
    surges = spark.createDataFrame(days, "app_id string, date date, reviews long, negative long, negative_before long, surge boolean")
    found = sorted((r.app_id, r.first_day.day, r.last_day.day, r.negative, r.negative_before) for r in I.surge_alerts(surges).collect())
    assert found == [("1", 1, 2, 11, 1), ("1", 4, 4, 7, 13), ("1", 6, 6, 8, 20), ("2", 2, 2, 5, 0)]


def _total(n, k, starts):
    cost = 2 * math.log(sum(n)) * (len(starts) - 1)
    for a, b in itertools.pairwise([*starts, len(n)]):
        size, positive = sum(n[a:b]), sum(k[a:b])
        cost -= sum(x * math.log(x / size) for x in (positive, size - positive) if x)
    return cost


def test_phases_equal_trying_every_division():
    rng = random.Random(4)
    for _ in range(60):
        n = [rng.randint(1, 12) for _ in range(rng.randint(1, 9))]
        k = [rng.choice([0, x, rng.randint(0, x)]) for x in n]
        every = [[0, *c] for size in range(len(n)) for c in itertools.combinations(range(1, len(n)), size)]
        least = min(_total(n, k, s) for s in every)
        expected = min((s for s in every if _total(n, k, s) <= least + 1e-6), key=lambda s: (len(s), s))
        assert best_division(np.array(n), np.array(k)) == expected


def test_a_lasting_drop_starts_a_phase(spark):
    rows = [(f"{app}{day}-{i}", app, "a", START + dt.timedelta(days=day, minutes=i), i < (8 if day < 30 or app == "flat" else 2), None)
            for app in ("drop", "flat") for day in range(60) for i in range(10)]
    found = sorted((r.app_id, r.first_day, r.reviews, r.recommended, r.recommend_percent) for r in score_phases(_versions(spark, rows)).collect())
    first = START.date()
    assert found == [("drop", first, 300, 240, 80.0), ("drop", first + dt.timedelta(days=30), 300, 60, 20.0), ("flat", first, 600, 480, 80.0)]


def test_sessions_end_after_half_an_hour(spark):
    at = [0, 1_800, 3_600, 5_401, 90_000]
    rows = [(f"r{i}", "12"[i % 2], "a", START + dt.timedelta(seconds=s), i != 1, None) for i, s in enumerate(at)]
    rows += [("x", "1", None, START, True, None), ("y", "1", "Unknown", START, True, None)]
    found = reviewers.reviewer_sessions(_versions(spark, rows)).orderBy("started").collect()
    assert [((r.started - START).total_seconds(), (r.ended - START).total_seconds(), r.reviews, r.products, r.recommended) for r in found] == [
        (0, 3_600, 3, 2, 2), (5_401, 5_401, 1, 1, 1), (90_000, 90_000, 1, 1, 1)]
    rows = _some(500, seed=2)
    assert sum(r.reviews for r in reviewers.reviewer_sessions(_versions(spark, rows)).collect()) == sum(r[2] not in (None, "Unknown") for r in rows)


def test_reviewers_of_any_period_come_from_sketches(spark):
    rng = random.Random(5)
    rows = [(f"r{i}", "1", f"u{rng.randrange(6_000)}", START + dt.timedelta(days=rng.randrange(40)), True, None) for i in range(9_000)]
    rows += [("n", "2", None, START, True, None), ("m", "2", "Unknown", START, True, None)]
    first = START.date()
    periods = [(first, first + dt.timedelta(days=29)), (first + dt.timedelta(days=10), first + dt.timedelta(days=39)), (first, first)]
    parts = [_versions(spark, rows[:4_000]), _versions(spark, rows[4_000:])]
    sketches = reviewers.add_reviews(reviewers.daily_reviewer_sketches(parts[0]), parts[1])
    found = {(r.first_day, r.last_day, r.app_id): r for r in reviewers.reviewers_of_periods(sketches, periods).collect()}
    assert len(found) == 5
    for (a, b, app), r in found.items():
        own = [x for x in rows if x[1] == app and a <= x[3].date() <= b]
        exact = len({x[2] for x in own} - {None})
        assert r.reviews == len(own) and abs(r.reviewers - exact) <= max(1, 0.05 * exact)


def _stated_phrases(rows):
    pairs, held = defaultdict(Counter), Counter()
    for _, app, _, _, _, text in rows:
        words = (text or "").lower().split()
        own = [(a, b) for a, b in itertools.pairwise(words) if len(a) > 2 and len(b) > 2]
        pairs[app].update(own)
        held.update((app, *p) for p in set(own))
    for app, count in pairs.items():
        n, first, second = count.total(), Counter(), Counter()
        for (a, b), c in count.items():
            first[a] += c
            second[b] += c
        found = []
        for (a, b), c in count.items():
            r, s = first[a], second[b]
            if held[app, a, b] > 1 and c * n > r * s:
                cells = [(c, r * s / n), (r - c, r * (n - s) / n), (s - c, (n - r) * s / n), (n - r - s + c, (n - r) * (n - s) / n)]
                found.append((-round(2 * sum(o * math.log(o / e) for o, e in cells if o), 6), -c, a, b))
        yield from ((app, rank, a, b, -c, -score) for rank, (score, c, a, b) in enumerate(sorted(found)[:20], 1))


def test_phrases_equal_counting_every_pair(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["battle royale", "battle", "royale", "Very good", "a", "story mode", "mode", "early  access", "to", "the end."])
                      for _ in range(rng.randint(0, 12))) for _ in range(120)]
    rows = [(f"r{i}", rng.choice("12"), "a", START, True, t) for i, t in enumerate([*texts, None, "only once here"])]
    found = sorted(tuple(r) for r in phrases.top_phrases(phrases.word_pairs(_versions(spark, rows))).collect())
    expected = sorted(_stated_phrases(rows))
    assert [r[:5] for r in found] == [r[:5] for r in expected] and len(found) > 10
    assert all(abs(a[5] - b[5]) < 2e-6 for a, b in zip(found, expected))


def test_products_reviewed_together_equal_counting_by_hand(spark):
    """Made-up reviews: authors with one to all products, repeated pairs, and people without a name."""
    rng = random.Random(8)
    products = [str(i) for i in range(15)]
    rows = [(f"{a}-{i}", app, a, START, True, None) for a in ["x", "y", "z", "Unknown", None, *map(str, range(40))]
            for i, app in enumerate(products if a in ("x", "Unknown", None) else rng.choices(products[:13], k=rng.randint(1, 6)))]
    people = defaultdict(set)
    for _, app, author, *_ in rows:
        if author not in (None, "Unknown"):
            people[app].add(author)
    expected = []
    for app in products:
        common = sorted((-len(people[app] & people[o]), len(people[o]), o) for o in products if o != app and people[app] & people[o])
        expected += [(app, i, o, -n, len(people[app]), size) for i, (n, size, o) in enumerate(common[:10], 1)]
    reviewed = reviewers.reviewed_products(_versions(spark, rows)).cache()
    for part in (1_000, 4, 1):
        found = reviewers.products_reviewed_together(reviewed, products_per_part=part).collect()
        assert sorted(map(tuple, found)) == sorted(expected)
