"""Influence in forums against solving the equations directly, on made-up comments."""

import random
from collections import Counter

import numpy as np
import pytest

from voxlake.operators.influence import comments_between, influential_posters
from voxlake.plans import forum_jobs
from voxlake.plans.common import written


def _solved(counts):
    """Scores of one forum from {(writer, poster): comments}."""
    people = sorted({p for pair in counts for p in pair})
    n, place = len(people), {p: i for i, p in enumerate(people)}
    follow = np.zeros((n, n))
    for (writer, poster), c in counts.items():
        follow[place[poster], place[writer]] = c
    silent = follow.sum(axis=0) == 0
    follow[:, silent] = 1
    follow /= follow.sum(axis=0)
    return dict(zip(people, np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))))


def test_scores_solve_the_equations(spark):
    rng = random.Random(2)
    names = ["ann", "Ann", "bo", "cy", "di", "ed", "", "Unknown", None]
    topics = [(f"u{i}", "12"[i % 2], rng.choice(names)) for i in range(16)] + [("pair1", "3", "x"), ("pair2", "3", "y")]
    comments = [(rng.choice(topics[:16])[0], rng.choice([*names, "fay", "gus"])) for _ in range(90)]
    comments += [("pair1", "y"), ("pair2", "x"), ("pair2", "x"), ("gone", "x")]
    counts = {"1": Counter(), "2": Counter(), "3": Counter()}
    for url, writer in comments:
        for _, app, poster in [t for t in topics if t[0] == url]:
            if writer != poster and not {writer, poster} & {"", "Unknown", None}:
                counts[app][writer, poster] += 1
    between = comments_between(spark.createDataFrame(comments, "url string, author string"),
                               spark.createDataFrame(topics, "url string, app_id string, author string"))
    found = influential_posters(between, lambda df, name: written(spark, df, name)).collect()
    expected = {(app, p): s for app, pairs in counts.items() for p, s in _solved(pairs).items()}
    assert {(r.app_id, r.author): r.score for r in found} == pytest.approx(expected, rel=1e-8)
    for r in found:
        pairs = counts[r.app_id].items()
        assert r.comments_received == sum(c for (_, poster), c in pairs if poster == r.author)
        assert r.comments_written == sum(c for (writer, _), c in pairs if writer == r.author)


def test_a_forum_without_comments_has_no_ranks(spark):
    between = spark.createDataFrame([], "app_id string, writer string, poster string, comments long")
    assert influential_posters(between, lambda df, name: written(spark, df, name)).collect() == []


def test_scores_of_a_forum_add_up(spark, small):
    rows = forum_jobs.influential_posters(spark, small).collect()
    totals = Counter()
    for r in rows:
        totals[r.app_id] += r.score
    assert rows and all(abs(t - 1) < 1e-9 for t in totals.values())
