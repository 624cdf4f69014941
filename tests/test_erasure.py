"""Erasing reviewers from made-up pages, and from the landed ones."""

import json
from datetime import datetime

import pytest

from voxlake.operators.erasure import changed_pages, erase_reviewers
from voxlake.operators.review_pages import normalized_reviews
from voxlake.sources.tables import REVIEW_PAGES, read_table


def _review(author, **more):
    return {"recommendationid": "7", "author": {"userid": author, "playtime_forever": 3}, "timestamp_created": 1_700_000_000, **more}


def test_only_reviews_of_the_authors_become_null(spark):
    page = {"success": 1, "cursor": "aé\"", "total": 12345678901234567, "share": 0.1, "none": None,
            "reviews": [_review("42", review="gone"), _review("421", review="says 42"), None, 5, _review(42), _review("43")]}
    other = {"success": 1, "reviews": [_review("x", review="42 and 43")], "cursor": None}
    bodies = [json.dumps(page), json.dumps(page)[:200], json.dumps(other, indent=1), "[42]", "null", None, "{}", '{"reviews": 42}', json.dumps(page) + "x", "7"]
    rows = [(i, i, "1", 1, 200, datetime(2025, 1, 1), datetime(2025, 1, 1), body) for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows + rows[:1], REVIEW_PAGES)
    cleaned = erase_reviewers(pages, ["42", "43", "never"])
    found = sorted(cleaned.collect(), key=lambda r: r.fetch_id)
    assert len(found) == len(rows) + 1
    expected = page | {"reviews": [None, page["reviews"][1], None, 5, page["reviews"][4], None]}
    assert json.loads(found[0].body) == json.loads(found[1].body) == expected
    assert [r.body for r in found[2:]] == [None, bodies[2], None, "null", None, "{}", '{"reviews": 42}', None, "7"]
    changed = {(r.fetch_id, r.reviews_erased, r.body_removed) for r in changed_pages(cleaned).collect()}
    assert changed == {(0, 2, False), (1, 0, True), (3, 0, True), (8, 0, True)}
    assert changed_pages(erase_reviewers(cleaned.select(*REVIEW_PAGES.names), ["42", "43"])).count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_all_other_reviews_stay(spark, request, folder):
    pages = read_table(spark, request.getfixturevalue(folder), "review_pages")
    before = normalized_reviews(pages).cache()
    authors = [r.author for r in before.where("author <> 'Unknown'").groupBy("author").count().orderBy("count", "author", ascending=False).limit(3).collect()]
    after = normalized_reviews(erase_reviewers(pages, authors).select(*REVIEW_PAGES.names)).cache()
    expected = before.where(~before.author.isin(authors) | before.author.isNull())
    assert 0 < after.count() == expected.count() < before.count()
    assert after.exceptAll(expected).count() == 0
