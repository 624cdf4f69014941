"""Review pages to the typed review table, checked against plain Python."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import brute_reviews as B
from tests.helpers import arrow_rows, diff, same_rows, tuples
from voxlake.operators.review_pages import (NORMALIZED_COLUMNS, classify_pages, cutoff_pages, invalid_pages,
                                            invalid_records, normalize_records, page_state,
                                            raw_records, records_as_json)
from voxlake.sources.tables import REVIEW_PAGES, read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    root = request.getfixturevalue(request.param)
    state = page_state(read_table(spark, root, "review_pages")).cache()
    yield root, state
    state.unpersist()


def test_invalid_pages_match_plain_python(case):
    root, state = case
    got = tuples(invalid_pages(state))
    want = B.invalid_pages(arrow_rows(root, "review_pages"))
    assert same_rows(got, want), diff(got, want)


def test_cutoff_keeps_a_prefix_of_each_crawl(case):
    root, state = case
    kept = tuples(cutoff_pages(state).select("crawl_id", "page_no"))
    want = B.cutoff(arrow_rows(root, "review_pages"))
    assert sorted(kept) == sorted(want)
    by_crawl = {}
    for crawl, page in kept:
        by_crawl.setdefault(crawl, []).append(page)
    for pages in by_crawl.values():
        assert sorted(pages) == list(range(1, len(pages) + 1))
        assert len(pages) <= 10


def test_normalized_reviews_match_plain_python(case):
    root, state = case
    got = tuples(normalize_records(raw_records(state)).select(*NORMALIZED_COLUMNS))
    want = B.normalized(arrow_rows(root, "review_pages"))
    assert len(got) == len(want)
    assert same_rows(got, want), diff(got, want)


def test_invalid_records_match_and_partition_the_scan(case):
    root, state = case
    records = raw_records(state)
    bad = tuples(invalid_records(records))
    assert same_rows(bad, B.invalid_records(arrow_rows(root, "review_pages")))
    scanned = records_as_json(records).count()
    valid = normalize_records(records).count()
    assert scanned == valid + len(bad)


def test_record_scan_round_trips_json(case, spark):
    root, state = case
    scan = records_as_json(raw_records(state))
    per_page = scan.groupBy("crawl_id", "page_no").agg(
        F.count(F.lit(1)).alias("n"), F.max("pos").alias("top"))
    joined = per_page.join(cutoff_pages(state), ["crawl_id", "page_no"])
    assert joined.where((F.col("n") != F.col("n_records"))
                        | (F.col("top") != F.col("n_records") - 1)).count() == 0
    assert scan.where(F.try_parse_json("record").isNull()
                      & (F.col("record") != "null")).count() == 0


def test_a_page_is_exactly_one_json_object(spark):
    """Made-up bodies: only one object by itself is a page; a repeated key keeps its last value."""
    good = '{"success": 1, "reviews": [{"recommendationid": "1", "recommendationid": "2"}], "cursor": "a"}'
    bodies = [good, f" {good}\n", f"{good} trailing", good + good, f"{good},{good}", f"[{good}]", "7", f"{good}],[1", f"{good},0] x", f"{good}] x"]
    rows = [(i, i, "1", 1, 200, datetime(2025, 1, 1), datetime(2025, 1, 1), body) for i, body in enumerate(bodies)]
    pages = classify_pages(spark.createDataFrame(rows, REVIEW_PAGES)).orderBy("fetch_id").collect()
    assert [p.reason for p in pages] == [None, None] + ["not_json"] * 8
    assert "2" in str(pages[0].reviews[0].toPython())
