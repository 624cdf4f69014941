"""The crawler's worklist on made-up pages, and against the reports it builds on."""

import datetime as dt

from voxlake.operators.crawl_worklist import crawl_worklist
from voxlake.plans import forum_jobs, review_jobs, run_jobs


def _at(day):
    return dt.datetime(2025, 1, day)


def test_first_reason_of_every_target(spark):
    products = spark.createDataFrame([(a,) for a in ("new", "cut", "good", "old")], "app_id string")
    # crawl, page, fetch, product, day, reason, last page
    fetches = [(1, 1, 1, "cut", 1, None, False), (1, 2, 2, "cut", 1, "not_json", True),
               (2, 1, 3, "good", 1, "failed", True), (2, 1, 4, "good", 2, None, True),
               (3, 1, 5, "old", 1, "failed", True), (4, 1, 6, "old", 3, "no_reviews", True),
               (5, 1, 7, "gap", 1, None, False), (5, 3, 8, "gap", 1, "failed", True),
               (6, 1, 9, "first", 1, "failed", True)]
    fetches = spark.createDataFrame([(*f[:4], _at(f[4]), *f[5:]) for f in fetches],
                                    "crawl_id long, page_no int, fetch_id long, app_id string, fetched_at timestamp, reason string, cursor_missing boolean")
    listing = spark.createDataFrame(
        [(1, 1, "cut", 1, 500, _at(1), "x"), (2, 1, "cut", 1, 200, _at(1), "x"), (3, 2, "good", 2, 200, _at(1), None),
         (4, 2, "good", 6, 500, _at(1), "x"), (5, 3, "old", 5, None, _at(2), "x")],
        "fetch_id long, crawl_id long, app_id string, page_no int, status int, fetched_at timestamp, html string")
    threads = spark.createDataFrame(
        [(1, "fine", 200, _at(5), "x"), (2, "grown", 200, _at(5), "x"), (3, "bad", 200, _at(1), "x"), (4, "bad", 404, _at(2), "x")],
        "fetch_id long, url string, status int, fetched_at timestamp, html string")
    topics = spark.createDataFrame([(u, "good") for u in ("fine", "grown", "bad", "never")], "url string, app_id string")
    gains = spark.createDataFrame([("fine", _at(4), 3), ("fine", _at(6), 0), ("fine", _at(7), None), ("grown", _at(6), 1), ("bad", _at(6), 1)],
                                  "url string, observed_at timestamp, gained long")
    found = crawl_worklist(products, fetches, listing, threads, topics, gains).collect()
    assert sorted(map(tuple, found)) == sorted([
        ("reviews", "new", "new", "missing"), ("reviews", "cut", "cut", "broken"), ("reviews", "first", "first", "broken"),
        ("forum", "new", "new", "missing"), ("forum", "good", "good", "broken"), ("forum", "old", "old", "broken"),
        ("topic", "grown", "good", "outdated"), ("topic", "bad", "good", "broken"), ("topic", "never", "good", "missing")])


def test_worklist_agrees_with_the_reports(spark, small):
    rows = run_jobs.crawl_worklist(spark, small).collect()
    assert len({(r.kind, r.target) for r in rows}) == len(rows) > 0
    read = {r.crawl_id: r.kept_pages for r in review_jobs.crawl_health(spark, small).collect()}
    bad = {(r.crawl_id, r.page_no) for r in review_jobs.invalid_review_pages(spark, small).collect() if r.reason in ("failed", "not_json")}
    last = {}
    for r in review_jobs.read_table(spark, small, "review_pages").select("app_id", "fetched_at", "crawl_id").collect():
        last[r.app_id] = max(last.get(r.app_id, (r.fetched_at, r.crawl_id)), (r.fetched_at, r.crawl_id))
    expected = {app for app, (_, crawl) in last.items() if read[crawl] < 10 and (crawl, read[crawl] + 1) in bad}
    assert {r.target for r in rows if r.kind == "reviews" and r.reason == "broken"} == expected
    pages = {r.url: r for r in forum_jobs.thread_pages_latest(spark, small).select("url", "status", "fetched_at").collect()}
    missing = {r.url for r in forum_jobs.topic_latest(spark, small).select("url").collect()} - pages.keys()
    assert {r.target for r in rows if r.kind == "topic" and r.reason == "missing"} == missing
