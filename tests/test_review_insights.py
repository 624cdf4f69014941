"""Surges, complaints, helpful reviews, score history and fetch health on made-up rows."""

import datetime as dt

from voxlake.operators import crawl_reports, forum, review_insights as I
from voxlake.plans import forum_jobs, review_jobs

VERSIONS = ("recommendationid string, app_id string, recommended boolean, votes_up long, "
            "playtime long, language string, timestamp timestamp, content string")
D = dt.date


def version(rid, rec=True, votes=0, day="2025-01-10", text="good", app="1"):
    return (rid, app, rec, votes, 60, "english", dt.datetime.fromisoformat(day), text)


def test_helpful_reviews_rank_unknown_votes_last_and_skip_blank_texts(spark):
    rows = [version("a", votes=None), version("b", votes=3), version("c", votes=3),
            version("d", votes=3, day="2025-01-11"), version("e", votes=9, text=" \n　"),
            version("f", rec=False)]
    got = I.helpful_reviews(spark.createDataFrame(rows, VERSIONS), k=4).collect()
    assert sorted((r.recommended, r["rank"], r.recommendationid) for r in got) == [
        (False, 1, "f"), (True, 1, "d"), (True, 2, "b"), (True, 3, "c"), (True, 4, "a")]


def test_complaint_keywords_compare_shares_exactly(spark):
    rows = [version("a", False, text="Crash crash bug fun"), version("b", False, text="crash lag"),
            version("c", True, text="fun bug"), version("d", True, text="fun"),
            version("e", True, text="fine"), version("f", False, text="slow", app="2")]
    got = I.complaint_keywords(spark.createDataFrame(rows, VERSIONS)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("1", 1, "crash", 2, 0, 100.0, 0.0), ("1", 2, "lag", 1, 0, 50.0, 0.0),
        ("1", 3, "bug", 1, 1, 50.0, 33.3), ("2", 1, "slow", 1, 0, 100.0, 0.0)]


def test_a_surge_exceeds_three_times_the_earlier_mean(spark):
    def surge(earlier):
        rows = [version(f"n{i}", False, day="2025-02-01") for i in range(5)]
        rows += [version(f"o{i}", False, day="2025-01-04") for i in range(earlier)]
        rows += [version(f"x{i}", False, day="2025-01-03") for i in range(9)]  # 29 days before
        days = {r.date: r for r in I.review_surges(spark.createDataFrame(rows, VERSIONS)).collect()}
        assert days[D(2025, 2, 1)].negative_before == earlier
        return days[D(2025, 2, 1)].surge
    assert surge(46) and not surge(47)


def test_score_history_knows_only_what_was_collected(spark):
    schema = ("recommendationid string, app_id string, updated timestamp, fetched_at timestamp, "
              "crawl_id long, page_no int, pos int, recommended boolean")

    def row(rid, app, updated, fetched, rec):
        return (rid, app, dt.datetime(2025, 1, updated), dt.datetime(2025, 2, fetched), 1, 1, 0, rec)

    rows = [row("a", "1", 1, 1, True), row("b", "1", 1, 1, False), row("a", "1", 2, 2, False),
            row("a", "1", 1, 3, True),  # an older version fetched later changes nothing
            row("b", "2", 5, 3, True),  # the review moves to another product
            (None, "3", None, dt.datetime(2025, 2, 3), 1, 1, 0, True)]
    got = I.score_history(spark.createDataFrame(rows, schema)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("1", D(2025, 2, 1), 2, 1, 1, 50.0), ("1", D(2025, 2, 2), 2, 0, 2, 0.0),
        ("1", D(2025, 2, 3), 1, 0, 1, 0.0), ("2", D(2025, 2, 3), 1, 1, 0, 100.0)]


def test_last_day_of_the_history_is_the_current_summary(spark, small):
    last = {r.app_id: r for r in review_jobs.score_history(spark, small).orderBy("date").collect()}
    now = {r.app_id: r for r in review_jobs.current_recommendation_summary(spark, small).collect()}
    assert last and all((r.reviews, r.recommended) == (now[a].reviews, now[a].recommended)
                        for a, r in last.items())


def test_daily_health_counts_redelivered_fetches_once(spark):
    at = dt.datetime(2025, 3, 1, 12)
    pages = spark.createDataFrame(
        [(1, 1, "1", 1, 200, at, "{}"), (1, 1, "1", 1, 200, at, "{}"), (2, 1, "1", 2, 500, at, None),
         (3, 1, "1", 2, 200, at, "{}"), (4, 1, "1", 3, None, at + dt.timedelta(days=1), None)],
        "fetch_id long, crawl_id long, app_id string, page_no int, status int, "
        "fetched_at timestamp, body string")
    reviews = spark.createDataFrame([("1", at)] * 3, "app_id string, fetched_at timestamp")
    got = crawl_reports.product_daily_health(pages, reviews).orderBy("date").collect()
    assert [tuple(r) for r in got] == [("1", D(2025, 3, 1), 3, 1, 2, 3), ("1", D(2025, 3, 2), 1, 1, 0, 0)]


def test_daily_health_accounts_for_every_review(spark, small):
    rows = review_jobs.product_daily_health(spark, small).collect()
    assert sum(r.reviews_collected for r in rows) == review_jobs.normalized(spark, small).count() > 0


def test_trending_topics(spark):
    def block(crawl, page, pos, url, replies):
        return (crawl, page, pos, "1", "t", url, replies, dt.datetime(2025, 1, crawl))

    blocks = spark.createDataFrame(
        [block(1, 1, 0, "u", "998"), block(1, 1, 1, "v", "5 replies"), block(1, 1, 2, "", "7"),
         block(1, 1, 3, "w", None), block(2, 1, 0, "u", "0"), block(2, 2, 0, "u", "1,234 replies"),
         block(2, 1, 1, "v", "4"), block(2, 1, 2, "x", "1,2345")],
        "crawl_id long, page_no int, pos int, app_id string, title string, url string, "
        "reply_text string, fetched_at timestamp")
    got = forum.trending_topics(blocks).select("crawl_id", "url", "replies", "previous", "gained", "rank")
    assert {tuple(r) for r in got.collect()} == {
        (1, "u", 998, None, None, None), (1, "v", 5, None, None, None),
        (2, "u", 1234, 998, 236, 1), (2, "v", 4, 5, -1, 2), (2, "x", 1, None, None, None)}


def test_media_reports_parse_each_page_once(spark, small):
    for job in (forum_jobs.extract_media_links, forum_jobs.media_counts):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("MapInArrow") == 1, job.__name__
