"""Review reports: hand-built edge cases and plain-Python comparisons."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute_reviews as B
from tests.helpers import arrow_rows, diff, same_rows, tuples
from voxlake.functions.text import first_integer, hours_label, percent, percent_label
from voxlake.operators import reviews as R
from voxlake.operators.review_pages import normalized_reviews
from voxlake.sources.tables import read_table

SCHEMA = ("crawl_id long, app_id string, page_no int, pos int, fetched_at timestamp, "
          "recommendationid string, author string, playtime long, content string, "
          "language string, timestamp timestamp, votes_up long, votes_funny long, "
          "recommended boolean, comment_count long")


def review(app="1", ts="2025-01-08 00:00:00", playtime=120, language="english", rec=True,
           crawl=1, page=1, pos=0, author="a", votes=1, comments=0):
    return (crawl, app, page, pos, dt.datetime(2025, 6, 1), f"r{crawl}-{page}-{pos}", author,
            playtime, "text", language, dt.datetime.fromisoformat(ts), votes, 0, rec, comments)


@pytest.fixture(scope="module")
def small_reviews(spark, small):
    return normalized_reviews(read_table(spark, small, "review_pages")).cache()


@pytest.fixture(scope="module")
def small_plain(small):
    return B.normalized(arrow_rows(small, "review_pages"))


def test_percent_rounds_half_to_even(spark):
    pairs = [(1, 16), (23, 80), (49, 80), (2, 3), (1, 1), (0, 5)]
    df = spark.createDataFrame(pairs, "p long, n long")
    got = df.select(percent("p", "n").alias("r"), percent_label(percent("p", "n")).alias("l"))
    assert [tuple(r) for r in got.collect()] == [
        (6.2, "6.2%"), (28.7, "28.7%"), (61.3, "61.3%"), (66.7, "66.7%"), (100.0, "100.0%"),
        (0.0, "0.0%")]


def test_percent_agrees_with_python_everywhere(spark):
    df = spark.range(1, 301).withColumnRenamed("id", "n").select(
        "n", F.explode(F.sequence(F.lit(0), F.col("n"))).alias("p"))
    got = {(r.p, r.n): r.r for r in df.select("p", "n", percent("p", "n").alias("r")).collect()}
    for (p, n), r in got.items():
        assert r == B.percent(p, n)


def test_hours_label_uses_exact_binary_value(spark):
    minutes = [3, 9, 15, 135, 0, 59, 61, 1234567]
    df = spark.createDataFrame([(m,) for m in minutes], "m long")
    got = [r.l for r in df.select(hours_label("m").alias("l")).collect()]
    assert got == [B.hours_label(m) for m in minutes]
    assert got[:4] == ["0.1", "0.1", "0.2", "2.2"]


def test_first_integer(spark):
    df = spark.createDataFrame([("12 replies",), ("1,234",), ("none",), (None,), ("٣4",)], "t string")
    assert [r.n for r in df.select(first_integer("t").alias("n")).collect()] == [12, 1, 0, 0, 4]


def test_period_and_playtime_edges(spark):
    rows = [review(ts="2025-02-10 12:00:00", pos=0), review(ts="2025-02-20 12:00:00", pos=1),
            review(ts="2025-02-20 12:00:01", pos=2), review(playtime=119, pos=3,
                                                            ts="2025-02-15 00:00:00"),
            review(playtime=None, pos=4, ts="2025-02-15 00:00:00")]
    df = spark.createDataFrame(rows, SCHEMA)
    period = R.filter_period(df, dt.datetime(2025, 2, 10, 12), dt.datetime(2025, 2, 20, 12))
    assert sorted(r.pos for r in period.collect()) == [0, 1, 3, 4]
    assert R.filter_period(df, dt.datetime(2025, 3, 1), dt.datetime(2025, 2, 1)).count() == 0
    assert R.filter_period(df, None, None).count() == 5
    assert sorted(r.pos for r in R.filter_min_playtime(df, 2).collect()) == [0, 1, 2]
    assert sorted(r.pos for r in R.filter_min_playtime(df, 1.98).collect()) == [0, 1, 2, 3]


def test_recent_and_date_range_edges(spark):
    rows = [review(ts="2025-03-01 12:00:00", pos=0), review(ts="2025-03-01 11:59:59", pos=1),
            review(ts="2025-03-31 12:00:00", pos=2), review(ts="2025-01-21 23:59:59.999999", pos=3),
            review(ts="2025-01-22 00:00:00", pos=4), review(ts="2025-01-08 00:00:00", pos=5)]
    df = spark.createDataFrame(rows, SCHEMA)
    recent = R.filter_recent(df, 30, dt.datetime(2025, 3, 31, 12))
    assert sorted(r.pos for r in recent.collect()) == [0, 2]
    days = R.filter_date_range(df, dt.date(2025, 1, 8), dt.date(2025, 1, 21))
    assert sorted(r.pos for r in days.collect()) == [3, 5]
    assert R.filter_date_range(df, dt.date(2025, 1, 21), dt.date(2025, 1, 8)).count() == 0
    with pytest.raises(ValueError):
        R.filter_recent(df, 14, dt.datetime(2025, 3, 31))


def test_daily_sentiment_matches_plain_python(small_reviews, small_plain):
    got = tuples(R.daily_sentiment(small_reviews))
    want = B.daily_sentiment(small_plain)
    assert same_rows(got, want), diff(got, want)
    counts = {(r.app_id, r.date): r["count"] for r in R.daily_review_counts(small_reviews).collect()}
    assert counts == {(r[0], r[1]): r[2] for r in want}


def test_language_reports_match_plain_python(small_reviews, small_plain):
    total, pos = Counter(), Counter()
    for r in small_plain:
        if r[9] is not None:
            total[(r[1], r[9])] += 1
            pos[(r[1], r[9])] += r[13]
    got = {(r.app_id, r.language): (r.total, r.positive, r.negative, r.positive_ratio)
           for r in R.language_sentiment(small_reviews).collect()}
    assert got == {k: (n, pos[k], n - pos[k], B.percent(pos[k], n)) for k, n in total.items()}
    ranked = defaultdict(list)
    for (app, lang), n in total.items():
        ranked[app].append((-n, lang))
    top = {(r.app_id, r.rank): r.language
           for r in R.top_languages(R.language_sentiment(small_reviews)).collect()}
    want = {(app, i + 1): lang for app, items in ranked.items()
            for i, (_, lang) in enumerate(sorted(items)[:10])}
    assert top == want


def test_top_languages_tie_goes_to_first_code(spark):
    rows = [review(language=f"l{c}", pos=i) for i, c in enumerate("kjihgfedcba")]
    langs = R.language_sentiment(spark.createDataFrame(rows, SCHEMA))
    top = R.top_languages(langs).orderBy("rank").collect()
    assert [r.language for r in top] == [f"l{c}" for c in "abcdefghij"]
    table = R.language_table(langs).orderBy("rank").collect()
    assert table[0].positive_label == "100.0%" and len(table) == 11


def test_summaries_give_zeros_for_products_without_reviews(spark):
    rows = [review(app="1", playtime=120, votes=2, comments=3, pos=0, rec=True),
            review(app="1", playtime=None, votes=None, comments=None, pos=1, rec=False),
            review(app="2", language=None, pos=0)]
    df = spark.createDataFrame(rows, SCHEMA)
    products = spark.createDataFrame([("1", None, None), ("3", "x", None), ("3", "x", None)],
                                     "app_id string, name string, added_at timestamp")
    summary = {r.app_id: tuple(r)[1:] for r in R.review_summary(df, products).collect()}
    assert summary == {"1": (2, 2.0, 2.0, 3), "2": (1, 2.0, 1.0, 0), "3": (0, 0.0, 0.0, 0)}
    recs = {r.app_id: tuple(r)[1:] for r in R.recommendation_summary(df, products).collect()}
    assert recs == {"1": (1, 1, 50.0), "2": (1, 0, 100.0), "3": (0, 0, 0.0)}
    empty = df.where("false")
    assert [tuple(r) for r in R.review_summary(empty, products.where("app_id = '3'")).collect()] \
        == [("3", 0, 0.0, 0.0, 0)]


def test_review_listing_rank_follows_collection_order(small_reviews, small_plain):
    got = {(r.crawl_id, r.page_no, r.pos): (r.rank, r.hours_label)
           for r in R.review_listing(small_reviews).collect()}
    order = defaultdict(list)
    for r in small_plain:
        order[r[1]].append((r[0], r[2], r[3], r[7]))
    for items in order.values():
        for i, (crawl, page, pos, minutes) in enumerate(sorted(items)):
            assert got[(crawl, page, pos)] == (i + 1, B.hours_label(minutes))


def test_distinct_languages_in_first_appearance_order(spark):
    rows = [review(language="b", crawl=1, page=2, pos=0), review(language="a", crawl=1, page=1,
                                                                  pos=5),
            review(language=None, crawl=1, page=1, pos=7), review(language="b", crawl=1, page=1,
                                                                   pos=9),
            review(language="a", crawl=0, page=3, pos=0)]
    got = [(r.language, r.first_rank, r.first_crawl_id, r.first_page_no, r.first_pos) for r in
           R.distinct_languages(spark.createDataFrame(rows, SCHEMA)).orderBy("first_rank").collect()]
    assert got == [("a", 1, 0, 3, 0), (None, 2, 1, 1, 7), ("b", 3, 1, 1, 9)]


def test_approximate_reports_stay_within_bounds(small_reviews, small_plain):
    authors = defaultdict(set)
    plays = defaultdict(list)
    for r in small_plain:
        if r[6] is not None:
            authors[r[1]].add(r[6])
        if r[7] is not None:
            plays[r[1]].append(r[7])
    for r in R.approx_distinct_reviewers(small_reviews).collect():
        assert abs(r.reviewers - len(authors[r.app_id])) <= 0.05 * len(authors[r.app_id])
    for r in R.approx_playtime_quantiles(small_reviews).collect():
        values = sorted(plays[r.app_id])
        n = len(values)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_current_versions_pick_the_newest_update(spark):
    schema = SCHEMA + ", updated timestamp"
    base = review(app="1")
    rows = [base[:5] + ("r1",) + base[6:] + (dt.datetime(2025, 1, 1),),
            (2,) + base[1:5] + ("r1",) + base[6:13] + (False,) + base[14:] + (dt.datetime(2025, 2, 1),),
            (3,) + base[1:5] + ("r1",) + base[6:] + (None,),
            base[:5] + (None,) + base[6:] + (None,)]
    versions = R.review_versions_latest(spark.createDataFrame(rows, schema)).collect()
    assert len(versions) == 1
    v = versions[0]
    assert (v.crawl_id, v.recommended, v.seen) == (2, False, 3)
    summary = R.current_recommendation_summary(spark.createDataFrame(
        [tuple(v)], R.review_versions_latest(spark.createDataFrame(rows, schema)).schema)).collect()
    assert tuple(summary[0]) == ("1", 1, 0, 1, 0.0, 1)


def test_review_time_and_media_columns(spark):
    from voxlake.functions.columns import classify_media, review_time
    t = spark.createDataFrame([(1704672000,), (1704671999,)], "s long").select(
        review_time("s").alias("t")).collect()
    assert [(r.t.date, r.t.label) for r in t] == [(dt.date(2024, 1, 8), "2024-01-08"),
                                                   (dt.date(2024, 1, 7), "2024-01-07")]
    media = spark.createDataFrame(
        [("img", "a.png"), ("img", "b.PNG"), ("img", "c.jpg?x=1"), ("IMG", "d.jpeg"),
         ("video", None), ("iframe", "clip"), ("p", "x.png")], "tag string, src string")
    got = [tuple(r.m) for r in media.select(classify_media("tag", "src").alias("m")).collect()]
    assert got == [("image", True), ("image", False), ("image", False), ("image", True),
                   ("video", True), ("video", True), (None, False)]


def test_weekly_trend_matches_plain_python(small_reviews, small_plain):
    total, pos = Counter(), Counter()
    for r in small_plain:
        day = r[10].date()
        key = (r[1], day - dt.timedelta(days=day.weekday()))
        total[key] += 1
        pos[key] += r[13]
    got = {(r.app_id, r.week_start): (r.reviews, r.positive, r.positive_ratio, r.reviews_change)
           for r in R.weekly_review_trend(small_reviews).collect()}
    firsts = {}
    for app, week in sorted(total):
        firsts.setdefault(app, week)
    for (app, week), n in total.items():
        prev = total.get((app, week - dt.timedelta(days=7)), 0)
        change = None if week == firsts[app] else n - prev
        assert got[(app, week)] == (n, pos[(app, week)], B.percent(pos[(app, week)], n), change)
    assert len(got) == len(total)


def test_review_history_matches_plain_python(small_reviews, small_plain):
    groups = defaultdict(list)
    for r in small_plain:
        if r[5] is not None:
            groups[r[5]].append(r)
    got = {r.recommendationid: tuple(r)[1:] for r in R.review_history(small_reviews).collect()}
    assert len(got) == len(groups)
    for rid, rows in groups.items():
        votes = [r[11] for r in rows if r[11] is not None]
        want = (min(r[1] for r in rows), len(rows), len({r[0] for r in rows}),
                min(r[4] for r in rows), max(r[4] for r in rows),
                min(votes) if votes else None, max(votes) if votes else None,
                len({r[13] for r in rows}) > 1, len({r[8] for r in rows}) > 1)
        assert got[rid] == want
    assert any(v[-1] for v in got.values()) and any(v[-2] for v in got.values())
