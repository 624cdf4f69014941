"""The review jobs agree with the DuckDB SQL that states their results."""

import datetime as dt
import decimal

import duckdb
import pytest

from tests.helpers import diff, same_rows
from voxlake.plans import forum_jobs as FJ, forum_sql as FS
from voxlake.plans import review_jobs as J, review_sql as S

PAIRS = {
    "review_pages_latest": S.REVIEW_PAGES_LATEST_SQL,
    "invalid_review_pages": S.INVALID_REVIEW_PAGES_SQL,
    "review_page_cutoff": S.REVIEW_PAGE_CUTOFF_SQL,
    "invalid_review_records": S.INVALID_REVIEW_RECORDS_SQL,
    "normalized_reviews": S.NORMALIZED_REVIEWS_SQL,
    "collect_reviews": S.COLLECT_REVIEWS_SQL,
    "filter_period": S.FILTER_PERIOD_SQL,
    "filter_min_playtime": S.FILTER_MIN_PLAYTIME_SQL,
    "filter_recent": S.FILTER_RECENT_SQL,
    "filter_date_range": S.FILTER_DATE_RANGE_SQL,
    "daily_review_counts": S.DAILY_REVIEW_COUNTS_SQL,
    "daily_positive_ratio": S.DAILY_POSITIVE_RATIO_SQL,
    "daily_sentiment": S.DAILY_SENTIMENT_SQL,
    "period_daily_sentiment": S.PERIOD_DAILY_SENTIMENT_SQL,
    "language_sentiment": S.LANGUAGE_SENTIMENT_SQL,
    "top_languages": S.TOP_LANGUAGES_SQL,
    "language_table": S.LANGUAGE_TABLE_SQL,
    "review_language_counts": S.REVIEW_LANGUAGE_COUNTS_SQL,
    "review_summary": S.REVIEW_SUMMARY_SQL,
    "recommendation_summary": S.RECOMMENDATION_SUMMARY_SQL,
    "distinct_languages": S.DISTINCT_LANGUAGES_SQL,
    "review_listing": S.REVIEW_LISTING_SQL,
    "crawl_review_summary": S.CRAWL_REVIEW_SUMMARY_SQL,
    "review_page_counts": S.REVIEW_PAGE_COUNTS_SQL,
    "crawl_health": S.CRAWL_HEALTH_SQL,
    "review_upsert_latest": S.REVIEW_UPSERT_LATEST_SQL,
    "current_recommendation_summary": S.CURRENT_RECOMMENDATION_SUMMARY_SQL,
    "weekly_review_trend": S.WEEKLY_REVIEW_TREND_SQL,
}
FORUM_PAIRS = {
    "listing_pages_latest": FS.LISTING_PAGES_LATEST_SQL,
    "thread_pages_latest": FS.THREAD_PAGES_LATEST_SQL,
    "listing_page_scan": FS.LISTING_PAGE_SCAN_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


@pytest.fixture(scope="module", params=["small", "odd"])
def roots(request):
    root = request.getfixturevalue(request.param)
    con = duckdb.connect()
    for table in ("review_pages", "products", "listing_pages", "thread_pages",
                  "language_samples", "stop_words"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, roots, name):
    root, con = roots
    got = _rows(getattr(J, name)(spark, root).collect())
    want = _rows(con.sql(PAIRS[name]).fetchall())
    assert len(got) == len(want)
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("name", sorted(FORUM_PAIRS))
def test_forum_job_matches_sql(spark, roots, name):
    root, con = roots
    got = _rows(getattr(FJ, name)(spark, root).collect())
    want = _rows(con.sql(FORUM_PAIRS[name]).fetchall())
    assert same_rows(got, want), diff(got, want)
