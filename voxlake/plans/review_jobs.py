"""Review jobs: from landed review pages to the review table and its reports.

Each job takes the session and the folder holding the landed tables. The
collection period and minimum hours played default to the standard monthly
report (March 2025, at least two hours played).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.operators import crawl_reports, phrases, review_insights as I, reviewers, reviews as R
from voxlake.operators.erasure import changed_pages, erase_reviewers as erase_reviewers_of
from voxlake.operators.latest import current_review_pages, upsert_latest
from voxlake.operators.review_pages import (APP_MAX_PAGES, NORMALIZED_COLUMNS, classified_pages,
                                            classify_pages, cutoff_pages, cutoff_state,
                                            invalid_pages, invalid_records, normalize_records,
                                            page_state, raw_records, records_as_json, review_columns)
from voxlake.operators.score_phases import score_phases
from voxlake.plans.common import pin_utc, written
from voxlake.session import new_work_dir
from voxlake.sources.table_store import VersionedTable
from voxlake.sources.tables import read_table
from voxlake.streaming.review_ingest import ReviewIngest

# The standard report: reviews created in March 2025 by authors with at least
# two hours played.
REPORT_START = dt.datetime(2025, 3, 1, 0, 0, 0)
REPORT_END = dt.datetime(2025, 3, 31, 23, 59, 59, 999999)
REPORT_MIN_HOURS = 2
# A whole year, the holiday season, and a single day.
REVIEWER_PERIODS = [(dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
                    (dt.date(2024, 11, 15), dt.date(2025, 2, 14)),
                    (dt.date(2025, 3, 3), dt.date(2025, 3, 3))]

# Accounts whose owners ask to be forgotten, unless others are given.
FORGOTTEN = ("90000000000000017", "90000000000000029", "90000000000000000")


def _state(spark: SparkSession, root: str, max_pages: int | None = APP_MAX_PAGES) -> DataFrame:
    pin_utc(spark)
    return page_state(read_table(spark, root, "review_pages"), max_pages)


def normalized(spark: SparkSession, root: str) -> DataFrame:
    return normalize_records(raw_records(_state(spark, root))).select(*NORMALIZED_COLUMNS)


def _reviews(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The typed reviews with their place and only the columns that a report needs."""
    pin_utc(spark)
    return review_columns(read_table(spark, root, "review_pages"), columns)


def collected(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END,
              min_hours: float = REPORT_MIN_HOURS) -> DataFrame:
    return R.collect_reviews(normalized(spark, root), start, end, min_hours)


def _collected(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    rows = _reviews(spark, root, "timestamp", "playtime", *columns)
    return R.collect_reviews(rows, REPORT_START, REPORT_END, REPORT_MIN_HOURS)


# ------------------------------------------------------------------ pages

def review_pages_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current fetch of every review page, committed to an upsertable table."""
    pin_utc(spark)
    fetches = read_table(spark, root, "review_pages")
    table = VersionedTable(spark, new_work_dir(spark, "review_pages_current"))
    table.upsert(fetches, lambda cur, new: current_review_pages(
        new if cur is None else upsert_latest(cur, new, ["crawl_id", "page_no"])))
    return table.read()


def invalid_review_pages(spark: SparkSession, root: str) -> DataFrame:
    """Current review pages that cannot be read, with the first reason."""
    pin_utc(spark)
    pages = classified_pages(read_table(spark, root, "review_pages"))
    return written(spark, invalid_pages(pages), "review_pages_quarantine")


def review_page_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl, the pages the pager reads (at most ten)."""
    return cutoff_pages(_state(spark, root))


def review_records_scan(spark: SparkSession, root: str) -> DataFrame:
    """One raw JSON record per element of every kept page's reviews array."""
    return records_as_json(raw_records(_state(spark, root)))


def invalid_review_records(spark: SparkSession, root: str) -> DataFrame:
    """Records the validation drops, with the first failing reason."""
    return written(spark, invalid_records(raw_records(_state(spark, root))),
                   "review_records_quarantine")


def normalized_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The typed review table, written partitioned by product.

    The classified current pages are written once; the page and record
    quarantines and the review table are all read from them, so every
    payload is parsed once.
    """
    pin_utc(spark)
    classified = written(spark, classified_pages(read_table(spark, root, "review_pages")),
                         "review_pages_classified")
    written(spark, invalid_pages(classified), "review_pages_quarantine")
    state = cutoff_state(classified)
    written(spark, invalid_records(raw_records(state)), "review_records_quarantine")
    table = normalize_records(raw_records(state)).select(*NORMALIZED_COLUMNS)
    return written(spark, table, "reviews", partition_by=["app_id"])


def collect_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The collection: usable pages, valid records, the report period and
    minimum hours played; written as the collected review table."""
    return written(spark, collected(spark, root), "collected_reviews", partition_by=["app_id"])


def erase_reviewers(spark: SparkSession, root: str, authors=FORGOTTEN) -> DataFrame:
    """Write the landed pages and the review table anew without the reviews of
    ``authors``; returns the fetches that changed."""
    pin_utc(spark)
    pages = written(spark, erase_reviewers_of(read_table(spark, root, "review_pages"), authors), "review_pages")
    reviews = normalize_records(raw_records(page_state(pages))).select(*NORMALIZED_COLUMNS)
    written(spark, reviews, "reviews", partition_by=["app_id"])
    return changed_pages(pages)


def review_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current version per review id across all crawls, kept as a table
    keyed by ``recommendationid``.

    The landed pages are applied as an upsert batch: touched crawls are
    rebuilt from their current pages and the ids they hold are re-derived from
    all rows with that id, so re-applying a batch changes nothing and any split
    of the pages into batches gives the same table.
    """
    pin_utc(spark)
    ingest = ReviewIngest(spark, new_work_dir(spark, "review_upserts"), outputs=("versions",))
    ingest.apply(read_table(spark, root, "review_pages"), 0)
    return ingest.current_reviews()


def review_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per kept page: records found, valid and kept by the report filters."""
    return crawl_reports.review_page_counts(_state(spark, root), REPORT_START, REPORT_END,
                                            REPORT_MIN_HOURS)


def crawl_health(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl: fetches, failures, pages, pages read, records and stop reason."""
    pin_utc(spark)
    fetches = classify_pages(read_table(spark, root, "review_pages")).drop("reviews")
    return crawl_reports.crawl_health(written(spark, fetches, "classified_fetches"))


# ------------------------------------------------------------------ filters

def filter_period(spark: SparkSession, root: str) -> DataFrame:
    """Reviews from 2025-02-10 12:00 to 2025-02-20 12:00 UTC, both included."""
    return R.filter_period(normalized(spark, root), dt.datetime(2025, 2, 10, 12),
                           dt.datetime(2025, 2, 20, 12))


def filter_min_playtime(spark: SparkSession, root: str) -> DataFrame:
    """Reviews by authors with at least two hours played."""
    return R.filter_min_playtime(normalized(spark, root), 2)


def filter_recent(spark: SparkSession, root: str) -> DataFrame:
    """Reviews of the 30 days up to 2025-03-31 12:00 UTC."""
    return R.filter_recent(normalized(spark, root), 30, dt.datetime(2025, 3, 31, 12))


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Reviews on the whole UTC days 2025-01-08 to 2025-01-21."""
    return R.filter_date_range(normalized(spark, root), dt.date(2025, 1, 8), dt.date(2025, 1, 21))


# ------------------------------------------------------------------ reports

def review_listing(spark: SparkSession, root: str) -> DataFrame:
    """Collected reviews in collection order, with hours played and a rank."""
    return R.review_listing(written(spark, collected(spark, root), "collected_reviews"))


def daily_review_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_review_counts(_reviews(spark, root, "timestamp"))


def daily_positive_ratio(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_positive_ratio(_reviews(spark, root, "timestamp", "recommended"))


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_sentiment(_reviews(spark, root, "timestamp", "recommended"))


def period_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Daily sentiment of reviewers with two hours or more, 8 to 21 January 2025."""
    rows = _reviews(spark, root, "timestamp", "playtime", "recommended")
    days = R.filter_date_range(rows, dt.date(2025, 1, 8), dt.date(2025, 1, 21))
    return R.daily_sentiment(R.filter_min_playtime(days, 2))


def weekly_review_trend(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and positive share per product and week, with the weekly change."""
    return R.weekly_review_trend(_reviews(spark, root, "timestamp", "recommended"))


def language_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return R.language_sentiment(_reviews(spark, root, "language", "recommended"))


def top_languages(spark: SparkSession, root: str) -> DataFrame:
    return R.top_languages(R.language_sentiment(_reviews(spark, root, "language", "recommended")))


def language_table(spark: SparkSession, root: str) -> DataFrame:
    return R.language_table(R.language_sentiment(_reviews(spark, root, "language", "recommended")))


def review_language_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.review_language_counts(_reviews(spark, root, "language"))


def distinct_languages(spark: SparkSession, root: str) -> DataFrame:
    return R.distinct_languages(_collected(spark, root, "language"))


def review_summary(spark: SparkSession, root: str) -> DataFrame:
    rows = _reviews(spark, root, "playtime", "votes_up", "comment_count", "recommended")
    return R.review_summary(rows, read_table(spark, root, "products"))


def recommendation_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.recommendation_summary(_reviews(spark, root, "recommended"), read_table(spark, root, "products"))


def crawl_review_summary(spark: SparkSession, root: str) -> DataFrame:
    """The review analysis for each crawl over its collected reviews."""
    crawls = (read_table(spark, root, "review_pages").groupBy("crawl_id")
              .agg(F.min("app_id").alias("app_id")))
    rows = _collected(spark, root, "votes_up", "comment_count", "recommended")
    return R.crawl_review_summary(rows, crawls)


def review_history(spark: SparkSession, root: str) -> DataFrame:
    """How each review changed across the crawls that collected it."""
    return R.review_history(normalized(spark, root))


def current_recommendation_summary(spark: SparkSession, root: str) -> DataFrame:
    versions = _versions(spark, root, "timestamp", "recommended")
    return R.current_recommendation_summary(versions, read_table(spark, root, "products"))


def _versions(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The current version of every review, with the columns that a report needs."""
    return R.review_versions_latest(_reviews(spark, root, "recommendationid", "updated", *columns))


def helpful_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The ten most helpful recommending and other reviews of each product."""
    return I.helpful_reviews(_versions(spark, root, "recommended", "votes_up", "timestamp", "playtime",
                                       "language", "content"))


def complaint_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The twenty words that most set negative reviews apart, per product."""
    return I.complaint_keywords(written(spark, _versions(spark, root, "recommended", "content").select(
        "app_id", "recommended", "content"), "review_versions"))


def review_surges(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a product's negative reviews surge over the four weeks before."""
    return I.review_surges(_versions(spark, root, "timestamp", "recommended"))


def score_when_written(spark: SparkSession, root: str) -> DataFrame:
    """For every review, its product's score over all reviews written before it, to see
    whether reviewers follow the prevailing mood."""
    return I.score_when_written(written(spark, _versions(spark, root, "timestamp", "recommended").select(
        "recommendationid", "app_id", "timestamp", "recommended"), "review_verdicts"))


def score_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Each product's history in phases of steady opinion: when its score lastingly rose or fell."""
    return score_phases(_versions(spark, root, "timestamp", "recommended"))


def reviewer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each author's reviews grouped into sittings, to spot accounts that post many in a row."""
    return reviewers.reviewer_sessions(_versions(spark, root, "author", "timestamp", "recommended"))


def review_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The twenty two-word phrases that each product's reviewers use as fixed expressions."""
    pairs = phrases.word_pairs(_versions(spark, root, "content"))
    return phrases.top_phrases(written(spark, pairs, "word_pairs"))


def products_reviewed_together(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the ten others that share most reviewers with it: who competes for the same audience."""
    reviewed = reviewers.reviewed_products(_versions(spark, root, "author"))
    return reviewers.products_reviewed_together(written(spark, reviewed, "reviewed_products"))


def reviewers_of_periods(spark: SparkSession, root: str, periods=REVIEWER_PERIODS) -> DataFrame:
    """Estimated distinct reviewers per product for any range of days, from stored daily sketches."""
    rows = _reviews(spark, root, "timestamp", "author")
    sketches = written(spark, reviewers.daily_reviewer_sketches(rows), "reviewer_sketches")
    return reviewers.reviewers_of_periods(sketches, periods)


def score_history(spark: SparkSession, root: str) -> DataFrame:
    """The recommendation split of each product as known after every collection day."""
    return I.score_history(_reviews(spark, root, "recommendationid", "updated", "recommended"))


def product_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Fetches, failures, pages and reviews collected per product and day."""
    return crawl_reports.product_daily_health(read_table(spark, root, "review_pages"),
                                              _reviews(spark, root, "timestamp"))


def approx_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_distinct_reviewers(_reviews(spark, root, "author"))


def approx_daily_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_daily_distinct_reviewers(_reviews(spark, root, "timestamp", "author"))


def approx_playtime_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_playtime_quantiles(_reviews(spark, root, "playtime"))
