"""Filters and reports over the typed review table.

Every report groups by ``app_id`` first. Aggregates use Spark's partial
(map-side) aggregation, so a product holding a third of all reviews still
shuffles only one partial row per task and key. Windows that rank per
product run on aggregated rows (days, languages, pages), never on raw
reviews; the per-review rank of ``review_listing`` is built from per-page
offsets for that reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxlake.functions.text import hours_label, percent, percent_label

# Trailing periods offered by the application, in days.
RECENT_PRESETS = (1, 7, 30, 90, 180, 365)
# Minimum hours played that the application applies by default.
APP_MIN_PLAYTIME_HOURS = 2
# Languages kept by the application's language chart.
APP_TOP_LANGUAGES = 10


def utc_timestamp(value) -> Column:
    """A timestamp literal read as UTC, whatever the session time zone.

    Accepts a ``datetime`` (naive values are UTC), a ``date`` (midnight) or an
    ISO string without offset.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = value.isoformat(sep="T", timespec="microseconds")
    elif isinstance(value, dt.date):
        text = value.isoformat() + "T00:00:00"
    else:
        text = str(value).replace(" ", "T")
    return F.lit(text + "Z").cast("timestamp")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


# ---------------------------------------------------------------- filters

def period_condition(start=None, end=None) -> Column:
    """start <= timestamp <= end; None leaves that side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("timestamp") >= utc_timestamp(start))
    if end is not None:
        cond = cond & (F.col("timestamp") <= utc_timestamp(end))
    return cond


def collection_condition(start=None, end=None,
                         min_playtime_hours: float = APP_MIN_PLAYTIME_HOURS) -> Column:
    """The application's collection filters as one predicate."""
    return period_condition(start, end) & (F.col("playtime") >= F.lit(min_playtime_hours) * 60)


def filter_period(reviews: DataFrame, start=None, end=None) -> DataFrame:
    """Reviews with start <= timestamp <= end; None leaves that side open."""
    return reviews.where(period_condition(start, end))


def filter_min_playtime(reviews: DataFrame, hours: float = APP_MIN_PLAYTIME_HOURS) -> DataFrame:
    """Reviews whose author played at least ``hours`` (NULL playtime is dropped)."""
    return reviews.where(F.col("playtime") >= F.lit(hours) * 60)


def filter_recent(reviews: DataFrame, preset_days: int, as_of) -> DataFrame:
    """Reviews from the trailing ``preset_days`` ending at ``as_of``.

    The start keeps ``as_of``'s time of day; months are fixed day counts.
    """
    if preset_days not in RECENT_PRESETS:
        raise ValueError(f"preset must be one of {RECENT_PRESETS}")
    end = utc_timestamp(as_of)
    start = end - F.make_dt_interval(F.lit(preset_days))
    return reviews.where((F.col("timestamp") >= start) & (F.col("timestamp") <= end))


def filter_date_range(reviews: DataFrame, first_day, last_day) -> DataFrame:
    """Reviews on whole UTC days ``first_day`` to ``last_day`` inclusive."""
    first = dt.date.fromisoformat(str(first_day)[:10])
    after_last = dt.date.fromisoformat(str(last_day)[:10]) + dt.timedelta(days=1)
    return reviews.where((F.col("timestamp") >= utc_timestamp(first))
                         & (F.col("timestamp") < utc_timestamp(after_last)))


def collect_reviews(normalized: DataFrame, start=None, end=None,
                    min_playtime_hours: float = APP_MIN_PLAYTIME_HOURS) -> DataFrame:
    """The application's collection filters: the period, then minimum hours played."""
    return normalized.where(collection_condition(start, end, min_playtime_hours))


# ---------------------------------------------------------------- daily series

def daily_review_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per product and UTC day; days without reviews have no row."""
    return (reviews.groupBy("app_id", utc_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("count")))


def _daily_split(reviews: DataFrame) -> DataFrame:
    return (reviews.groupBy("app_id", utc_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("recommended")).alias("positive")))


def daily_positive_ratio(reviews: DataFrame) -> DataFrame:
    """Percentage of recommending reviews per product and day, to one decimal."""
    return _daily_split(reviews).select(
        "app_id", "date", percent("positive", "total").alias("positive_ratio"))


def daily_sentiment(reviews: DataFrame) -> DataFrame:
    """Per product and day: total, positive, negative, percentage and its label."""
    ratio = percent("positive", "total")
    return _daily_split(reviews).select(
        "app_id", "date", "total", "positive",
        (F.col("total") - F.col("positive")).alias("negative"),
        ratio.alias("positive_ratio"), percent_label(ratio).alias("positive_label"))


def weekly_review_trend(reviews: DataFrame) -> DataFrame:
    """Per product and ISO week (starting Monday, UTC): reviews, positive
    reviews, the positive percentage, and the change in reviews from the
    calendar week before (that week counting 0 when it had none; NULL for a
    product's first week). The lag runs over aggregated weeks only."""
    week = F.date_trunc("week", utc_date("timestamp").cast("timestamp")).cast("date")
    weeks = (reviews.groupBy("app_id", week.alias("week_start"))
             .agg(F.count(F.lit(1)).alias("reviews"),
                  F.count_if(F.col("recommended")).alias("positive")))
    w = Window.partitionBy("app_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_reviews = F.lag("reviews").over(w)
    before = (F.when(prev_week.isNull(), F.lit(None))
               .when(prev_week == F.date_sub("week_start", 7), prev_reviews)
               .otherwise(F.lit(0)))
    return weeks.select("app_id", "week_start", "reviews", "positive",
                        percent("positive", "reviews").alias("positive_ratio"),
                        (F.col("reviews") - before).cast("long").alias("reviews_change"))


# ---------------------------------------------------------------- languages

def language_sentiment(reviews: DataFrame) -> DataFrame:
    """Per product and declared language: total, positive, negative, percentage."""
    agg = (reviews.where(F.col("language").isNotNull())
           .groupBy("app_id", "language")
           .agg(F.count(F.lit(1)).alias("total"),
                F.count_if(F.col("recommended")).alias("positive")))
    return agg.select("app_id", "language", "total", "positive",
                      (F.col("total") - F.col("positive")).alias("negative"),
                      percent("positive", "total").alias("positive_ratio"))


def _rank_by_total(df: DataFrame, total: str = "total") -> Column:
    w = Window.partitionBy("app_id").orderBy(F.col(total).desc(), F.col("language").asc())
    return F.row_number().over(w)


def top_languages(lang_sentiment: DataFrame, k: int = APP_TOP_LANGUAGES) -> DataFrame:
    """The ``k`` languages with most reviews per product; ties to the first code."""
    ranked = lang_sentiment.withColumn("rank", _rank_by_total(lang_sentiment))
    return ranked.where(F.col("rank") <= k)


def language_table(lang_sentiment: DataFrame) -> DataFrame:
    """Every language row with a labelled percentage and its rank, largest first."""
    return lang_sentiment.select(
        "*", percent_label("positive_ratio").alias("positive_label"),
        _rank_by_total(lang_sentiment).alias("rank"))


def review_language_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per declared language and product, ranked largest first."""
    counts = (reviews.where(F.col("language").isNotNull())
              .groupBy("app_id", "language").agg(F.count(F.lit(1)).alias("count")))
    return counts.withColumn("rank", _rank_by_total(counts, "count"))


def distinct_languages(reviews: DataFrame) -> DataFrame:
    """Distinct languages per product in order of first appearance.

    Collection order is (crawl_id, page_no, pos); NULL is one value.
    """
    first = (reviews.groupBy("app_id", "language")
             .agg(F.min(F.struct("crawl_id", "page_no", "pos")).alias("first")))
    w = Window.partitionBy("app_id").orderBy("first")
    return first.select(
        "app_id", "language", F.row_number().over(w).alias("first_rank"),
        F.col("first.crawl_id").alias("first_crawl_id"),
        F.col("first.page_no").alias("first_page_no"),
        F.col("first.pos").alias("first_pos"))


# ---------------------------------------------------------------- summaries

def _summary_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("total_reviews"),
            (F.avg("playtime") / 60).alias("avg_playtime"),
            F.avg("votes_up").alias("avg_votes"),
            F.sum("comment_count").alias("total_comments"),
            F.count_if(F.col("recommended")).alias("recommended")]


def _with_products(agg: DataFrame, products: DataFrame | None) -> DataFrame:
    if products is None:
        return agg
    ids = products.select("app_id").where(F.col("app_id").isNotNull()).distinct()
    return ids.join(agg, "app_id", "full_outer")


def review_summary(reviews: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Count, mean hours played, mean helpful votes and total comments per
    product; zeros (never NULL) for products without reviews."""
    agg = _with_products(reviews.groupBy("app_id").agg(*_summary_aggs()), products)
    return agg.select(
        "app_id",
        F.coalesce("total_reviews", F.lit(0)).cast("long").alias("total_reviews"),
        F.coalesce("avg_playtime", F.lit(0.0)).alias("avg_playtime"),
        F.coalesce("avg_votes", F.lit(0.0)).alias("avg_votes"),
        F.coalesce("total_comments", F.lit(0)).cast("long").alias("total_comments"))


def recommendation_summary(reviews: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Recommending and other reviews and the recommending percentage per
    product; zeros for products without reviews."""
    agg = _with_products(
        reviews.groupBy("app_id").agg(F.count(F.lit(1)).alias("n"),
                                      F.count_if(F.col("recommended")).alias("rec")),
        products)
    n = F.coalesce("n", F.lit(0)).cast("long")
    rec = F.coalesce("rec", F.lit(0)).cast("long")
    return agg.select("app_id", rec.alias("recommended"), (n - rec).alias("not_recommended"),
                      F.coalesce(percent(rec, n), F.lit(0.0)).alias("recommend_percent"))


def review_analysis(reviews: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """The review analysis for each row of ``groups``: counts, means, comments and
    the recommendation split of the reviews with its ``key``; zeros without any."""
    joined = groups.join(reviews.groupBy(key).agg(*_summary_aggs()), key, "left")
    n = F.coalesce("total_reviews", F.lit(0)).cast("long")
    rec = F.coalesce("recommended", F.lit(0)).cast("long")
    return joined.select(
        *groups.columns, n.alias("total_reviews"),
        F.coalesce("avg_playtime", F.lit(0.0)).alias("avg_playtime"),
        F.coalesce("avg_votes", F.lit(0.0)).alias("avg_votes"),
        F.coalesce("total_comments", F.lit(0)).cast("long").alias("total_comments"),
        rec.alias("recommended"), (n - rec).alias("not_recommended"),
        F.coalesce(percent(rec, n), F.lit(0.0)).alias("recommend_percent"))


def crawl_review_summary(reviews: DataFrame, crawls: DataFrame) -> DataFrame:
    """The review analysis per crawl (``crawl_id``, ``app_id``)."""
    return review_analysis(reviews, crawls, "crawl_id")


# ---------------------------------------------------------------- listings

def collection_rank(reviews: DataFrame) -> DataFrame:
    """Add ``rank``: 1-based position within ``app_id`` in collection order
    (crawl_id, page_no, pos).

    Built in three levels so that no window holds a whole product: the row's
    place on its page (window per page), the page's offset within its crawl
    (window over per-page counts of one crawl) and the crawl's offset within
    its product (window over per-crawl counts of one product).
    """
    on_page = reviews.withColumn(
        "_on_page", F.row_number().over(Window.partitionBy("crawl_id", "page_no").orderBy("pos")))
    pages = reviews.groupBy("app_id", "crawl_id", "page_no").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.unboundedPreceding
    page_offsets = pages.select(
        "app_id", "crawl_id", "page_no",
        F.coalesce(F.sum("_n").over(Window.partitionBy("app_id", "crawl_id").orderBy("page_no")
                                    .rowsBetween(before, -1)), F.lit(0)).alias("_page_offset"))
    crawls = pages.groupBy("app_id", "crawl_id").agg(F.sum("_n").alias("_n"))
    crawl_offsets = crawls.select(
        "app_id", "crawl_id",
        F.coalesce(F.sum("_n").over(Window.partitionBy("app_id").orderBy("crawl_id")
                                    .rowsBetween(before, -1)), F.lit(0)).alias("_crawl_offset"))
    joined = (on_page.join(page_offsets, ["app_id", "crawl_id", "page_no"])
              .join(crawl_offsets, ["app_id", "crawl_id"]))
    rank = F.col("_crawl_offset") + F.col("_page_offset") + F.col("_on_page")
    return joined.withColumn("rank", rank.cast("long")).drop(
        "_on_page", "_page_offset", "_crawl_offset")


def review_listing(reviews: DataFrame) -> DataFrame:
    """Per-review view in collection order with hours played and a rank."""
    hours = F.col("playtime").cast("double") / 60
    return collection_rank(reviews).select(
        "crawl_id", "page_no", "pos", "app_id", "author", "timestamp",
        hours.alias("hours"), hours_label("playtime").alias("hours_label"),
        "language", "content", "votes_up", "votes_funny", "rank")


# ---------------------------------------------------------------- approximate

def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact reviews and HyperLogLog++ distinct authors per product."""
    return reviews.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("author", rsd).cast("double").alias("reviewers"))


def approx_daily_distinct_reviewers(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact reviews and estimated distinct authors per product and UTC day."""
    return reviews.groupBy("app_id", utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("author", rsd).cast("double").alias("reviewers"))


def approx_playtime_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of playtime per product
    (rank error at most n / accuracy)."""
    q = F.percentile_approx("playtime", [0.5, 0.9, 0.99], accuracy)
    agg = (reviews.where(F.col("playtime").isNotNull())
           .groupBy("app_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return agg.select("app_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


# ---------------------------------------------------------------- current versions

VERSION_ORDER = ("updated", "fetched_at", "crawl_id", "page_no", "pos")
VERSION_VALUES = ("app_id", "author", "playtime", "content", "language", "timestamp", "updated",
                  "votes_up", "votes_funny", "recommended", "comment_count", "crawl_id",
                  "fetched_at")


def review_versions_latest(reviews: DataFrame) -> DataFrame:
    """One current version per ``recommendationid``: greatest ``updated`` (NULL
    lowest), then ``fetched_at``, then position; ``seen`` counts the copies.

    ``reviews`` must carry ``updated``; columns that it lacks are left out. A plain aggregate over a struct whose
    leading fields are the ordering, so partial aggregation applies.
    """
    order = [F.col(c).alias("_o_" + c) for c in VERSION_ORDER]
    values = [c for c in VERSION_VALUES if c in reviews.columns]
    winner = F.max(F.struct(*order, *values)).alias("_w")
    agg = (reviews.where(F.col("recommendationid").isNotNull())
           .groupBy("recommendationid").agg(winner, F.count(F.lit(1)).alias("seen")))
    return agg.select("recommendationid", *[F.col("_w." + c).alias(c) for c in values],
                      "seen")


def review_history(reviews: DataFrame) -> DataFrame:
    """Per review id across all collected copies: product, copies, distinct
    crawls, first and last fetch, lowest and highest helpful votes, whether
    the vote flag ever flipped and whether the text was ever edited.

    Texts are compared by a 64-bit hash so the aggregate never holds them;
    every figure is a partial (map-side) aggregate, so an id collected in a
    large share of all crawls still spreads over tasks.
    """
    text_hash = F.xxhash64(F.coalesce(F.col("content"), F.lit("\u0000null")))
    return (reviews.where(F.col("recommendationid").isNotNull())
            .groupBy("recommendationid")
            .agg(F.min("app_id").alias("app_id"),
                 F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("crawl_id").alias("crawls"),
                 F.min("fetched_at").alias("first_fetched"),
                 F.max("fetched_at").alias("last_fetched"),
                 F.min("votes_up").alias("min_votes_up"),
                 F.max("votes_up").alias("max_votes_up"),
                 F.coalesce(F.min("recommended") != F.max("recommended"), F.lit(False))
                 .alias("flipped"),
                 (F.min(text_hash) != F.max(text_hash)).alias("edited")))


def current_recommendation_summary(versions: DataFrame,
                                   products: DataFrame | None = None) -> DataFrame:
    """Recommendation split over the current version of each distinct review."""
    agg = _with_products(
        versions.groupBy("app_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("recommended")).alias("rec"),
            F.count_if(F.col("updated") > F.col("timestamp")).alias("ed")),
        products)
    n = F.coalesce("n", F.lit(0)).cast("long")
    rec = F.coalesce("rec", F.lit(0)).cast("long")
    return agg.select("app_id", n.alias("reviews"), rec.alias("recommended"),
                      (n - rec).alias("not_recommended"),
                      F.coalesce(percent(rec, n), F.lit(0.0)).alias("recommend_percent"),
                      F.coalesce("ed", F.lit(0)).cast("long").alias("edited"))
