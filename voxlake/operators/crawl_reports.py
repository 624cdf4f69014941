"""Crawl-level bookkeeping for review pages: what was fetched, read and kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxlake.operators.latest import latest_by, page_failed
from voxlake.operators.review_pages import APP_MAX_PAGES, cutoff_state, normalize_records
from voxlake.operators.reviews import APP_MIN_PLAYTIME_HOURS, collection_condition, utc_date


def review_page_counts(state: DataFrame, start=None, end=None,
                       min_playtime_hours: float = APP_MIN_PLAYTIME_HOURS) -> DataFrame:
    """Per kept page: records found, records valid and records the collection
    filters (period and minimum hours played) keep.

    A kept page always has at least one record, so one aggregate over the
    page's records covers every kept page, including pages whose records are
    all dropped. No join: the filters are evaluated as a predicate inline.
    """
    records = (state.where("kept")
               .select("crawl_id", "app_id", "page_no", "fetched_at",
                       F.posexplode("reviews").alias("pos", "rec")))
    valid = F.col("reason").isNull()
    rows = normalize_records(records, keep_invalid=True)
    kept = valid & F.coalesce(collection_condition(start, end, min_playtime_hours), F.lit(False))
    return (rows.groupBy("crawl_id", "page_no", "app_id")
            .agg(F.count(F.lit(1)).alias("found"),
                 F.count_if(valid).alias("valid"),
                 F.count_if(kept).alias("kept")))


def crawl_health(fetches: DataFrame, max_pages: int = APP_MAX_PAGES) -> DataFrame:
    """Per crawl: fetches, failed fetches, pages, pages kept, records and why
    the pager stopped (``max_pages``, ``no_cursor``, ``missing_page`` or
    ``bad_page``). ``fetches`` are classified, not yet reduced to the latest of each
    page, and read twice.

    All per-crawl figures are aggregates with partial aggregation; which of
    pages 1..max_pages+1 exist is kept as a bit mask, so no per-crawl list
    is ever collected.
    """
    page = F.col("page_no")
    present_bit = F.when((page >= 1) & (page <= max_pages + 1),
                         F.call_function("shiftleft", F.lit(1).cast("long"), page))
    state = cutoff_state(latest_by(fetches, ["crawl_id", "page_no"]), max_pages)
    per_crawl = fetches.groupBy("crawl_id").agg(
        F.min("app_id").alias("app_id"),
        F.count_distinct("fetch_id").alias("fetches"),
        F.count_distinct(F.when(F.col("reason") == "failed", F.col("fetch_id"))).alias("failed_fetches"),
        F.count_distinct("page_no").alias("pages"),
        F.bit_or(present_bit).alias("_present"))
    kept = F.col("kept")
    reading = (state.groupBy("crawl_id")
               .agg(F.count_if(kept).alias("kept_pages"),
                    F.sum(F.when(kept, F.col("n_records"))).alias("records"),
                    F.max_by(F.when(kept, F.col("cursor_missing")),
                             F.when(kept, F.col("page_no"))).alias("_last_no_cursor")))
    joined = per_crawl.join(reading, "crawl_id", "left")
    k = F.coalesce(F.col("kept_pages"), F.lit(0)).cast("long")
    next_present = (F.coalesce(F.col("_present"), F.lit(0))
                    .bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"),
                                                (k + 1).cast("int"))) != 0)
    stop = (F.when(k == max_pages, F.lit("max_pages"))
             .when((k >= 1) & F.coalesce(F.col("_last_no_cursor"), F.lit(False)), F.lit("no_cursor"))
             .when(~next_present, F.lit("missing_page"))
             .otherwise(F.lit("bad_page")))
    return joined.select(
        "crawl_id", "app_id", "fetches", "failed_fetches", "pages", k.alias("kept_pages"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"), stop.alias("stop_reason"))


def product_daily_health(review_pages: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product and UTC day of the fetch: fetches, failed fetches, pages with a
    fetch that did not fail, and reviews collected from that day's fetches.

    Redelivered rows are merged first, then fetches per page, then pages per day,
    each with partial aggregation and without the payload.
    """
    fetches = (review_pages.select("app_id", utc_date("fetched_at").alias("date"), "crawl_id",
                                   "page_no", "fetch_id", page_failed("status", "body").alias("failed"))
               .distinct())
    pages = fetches.groupBy("app_id", "date", "crawl_id", "page_no").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("failed").alias("failed_fetches"))
    days = pages.groupBy("app_id", "date").agg(
        F.sum("fetches").alias("fetches"), F.sum("failed_fetches").alias("failed_fetches"),
        F.count_if(F.col("fetches") > F.col("failed_fetches")).alias("pages_fetched"))
    collected = reviews.groupBy("app_id", utc_date("fetched_at").alias("date")).agg(
        F.count(F.lit(1)).alias("reviews_collected"))
    return days.join(collected, ["app_id", "date"], "left").fillna(0, ["reviews_collected"])
