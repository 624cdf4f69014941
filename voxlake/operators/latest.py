"""Current state of re-fetched pages: the latest fetch of every key wins.

A page may be fetched many times (retries, later crawls, redelivered rows).
The current table keeps, per key, the fetch with the greatest ``fetched_at``,
a tie going to the greater ``fetch_id``. Every column is copied from the
winner, so a failed latest fetch replaces an earlier success.

The merge is a ``row_number() = 1`` filter over a window partitioned by the
key. Spark inserts a partial ``WindowGroupLimit`` before the shuffle, so
retries that sit in the same input split are dropped map-side. Because the
result depends only on the set of fetches, merging a new batch into the
current table (``upsert_latest``) is idempotent and independent of how the
fetches were split into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FETCH_ORDER = ("fetched_at", "fetch_id")


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str] = FETCH_ORDER) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (descending)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (df.withColumn("_latest_rank", F.row_number().over(w))
              .where(F.col("_latest_rank") == 1)
              .drop("_latest_rank"))


def upsert_latest(current: DataFrame, updates: DataFrame, keys: Sequence[str],
                  order: Sequence[str] = FETCH_ORDER) -> DataFrame:
    """Merge new fetches into a current table; re-applying a batch, or an
    older fetch, changes nothing."""
    return latest_by(current.unionByName(updates), keys, order)


def page_failed(status: str = "status", payload: str = "body") -> Column:
    """A fetch failed when its status is NULL or outside 200-299, or it has no payload."""
    s = F.col(status)
    return s.isNull() | (s < 200) | (s > 299) | F.col(payload).isNull()


def current_review_pages(review_pages: DataFrame) -> DataFrame:
    """Current fetch of every (crawl_id, page_no) of the review listing."""
    return latest_by(review_pages, ["crawl_id", "page_no"]).select(
        "crawl_id", "page_no", "fetch_id", "app_id", "status", "fetched_at", "landed_at", "body")


def current_listing_pages(listing_pages: DataFrame) -> DataFrame:
    """Current fetch of every (crawl_id, page_no) of the forum topic lists."""
    return latest_by(listing_pages, ["crawl_id", "page_no"]).select(
        "crawl_id", "page_no", "fetch_id", "app_id", "status", "fetched_at", "html")


def current_thread_pages(thread_pages: DataFrame) -> DataFrame:
    """Current fetch of every topic URL (URLs compare exactly)."""
    return latest_by(thread_pages, ["url"]).select(
        "url", "fetch_id", "status", "fetched_at", "html")
