"""What the crawler should fetch next: targets that are missing, broken or outdated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxlake.operators.forum import LISTING_MAX_PAGES
from voxlake.operators.latest import latest_by, page_failed
from voxlake.operators.review_pages import APP_MAX_PAGES, cutoff_state


def broken_review_crawls(fetches: DataFrame, max_pages: int = APP_MAX_PAGES) -> DataFrame:
    """Crawls that stopped before a page that failed or isn't JSON. ``fetches`` are
    classified review pages."""
    state = cutoff_state(latest_by(fetches, ["crawl_id", "page_no"]), max_pages)
    stop = F.min(F.when(~F.col("kept"), F.struct("page_no", "reason")))
    return (state.groupBy("crawl_id").agg(F.count_if("kept").alias("read"), stop.alias("stop"))
            .where((F.col("stop.page_no") == F.col("read") + 1) & F.col("stop.reason").isin("failed", "not_json"))
            .select("crawl_id"))


def _latest_flags(pages: DataFrame, *keys: str) -> DataFrame:
    """The latest fetch of each page and whether it failed, without moving the page itself."""
    return latest_by(pages.select(*keys, "fetch_id", "fetched_at", page_failed("status", "html").alias("failed")), keys)


def broken_listing_crawls(listing_pages: DataFrame, max_pages: int = LISTING_MAX_PAGES) -> DataFrame:
    """Forum crawls with a failed page among those that are read."""
    pages = listing_pages.where(F.col("page_no").between(1, max_pages))
    return _latest_flags(pages, "crawl_id", "page_no").where("failed").select("crawl_id").distinct()


def product_worklist(kind: str, products: DataFrame, pages: DataFrame, broken: DataFrame) -> DataFrame:
    """Products without any page, and those whose last crawl is among the ``broken``."""
    last = pages.groupBy("app_id").agg(F.max(F.struct("fetched_at", "crawl_id")).alias("last"))
    known = products.select("app_id").distinct().join(last, "app_id", "full_outer")
    marked = known.withColumn("crawl_id", F.col("last.crawl_id")).join(
        broken.withColumn("broken", F.lit(True)), "crawl_id", "left")
    reason = F.when(F.col("last").isNull(), "missing").when(F.col("broken"), "broken")
    return marked.select(F.lit(kind).alias("kind"), F.col("app_id").alias("target"), "app_id", reason.alias("reason"))


def topic_worklist(topics: DataFrame, thread_pages: DataFrame, gains: DataFrame) -> DataFrame:
    """Topics whose page was never fetched, failed, or is older than replies that a
    listing has shown since. ``gains`` are the rows of ``forum.trending_topics``."""
    grown = gains.where("gained > 0").groupBy("url").agg(F.max("observed_at").alias("grown_at"))
    seen = topics.select("url", "app_id").join(_latest_flags(thread_pages, "url"), "url", "left").join(grown, "url", "left")
    reason = (F.when(F.col("failed").isNull(), "missing").when(F.col("failed"), "broken")
              .when(F.col("grown_at") > F.col("fetched_at"), "outdated"))
    return seen.select(F.lit("topic").alias("kind"), F.col("url").alias("target"), "app_id", reason.alias("reason"))


def crawl_worklist(products: DataFrame, fetches: DataFrame, listing_pages: DataFrame,
                   thread_pages: DataFrame, topics: DataFrame, gains: DataFrame) -> DataFrame:
    """One row per target that needs a fetch, with the first reason that applies."""
    reviews = product_worklist("reviews", products, fetches, broken_review_crawls(fetches))
    forums = product_worklist("forum", products, listing_pages, broken_listing_crawls(listing_pages))
    return (reviews.unionByName(forums).unionByName(topic_worklist(topics, thread_pages, gains))
            .where(F.col("reason").isNotNull()))
