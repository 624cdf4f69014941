"""Forum jobs: topics, posts, comments, media and the discussion table.

Each job takes the session and the folder holding the landed tables and reads
the current fetch of every listing and topic page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxlake.operators import forum as FO, forum_search as FS, influence
from voxlake.operators.latest import current_listing_pages, current_thread_pages, upsert_latest
from voxlake.plans.common import pin_utc, written
from voxlake.session import new_work_dir
from voxlake.sources.table_store import VersionedTable
from voxlake.sources.tables import read_table
from voxlake.streaming.discussion_ingest import TopicUpsert

# Common words of three languages, a title's label, and a word that nobody uses.
SEARCHES = ("just HAVE will", "nicht aber", "что уже ещё", "pinned: that", "zzzzzz")


def _listing(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, root, "listing_pages")


def _threads(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return FO.parse_threads(read_table(spark, root, "thread_pages"))


def topics(spark: SparkSession, root: str) -> DataFrame:
    return FO.extract_topics(FO.listing_page_scan(_listing(spark, root)))


def discussions(spark: SparkSession, root: str) -> DataFrame:
    return FO.collect_discussions(topics(spark, root), _threads(spark, root))


def listing_pages_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current fetch of every listing page, committed to an upsertable table."""
    table = VersionedTable(spark, new_work_dir(spark, "listing_pages_current"))
    table.upsert(_listing(spark, root), lambda cur, new: current_listing_pages(
        new if cur is None else upsert_latest(cur, new, ["crawl_id", "page_no"])))
    return table.read()


def thread_pages_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current fetch of every topic page by URL, committed to an upsertable table."""
    pin_utc(spark)
    table = VersionedTable(spark, new_work_dir(spark, "thread_pages_current"))
    table.upsert(read_table(spark, root, "thread_pages"), lambda cur, new: current_thread_pages(
        new if cur is None else upsert_latest(cur, new, ["url"])))
    return table.read()


def listing_page_scan(spark: SparkSession, root: str) -> DataFrame:
    return FO.listing_page_scan(_listing(spark, root)).select(
        "crawl_id", "page_no", "app_id", "fetch_id")


def extract_elements(spark: SparkSession, root: str) -> DataFrame:
    """Comment texts (div.commentthread_comment_text, compact) of every
    non-failed current topic page."""
    pin_utc(spark)
    pages = FO.current_thread_pages(read_table(spark, root, "thread_pages"))
    ok = pages.where(~FO.page_failed("status", "html"))
    return FO.extract_elements(ok, "div", "commentthread_comment_text", None, "compact")


def extract_topics(spark: SparkSession, root: str) -> DataFrame:
    return topics(spark, root).drop("fetched_at")


def extract_posts(spark: SparkSession, root: str) -> DataFrame:
    return FO.extract_posts(_threads(spark, root))


def extract_comments(spark: SparkSession, root: str) -> DataFrame:
    return FO.extract_comments(_threads(spark, root))


def extract_media_links(spark: SparkSession, root: str) -> DataFrame:
    return FO.extract_media_links(_threads(spark, root))


def media_counts(spark: SparkSession, root: str) -> DataFrame:
    return FO.media_counts(_threads(spark, root))


def nest_comments(spark: SparkSession, root: str) -> DataFrame:
    return FO.nest_comments(_threads(spark, root))


def topic_thread_join(spark: SparkSession, root: str) -> DataFrame:
    return FO.topic_thread_join(topics(spark, root), _threads(spark, root))


def collect_discussions(spark: SparkSession, root: str) -> DataFrame:
    """The discussion table, written partitioned by product."""
    return written(spark, discussions(spark, root), "discussions", partition_by=["app_id"])


def topic_running_counts(spark: SparkSession, root: str) -> DataFrame:
    listing = _listing(spark, root)
    return FO.topic_running_counts(listing, FO.extract_topics(FO.listing_page_scan(listing)))


def discussion_listing(spark: SparkSession, root: str) -> DataFrame:
    return FO.discussion_listing(discussions(spark, root))


def discussion_crawl_health(spark: SparkSession, root: str) -> DataFrame:
    listing = _listing(spark, root)
    joined = FO.topic_thread_join(FO.extract_topics(FO.listing_page_scan(listing)),
                                  _threads(spark, root))
    return FO.discussion_crawl_health(listing, joined)


def topic_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest observation of every topic URL, kept as a table keyed by URL;
    the landed listing pages are applied as one upsert batch."""
    upsert = TopicUpsert(spark, new_work_dir(spark, "topic_upserts"))
    upsert.apply(_listing(spark, root), 0)
    return upsert.current()


def trending_topics(spark: SparkSession, root: str) -> DataFrame:
    """Replies each listed topic gained since the crawl before, ranked per crawl."""
    return FO.trending_topics(FO.topic_blocks(FO.listing_page_scan(_listing(spark, root))))


def product_media_summary(spark: SparkSession, root: str) -> DataFrame:
    return FO.product_media_summary(discussions(spark, root))


def forum_search(spark: SparkSession, root: str, searches=SEARCHES) -> DataFrame:
    """The ten topics that match each search text best, from a stored index."""
    latest = FO.topic_latest(topics(spark, root))
    texts = written(spark, FS.topic_texts(latest, FO.extract_posts(_threads(spark, root))), "topic_texts")
    return FS.search(written(spark, FS.postings(texts), "search_index"), texts.drop("words"), searches)


def influential_posters(spark: SparkSession, root: str) -> DataFrame:
    """Each forum's opinion leaders: people whose topics draw comments from people who
    draw comments themselves."""
    comments = FO.extract_comments(_threads(spark, root))
    between = influence.comments_between(comments, FO.topic_latest(topics(spark, root)))
    return influence.influential_posters(written(spark, between, "forum_comments"),
                                         lambda df, name: written(spark, df, name))
