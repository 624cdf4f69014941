"""Forum discussions: topics from listing pages, posts and comments from topic
pages, and the joined discussion table.

HTML is parsed once per current page, in Python tasks fed by Arrow batches
(``mapInArrow``); everything after the parse is DataFrame work. Only the
columns a parse needs are selected before it, since the Python stage is
opaque to column pruning. The thread parse yields one row per URL with the
post, its media and the nested comments, and every thread report is a
projection or explode of that one row, so a page is parsed once per plan.
"""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from voxlake.functions import forum_pages, html as html_mod
from voxlake.functions.text import first_integer
from voxlake.operators.latest import (current_listing_pages, current_thread_pages, latest_by,
                                      page_failed)

# Ship the parsing helpers with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(html_mod)
cloudpickle.register_pickle_by_value(forum_pages)

# Listing pages the forum reader visits per crawl.
LISTING_MAX_PAGES = 5
# Shown in the listing when a topic has no opening-post text.
EMPTY_BODY_PLACEHOLDER = "본문 내용 없음"

LINK = StructType([StructField("type", StringType()), StructField("url", StringType())])
MEDIA = StructType([StructField("image_count", LongType()), StructField("video_count", LongType()),
                    StructField("media_links", ArrayType(LINK))])
COMMENT = StructType([StructField("author", StringType()), StructField("content", StringType()),
                      StructField("date", StringType()), StructField("media", MEDIA)])
THREAD = StructType([
    StructField("url", StringType()), StructField("found", BooleanType()),
    StructField("has_post", BooleanType()), StructField("content", StringType()),
    StructField("media", MEDIA), StructField("comments", ArrayType(COMMENT)),
])
TOPIC_FIELDS = [StructField("pos", IntegerType()), StructField("title", StringType()),
                StructField("url", StringType()), StructField("reply_text", StringType()),
                StructField("author", StringType()), StructField("date", StringType())]



def empty_media():
    """Media of a post or comment without any: zeros and no links."""
    return F.struct(F.lit(0).cast("long").alias("image_count"),
                    F.lit(0).cast("long").alias("video_count"),
                    F.array().cast(ArrayType(LINK)).alias("media_links"))


# ------------------------------------------------------------------ listing pages

def listing_page_scan(listing_pages: DataFrame, max_pages: int | None = LISTING_MAX_PAGES,
                      current: bool = True) -> DataFrame:
    """Current listing pages 1..max_pages that did not fail (failed pages are
    skipped, later pages are still read)."""
    in_range = F.col("page_no") >= 1
    if max_pages is not None:
        in_range = in_range & (F.col("page_no") <= max_pages)
    # the page range is a property of the key, so it is applied before the merge
    pages = listing_pages.where(in_range)
    if current:
        pages = current_listing_pages(pages)
    return pages.where(~page_failed("status", "html"))


TOPIC_COLUMNS = ["crawl_id", "page_no", "pos", "app_id", "title", "url", "reply_count", "author",
                 "date"]


def topic_blocks(scanned: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per topic block of each scanned listing page, in document order,
    with the reply count as text; the ``carry`` columns of the page are copied to
    its topics."""
    keep = ["crawl_id", "page_no", "app_id", "fetched_at", *carry]
    src = scanned.select(*keep, "html")
    keep_types = [f.dataType for f in src.schema.fields if f.name in keep]
    arrow_types = [_arrow_type(t) for t in keep_types]
    out_schema = StructType([f for f in src.schema.fields if f.name in keep] + TOPIC_FIELDS)
    fn = functools.partial(forum_pages.listing_batches, keep=keep, keep_types=arrow_types)
    return src.mapInArrow(fn, out_schema)


def extract_topics(scanned: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The topic blocks with the reply count as a number."""
    return topic_blocks(scanned, carry).select("crawl_id", "page_no", "app_id", "pos", "title", "url",
                         first_integer("reply_text").alias("reply_count"), "author", "date",
                         "fetched_at", *carry)


def _arrow_type(t):
    import pyarrow as pa
    return {LongType: pa.int64(), IntegerType: pa.int32(), StringType: pa.string(),
            TimestampType: pa.timestamp("us", tz="UTC")}[type(t)]


def topic_running_counts(listing_pages: DataFrame, topics: DataFrame,
                         max_pages: int = LISTING_MAX_PAGES) -> DataFrame:
    """Topics per listing page 1..max_pages of every crawl and the running
    total; missing or failed pages add 0."""
    crawls = (listing_pages.groupBy("crawl_id")
              .agg(F.min("app_id").alias("app_id")))
    grid = crawls.select("crawl_id", "app_id",
                         F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("page_no"))
    counts = topics.groupBy("crawl_id", "page_no").agg(F.count(F.lit(1)).alias("topics"))
    w = (Window.partitionBy("crawl_id").orderBy("page_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = grid.join(counts, ["crawl_id", "page_no"], "left")
    topics_col = F.coalesce("topics", F.lit(0)).cast("long")
    return joined.select("crawl_id", "app_id", "page_no", topics_col.alias("topics"),
                         F.sum(topics_col).over(w).cast("long").alias("running_total"))


# ------------------------------------------------------------------ topic pages

def parse_threads(thread_pages: DataFrame, current: bool = True,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per topic URL: ``found`` (current fetch did not fail),
    ``has_post``, opening-post ``content`` and ``media``, and ``comments``;
    the ``carry`` columns of the page are copied through."""
    pages = current_thread_pages(thread_pages) if current else thread_pages
    src = pages.select("url", "html", page_failed("status", "html").alias("failed"), *carry)
    fields = [f for f in src.schema.fields if f.name in carry]
    fn = functools.partial(forum_pages.thread_batches, keep=tuple(f.name for f in fields),
                           keep_types=tuple(_arrow_type(f.dataType) for f in fields))
    return src.mapInArrow(fn, StructType(THREAD.fields + fields))


def extract_posts(threads: DataFrame) -> DataFrame:
    return threads.select("url", "found", "content")


def extract_comments(threads: DataFrame) -> DataFrame:
    return (threads.where("found")
            .select("url", F.posexplode("comments").alias("pos", "c"))
            .select("url", "pos", "c.author", "c.content", "c.date"))


def _post_and_comments(threads: DataFrame) -> DataFrame:
    """One row per opening post (``comment_pos`` NULL) and kept comment, with its media.
    One explode over both, so that a page is parsed once."""
    post = F.when(F.col("has_post"), F.array("media")).otherwise(F.array().cast(ArrayType(MEDIA)))
    parts = F.concat(post, F.col("comments.media"))
    place = F.col("place") - F.col("has_post").cast("int")
    return (threads.where("found").select("url", "has_post", F.posexplode(parts).alias("place", "m"))
            .select("url", F.when(place >= 0, place).alias("comment_pos"), "m"))


def extract_media_links(threads: DataFrame) -> DataFrame:
    """Every media link of each opening post (``comment_pos`` NULL) and kept comment."""
    return (_post_and_comments(threads)
            .select("url", "comment_pos", F.posexplode("m.media_links").alias("link_pos", "l"))
            .select("url", "comment_pos", "link_pos", F.col("l.type").alias("type"),
                    F.col("l.url").alias("link")))


def media_counts(threads: DataFrame) -> DataFrame:
    """Counted images, videos and ``has_media`` per opening post and kept comment."""
    return _post_and_comments(threads).select(
        "url", "comment_pos", "m.image_count", "m.video_count",
        ((F.col("m.image_count") > 0) | (F.col("m.video_count") > 0)).alias("has_media"))


def nest_comments(threads: DataFrame) -> DataFrame:
    """Each non-failed topic page's comments as one ordered array."""
    return threads.where("found").select("url", "comments")


def nest_comment_rows(comments: DataFrame) -> DataFrame:
    """Gather flat comment rows (url, pos, author, content, date[, media]) into
    one array per URL ordered by ``pos``: the way in for forum data that is
    already tabular. Bounded by a topic's comment count."""
    media = F.col("media") if "media" in comments.columns else empty_media()
    item = F.struct(F.col("pos").alias("pos"),
                    F.struct("author", "content", "date", media.alias("media")).alias("c"))
    return (comments.groupBy("url").agg(F.array_sort(F.collect_list(item)).alias("_items"))
            .select("url", F.transform("_items", lambda x: x.getField("c")).alias("comments")))


# ------------------------------------------------------------------ topics with threads

def _usable_url():
    return F.col("url").isNotNull() & (F.col("url") != "")


def _with_thread(topics: DataFrame, threads: DataFrame) -> DataFrame:
    """Every topic with its thread's columns (``_url`` and others), if it has one.

    Topics without a URL are joined under a key of their own that finds nothing,
    so that they spread over all tasks.
    """
    place = F.concat_ws("/", "crawl_id", "page_no", "pos")
    keyed = topics.withColumn("_key", F.when(_usable_url(), F.col("url")).otherwise(place))
    return keyed.join(threads, (F.col("_key") == F.col("_url")) & _usable_url(), "left")


def topic_thread_join(topics: DataFrame, threads: DataFrame) -> DataFrame:
    """Every topic row with its thread's post text and comment count."""
    t = threads.where("found").select(
        F.col("url").alias("_url"), F.col("content").alias("_content"),
        F.size("comments").cast("long").alias("_n"))
    joined = _with_thread(topics, t)
    found = F.col("_url").isNotNull()
    return joined.select(
        "crawl_id", "page_no", "pos", "app_id", "title", "url", "reply_count", "author", "date",
        found.alias("found"), F.when(found, F.col("_content")).otherwise(F.lit("")).alias("content"),
        F.when(found, F.col("_n")).otherwise(F.lit(0).cast("long")).alias("comment_count"))


def collect_discussions(topics: DataFrame, threads: DataFrame) -> DataFrame:
    """The discussion table: each topic with its post, post media and comments.

    A left join on URL keeps every topic row (repeated topics stay repeated).
    """
    t = threads.where("found").select(
        F.col("url").alias("_url"), F.col("content").alias("_content"),
        F.when(F.col("has_post"), F.col("media")).alias("_media"),
        F.col("comments").alias("_comments"))
    joined = _with_thread(topics, t)
    found = F.col("_url").isNotNull()
    return joined.select(
        "crawl_id", "page_no", "pos", "app_id", "title", "url", "reply_count", "author", "date",
        F.when(found, F.col("_content")).otherwise(F.lit("")).alias("content"),
        F.coalesce(F.col("_media"), empty_media()).alias("media"),
        F.coalesce(F.col("_comments"), F.array().cast(ArrayType(COMMENT))).alias("comments"))


def discussion_listing(discussions: DataFrame) -> DataFrame:
    """One row per comment (or one row for a topic without comments)."""
    n = F.size("comments")
    return discussions.select(
        "crawl_id", "page_no", "pos", "app_id", "title", n.alias("comments_extracted"),
        "author", "date", "url",
        F.when(F.col("content") == "", F.lit(EMPTY_BODY_PLACEHOLDER))
         .otherwise(F.col("content")).alias("body"),
        F.posexplode_outer("comments").alias("comment_pos", "c"),
    ).select("crawl_id", "page_no", "pos", "app_id", "title", "comments_extracted", "author",
             "date", "url", "body", "comment_pos",
             F.col("c.author").alias("comment_author"), F.col("c.date").alias("comment_date"),
             F.col("c.content").alias("comment_content"))


def discussion_crawl_health(listing_pages: DataFrame, joined_topics: DataFrame) -> DataFrame:
    """Per listing crawl: fetches, pages, failed current pages, topics and
    how many topics have a usable topic page."""
    fetch_stats = (listing_pages.groupBy("crawl_id")
                   .agg(F.min("app_id").alias("app_id"),
                        F.count(F.lit(1)).alias("fetches"),
                        F.count_distinct("page_no").alias("pages")))
    # The window needs only whether a fetch failed, so no page text is shuffled.
    flags = listing_pages.select("crawl_id", "page_no", "fetched_at", "fetch_id",
                                 page_failed("status", "html").alias("failed"))
    failed = (latest_by(flags, ["crawl_id", "page_no"]).groupBy("crawl_id")
              .agg(F.count_if("failed").alias("failed_pages")))
    topic_stats = (joined_topics.groupBy("crawl_id")
                   .agg(F.count(F.lit(1)).alias("topics"),
                        F.count_if(F.col("found")).alias("threads_found")))
    out = fetch_stats.join(failed, "crawl_id", "left").join(topic_stats, "crawl_id", "left")
    topics = F.coalesce("topics", F.lit(0)).cast("long")
    found = F.coalesce("threads_found", F.lit(0)).cast("long")
    return out.select("crawl_id", "app_id", "fetches", "pages",
                      F.coalesce("failed_pages", F.lit(0)).cast("long").alias("failed_pages"),
                      topics.alias("topics"), found.alias("threads_found"),
                      (topics - found).alias("threads_missing"))


def topic_latest(topics: DataFrame) -> DataFrame:
    """Latest listing observation per topic URL, with how often and since when
    it was listed. ``topics`` carries the listing page's ``fetched_at``."""
    obs = F.struct("fetched_at", "crawl_id", "page_no", "pos", "app_id", "title", "author",
                   "reply_count", "date")
    agg = (topics.where(_usable_url()).groupBy("url")
           .agg(F.max(obs).alias("_w"), F.count(F.lit(1)).alias("listings"),
                F.min("fetched_at").alias("first_listed")))
    return agg.select("url", "_w.app_id", "_w.title", "_w.author", "_w.reply_count", "_w.date",
                      "_w.fetched_at", "listings", "first_listed")


def trending_topics(blocks: DataFrame) -> DataFrame:
    """Per forum crawl and topic URL, the replies gained since the crawl that listed
    the topic before, ranked within the crawl. ``blocks`` comes from ``topic_blocks``.

    Topics without a URL or a reply count are left out. A comma before three digits
    belongs to the number. A topic repeated within a crawl counts at its last place.
    """
    number = F.regexp_extract("reply_text", "[0-9]+(,[0-9]{3}(?![0-9]))*", 0)
    replies = F.replace(number, F.lit(","), F.lit("")).try_cast("long")
    last = F.max(F.struct("page_no", "pos", "app_id", "title", "fetched_at", "replies"))
    topics = (blocks.where(_usable_url() & F.col("reply_text").rlike("[0-9]"))
              .withColumn("replies", replies)
              .groupBy("crawl_id", "url").agg(last.alias("t"))
              .select("crawl_id", "url", "t.app_id", "t.title",
                      F.col("t.fetched_at").alias("observed_at"), "t.replies"))
    of_topic = Window.partitionBy("url").orderBy("observed_at", "crawl_id")
    gains = (topics.withColumn("previous", F.lag("replies").over(of_topic))
             .withColumn("gained", F.col("replies") - F.col("previous")))
    in_crawl = Window.partitionBy("crawl_id").orderBy(
        F.col("gained").desc_nulls_last(), F.col("replies").desc(), F.col("url"))
    return gains.withColumn("rank", F.when(F.col("gained").isNotNull(),
                                           F.row_number().over(in_crawl)))


def product_media_summary(discussions: DataFrame) -> DataFrame:
    """Per product: topics, posts with media, comments, comments with media,
    counted images and videos, and links over posts and comments."""
    c = F.col("comments")

    def has(m):
        return (m.getField("image_count") > 0) | (m.getField("video_count") > 0)

    per_topic = discussions.select(
        "app_id",
        has(F.col("media")).cast("long").alias("post_media"),
        F.size(c).cast("long").alias("n_comments"),
        F.size(F.filter(c, lambda x: has(x.getField("media")))).cast("long").alias("c_media"),
        (F.col("media.image_count")
         + F.aggregate(c, F.lit(0).cast("long"), lambda a, x: a + x["media"]["image_count"]))
        .alias("images"),
        (F.col("media.video_count")
         + F.aggregate(c, F.lit(0).cast("long"), lambda a, x: a + x["media"]["video_count"]))
        .alias("videos"),
        (F.size("media.media_links").cast("long")
         + F.aggregate(c, F.lit(0).cast("long"),
                       lambda a, x: a + F.size(x["media"]["media_links"]).cast("long")))
        .alias("links"))
    return per_topic.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("topics"), F.sum("post_media").alias("posts_with_media"),
        F.sum("n_comments").alias("comments"), F.sum("c_media").alias("comments_with_media"),
        F.sum("images").alias("images"), F.sum("videos").alias("videos"),
        F.sum("links").alias("links"))


# ------------------------------------------------------------------ generic elements

def extract_elements(pages: DataFrame, tag: str, css_class: str | None = None,
                     attr: str | None = None, text_mode: str = "trim",
                     key: str = "url") -> DataFrame:
    """Matching elements of each page, in document order, with one attribute
    (NULL when absent) or their text in ``text_mode`` (``trim``/``compact``)."""
    if text_mode not in ("trim", "compact"):
        raise ValueError("text_mode must be 'trim' or 'compact'")
    schema = StructType([StructField(key, StringType()), StructField("pos", IntegerType()),
                         StructField("value", StringType())])
    fn = functools.partial(forum_pages.element_batches, key=key, tag=tag, css_class=css_class,
                           attr=attr, text_mode=text_mode)
    return pages.select(F.col(key).cast("string").alias(key), "html").mapInArrow(fn, schema)
