"""Keep topic pages, topic observations and the discussion table current as
forum pages land.

All state lives in append-only logs partitioned by key bucket and
micro-batch (``BatchLog``): batch ``n`` writes only partitions ``batch=n``,
so a replayed batch replaces exactly its own output and no batch rewrites
the table. The current state is derived when it is read.

``ThreadUpsert`` maintains the current topic page per URL: a fetch is
written only when it is newer (``fetched_at``, then ``fetch_id``) than the
stored one, so an older fetch arriving late never replaces a newer one.

``DiscussionIngest`` reads listing pages and topic pages as one stream (a
union of the two sources, so one checkpoint orders them). Per batch it logs
the listing fetches with their topics (each fetch parsed once, on landing),
parses only the batch's newest fetch of each topic URL,
and rebuilds, as a unit, every crawl whose listing pages changed or whose
topics link a URL whose page changed; a URL-to-crawl link log, written with
each rebuild, finds the latter by reading only the changed URLs' buckets. A topic page may arrive before or after
the listing that links it: either way the join runs when the later lands.

``TopicUpsert`` logs the topic observations of each rebuilt crawl and
merges the re-derived latest observation of every touched URL into the
current topics table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.operators import forum as FO
from voxlake.operators.latest import FETCH_ORDER, latest_by
from voxlake.sources.table_store import BatchLog
from voxlake.sources.tables import LISTING_PAGES, THREAD_PAGES
from voxlake.streaming.review_ingest import FILES_PER_BATCH, LOG_COLUMNS, current_links, latest_batch_rows

THREAD_COLUMNS = ["url", "fetch_id", "status", "fetched_at", "html"]
DISCUSSION_COLUMNS = FO.TOPIC_COLUMNS + ["content", "media", "comments"]


def _persisted(apply):
    def run(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            apply(self, batch, batch_id + 1)
        finally:
            batch.unpersist()
    return run


class ThreadUpsert:
    """The current topic page per URL, maintained as an upserted table.

    Each batch keeps its newest fetch per URL and writes it to the current
    table only where it is newer (``fetched_at``, then ``fetch_id``) than the
    stored page, so an older fetch arriving late is ignored. The table is a
    log of winners: a URL's current page is its row from the latest batch
    that wrote one.
    """

    def __init__(self, spark: SparkSession, state_root: str, buckets: int | None = None):
        self.table = BatchLog(spark, f"{state_root.rstrip('/')}/thread_pages_current", "url",
                              buckets)

    @_persisted
    def apply(self, batch: DataFrame, n: int) -> None:
        newest = latest_by(batch.select(*THREAD_COLUMNS), ["url"])
        urls = self.table.key_set(newest)
        stored = latest_batch_rows(self.table, self.table, n - 1, urls)
        if stored is None:
            winners = newest
        else:
            order = F.struct(*[F.col(c) for c in FETCH_ORDER])
            old = stored.select("url", F.struct(*[F.col(c) for c in FETCH_ORDER]).alias("_old"))
            winners = (newest.join(old, "url", "left")
                       .where(F.col("_old").isNull() | (order > F.col("_old")))
                       .drop("_old"))
        self.table.write(winners, n)

    def current(self) -> DataFrame | None:
        rows = latest_batch_rows(self.table, self.table, None)
        return None if rows is None else rows.select(*THREAD_COLUMNS)


def run_thread_upsert(spark: SparkSession, landing_dir: str, state_root: str,
                      checkpoint_dir: str, max_files_per_trigger: int = FILES_PER_BATCH,
                      buckets: int | None = None) -> ThreadUpsert:
    """Upsert every topic-page file landed so far, then stop (resumable)."""
    upsert = ThreadUpsert(spark, state_root, buckets)
    stream = (spark.readStream.schema(THREAD_PAGES)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    (stream.writeStream.foreachBatch(upsert.apply).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())
    return upsert


# ---------------------------------------------------------------- discussions

LISTING_META = ["crawl_id", "page_no", "fetch_id", "app_id", "status", "fetched_at", "failed"]


class DiscussionIngest:
    """Logs of the discussion ingest under ``state_root``.

    Listing fetches are logged without their HTML: each fetch is parsed once
    when it lands and its topics are logged with its ``fetch_id``, so
    rebuilding a crawl selects the topics of its current fetches by a join
    instead of parsing pages again. Topic pages are likewise parsed once per
    landed fetch.
    """

    def __init__(self, spark: SparkSession, state_root: str, buckets: int | None = None):
        root = state_root.rstrip("/")
        self.listing = BatchLog(spark, f"{root}/listing_fetch_log", "crawl_id", buckets)
        self.fetch_topics = BatchLog(spark, f"{root}/listing_topic_log", "crawl_id", buckets)
        self.threads = BatchLog(spark, f"{root}/thread_parse_log", "url", buckets)
        self.rows = BatchLog(spark, f"{root}/discussion_log", "crawl_id", buckets)
        self.crawls = BatchLog(spark, f"{root}/discussion_crawl_log", "crawl_id", buckets)
        self.url_links = BatchLog(spark, f"{root}/url_link_log", "url", buckets)

    @_persisted
    def apply(self, batch: DataFrame, n: int) -> None:
        listing_rows = (batch.where(F.col("kind") == "listing").select(*LISTING_PAGES.names)
                        .dropDuplicates(["fetch_id"]))
        thread_rows = batch.where(F.col("kind") == "thread").select(*THREAD_COLUMNS)
        self.listing.write(listing_rows.withColumn("failed", FO.page_failed("status", "html"))
                           .select(*LISTING_META), n)
        # each listing fetch the reader could use is parsed once, on landing
        self.fetch_topics.write(FO.extract_topics(FO.listing_page_scan(listing_rows, current=False),
                                                  carry=("fetch_id",)), n)
        # each topic page fetch is parsed once, on landing (the batch's newest per URL)
        self.threads.write(FO.parse_threads(thread_rows, current=True, carry=FETCH_ORDER), n)

        changed_urls = self.url_links.key_set(thread_rows)
        crawls = listing_rows.select("crawl_id")
        linked = (current_links(self.url_links, self.crawls, n - 1, changed_urls)
                  if changed_urls.buckets else None)
        if linked is not None:
            crawls = crawls.unionByName(linked.select("crawl_id"))
        rebuilt = self.listing.key_set(crawls)
        if not rebuilt.buckets:
            return
        current = latest_by(self.listing.read(n, rebuilt).drop(*LOG_COLUMNS),
                            ["crawl_id", "page_no"])
        usable = current.where(F.col("page_no").between(1, FO.LISTING_MAX_PAGES)
                               & ~F.col("failed")).select("fetch_id")
        topics = (self.fetch_topics.read(n, rebuilt).join(usable, "fetch_id", "left_semi")
                  .select(*FO.TOPIC_COLUMNS).persist())
        try:
            self._rebuild(n, rebuilt, topics, thread_rows)
        finally:
            topics.unpersist()

    def _rebuild(self, n: int, rebuilt, topics: DataFrame, thread_rows: DataFrame) -> None:
        urls = self.threads.key_set(topics.where(F.col("url") != ""))
        parsed = self.threads.read(n, urls)
        threads = None if parsed is None else latest_by(parsed.drop(*LOG_COLUMNS), ["url"],
                                                        FETCH_ORDER)
        if threads is None:
            threads = FO.parse_threads(thread_rows.where(F.lit(False)), carry=FETCH_ORDER)
        self.rows.write(FO.collect_discussions(topics, threads), n)
        self.crawls.write(rebuilt.frame, n)
        written_rows = self.rows.read(n, rebuilt).where(F.col("batch") == n)
        self.url_links.write(written_rows.where(F.col("url") != "")
                             .select("url", "crawl_id").distinct(), n)

    def current(self) -> DataFrame | None:
        rows = latest_batch_rows(self.rows, self.crawls, None)
        return None if rows is None else rows.select(*DISCUSSION_COLUMNS)


def run_discussion_ingest(spark: SparkSession, listing_dir: str, thread_dir: str,
                          state_root: str, checkpoint_dir: str,
                          max_files_per_trigger: int = FILES_PER_BATCH, buckets: int | None = None) -> DiscussionIngest:
    """Process every listing and topic page file landed so far, then stop;
    a later call resumes from the checkpoint."""
    ingest = DiscussionIngest(spark, state_root, buckets)
    listing = (spark.readStream.schema(LISTING_PAGES)
               .option("maxFilesPerTrigger", max_files_per_trigger).parquet(listing_dir))
    threads = (spark.readStream.schema(THREAD_PAGES)
               .option("maxFilesPerTrigger", max_files_per_trigger).parquet(thread_dir))
    both = (listing.select(F.lit("listing").alias("kind"), *LISTING_PAGES.names)
            .unionByName(threads.select(F.lit("thread").alias("kind"), *THREAD_COLUMNS),
                         allowMissingColumns=True))
    (both.writeStream.foreachBatch(ingest.apply).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())
    return ingest


# ---------------------------------------------------------------- topic observations

class TopicUpsert:
    """The latest listing observation per topic URL, maintained as a table
    keyed by URL as listing pages are applied in batches.

    A batch logs the listing fetches and rebuilds the topic observations of
    the crawls it touches (as a unit, so a crawl that no longer lists a
    topic drops it). The URLs those crawls listed before or list now are
    re-derived from all current observations and merged into the current
    topics table; a URL no longer listed anywhere gets a tombstone.
    Re-applying a batch changes nothing, and any split of the pages into
    batches gives the same table.
    """

    def __init__(self, spark: SparkSession, state_root: str, buckets: int | None = None):
        root = state_root.rstrip("/")
        self.listing = BatchLog(spark, f"{root}/listing_fetch_log", "crawl_id", buckets)
        self.observations = BatchLog(spark, f"{root}/topic_log", "crawl_id", buckets)
        self.crawls = BatchLog(spark, f"{root}/topic_crawl_log", "crawl_id", buckets)
        self.topics = BatchLog(spark, f"{root}/topics_current", "url", buckets)

    @_persisted
    def apply(self, listing_rows: DataFrame, n: int) -> None:
        listing_rows = listing_rows.select(*LISTING_PAGES.names).dropDuplicates(["fetch_id"])
        self.listing.write(listing_rows, n)
        crawls = self.listing.key_set(listing_rows)
        before = latest_batch_rows(self.observations, self.crawls, n - 1, crawls)
        pages = FO.current_listing_pages(self.listing.read(n, crawls).drop(*LOG_COLUMNS))
        self.observations.write(
            FO.extract_topics(FO.listing_page_scan(pages, current=False))
            .where(F.col("url") != ""), n)
        self.crawls.write(crawls.frame, n)

        touched = self.observations.read(n, crawls).where(F.col("batch") == n).select("url")
        if before is not None:
            touched = touched.unionByName(before.select("url"))
        urls = self.topics.key_set(touched)
        rows = latest_batch_rows(self.observations, self.crawls, n)
        rows = rows.drop(*LOG_COLUMNS).join(urls.frame, "url", "left_semi")
        derived = FO.topic_latest(rows).withColumn("deleted", F.lit(False))
        gone = urls.frame.join(derived.select("url"), "url", "left_anti").select(
            "url", *[F.lit(None).cast(f.dataType).alias(f.name)
                     for f in derived.schema.fields if f.name not in ("url", "deleted")],
            F.lit(True).alias("deleted"))
        self.topics.write(derived.unionByName(gone), n)

    def current(self) -> DataFrame | None:
        rows = latest_batch_rows(self.topics, self.topics, None)
        if rows is None:
            return None
        return rows.where(~F.col("deleted")).select(
            "url", "app_id", "title", "author", "reply_count", "date", "fetched_at", "listings",
            "first_listed")
