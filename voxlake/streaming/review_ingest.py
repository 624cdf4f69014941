"""Keep the typed review table, daily counts, the recommendation split and
the current version of every review current as review pages land.

State lives in append-only logs partitioned by key bucket and micro-batch
(``BatchLog``); micro-batch ``n`` writes only partitions ``batch=n``:

* ``fetch_log`` — every landed fetch (redelivered rows dropped per batch);
* ``review_log`` — the review rows of each crawl, rebuilt as a unit whenever
  the crawl gets a new fetch: the page cutoff may add or remove later pages,
  so the whole crawl is re-normalised from its current pages;
* ``crawl_log`` — which crawls each batch rebuilt; a crawl's rows are those
  of its latest rebuild, even when that rebuild has no rows;
* ``id_link_log`` — which review ids each rebuild of a crawl holds;
* ``version_log`` — the current version of every review id that a batch
  touched, re-derived from all current rows with that id (a tombstone when
  none is left).

Daily counts and the recommendation split are small aggregates kept as
versioned tables and updated by deltas: the rebuilt crawls' new rows minus
their previous rows. Per batch, writes are proportional to the crawls it
touches, and every read of a log is pruned to the buckets of the keys it
needs: a small ``id_link_log`` (review id to crawl, per rebuild) finds the
crawls holding a touched review id without reading other crawls.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.functions.text import percent
from voxlake.operators.review_pages import APP_MAX_PAGES, NORMALIZED_COLUMNS, normalized_reviews
from voxlake.operators.reviews import VERSION_VALUES, review_versions_latest, utc_date
from voxlake.sources.table_store import BatchLog, KeySet, VersionedTable
from voxlake.sources.tables import REVIEW_PAGES

OUTPUTS = ("daily", "split", "versions")
LOG_COLUMNS = ("bucket", "batch")
# A batch has a fixed cost, so a backlog is taken in few large ones.
FILES_PER_BATCH = 1_000


def add_delta(current: DataFrame | None, delta: DataFrame, key: list[str],
               measures: list[str]) -> DataFrame:
    """Current + delta per key; rows whose measures all become 0 are dropped."""
    if current is None:
        merged = delta
    else:
        merged = (current.unionByName(delta).groupBy(*key)
                  .agg(*[F.sum(m).alias(m) for m in measures]))
    nonzero = functools.reduce(lambda a, b: a | b, [F.col(m) != 0 for m in measures])
    return merged.where(nonzero)


def latest_batch_rows(log: BatchLog, marks: BatchLog, upto: int | None,
                      keys=None) -> DataFrame | None:
    """Rows of ``log`` from each key's latest batch in ``marks`` (up to ``upto``)."""
    marked = marks.read(upto, keys)
    rows = log.read(upto, keys)
    if marked is None or rows is None:
        return None
    latest = marked.groupBy(log.key).agg(F.max("batch").alias("batch"))
    return rows.join(latest, [log.key, "batch"], "left_semi")


def current_links(links: BatchLog, marks: BatchLog, upto: int | None, keys) -> DataFrame | None:
    """``(key, crawl_id)`` links of the given keys that belong to their
    crawl's latest rebuild. ``links`` is keyed by the looked-up key and
    records, per rebuild, which keys a crawl held; only the keys' buckets and
    the linked crawls' buckets are read."""
    found = links.read(upto, keys)
    if found is None:
        return None
    crawls = marks.key_set(found.select("crawl_id"))
    if not crawls.buckets:
        return None
    latest = marks.read(upto, crawls).groupBy("crawl_id").agg(F.max("batch").alias("batch"))
    return found.join(latest, ["crawl_id", "batch"], "left_semi").select(links.key, "crawl_id")


class ReviewIngest:
    """State of the review ingest under ``state_root``.

    The fetch, crawl and review logs are always kept; ``outputs`` names the
    derived tables to maintain as well: ``daily`` (daily counts), ``split``
    (recommendation split per product) and ``versions`` (current version per
    review id).
    """

    def __init__(self, spark: SparkSession, state_root: str, max_pages: int = APP_MAX_PAGES,
                 outputs: tuple[str, ...] = OUTPUTS, buckets: int | None = None):
        self.spark = spark
        self.max_pages = max_pages
        self.outputs = frozenset(outputs)
        root = state_root.rstrip("/")
        self.fetches = BatchLog(spark, f"{root}/fetch_log", "crawl_id", buckets)
        self.crawls = BatchLog(spark, f"{root}/crawl_log", "crawl_id", buckets)
        self.rows = BatchLog(spark, f"{root}/review_log", "crawl_id", buckets)
        self.versions = BatchLog(spark, f"{root}/version_log", "recommendationid", buckets)
        self.id_links = BatchLog(spark, f"{root}/id_link_log", "recommendationid", buckets)
        self.daily = VersionedTable(spark, f"{root}/daily_review_counts")
        self.split = VersionedTable(spark, f"{root}/recommendation_split")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of landed review-page rows."""
        n = batch_id + 1
        batch = batch.select(*REVIEW_PAGES.names).dropDuplicates(["fetch_id"]).persist()
        try:
            self._apply(batch, n)
        finally:
            batch.unpersist()

    def _apply(self, batch: DataFrame, n: int) -> None:
        self.fetches.write(batch, n)
        affected = self.rows.key_set(batch)
        stale = latest_batch_rows(self.rows, self.crawls, n - 1, affected)

        pages = self.fetches.read(n, affected).drop(*LOG_COLUMNS)
        self.rows.write(normalized_reviews(pages, self.max_pages, with_updated=True), n)
        self.crawls.write(affected.frame, n)
        now = self.rows.read(n, affected).where(F.col("batch") == n).drop(*LOG_COLUMNS)
        if stale is not None:
            stale = stale.drop(*LOG_COLUMNS)

        if "daily" in self.outputs:
            self.daily.commit(add_delta(self.daily.read_before(n), self._daily_delta(now, stale),
                                         ["app_id", "date"], ["count"]), n)
        if "split" in self.outputs:
            self.split.commit(add_delta(self.split.read_before(n), self._split_delta(now, stale),
                                         ["app_id"], ["reviews", "recommended"]), n)
        if "versions" in self.outputs:
            self._update_versions(n, now, stale)

    def _update_versions(self, n: int, now: DataFrame, stale: DataFrame | None) -> None:
        """Re-derive the current version of every id the rebuilt crawls touch."""
        touched = now.select("recommendationid")
        if stale is not None:
            touched = touched.unionByName(stale.select("recommendationid"))
        self.id_links.write(now.where(F.col("recommendationid").isNotNull())
                            .select("recommendationid", "crawl_id").distinct(), n)
        # Several lookups follow, each of which would find these keys anew.
        touched = touched.where(F.col("recommendationid").isNotNull()).distinct().persist()
        ids = self.versions.key_set(touched)
        if ids.buckets:
            links = current_links(self.id_links, self.crawls, n, ids)
            crawls = (now.select("crawl_id").limit(0) if links is None
                      else links.select("crawl_id").distinct()).persist()
            self._write_versions(n, ids, self.rows.key_set(crawls))
            crawls.unpersist()
        touched.unpersist()

    def _write_versions(self, n: int, ids: KeySet, holders: KeySet) -> None:
        """Write the current version of each of the ``ids``, found in the crawls that hold them."""
        rows = (latest_batch_rows(self.rows, self.crawls, n, holders).drop(*LOG_COLUMNS)
                .join(ids.frame, "recommendationid", "left_semi").persist())
        fresh = review_versions_latest(rows).withColumn("deleted", F.lit(False))
        gone = ids.frame.join(fresh.select("recommendationid"), "recommendationid", "left_anti")
        tombstones = gone.select(
            "recommendationid",
            *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in VERSION_VALUES],
            F.lit(None).cast("long").alias("seen"), F.lit(True).alias("deleted"))
        self.versions.write(fresh.unionByName(tombstones), n)
        rows.unpersist()

    def _current_rows(self, upto: int | None) -> DataFrame | None:
        rows = latest_batch_rows(self.rows, self.crawls, upto)
        return None if rows is None else rows.drop(*LOG_COLUMNS)

    @staticmethod
    def _daily_delta(now: DataFrame, stale: DataFrame | None) -> DataFrame:
        def counts(df, sign):
            return (df.groupBy("app_id", utc_date("timestamp").alias("date"))
                    .agg((F.count(F.lit(1)) * sign).alias("count")))
        delta = counts(now, 1)
        if stale is not None:
            delta = delta.unionByName(counts(stale, -1))
        return delta.groupBy("app_id", "date").agg(F.sum("count").alias("count"))

    @staticmethod
    def _split_delta(now: DataFrame, stale: DataFrame | None) -> DataFrame:
        def counts(df, sign):
            return df.groupBy("app_id").agg(
                (F.count(F.lit(1)) * sign).alias("reviews"),
                (F.count_if(F.col("recommended")) * sign).alias("recommended"))
        delta = counts(now, 1)
        if stale is not None:
            delta = delta.unionByName(counts(stale, -1))
        return delta.groupBy("app_id").agg(F.sum("reviews").alias("reviews"),
                                           F.sum("recommended").alias("recommended"))

    # ------------------------------------------------------------ readers

    def review_table(self) -> DataFrame | None:
        """The typed review table as of the last applied batch."""
        rows = self._current_rows(None)
        return None if rows is None else rows.select(*NORMALIZED_COLUMNS)

    def current_reviews(self) -> DataFrame | None:
        """One current version per review id (see ``review_versions_latest``)."""
        log = self.versions.read()
        if log is None:
            return None
        latest = log.groupBy("recommendationid").agg(F.max("batch").alias("batch"))
        current = log.join(latest, ["recommendationid", "batch"], "left_semi")
        return current.where(~F.col("deleted")).select(
            "recommendationid", *VERSION_VALUES, "seen")

    def version_changes(self, n: int) -> tuple[DataFrame | None, DataFrame]:
        """Of the reviews that batch ``n`` touched, the versions before and after it."""
        touched = self.versions.read(n)
        if touched is None:
            return None, self.rows.read(n).limit(0)
        touched = touched.where(F.col("batch") == n)
        ids = self.versions.key_set(touched)
        earlier = latest_batch_rows(self.versions, self.versions, n - 1, ids)
        return earlier.where(~F.col("deleted")), touched.where(~F.col("deleted"))

    def daily_counts(self) -> DataFrame | None:
        df = self.daily.read()
        return None if df is None else df.select("app_id", "date", F.col("count").cast("long"))

    def recommendation_summary(self) -> DataFrame | None:
        df = self.split.read()
        if df is None:
            return None
        n, rec = F.col("reviews").cast("long"), F.col("recommended").cast("long")
        return df.select("app_id", rec.alias("recommended"), (n - rec).alias("not_recommended"),
                         F.coalesce(percent(rec, n), F.lit(0.0)).alias("recommend_percent"))


def run_review_ingest(spark: SparkSession, landing_dir: str, state_root: str,
                      checkpoint_dir: str, max_files_per_trigger: int = FILES_PER_BATCH,
                      max_pages: int = APP_MAX_PAGES,
                      outputs: tuple[str, ...] = OUTPUTS, buckets: int | None = None) -> ReviewIngest:
    """Process every file landed so far in ``landing_dir`` (Parquet files of
    review-page rows) and stop; a later call resumes from the checkpoint.
    ``buckets`` sizes the state logs' key partitioning (size it to the data,
    as with shuffle partitions)."""
    ingest = ReviewIngest(spark, state_root, max_pages, outputs, buckets)
    follow_pages(spark, landing_dir, checkpoint_dir, ingest.apply, max_files_per_trigger)
    return ingest


def follow_pages(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                 apply: Callable[[DataFrame, int], None], max_files_per_trigger: int) -> None:
    """Hand the review-page files that landed since the checkpoint to ``apply``, batch by batch."""
    stream = (spark.readStream.schema(REVIEW_PAGES)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
