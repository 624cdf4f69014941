"""Streaming ingest equals the batch jobs, whatever the batches and restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import diff, same_rows, tuples
from voxlake.operators import forum as FO, reviews as R
from voxlake.operators.latest import current_thread_pages
from voxlake.operators.review_pages import NORMALIZED_COLUMNS, normalized_reviews
from voxlake.sources.tables import read_table
from voxlake.streaming.discussion_ingest import DiscussionIngest, run_discussion_ingest, run_thread_upsert
from voxlake.streaming.review_ingest import ReviewIngest, run_review_ingest


def _land_in_pieces(df, key, pieces, landing):
    """Write ``df`` as ``pieces`` files split by a hash of ``key`` (arrival
    order unrelated to fetch order) and return one writer per piece."""
    bucket = F.pmod(F.xxhash64(key), F.lit(pieces))
    return [lambda i=i: df.where(bucket == i).write.mode("append").parquet(landing)
            for i in range(pieces)]


@pytest.fixture(scope="module")
def review_run(spark, odd):
    work = tempfile.mkdtemp(prefix="review-stream-")
    pages = read_table(spark, odd, "review_pages")
    writers = _land_in_pieces(pages, "fetch_id", 4, f"{work}/landing")
    for w in writers[:2]:
        w()
    run_review_ingest(spark, f"{work}/landing", f"{work}/state", f"{work}/ckpt", buckets=4)
    # redeliver a piece and land the rest, then resume from the checkpoint in a
    # session that would choose another number of buckets
    writers[0]()
    for w in writers[2:]:
        w()
    ingest = run_review_ingest(spark, f"{work}/landing", f"{work}/state", f"{work}/ckpt",
                               buckets=16)
    batch = normalized_reviews(pages).select(*NORMALIZED_COLUMNS)
    return ingest, batch


def test_review_table_equals_batch(review_run):
    ingest, batch = review_run
    got, want = tuples(ingest.review_table().select(*NORMALIZED_COLUMNS)), tuples(batch)
    assert same_rows(got, want), diff(got, want)


def test_daily_counts_equal_batch(review_run):
    ingest, batch = review_run
    got, want = tuples(ingest.daily_counts()), tuples(R.daily_review_counts(batch))
    assert same_rows(got, want), diff(got, want)


def test_recommendation_split_equals_batch(review_run):
    ingest, batch = review_run
    got = tuples(ingest.recommendation_summary())
    want = tuples(R.recommendation_summary(batch))
    assert same_rows(got, want), diff(got, want)


def test_thread_upsert_equals_latest(spark, tiny):
    work = tempfile.mkdtemp(prefix="thread-stream-")
    pages = read_table(spark, tiny, "thread_pages")
    writers = _land_in_pieces(pages, "fetch_id", 3, f"{work}/landing")
    for w in reversed(writers):
        w()
        upsert = run_thread_upsert(spark, f"{work}/landing", f"{work}/t", f"{work}/ckpt",
                                   buckets=4)
    got, want = tuples(upsert.current()), tuples(current_thread_pages(pages))
    assert same_rows(got, want), diff(got, want)


def test_discussion_ingest_equals_batch(spark, tiny):
    work = tempfile.mkdtemp(prefix="discussion-stream-")
    listing = read_table(spark, tiny, "listing_pages")
    threads = read_table(spark, tiny, "thread_pages")
    lw = _land_in_pieces(listing, "fetch_id", 2, f"{work}/listing")
    tw = _land_in_pieces(threads, "fetch_id", 2, f"{work}/threads")
    args = (f"{work}/listing", f"{work}/threads", f"{work}/state", f"{work}/ckpt")
    tw[0]()
    lw[0]()
    run_discussion_ingest(spark, *args, buckets=4)
    lw[1]()
    run_discussion_ingest(spark, *args, buckets=4)
    tw[1]()
    got = tuples(run_discussion_ingest(spark, *args, buckets=4).current())
    topics = FO.extract_topics(FO.listing_page_scan(listing))
    want = tuples(FO.collect_discussions(topics, FO.parse_threads(threads)))
    assert same_rows(got, want), diff(got, want)


def _apply_in_batches(apply, df, key, pieces):
    bucket = F.pmod(F.xxhash64(key), F.lit(pieces))
    batches = [df.where(bucket == i) for i in range(pieces)]
    batch_id = 0
    for b in batches + [batches[0]]:
        apply(b, batch_id)
        batch_id += 1


def test_review_upserts_are_idempotent_and_split_free(spark, odd):
    from voxlake.operators.reviews import review_versions_latest
    from voxlake.streaming.review_ingest import ReviewIngest
    pages = read_table(spark, odd, "review_pages")
    ingest = ReviewIngest(spark, tempfile.mkdtemp(prefix="review-upserts-"), buckets=4)
    _apply_in_batches(ingest.apply, pages, "crawl_id", 3)
    got = tuples(ingest.current_reviews())
    want = tuples(review_versions_latest(normalized_reviews(pages, with_updated=True)))
    assert same_rows(got, want), diff(got, want)


def test_topic_upserts_are_idempotent_and_split_free(spark, small):
    from voxlake.streaming.discussion_ingest import TopicUpsert
    listing = read_table(spark, small, "listing_pages")
    upsert = TopicUpsert(spark, tempfile.mkdtemp(prefix="topic-upserts-"), buckets=4)
    _apply_in_batches(upsert.apply, listing, "fetch_id", 3)
    got = tuples(upsert.current())
    want = tuples(FO.topic_latest(FO.extract_topics(FO.listing_page_scan(listing))))
    assert same_rows(got, want), diff(got, want)


def test_rows_are_found_again_with_another_bucket_count_after_a_failed_first_batch(spark, tiny, tmp_path):
    pages = read_table(spark, tiny, "review_pages").where("crawl_id % 5 = 0").cache()
    first = F.col("page_no") == 1
    batches = [pages.withColumn("fetch_id", -F.col("fetch_id") - 1).withColumn("status", F.lit(500)), pages.where(first), pages.where(~first)]
    for n, (batch, buckets) in enumerate(zip(batches, (4, 8, 16))):
        ingest = ReviewIngest(spark, str(tmp_path), outputs=(), buckets=buckets)
        ingest.apply(batch, n)
        assert n or ingest.review_table().count() == 0
    want = normalized_reviews(batches[0].unionByName(pages)).select(*NORMALIZED_COLUMNS)
    assert same_rows(tuples(ingest.review_table().select(*NORMALIZED_COLUMNS)), tuples(want))


def test_listings_may_come_before_any_topic_page(spark, tiny, tmp_path):
    listing = (read_table(spark, tiny, "listing_pages").withColumn("kind", F.lit("listing")))
    threads = (read_table(spark, tiny, "thread_pages").withColumn("kind", F.lit("thread")))
    none = threads.where("false")
    ingest = DiscussionIngest(spark, str(tmp_path), buckets=4)
    ingest.apply(listing.unionByName(none, allowMissingColumns=True), 1)
    ingest = DiscussionIngest(spark, str(tmp_path), buckets=8)
    ingest.apply(listing.where("false").unionByName(threads, allowMissingColumns=True), 2)
    want = FO.collect_discussions(FO.extract_topics(FO.listing_page_scan(read_table(spark, tiny, "listing_pages"))),
                                  FO.parse_threads(read_table(spark, tiny, "thread_pages")))
    got = ingest.current().select(*want.columns)
    assert same_rows(tuples(got), tuples(want))
