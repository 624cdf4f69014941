"""Whole application runs and exports, for many products at once.

A dashboard run materialises its base table once (the collected reviews, or
the discussions) in the run's folder and computes every report from that
written table, so the payloads are parsed once per run rather than once per
report. Each report is written next to it; the run returns its manifest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from voxlake.operators import crawl_worklist as worklist, forum as FO, keywords as K, language as L, reviews as R
from voxlake.operators.review_pages import classify_pages, normalized_reviews
from voxlake.plans import forum_jobs, review_jobs
from voxlake.plans.common import pin_utc, written
from voxlake.session import new_work_dir
from voxlake.sources import csv_export
from voxlake.sources.table_store import write_table
from voxlake.sources.tables import read_table

# Export date of the standard run.
EXPORT_DATE = dt.date(2025, 7, 1)

MANIFEST = StructType([StructField("output", StringType()), StructField("path", StringType()),
                       StructField("rows", LongType())])


def export_reviews_csv(spark: SparkSession, root: str) -> DataFrame:
    """Collected reviews of the standard report as CSV per product and export date."""
    reviews = written(spark, review_jobs.collected(spark, root), "collected_reviews")
    return csv_export.export_reviews_csv(reviews, new_work_dir(spark, "review_export"), EXPORT_DATE)


def export_discussions_csv(spark: SparkSession, root: str) -> DataFrame:
    """Collected discussions as CSV per product and export date."""
    discussions = written(spark, forum_jobs.discussions(spark, root), "discussions")
    return csv_export.export_discussions_csv(discussions, new_work_dir(spark, "discussion_export"),
                                             EXPORT_DATE)


def _write_all(spark: SparkSession, run_dir: str, outputs: dict[str, DataFrame]) -> DataFrame:
    manifest = []
    for name, df in outputs.items():
        path = write_table(df, f"{run_dir}/{name}")
        manifest.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(manifest, MANIFEST)


def review_dashboard_run(spark: SparkSession, root: str) -> DataFrame:
    """Collect reviews once, then write the summary, recommendation split,
    daily and language tables, top languages and the CSV export."""
    pin_utc(spark)
    run_dir = new_work_dir(spark, "review_run")
    collected = review_jobs.collected(spark, root)
    base = write_table(collected, f"{run_dir}/reviews", ["app_id"])
    # With its schema, since partition values such as "0042" would become numbers.
    reviews = spark.read.schema(collected.schema).parquet(base)
    products = read_table(spark, root, "products")
    langs = R.language_sentiment(reviews)
    manifest = _write_all(spark, run_dir, {
        "review_summary": R.review_summary(reviews, products),
        "recommendation_summary": R.recommendation_summary(reviews, products),
        "review_language_counts": R.review_language_counts(reviews),
        "daily_review_counts": R.daily_review_counts(reviews),
        "daily_sentiment": R.daily_sentiment(reviews),
        "language_table": R.language_table(langs),
        "top_languages": R.top_languages(langs),
        "review_listing": R.review_listing(reviews),
    })
    export = csv_export.export_reviews_csv(reviews, f"{run_dir}/export", EXPORT_DATE)
    exported = export.groupBy().sum("rows").collect()[0][0] or 0
    extra = spark.createDataFrame([("reviews", base, spark.read.parquet(base).count()),
                                   ("export", f"{run_dir}/export", int(exported))], MANIFEST)
    return extra.unionByName(manifest)


def _write_labelled(spark: SparkSession, root: str, discussions: DataFrame, run_dir: str) -> str:
    """Write the non-blank topic texts with their detected language; returns the path."""
    model = L.fit(read_table(spark, root, "language_samples"))
    docs = K.thread_documents(discussions).where("not blank")
    return write_table(docs.withColumn("lang", L.detect(spark, model, "text")),
                       f"{run_dir}/documents")


def _keyword_counts(spark: SparkSession, root: str, labelled: DataFrame) -> DataFrame:
    return K.keyword_counts(K.flag_stop_words(
        K.tokenize(labelled, K.DOC_KEY + ["app_id"], extra=("lang",)),
        read_table(spark, root, "stop_words")))


def discussion_dashboard_run(spark: SparkSession, root: str) -> DataFrame:
    """Collect discussions once, then detect languages, rank keywords, list
    topics and comments, and export, all written to the run's folder."""
    pin_utc(spark)
    run_dir = new_work_dir(spark, "discussion_run")
    collected = forum_jobs.discussions(spark, root)
    base = write_table(collected, f"{run_dir}/discussions", ["app_id"])
    discussions = spark.read.schema(collected.schema).parquet(base)
    labelled_path = _write_labelled(spark, root, discussions, run_dir)
    labelled = spark.read.parquet(labelled_path)
    counts = _keyword_counts(spark, root, labelled)
    manifest = _write_all(spark, run_dir, {
        "keyword_counts": counts.select("app_id", "word", "count"),
        "top_keywords": K.top_keywords(counts),
        "discussion_language_counts": K.language_counts(labelled),
        "discussion_listing": FO.discussion_listing(discussions),
        "product_media_summary": FO.product_media_summary(discussions),
    })
    export = csv_export.export_discussions_csv(discussions, f"{run_dir}/export", EXPORT_DATE)
    exported = export.groupBy().sum("rows").collect()[0][0] or 0
    extra = spark.createDataFrame(
        [("discussions", base, spark.read.parquet(base).count()),
         ("documents", labelled_path, labelled.count()),
         ("export", f"{run_dir}/export", int(exported))], MANIFEST)
    return extra.unionByName(manifest)


def analysis_run(spark: SparkSession, root: str,
                 app_ids: Sequence[str] = ("2100001", "2100002", "5000001"),
                 start: dt.datetime | None = dt.datetime(2024, 7, 1),
                 end: dt.datetime | None = dt.datetime(2025, 3, 31, 23, 59, 59, 999999),
                 min_hours: float = 10, max_review_pages: int = 3,
                 max_listing_pages: int = 2) -> DataFrame:
    """The whole analysis for chosen products, period, hours played and page limits.

    Writes the collected reviews, their daily and language tables, the collected
    discussions and their top keywords. Returns one row per requested product,
    zeros where nothing was collected. Only the products' pages are read, and only
    topic pages that they link are parsed.
    """
    pin_utc(spark)
    run_dir = new_work_dir(spark, "analysis_run")
    ids = list(dict.fromkeys(app_ids))
    requested = F.col("app_id").isin(ids)

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, f"{run_dir}/{name}"))

    pages = read_table(spark, root, "review_pages").where(requested)
    reviews = stored(R.collect_reviews(normalized_reviews(pages, max_review_pages),
                                       start, end, min_hours), "reviews")
    listing = read_table(spark, root, "listing_pages").where(requested)
    topics = stored(FO.extract_topics(FO.listing_page_scan(listing, max_listing_pages)), "topics")
    linked = read_table(spark, root, "thread_pages").join(topics.select("url"), "url", "left_semi")
    discussions = stored(FO.collect_discussions(topics, FO.parse_threads(linked)), "discussions")
    labelled = spark.read.parquet(_write_labelled(spark, root, discussions, run_dir))
    for name, table in {
        "daily_sentiment": R.daily_sentiment(reviews),
        "language_table": R.language_table(R.language_sentiment(reviews)),
        "top_keywords": K.top_keywords(_keyword_counts(spark, root, labelled)),
    }.items():
        write_table(table, f"{run_dir}/{name}")

    products = spark.createDataFrame([(i,) for i in ids], "app_id string")
    found = discussions.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("topics"),
        F.sum(F.size("comments").cast("long")).alias("topic_comments"))
    return (R.review_analysis(reviews, products, "app_id").join(found, "app_id", "left")
            .fillna(0, ["topics", "topic_comments"]))


def crawl_worklist(spark: SparkSession, root: str) -> DataFrame:
    """What the crawler should fetch next because it is missing, broken or outdated."""
    pin_utc(spark)
    listing = read_table(spark, root, "listing_pages")
    fetches = written(spark, classify_pages(read_table(spark, root, "review_pages")).drop("reviews"), "classified_fetches")
    blocks = written(spark, FO.topic_blocks(FO.listing_page_scan(listing)), "topic_blocks")
    topics = FO.topic_latest(blocks.withColumn("reply_count", F.lit(None).cast("long")))
    return worklist.crawl_worklist(read_table(spark, root, "products"), fetches, listing,
                                   read_table(spark, root, "thread_pages"), topics, FO.trending_topics(blocks))
