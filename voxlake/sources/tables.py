"""Declared schemas and readers for the landed crawl tables.

Every table is read with its schema stated up front, so a scan never infers
types and Spark can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

REVIEW_PAGES = StructType([
    StructField("fetch_id", LongType()),
    StructField("crawl_id", LongType()),
    StructField("app_id", StringType()),
    StructField("page_no", IntegerType()),
    StructField("status", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("landed_at", TimestampType()),
    StructField("body", StringType()),
])

LISTING_PAGES = StructType([
    StructField("fetch_id", LongType()),
    StructField("crawl_id", LongType()),
    StructField("app_id", StringType()),
    StructField("page_no", IntegerType()),
    StructField("status", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("html", StringType()),
])

THREAD_PAGES = StructType([
    StructField("fetch_id", LongType()),
    StructField("url", StringType()),
    StructField("status", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("html", StringType()),
])

LANGUAGE_SAMPLES = StructType([
    StructField("sample_id", LongType()),
    StructField("lang", StringType()),
    StructField("text", StringType()),
])

PRODUCTS = StructType([
    StructField("app_id", StringType()),
    StructField("name", StringType()),
    StructField("added_at", TimestampType()),
])

STOP_WORDS = StructType([
    StructField("lang", StringType()),
    StructField("word", StringType()),
])

SCHEMAS = {
    "review_pages": REVIEW_PAGES,
    "listing_pages": LISTING_PAGES,
    "thread_pages": THREAD_PAGES,
    "language_samples": LANGUAGE_SAMPLES,
    "products": PRODUCTS,
    "stop_words": STOP_WORDS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
