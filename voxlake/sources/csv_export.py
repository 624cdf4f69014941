"""CSV exports that spreadsheet tools open correctly and that read back exactly.

Files are written by Spark's CSV writer, one folder per product and export
date (``app_id=<id>/export_date=<yyyyMMdd>``). Every file starts with a UTF-8
byte-order mark followed by the header line: the mark is the first character
of the first column name, so each file's header carries it. Quotes are
doubled, fields holding separators, quotes or line breaks are quoted, edge
white space is kept, NULL is written as an empty field and the empty string
as ``""`` so the two stay distinct. Nested values are JSON text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxlake.sources.table_store import grouped_for_write

BYTE_ORDER_MARK = "﻿"

# Columns of the review export, in order.
REVIEW_EXPORT_COLUMNS = ("author", "playtime", "content", "language", "timestamp", "votes_up",
                         "votes_funny", "recommended", "comment_count")
# Columns of the discussion export, in order.
DISCUSSION_EXPORT_COLUMNS = ("title", "url", "reply_count", "author", "date", "content", "media",
                             "comments")

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])


def export_csv(df: DataFrame, path: str, columns: Sequence[str], export_date,
               byte_order_mark: bool = True) -> DataFrame:
    """Write ``columns`` of ``df`` to the new folder ``path`` by product and
    export date; return one row per written partition: app_id, export_date,
    rows. An existing folder is refused, never replaced. ``df`` should read a
    stored table: its products are read again for the counts, which costs less
    than reading CSV with line breaks in fields."""
    day = _as_date(export_date)
    stamp = day.strftime("%Y%m%d")
    first, rest = columns[0], list(columns[1:])
    header_first = (BYTE_ORDER_MARK + first) if byte_order_mark else first
    out = df.select(F.col(first).alias(header_first), *rest, "app_id",
                    F.lit(stamp).alias("export_date"))
    (grouped_for_write(out, ["app_id"]).write.mode("errorifexists").options(**WRITE_OPTIONS)
        .partitionBy("app_id", "export_date").csv(path))
    # A folder name can't tell an empty product id from NULL.
    product = F.nullif("app_id", F.lit("")).alias("app_id")
    return (df.groupBy(product).agg(F.count(F.lit(1)).alias("rows"))
            .select("app_id", F.lit(day).alias("export_date"), "rows"))


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back: quoted empty fields are '' and empty fields NULL."""
    return (spark.read.schema(schema)
            .options(header="true", quote='"', escape='"', multiLine="true",
                     ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                     encoding="UTF-8", nullValue=None, emptyValue="")
            .csv(path))


def review_export_frame(reviews: DataFrame) -> DataFrame:
    """The nine exported review columns as text, with ``app_id``."""
    return reviews.select(
        "app_id", "author", "playtime", "content", "language",
        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        "votes_up", "votes_funny", "recommended", "comment_count")


def discussion_export_frame(discussions: DataFrame) -> DataFrame:
    """The exported discussion columns, nested values as JSON, with ``app_id``."""
    return discussions.select(
        "app_id", "title", "url", "reply_count", "author", "date", "content",
        F.to_json("media").alias("media"), F.to_json("comments").alias("comments"))


def export_reviews_csv(reviews: DataFrame, path: str, export_date,
                       byte_order_mark: bool = True) -> DataFrame:
    return export_csv(review_export_frame(reviews), path, REVIEW_EXPORT_COLUMNS, export_date,
                      byte_order_mark)


def export_discussions_csv(discussions: DataFrame, path: str, export_date,
                           byte_order_mark: bool = True) -> DataFrame:
    return export_csv(discussion_export_frame(discussions), path, DISCUSSION_EXPORT_COLUMNS,
                      export_date, byte_order_mark)
