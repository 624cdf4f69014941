"""From landed review pages to the typed review table.

Pipeline:

1. current fetch of every page (latest ``fetched_at``, then ``fetch_id``);
   only pages 1..max_pages are ever read by the pager, so the page filter
   reaches the Parquet scan;
2. parse the body once into a VARIANT and classify the page: ``failed``,
   ``not_json``, ``unsuccessful`` or ``no_reviews`` (first reason wins);
3. the pager's cutoff per crawl: read pages 1, 2, ... and stop before a bad or
   missing page, after a page without a cursor, and after ``max_pages``;
4. one raw record per element of each kept page's ``reviews`` array;
5. validate each record (first failing reason) and normalise the valid ones
   to the typed review columns with their defaults.

The latest-fetch window shuffles on (crawl_id, page_no) and Spark limits
each key to one row per task before that shuffle (``WindowGroupLimit``), so
even a group of redelivered copies holding a large share of the table
collapses map-side. The cutoff window then runs per crawl over at most
``max_pages`` current pages, so no task's work grows with a product's or a
crawl's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxlake.functions import json_fields as J
from voxlake.operators.latest import current_review_pages, latest_by, page_failed

# Epoch-second range of valid review timestamps (years 1 to 9999).
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# The page limit the application passes to the pager.
APP_MAX_PAGES = 10

NORMALIZED_COLUMNS = [
    "crawl_id", "app_id", "page_no", "pos", "fetched_at", "recommendationid", "author",
    "playtime", "content", "language", "timestamp", "votes_up", "votes_funny",
    "recommended", "comment_count",
]


def body_in_array(body: str) -> tuple[Column, Column]:
    """A page body as the first element of a JSON array, and whether it is one value."""
    # The parser ignores what follows a value. Inside an array before its own hash,
    # a body is one value only if the array then holds just the two.
    end = F.xxhash64(body)
    doc = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), end.cast("string"), F.lit("]")))
    one_value = ((F.size(F.try_variant_get(doc, "$", "array<variant>")) == 2)
                 & (F.try_variant_get(doc, "$[1]", "bigint") == end))
    return doc, one_value


def classify_pages(current: DataFrame) -> DataFrame:
    """Parse each current page once and name the first reason it is unusable.

    Adds ``reason`` (NULL for a good page), ``reviews`` (array<variant>),
    ``n_records`` and ``cursor_missing``; drops the raw body.
    """
    doc, one_value = body_in_array("body")
    top = F.when(one_value, F.try_variant_get(
        doc, "$[0]", "struct<success: variant, reviews: variant, cursor: variant>"))
    reviews = F.try_variant_get(F.col("_top.reviews"), "$", "array<variant>")
    cursor = F.col("_top.cursor")
    cursor_missing = (cursor.isNull() | (J.json_type(cursor) == "VOID")
                      | (J.is_string(cursor) & (F.try_variant_get(cursor, "$", "string") == "")))
    reason = (F.when(F.col("_failed"), F.lit("failed"))
               .when(F.col("_top").isNull(), F.lit("not_json"))
               .when(~J.truthy(F.col("_top.success")), F.lit("unsuccessful"))
               .when(F.coalesce(F.size("_reviews") <= 0, F.lit(True)), F.lit("no_reviews")))
    return (current
            .withColumn("_failed", page_failed("status", "body"))
            .withColumn("_top", F.when(~F.col("_failed"), top))
            .drop("body")
            .withColumn("_reviews", reviews)
            .select("*",
                    reason.alias("reason"),
                    F.coalesce(cursor_missing, F.lit(True)).alias("cursor_missing"))
            .withColumn("n_records", F.when(F.col("reason").isNull(), F.size("_reviews").cast("long")))
            .withColumnRenamed("_reviews", "reviews")
            .drop("_top", "_failed"))


def classified_pages(review_pages: DataFrame) -> DataFrame:
    """Every current review page, parsed once and classified."""
    return classify_pages(current_review_pages(review_pages))


def page_state(review_pages: DataFrame, max_pages: int | None = APP_MAX_PAGES) -> DataFrame:
    """Current review pages 1..max_pages with their reason, record count and
    ``kept`` flag (see ``cutoff_state``)."""
    return cutoff_state(classified_pages(review_pages.where(_readable(max_pages))), max_pages)


def _readable(max_pages: int | None):
    readable = F.col("page_no") >= 1
    if max_pages is not None:
        readable = readable & (F.col("page_no") <= max_pages)
    return readable


def cutoff_state(classified: DataFrame, max_pages: int | None = APP_MAX_PAGES) -> DataFrame:
    """Classified current pages 1..max_pages with a ``kept`` flag.

    Page p of a crawl is kept when p <= max_pages, none of pages 1..p is bad
    or missing, and none of pages 1..p-1 lacks a cursor.
    """
    pages = classified.where(_readable(max_pages))
    w = Window.partitionBy("crawl_id").orderBy("page_no")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # A page's position among the crawl's pages; a gap means a missing page.
    stop = (F.col("reason").isNotNull() | (F.col("page_no") != F.row_number().over(w)))
    no_cursor_before = F.coalesce(F.max(F.col("cursor_missing").cast("int")).over(before) > 0,
                                  F.lit(False))
    return (pages.withColumn("_stop", stop.cast("int"))
            .withColumn("kept", ~(F.max("_stop").over(upto) > 0) & ~no_cursor_before)
            .drop("_stop"))


def invalid_pages(state: DataFrame) -> DataFrame:
    """Bad current pages with their first reason (a quarantine table)."""
    return state.where(F.col("reason").isNotNull()).select(
        "crawl_id", "page_no", "app_id", "fetch_id", "status", "reason")


def cutoff_pages(state: DataFrame) -> DataFrame:
    """Pages the pager reads, with the length of their reviews array."""
    return state.where("kept").select("crawl_id", "page_no", "app_id", "fetch_id", "n_records")


def raw_records(state: DataFrame) -> DataFrame:
    """One variant record per element of every kept page, with its position.

    Each element is kept whatever its JSON type, so a malformed element never
    changes its neighbours.
    """
    return (state.where("kept")
            .select("crawl_id", "app_id", "page_no", "fetched_at",
                    F.posexplode("reviews").alias("pos", "rec")))


def records_as_json(records: DataFrame) -> DataFrame:
    return records.select("crawl_id", "app_id", "page_no", "pos",
                          F.to_json("rec").alias("record"))


def _epoch_or_null(x):
    """A JSON number of epoch seconds in the valid range as a timestamp, else NULL."""
    secs = F.try_variant_get(x, "$", "double")
    ok = J.is_number(x) & (secs >= MIN_EPOCH_SECONDS) & (secs <= MAX_EPOCH_SECONDS)
    return F.when(ok, F.timestamp_seconds(F.try_variant_get(x, "$", "decimal(18,6)")))


def record_reason(rec: Column) -> Column:
    """The first reason to drop a record, NULL for a valid one."""
    ts = J.field(rec, "$.timestamp_created")
    author = J.field(rec, "$.author")
    play = J.field(rec, "$.author.playtime_forever")
    ts_num = F.try_variant_get(ts, "$", "double")
    obj = F.try_variant_get(rec, "$", "struct<timestamp_created: variant>").isNotNull()
    bad_ts = (~J.is_number(ts) | (ts_num == 0)
              | (ts_num < MIN_EPOCH_SECONDS) | (ts_num > MAX_EPOCH_SECONDS))
    bad_play = play.isNotNull() & ~J.is_number(play)
    return (F.when(~obj, F.lit("not_object"))
             .when(bad_ts, F.lit("bad_timestamp"))
             .when(~J.is_object(author), F.lit("no_author"))
             .when(bad_play, F.lit("bad_playtime")))


def record_fields(rec: Column) -> dict[str, Column]:
    """A valid record's typed review columns by name.

    Absent keys take the defaults (``Unknown``, 0, ``''``, ``unknown``); a
    present null or a value of the wrong JSON type becomes NULL;
    ``recommended`` is true only for JSON ``true``.
    """
    return {
        "recommendationid": J.optional_text(J.field(rec, "$.recommendationid")),
        "author": J.text_or(J.field(rec, "$.author.userid"), "Unknown"),
        "playtime": J.count_or(J.field(rec, "$.author.playtime_forever")),
        "content": J.text_or(J.field(rec, "$.review"), ""),
        "language": J.text_or(J.field(rec, "$.language"), "unknown"),
        "timestamp": _epoch_or_null(J.field(rec, "$.timestamp_created")),
        "votes_up": J.count_or(J.field(rec, "$.votes_up")),
        "votes_funny": J.count_or(J.field(rec, "$.votes_funny")),
        "recommended": J.is_true(J.field(rec, "$.voted_up")),
        "comment_count": J.count_or(J.field(rec, "$.comment_count")),
        "updated": _epoch_or_null(J.field(rec, "$.timestamp_updated")),
    }


def invalid_records(records: DataFrame) -> DataFrame:
    """Records the validation drops, with the first failing reason."""
    return (records.withColumn("reason", record_reason(F.col("rec"))).where(F.col("reason").isNotNull())
            .select("crawl_id", "page_no", "pos", "app_id", "reason"))


def normalize_records(records: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """Valid records as typed review rows (see ``record_fields``)."""
    checked = records.withColumn("reason", record_reason(F.col("rec")))
    if not keep_invalid:
        checked = checked.where(F.col("reason").isNull())
    extra = ["reason"] if keep_invalid else []
    fields = [field.alias(name) for name, field in record_fields(F.col("rec")).items()]
    return checked.select("crawl_id", "app_id", "page_no", "pos", "fetched_at", *extra, *fields)


def review_columns(review_pages: DataFrame, columns: Sequence[str],
                   max_pages: int | None = APP_MAX_PAGES) -> DataFrame:
    """The rows of ``normalized_reviews`` with their place and only the given columns.

    Every fetch is parsed where it is read and reduced to these columns. The search
    for the latest fetch of each page then moves neither page bodies nor review texts
    that the report doesn't need.
    """
    def typed(rec: Column) -> Column:
        fields = record_fields(rec)
        return F.when(record_reason(rec).isNull(), F.struct(*[fields[c].alias(c) for c in columns]))

    fetches = classify_pages(review_pages.where(_readable(max_pages))).select(
        "crawl_id", "page_no", "fetch_id", "app_id", "fetched_at", "reason", "cursor_missing",
        F.transform("reviews", typed).alias("reviews"))
    state = cutoff_state(latest_by(fetches, ["crawl_id", "page_no"]), max_pages)
    place = ["crawl_id", "app_id", "page_no", "pos", "fetched_at"]
    return (state.where("kept").select("crawl_id", "app_id", "page_no", "fetched_at",
                                       F.posexplode("reviews").alias("pos", "review"))
            .where(F.col("review").isNotNull()).select(*place, *[f"review.{c}" for c in columns]))


def normalized_reviews(review_pages: DataFrame, max_pages: int | None = APP_MAX_PAGES,
                       with_updated: bool = False) -> DataFrame:
    """The typed review table from landed review pages."""
    out = normalize_records(raw_records(page_state(review_pages, max_pages)))
    cols = NORMALIZED_COLUMNS + (["updated"] if with_updated else [])
    return out.select(*cols)
