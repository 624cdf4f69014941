"""Reports that show what changed and why: surges, complaints, helpful reviews.

``versions`` is the current version of every distinct review (see
``reviews.review_versions_latest``). Rows are aggregated before any window,
or ranked by a window that Spark limits per task before the shuffle, so a
product with most of the reviews never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxlake.functions.text import blank, percent, tokens
from voxlake.operators.keywords import MIN_KEYWORD_LENGTH, TOP_KEYWORDS
from voxlake.operators.reviews import VERSION_ORDER, utc_date


def with_text(versions: DataFrame) -> DataFrame:
    """Reviews whose text holds more than white space."""
    return versions.where(F.col("content").isNotNull() & ~blank("content"))


def helpful_reviews(versions: DataFrame, k: int = 10) -> DataFrame:
    """Per product, the ``k`` recommending and ``k`` other reviews with the most
    helpful votes. Unknown votes rank last; ties go to the later review, then to
    the smaller id. Reviews without text are left out."""
    w = Window.partitionBy("app_id", "recommended").orderBy(
        F.col("votes_up").desc_nulls_last(), F.col("timestamp").desc_nulls_last(),
        F.col("recommendationid"))
    ranked = with_text(versions).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "app_id", "recommended", "rank", "recommendationid", "votes_up", "playtime", "language",
        "timestamp", "content")


def complaint_keywords(versions: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """Per product, the ``k`` words whose share of negative reviews exceeds their
    share of positive ones the most. A review counts once per word.

    Within a product both shares have fixed denominators, so the gap is compared
    as a whole number: no rounding decides a rank.
    """
    verdict = [F.count_if(~F.col("recommended")).alias("negative"),
               F.count_if(F.col("recommended")).alias("positive")]
    texts = with_text(versions)
    totals = texts.groupBy("app_id").agg(*verdict)
    words = (texts.select("app_id", "recommended",
                          F.explode(F.array_distinct(tokens("content"))).alias("word"))
             .where(F.length("word") >= MIN_KEYWORD_LENGTH)
             .groupBy("app_id", "word").agg(*verdict)
             .withColumnsRenamed({"negative": "negative_reviews", "positive": "positive_reviews"}))

    def times(count, total):
        return F.col(count).cast("decimal(19,0)") * F.greatest(total, F.lit(1)).cast("decimal(19,0)")

    gap = times("negative_reviews", "positive") - times("positive_reviews", "negative")
    w = Window.partitionBy("app_id").orderBy(F.col("_gap").desc(), F.col("negative_reviews").desc(),
                                             F.col("word"))
    ranked = (words.where("negative_reviews > 0").join(totals, "app_id")
              .withColumn("_gap", gap).where(F.col("_gap") > 0)
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    return ranked.select(
        "app_id", "rank", "word", "negative_reviews", "positive_reviews",
        F.coalesce(percent("negative_reviews", "negative"), F.lit(0.0)).alias("negative_share"),
        F.coalesce(percent("positive_reviews", "positive"), F.lit(0.0)).alias("positive_share"))


def daily_negatives(versions: DataFrame) -> DataFrame:
    """Reviews and negative reviews per product and day."""
    return versions.groupBy("app_id", utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(~F.col("recommended")).alias("negative"))


def review_surges(versions: DataFrame, days: int = 28, factor: int = 3,
                  minimum: int = 5) -> DataFrame:
    """Per product and day, negative reviews against those of the ``days`` calendar
    days before. A surge has at least ``minimum`` negative reviews and more than
    ``factor`` times the earlier daily mean."""
    return surges_of(daily_negatives(versions), days, factor, minimum)


def surges_of(daily: DataFrame, days: int = 28, factor: int = 3, minimum: int = 5) -> DataFrame:
    """``review_surges`` from the counts of ``daily_negatives``."""
    w = Window.partitionBy("app_id").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    before = F.coalesce(F.sum("negative").over(w), F.lit(0)).cast("long")
    surge = ((F.col("negative") >= minimum)
             & (F.col("negative") * days > F.col("negative_before") * factor))
    return daily.withColumn("negative_before", before).withColumn("surge", surge)


def surge_alerts(surges: DataFrame) -> DataFrame:
    """One row per unbroken run of a product's surge days: its first and last day, the
    negative reviews on them, and those of the four weeks before the first."""
    # Dates of a run and their numbers grow together, so their difference stays.
    number = F.row_number().over(Window.partitionBy("app_id").orderBy("date"))
    runs = surges.where("surge").withColumn("run", F.date_sub("date", number))
    return runs.groupBy("app_id", "run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.sum("negative").alias("negative"),
        F.min_by("negative_before", "date").alias("negative_before")).drop("run")


def score_when_written(versions: DataFrame) -> DataFrame:
    """For every review, how many reviews of its product were written before it,
    how many of those recommend, and their share. Reviews of the same
    moment don't count for each other.

    Whole days before are added up from daily counts, and only the reviews of one
    day are ordered among themselves, so no task holds a product. ``versions`` is
    read twice.
    """
    rows = versions.select("recommendationid", "app_id", "timestamp", "recommended",
                           utc_date("timestamp").alias("date"))
    days_before = (Window.partitionBy("app_id").orderBy("date")
                   .rowsBetween(Window.unboundedPreceding, -1))
    same_day = (Window.partitionBy("app_id", "date").orderBy(F.unix_micros("timestamp"))
                .rangeBetween(Window.unboundedPreceding, -1))
    daily = rows.groupBy("app_id", "date").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("recommended").alias("positive"))
    offsets = daily.select("app_id", "date", F.sum("reviews").over(days_before).alias("reviews"),
                           F.sum("positive").over(days_before).alias("positive"))
    placed = (rows.withColumn("_reviews", F.count(F.lit(1)).over(same_day))
              .withColumn("_positive", F.count_if("recommended").over(same_day))
              .join(offsets, ["app_id", "date"]))

    def total(of_day, before):
        return (F.coalesce(of_day, F.lit(0)) + F.coalesce(before, F.lit(0))).cast("long")

    return placed.select(
        "recommendationid", "app_id", "timestamp", "recommended",
        total("_reviews", "reviews").alias("earlier_reviews"),
        total("_positive", "positive").alias("earlier_recommended")).withColumn(
        "score_before", percent("earlier_recommended", "earlier_reviews"))


def score_history(reviews: DataFrame) -> DataFrame:
    """Per product and collection day, the recommendation split over distinct
    reviews as known at the end of that day.

    Each review's best version so far is followed from day to day, and only the
    changes are added up: a new version takes its predecessor out of the counts
    and itself in. ``reviews`` must carry ``updated``.
    """
    version = F.struct(*VERSION_ORDER, "app_id", "recommended")
    seen = (reviews.where(F.col("recommendationid").isNotNull())
            .groupBy("recommendationid", "app_id", utc_date("fetched_at").alias("date"))
            .agg(F.max(version).alias("version")))
    w = Window.partitionBy("recommendationid").orderBy("date", "version")
    known = F.max("version").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.max("version").over(w.rowsBetween(Window.unboundedPreceding, -1))

    def change(app_id, reviews_by, recommended_by, collected):
        return F.struct(app_id.alias("app_id"), F.lit(reviews_by).cast("long").alias("reviews"),
                        recommended_by.cast("long").alias("recommended"),
                        F.lit(collected).alias("collected"))

    changes = (seen.select("app_id", "date", known.alias("known"), before.alias("before"))
               .select("date", F.explode(F.array(
                   change(F.col("app_id"), 0, F.lit(0), True),
                   change(F.col("known.app_id"), 1, F.col("known.recommended").cast("int"), False),
                   change(F.col("before.app_id"), -1, -F.col("before.recommended").cast("int"),
                          False))).alias("c"))
               .where(F.col("c.app_id").isNotNull()))
    daily = changes.groupBy("c.app_id", "date").agg(
        F.sum("c.reviews").alias("reviews"), F.sum("c.recommended").alias("recommended"),
        F.bool_or("c.collected").alias("collected"))
    upto = (Window.partitionBy("app_id").orderBy("date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = daily.select("app_id", "date", "collected",
                          F.sum("reviews").over(upto).alias("reviews"),
                          F.sum("recommended").over(upto).alias("recommended"))
    return totals.where("collected").select(
        "app_id", "date", "reviews", "recommended",
        (F.col("reviews") - F.col("recommended")).alias("not_recommended"),
        F.coalesce(percent("recommended", "reviews"), F.lit(0.0)).alias("recommend_percent"))
