"""Reports on the people who write reviews."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxlake.operators.reviews import utc_date

# 2^14 registers: a standard error of 0.8 %.
SKETCH_BITS = 14
PRODUCTS_PER_PART = 1_000


def known_author():
    """Reviews whose author was collected."""
    return F.col("author").isNotNull() & (F.col("author") != "Unknown")


def reviewer_sessions(versions: DataFrame, minutes: int = 30) -> DataFrame:
    """Each author's reviews grouped into sittings: a review written at most
    ``minutes`` after the one before belongs to the same session."""
    # A window ends before its gap does; the extra microsecond lets the last moment count.
    session = F.session_window("timestamp", f"{minutes} minutes 1 microsecond")
    return (versions.where(known_author()).groupBy("author", session).agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"),
        F.count(F.lit(1)).alias("reviews"),
        F.size(F.collect_set("app_id")).cast("long").alias("products"),
        F.count_if("recommended").alias("recommended")).drop("session_window"))


def daily_reviewer_sketches(reviews: DataFrame) -> DataFrame:
    """Reviews and a HyperLogLog sketch of their authors per product and day. Sketches
    can be merged, so any period is answered from this table alone."""
    return reviews.groupBy("app_id", utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("reviews"), F.hll_sketch_agg("author", SKETCH_BITS).alias("authors"))


def add_reviews(sketches: DataFrame, reviews: DataFrame) -> DataFrame:
    """The sketches with more reviews, without reading the earlier ones again."""
    return (sketches.unionByName(daily_reviewer_sketches(reviews)).groupBy("app_id", "date")
            .agg(F.sum("reviews").alias("reviews"), F.hll_union_agg("authors").alias("authors")))


def reviewers_of_periods(sketches: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Per period (first and last day, both included) and product: reviews, and the
    estimated number of people who wrote them."""
    asked = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day"))
                      for a, b in dict.fromkeys(periods)])
    inside = F.filter(asked, lambda p: F.col("date").between(p["first_day"], p["last_day"]))
    return (sketches.select("*", F.explode(inside).alias("p")).groupBy("p.first_day", "p.last_day", "app_id")
            .agg(F.sum("reviews").alias("reviews"),
                 F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("reviewers")))


def reviewed_products(versions: DataFrame) -> DataFrame:
    """Each author's products, once each."""
    return versions.where(known_author()).select("author", "app_id").distinct()


def products_reviewed_together(reviewed: DataFrame, k: int = 10,
                               products_per_part: int = PRODUCTS_PER_PART) -> DataFrame:
    """Per product, the ``k`` others with most reviewers in common. Ties go to the
    product with fewer reviewers, then to the first id.

    ``reviewed`` holds distinct pairs of ``author`` and ``app_id`` and is read several
    times. Authors of a single product are left out early. The products of very active
    authors are dealt into parts, and each two parts meet under a key of their own, so
    that no task compares all of them. Each task adds up its counts before the shuffle.
    """
    parts = F.ceil(F.col("products") / products_per_part).cast("int").alias("parts")
    active = reviewed.groupBy("author").agg(F.count(F.lit(1)).alias("products")).where("products > 1")
    rows = (reviewed.join(active.select("author", parts), "author")
            .withColumn("part", F.pmod(F.xxhash64("app_id"), "parts").cast("int")))
    first = rows.select("author", F.col("app_id").alias("a"), F.col("part").alias("i"),
                        F.explode(F.sequence("part", F.col("parts") - 1)).alias("j"))
    second = rows.select("author", F.col("app_id").alias("b"), F.col("part").alias("j"),
                         F.explode(F.sequence(F.lit(0), "part")).alias("i"))
    shared = (first.join(second, ["author", "i", "j"]).where("i < j OR a < b")
              .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
              .agg(F.count(F.lit(1)).alias("shared")))

    def side(one: str, other: str):
        return F.struct(F.col(one).alias("app_id"), F.col(other).alias("other_app_id"))

    sizes = reviewed.groupBy("app_id").agg(F.count(F.lit(1)).alias("reviewers"))
    others = sizes.withColumnsRenamed({"app_id": "other_app_id", "reviewers": "other_reviewers"})
    best = Window.partitionBy("app_id").orderBy(F.desc("shared"), "other_reviewers", "other_app_id")
    return (shared.select("shared", F.explode(F.array(side("a", "b"), side("b", "a"))).alias("p"))
            .select("p.*", "shared").join(others, "other_app_id")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(sizes, "app_id")
            .select("app_id", "rank", "other_app_id", "shared", "reviewers", "other_reviewers"))
