"""Removes the reviews of people who ask to be forgotten from landed review pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxlake.functions import json_fields as J
from voxlake.operators.review_pages import body_in_array


def erase_reviewers(review_pages: DataFrame, authors: Sequence[str]) -> DataFrame:
    """The pages without the reviews of ``authors`` (ids, compared exactly).

    Each of their reviews becomes null, so that the others keep their positions. A
    body that is not one JSON object, such as a truncated page, is removed if it contains
    one of the ids. Other bodies stay as they are, character for character. Adds
    ``reviews_erased`` and ``body_removed``.
    """
    ids = list(dict.fromkeys(authors))
    doc, one_value = body_in_array("body")
    pages = review_pages.withColumn(
        "_page", F.when(one_value, F.try_variant_get(doc, "$[0]", "map<string, variant>")))
    reviews = F.try_variant_get(F.element_at("_page", "reviews"), "$", "array<variant>")

    def asked(review: Column) -> Column:
        author = J.optional_text(J.field(review, "$.author.userid"))
        return F.coalesce(author.isin(ids), F.lit(False))

    erased = F.coalesce(F.size(F.filter("_reviews", asked)), F.lit(0)).cast("long")
    others = F.transform("_reviews", lambda review: F.when(~asked(review), review))
    page = F.transform_values("_page", lambda key, value: F.when(key == "reviews", F.to_variant_object(others)).otherwise(value))
    named = F.lit(False)
    for author in ids:
        named = named | F.contains("body", F.lit(author))
    body = (F.when(F.col("body_removed"), F.lit(None))
             .when(F.col("reviews_erased") > 0, F.to_json(F.to_variant_object(page))).otherwise(F.col("body")))
    return (pages.withColumn("_reviews", reviews)
            .withColumn("reviews_erased", F.greatest(erased, F.lit(0).cast("long")))
            .withColumn("body_removed", F.coalesce(F.col("_page").isNull() & named, F.lit(False)))
            .withColumn("body", body).drop("_page", "_reviews"))


def changed_pages(cleaned: DataFrame) -> DataFrame:
    """Every fetch whose body changed, once."""
    return (cleaned.where("reviews_erased > 0 OR body_removed")
            .select("fetch_id", "crawl_id", "app_id", "page_no", "reviews_erased", "body_removed")
            .dropDuplicates(["fetch_id"]))
