"""Two-word phrases that belong together."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxlake.functions.text import tokens
from voxlake.operators.keywords import MIN_KEYWORD_LENGTH, TOP_KEYWORDS


def word_pairs(versions: DataFrame) -> DataFrame:
    """How often two words stand directly after each other in a product's reviews, and
    whether in several of them (``spread``). A word too short for a keyword parts its neighbours."""
    words = tokens("content")
    pairs = F.transform("words", lambda word, i: F.struct(
        word.alias("first_word"), F.get("words", i + 1).alias("second_word")))
    long_enough = [F.length(c) >= MIN_KEYWORD_LENGTH for c in ("first_word", "second_word")]
    return (versions.where("content IS NOT NULL").select("app_id", "recommendationid", words.alias("words"))
            .select("app_id", "recommendationid", F.inline(pairs)).where(long_enough[0] & long_enough[1])
            .groupBy("app_id", "first_word", "second_word")
            .agg(F.count(F.lit(1)).alias("count"),
                 (F.min("recommendationid") < F.max("recommendationid")).alias("spread")))


def top_phrases(pairs: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """Per product, the ``k`` pairs that stand together most clearly more often than chance
    would have it, by log-likelihood ratio. ``pairs`` comes from ``word_pairs`` and is read
    four times, so store it first."""
    def total(name, *by):
        return pairs.groupBy("app_id", *by).agg(F.sum("count").alias(name))

    known = (pairs.where("spread").join(total("r", "first_word"), ["app_id", "first_word"])
             .join(total("c", "second_word"), ["app_id", "second_word"]).join(total("n"), "app_id"))
    a, r, c, n = (F.col(x).cast("double") for x in ("count", "r", "c", "n"))
    cells = ((a, r * c), (r - a, r * (n - c)), (c - a, (n - r) * c), (n - r - c + a, (n - r) * (n - c)))
    parts = [F.when(seen > 0, seen * F.ln(seen * n / expected)).otherwise(0.0) for seen, expected in cells]
    score = F.round(2 * functools.reduce(operator.add, parts), 6)
    exact = [F.col(x).cast("decimal(19,0)") for x in ("count", "n", "r", "c")]
    w = Window.partitionBy("app_id").orderBy(F.col("score").desc(), F.col("count").desc(), "first_word", "second_word")
    return (known.where(exact[0] * exact[1] > exact[2] * exact[3]).withColumn("score", score)
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("app_id", "rank", "first_word", "second_word", "count", "score"))
