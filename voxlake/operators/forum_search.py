"""Full-text search over forum topics (BM25)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxlake.functions.text import document_text, tokens
from voxlake.operators.keywords import MIN_KEYWORD_LENGTH

# How quickly further occurrences of a word stop counting, and how much long texts are held back.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def search_words(text):
    return F.filter(tokens(text), lambda word: F.length(word) >= MIN_KEYWORD_LENGTH)


def topic_texts(topics: DataFrame, posts: DataFrame) -> DataFrame:
    """One document per topic: ``url``, ``app_id``, ``title``, its ``words`` from title and opening
    post, and their number. Topics without words are left out."""
    posts = posts.select("url", "content")
    words = search_words(document_text("title", "content"))
    return (topics.select("url", "app_id", "title").join(posts, "url", "left")
            .select("url", "app_id", "title", words.alias("words"))
            .withColumn("length", F.size("words").cast("long")).where("length > 0"))


def postings(texts: DataFrame) -> DataFrame:
    """The index: for each word the topics that hold it, how often, and their length.
    Rows are sorted by word, so that a search skips most of the stored file."""
    return (texts.select(F.explode("words").alias("word"), "url", "length").groupBy("word", "url", "length")
            .agg(F.count(F.lit(1)).alias("occurrences")).repartitionByRange("word").sortWithinPartitions("word", "url"))


def search(index: DataFrame, documents: DataFrame, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` topics that match each search text best. ``index`` comes from ``postings``, and
    ``documents`` holds the topics' ``url``, ``app_id``, ``title`` and ``length``. Only the rows
    of the words searched for are read. Equal scores go to the first URL."""
    spark = index.sparkSession
    asked = (spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
             .select("search", F.explode(F.array_distinct(search_words("search"))).alias("word")))
    wanted = asked.toArrow()
    size = documents.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("length")).first()
    found = index.where(F.col("word").isin(sorted(set(wanted["word"].to_pylist()))))
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.ln(1 + (F.lit(size.n) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    f, share = F.col("occurrences"), F.col("length") / F.lit(size.length)
    weight = f * (SATURATION + 1) / (f + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * share))
    scores = (found.join(holders, "word").join(spark.createDataFrame(wanted), "word").groupBy("search", "url")
              .agg(F.round(F.sum(rarity * weight), 6).alias("score")))
    w = Window.partitionBy("search").orderBy(F.col("score").desc(), "url")
    best = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return best.join(documents.select("url", "app_id", "title"), "url").select(
        "search", "rank", "url", "app_id", "title", "score")
