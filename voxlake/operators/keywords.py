"""Topic texts, tokens, stop words and keyword counts.

A topic's text is its title, one space and its opening post (comments are
not part of it). Tokens are the lower-cased text split at runs of white
space; punctuation stays attached and there is no stemming. Tokens of two
code points or fewer are never keywords, and a token is dropped when it is a
stop word of its own text's language, compared exactly as the list stores it.

Counting is a ``groupBy(app_id, word)`` with partial aggregation; the top-k
per product is a ``row_number()`` window over the aggregated rows, which
Spark pre-limits per task before the shuffle (``WindowGroupLimit``), so a
product with a huge vocabulary sends only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxlake.functions.text import blank, document_text, tokens

# Tokens must be longer than two code points.
MIN_KEYWORD_LENGTH = 3
# Keywords reported per product.
TOP_KEYWORDS = 20

DOC_KEY = ["crawl_id", "page_no", "pos"]


def thread_documents(discussions: DataFrame) -> DataFrame:
    """One text per topic row: title, one space, opening post; ``blank`` when
    it holds nothing but white space."""
    text = document_text("title", "content")
    return discussions.select(*DOC_KEY, "app_id", "url", text.alias("text"),
                              blank(text).alias("blank"))


def tokenize(docs: DataFrame, key: list[str], min_len: int = MIN_KEYWORD_LENGTH,
             extra: tuple[str, ...] = ()) -> DataFrame:
    """Tokens of ``text`` with their position among all tokens of the text
    (before the length filter), keeping those of at least ``min_len`` code points."""
    exploded = docs.select(*key, *extra, F.posexplode(tokens(F.col("text"))).alias("token_pos", "word"))
    return exploded.where(F.length("word") >= min_len)


def keyword_candidates(docs: DataFrame, min_len: int = MIN_KEYWORD_LENGTH) -> DataFrame:
    """Tokens of every non-blank topic text."""
    return tokenize(docs.where(~F.col("blank")), DOC_KEY + ["app_id"], min_len)


def _stop_lists(stop_words: DataFrame) -> DataFrame:
    return stop_words.select("lang", "word").where(
        F.col("lang").isNotNull() & F.col("word").isNotNull()).distinct()


def remove_stop_words(tokens_df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop tokens that equal a stop word of the same ``lang`` (exactly as
    stored). Repeated list rows change nothing; a language without a list
    loses nothing. The list is broadcast after a size check."""
    return tokens_df.join(_stop_lists(stop_words), ["lang", "word"], "left_anti")


def flag_stop_words(tokens_df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``stop``: whether the token is a stop word of its own ``lang``."""
    lists = _stop_lists(stop_words).withColumn("stop", F.lit(True))
    return (tokens_df.join(lists, ["lang", "word"], "left")
            .withColumn("stop", F.coalesce("stop", F.lit(False))))


def keyword_counts(tokens_df: DataFrame) -> DataFrame:
    """Occurrences per product and word (tokens flagged ``stop`` are not
    counted), with the word's first occurrence among all tokens in
    (crawl_id, page_no, pos, token_pos) order. Words with no counted
    occurrence are left out."""
    counted = (~F.col("stop")) if "stop" in tokens_df.columns else F.lit(True)
    agg = (tokens_df.groupBy("app_id", "word")
           .agg(F.count_if(counted).alias("count"),
                F.min(F.struct("crawl_id", "page_no", "pos", "token_pos")).alias("first_seen")))
    return agg.where(F.col("count") > 0)


def top_keywords(counts: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """The ``k`` most frequent words per product; ties go to the word seen first."""
    w = Window.partitionBy("app_id").orderBy(F.col("count").desc(), F.col("first_seen").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("app_id", "rank", "word", "count")


def language_counts(labelled_docs: DataFrame) -> DataFrame:
    """Topics per product and detected language (a topic listed twice counts twice)."""
    return (labelled_docs.groupBy("app_id", "lang")
            .agg(F.count(F.lit(1)).alias("threads")))
