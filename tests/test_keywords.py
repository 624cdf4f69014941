"""Tokens, stop words, keyword counts and language identification.

The short texts below are made up for the tests.
"""

from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voxlake.functions import ngrams
from voxlake.operators import keywords as K
from voxlake.sources.tables import read_table

DOCS = "crawl_id long, page_no int, pos int, app_id string, url string, text string, blank boolean"


def doc(pos, text, app="1"):
    return (1, 1, pos, app, f"u{pos}", text, not text.strip())


def test_candidates_lowercase_split_and_filter(spark):
    df = spark.createDataFrame([doc(0, "The game, the GAME is fun"), doc(1, " \t "),
                                doc(2, "게임 재미있다 ΟΔΟΣ İyi")], DOCS)
    got = [(r.pos, r.token_pos, r.word) for r in
           K.keyword_candidates(df).orderBy("pos", "token_pos").collect()]
    assert got == [(0, 0, "the"), (0, 1, "game,"), (0, 2, "the"), (0, 3, "game"), (0, 5, "fun"),
                   (2, 1, "재미있다"), (2, 2, "οδος"), (2, 3, "i̇yi")]


def test_stop_words_match_exactly_per_language(spark):
    toks = spark.createDataFrame(
        [(0, "en", "the"), (1, "en", "have"), (2, "de", "the"), (3, "en", "game"),
         (4, "xx", "the")], "token_pos int, lang string, word string")
    # a capitalised entry, a trailing space and a repeated row, as in real lists
    lists = spark.createDataFrame([("en", "the"), ("en", "the"), ("en", "The"), ("en", "have "),
                                   ("de", "und")], "lang string, word string")
    kept = sorted(r.token_pos for r in K.remove_stop_words(toks, lists).collect())
    assert kept == [1, 2, 3, 4]


def test_keyword_counts_and_top_ties(spark):
    df = spark.createDataFrame([doc(0, "zebra apple zebra apple"), doc(1, "mango kiwi")], DOCS)
    toks = K.keyword_candidates(df).withColumn("lang", F.lit("en"))
    counts = K.keyword_counts(toks)
    top = K.top_keywords(counts, k=3).orderBy("rank").collect()
    assert [(r.word, r["count"]) for r in top] == [("zebra", 2), ("apple", 2), ("mango", 1)]
    one = K.top_keywords(K.keyword_counts(
        K.keyword_candidates(spark.createDataFrame([doc(0, "zebra apple")], DOCS))), k=1)
    assert [r.word for r in one.collect()] == ["zebra"]


def test_keyword_counts_match_plain_python_on_samples(spark, small):
    samples = read_table(spark, small, "language_samples")
    stops = read_table(spark, small, "stop_words")
    toks = K.tokenize(samples.withColumnRenamed("sample_id", "pos")
                      .withColumn("app_id", F.lit("1")).withColumn("crawl_id", F.lit(1))
                      .withColumn("page_no", F.lit(1)), K.DOC_KEY + ["app_id"], extra=("lang",))
    got = {r.word: r["count"] for r in K.keyword_counts(K.remove_stop_words(toks, stops)).collect()}
    lists = defaultdict(set)
    for r in stops.collect():
        lists[r.lang].add(r.word)
    want = Counter()
    for r in samples.collect():
        for w in r.text.lower().split():
            if len(w) > 2 and w not in lists[r.lang]:
                want[w] += 1
    assert got == dict(want)


def test_ngrams_ignore_non_letters():
    assert ngrams.grams("12345 !!!") == Counter()
    assert ngrams.grams("Ab") == Counter({"a": 1, "b": 1, " a": 1, "ab": 1, "b ": 1,
                                          " ab": 1, "ab ": 1})


def test_ngram_counts_leave_a_large_batch_of_texts_in_pieces(monkeypatch):
    monkeypatch.setattr(ngrams, "BATCH_COUNTS", 10)
    texts = pa.RecordBatch.from_pylist([{"lang": "en", "text": "game"}, {"lang": "de", "text": None}] * 3)
    pieces = [p.to_pylist() for p in ngrams.count_batches([texts])]
    expected = [{"lang": "en", "gram": g, "n": n} for g, n in ngrams.grams("game").items()]
    assert [p for p in pieces if p] == [expected] * 3


def test_first_seen_counts_removed_occurrences(spark):
    # "alpha" is first seen in an English text where it is a stop word, so it
    # wins the tie with "beta" although its counted occurrence comes later.
    docs = spark.createDataFrame([doc(0, "alpha zzz"), doc(1, "beta alpha")], DOCS)
    toks = K.keyword_candidates(docs).withColumn(
        "lang", F.when(F.col("pos") == 0, "en").otherwise("de"))
    lists = spark.createDataFrame([("en", "alpha")], "lang string, word string")
    counts = K.keyword_counts(K.flag_stop_words(toks, lists))
    got = {r.word: r["count"] for r in counts.collect()}
    assert got == {"zzz": 1, "beta": 1, "alpha": 1}
    top = [r.word for r in K.top_keywords(counts, k=3).orderBy("rank").collect()]
    assert top == ["alpha", "zzz", "beta"]


def test_texts_and_languages_of_hand_made_topics(spark):
    topics = spark.createDataFrame(
        [(1, 1, 0, "1", "u", "Title", "post"), (1, 1, 1, "1", "v", None, "only post"), (1, 1, 2, "2", "w", " ", "\u3000"), (1, 2, 0, "1", "u", "Title", None)],
        "crawl_id long, page_no int, pos int, app_id string, url string, title string, content string")
    texts = K.thread_documents(topics).orderBy("page_no", "pos").collect()
    assert [(r.url, r.text, r.blank) for r in texts] == [("u", "Title post", False), ("v", " only post", False), ("w", " " + " \u3000", True), ("u", "Title ", False)]
    labelled = spark.createDataFrame([("1", "en"), ("1", "en"), ("1", "ko"), ("2", "en")], "app_id string, lang string")
    assert sorted(map(tuple, K.language_counts(labelled).collect())) == [("1", "en", 2), ("1", "ko", 1), ("2", "en", 1)]
