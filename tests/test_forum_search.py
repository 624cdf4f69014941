import math
from collections import Counter

from voxlake.operators import forum_search
from voxlake.plans import forum_jobs

SEARCHES = ["just HAVE will", "will have JUST", "pinned: that", "zzzzzz", "the the of"]


def _stated(documents, text, k=10):
    """BM25 of every document."""
    words = {url: [w for w in f"{title or ''} {content or ''}".lower().split() if len(w) > 2] for url, title, content in documents}
    words = {url: Counter(w) for url, w in words.items() if w}
    mean = sum(w.total() for w in words.values()) / len(words)
    scores = {}
    for word in {w for w in text.lower().split() if len(w) > 2}:
        n = sum(word in w for w in words.values())
        for url, own in words.items():
            if f := own[word]:
                scores[url] = scores.get(url, 0) + (math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * f * 2.2
                                                    / (f + 1.2 * (0.25 + 0.75 * own.total() / mean)))
    return sorted((-round(s, 6), url) for url, s in scores.items())[:k]


def test_search_equals_scoring_every_topic(spark, small):
    topics = forum_jobs.topic_latest(spark, small)
    posts = forum_jobs.extract_posts(spark, small)
    content = {r.url: r.content for r in posts.collect()}
    documents = [(r.url, r.title, content.get(r.url)) for r in topics.collect()]
    found = forum_jobs.forum_search(spark, small, SEARCHES).collect()
    for text in SEARCHES:
        got = sorted((r["rank"], r.score, r.url) for r in found if r.search == text)
        expected = _stated(documents, text)
        assert [(url, i) for i, _, url in got] == [(url, i) for i, (_, url) in enumerate(expected, 1)]
        assert all(abs(a[1] + b[0]) < 2e-6 for a, b in zip(got, expected))
    assert len(found) > 30


def test_search_reads_only_the_rows_of_its_words(spark, tmp_path):
    topics = spark.createDataFrame([("u", "1", "Save game"), ("v", "1", None), ("w", "1", "is")], "url string, app_id string, title string")
    posts = spark.createDataFrame([("u", "My save is gone"), ("x", "save")], "url string, content string")
    texts = forum_search.topic_texts(topics, posts)
    forum_search.postings(texts).write.parquet(str(tmp_path / "index"))
    result = forum_search.search(spark.read.parquet(str(tmp_path / "index")), texts.drop("words"), ["save"])
    assert [(r.url, r.title) for r in result.collect()] == [("u", "Save game")]
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,save)" in result._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
