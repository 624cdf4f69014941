"""Forum extraction on hand-written pages, and laws on the landed tables.

All markup, names and texts below are made up for the tests.
"""

import datetime as dt
import gc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voxlake.functions import html as H
from voxlake.functions.forum_pages import (PIECE_CHARS, element_batches, listing_batches,
                                           thread_batches, thread_of, topics_of)
from voxlake.operators import forum as FO
from voxlake.sources.tables import LISTING_PAGES, THREAD_PAGES, read_table

LISTING = """
<div class="forum_topic unread">
  <a class="forum_topic_overlay" href="https://forum.example.com/t/1"></a>
  <div class="forum_topic_name"> Crash &amp; burn <span>[pinned]</span> </div>
  <div class="forum_topic_op">user1</div>
  <div class="forum_topic_reply_count">1,234 replies</div>
  <div class="forum_topic_lastpost" title="8 Jan 2024">yesterday</div>
</div>
<div class="forum_topic"></div>
<div class="forum_topic_name">not a topic block</div>
<script>var s = '<div class="forum_topic">fake</div>';</script>
<!-- <div class="forum_topic">commented out</div> -->
<div class="forum_topic sticky"><a class="forum_topic_overlay"></a>
  <div class="forum_topic_reply_count">none</div>
"""

THREAD = """
<div class="forum_op">
  <img src="avatar.jpg">
  <div class="content">It stops <b>every</b> time.<iframe src="clip"></iframe><img src="s.png?w=2"></div>
</div>
<div class="commentthread_comment responsive_body_text">
  <div class="commentthread_comment_author">
    <a class="commentthread_author_link"> user2 </a>
    <span class="commentthread_comment_timestamp"> 9 Jan </span>
  </div>
  <div class="commentthread_comment_text">Same here<img src="sad.gif"></div>
</div>
<div class="commentthread_comment responsive_body_text">
  <div class="commentthread_comment_text">a<br>b <img src="a.png"><img src="b.PNG"><img src="c.jpg?x=1"><img src="d.webp"><video><source src="v.mp4"></video></div>
</div>
<div class="commentthread_comment responsive_body_text">
  <div class="commentthread_comment_author"><span>no link</span></div>
  <div class="commentthread_comment_text">dropped</div>
</div>
<div class="commentthread_comment responsive_body_text extra"><div class="commentthread_comment_text">x</div></div>
<div class="responsive_body_text commentthread_comment"><div class="commentthread_comment_text">y</div></div>
<div class="commentthread_comment responsive_body_text"><span class="commentthread_comment_timestamp">10 Jan</span>
"""


def test_topics_follow_the_listing_rules():
    topics = topics_of(LISTING)
    assert [t["pos"] for t in topics] == [0, 1, 2]
    first = topics[0]
    assert first["title"] == "Crash & burn [pinned]"
    assert (first["url"], first["author"], first["date"]) == (
        "https://forum.example.com/t/1", "user1", "8 Jan 2024")
    assert topics[1] == {"pos": 1, "title": "", "url": "", "reply_text": None, "author": "",
                         "date": ""}
    assert topics[2]["url"] == "" and topics[2]["reply_text"] == "none"


def test_thread_post_comments_and_media():
    t = thread_of("u", THREAD, failed=False)
    assert t["content"] == "It stopseverytime."
    assert t["media"]["image_count"] == 1 and t["media"]["video_count"] == 1
    assert [link["url"] for link in t["media"]["media_links"]] == ["avatar.jpg", "s.png?w=2",
                                                                    "clip"]
    comments = t["comments"]
    assert [(c["author"], c["content"], c["date"]) for c in comments] == [
        ("user2", "Same here", "9 Jan"), ("Unknown", "ab", ""), ("Unknown", "", "10 Jan")]
    second = comments[1]["media"]
    assert (second["image_count"], second["video_count"]) == (1, 1)
    assert [link["url"] for link in second["media_links"]] == ["a.png", "b.PNG", "c.jpg?x=1",
                                                               "d.webp"]
    assert comments[2]["media"] == {"image_count": 0, "video_count": 0, "media_links": []}


def test_failed_page_gives_nothing():
    assert thread_of("u", None, failed=True) == {
        "url": "u", "found": False, "has_post": False, "content": "",
        "media": {"image_count": 0, "video_count": 0, "media_links": []}, "comments": []}


def test_html_reader_is_forgiving():
    root = H.parse("<div class='a'>x<p>y</div>z</p><div class=a>w<!-- c -->v")
    divs = H.find_all(root, H.matcher("div", "a"))
    assert [H.text_trim(d) for d in divs] == ["xy", "wv"]
    assert H.text_compact(divs[1]) == "wv"
    assert H.text_trim(H.parse("<b> a &lt; b &amp;&amp; c </b>")) == "a < b && c"
    assert H.text_compact(H.parse("<p> a \n</p>\t<p>  </p><p>b</p>")) == "ab"
    assert H.find(H.parse("<DIV CLASS='x y'>t</DIV>"), H.matcher("div", "y")) is not None
    deep = "<div>" * 5000 + "deep"
    assert H.text_trim(H.parse(deep)) == "deep"


def test_a_parsed_page_is_freed_without_the_garbage_collector():
    def elements():
        return sum(isinstance(o, H.Element) for o in gc.get_objects())

    gc.collect()
    gc.disable()
    try:
        before = elements()
        thread_of("u", THREAD, failed=False)
        topics_of(LISTING)
        assert elements() == before
    finally:
        gc.enable()


@pytest.mark.parametrize("read, page", [
    (thread_batches, THREAD),
    (lambda pages: listing_batches(pages, ["url"], [pa.string()]), LISTING),
    (lambda pages: element_batches(pages, "url", "div", None, None, "trim"), THREAD)])
def test_rows_leave_a_large_batch_of_pages_in_pieces(read, page):
    page += " " * (PIECE_CHARS // 4)
    one = pa.RecordBatch.from_pylist([{"url": "u", "html": page, "failed": False}])
    many = pa.RecordBatch.from_pylist([{"url": "u", "html": page, "failed": False}] * 10)
    rows = next(read([one])).to_pylist()
    pieces = list(read([many]))
    assert [p.num_rows for p in pieces] == [4 * len(rows), 4 * len(rows), 2 * len(rows)]
    assert [r for p in pieces for r in p.to_pylist()] == 10 * rows


@pytest.fixture(scope="module")
def hand_tables(spark):
    t0 = dt.datetime(2025, 1, 1)
    listing = spark.createDataFrame([
        (1, 10, "7", 1, 200, t0, LISTING.replace("t/1", "t/a")),
        (2, 10, "7", 2, 503, t0, None),
        (3, 10, "7", 3, 200, t0, '<div class="forum_topic"><a class="forum_topic_overlay" '
                                 'href="https://forum.example.com/t/a"></a></div>'),
        (4, 10, "7", 6, 200, t0, LISTING),
        (5, 11, "8", 1, 200, t0, "<div class='forum_topic'><a class='forum_topic_overlay' "
                                 "href='https://forum.example.com/t/b'></a></div>"),
        (6, 11, "8", 1, 200, t0 + dt.timedelta(hours=1), None),
    ], LISTING_PAGES)
    threads = spark.createDataFrame([
        (1, "https://forum.example.com/t/a", 200, t0, THREAD),
        (2, "https://forum.example.com/t/a", 200, t0 - dt.timedelta(days=1), "<p>old</p>"),
        (3, "https://forum.example.com/t/b", 200, t0, THREAD),
        (4, "", 200, t0, THREAD),
    ], THREAD_PAGES)
    return listing, threads


def test_topics_join_threads_and_keep_every_topic(hand_tables):
    listing, threads = hand_tables
    topics = FO.extract_topics(FO.listing_page_scan(listing))
    rows = topics.orderBy("page_no", "pos").collect()
    # page 2 failed, page 6 is past the limit, crawl 11's latest fetch failed
    assert [(r.page_no, r.pos) for r in rows] == [(1, 0), (1, 1), (1, 2), (3, 0)]
    assert [r.reply_count for r in rows] == [1, 0, 0, 0]
    parsed = FO.parse_threads(threads)
    joined = FO.topic_thread_join(topics, parsed).orderBy("page_no", "pos").collect()
    assert [(r.found, r.comment_count) for r in joined] == [
        (True, 3), (False, 0), (False, 0), (True, 3)]
    discussions = FO.collect_discussions(topics, parsed).orderBy("page_no", "pos").collect()
    assert discussions[0].comments == discussions[3].comments
    assert discussions[1].media.media_links == [] and discussions[1].content == ""
    listing_rows = FO.discussion_listing(FO.collect_discussions(topics, parsed)).collect()
    assert len(listing_rows) == 3 + 1 + 1 + 3
    assert {r.body for r in listing_rows if r.comment_pos is None} == {FO.EMPTY_BODY_PLACEHOLDER}
    counts = FO.topic_running_counts(listing, topics).orderBy("crawl_id", "page_no").collect()
    assert [(r.crawl_id, r.page_no, r.topics, r.running_total) for r in counts] == [
        (10, 1, 3, 3), (10, 2, 0, 3), (10, 3, 1, 4), (10, 4, 0, 4), (10, 5, 0, 4),
        (11, 1, 0, 0), (11, 2, 0, 0), (11, 3, 0, 0), (11, 4, 0, 0), (11, 5, 0, 0)]


def test_nest_comment_rows_orders_by_position(spark):
    rows = spark.createDataFrame([("u", 2, "c", "z", "d"), ("u", 0, "a", "x", "d"),
                                  ("u", 1, "b", "y", "d"), ("v", 0, "q", "", "")],
                                 "url string, pos int, author string, content string, date string")
    nested = {r.url: [c.author for c in r.comments] for r in FO.nest_comment_rows(rows).collect()}
    assert nested == {"u": ["a", "b", "c"], "v": ["q"]}


def test_laws_on_landed_tables(spark, small):
    listing = read_table(spark, small, "listing_pages")
    threads = FO.parse_threads(read_table(spark, small, "thread_pages")).cache()
    topics = FO.extract_topics(FO.listing_page_scan(listing)).cache()
    n_topics = topics.count()
    assert FO.topic_thread_join(topics, threads).count() == n_topics
    discussions = FO.collect_discussions(topics, threads)
    assert discussions.count() == n_topics
    n_comments = FO.extract_comments(threads).count()
    sizes = FO.nest_comments(threads).select(F.sum(F.size("comments"))).collect()[0][0]
    assert sizes == n_comments
    media = FO.media_counts(threads)
    assert media.where("comment_pos is not null").count() == n_comments
    running = FO.topic_running_counts(listing, topics).where("page_no = 5")
    per_crawl = topics.groupBy("crawl_id").count()
    mismatched = running.join(per_crawl, "crawl_id", "left").where(
        F.coalesce("count", F.lit(0)) != F.col("running_total"))
    assert mismatched.count() == 0
    latest = FO.topic_latest(topics)
    assert latest.select(F.sum("listings")).collect()[0][0] == topics.where("url != ''").count()
    threads.unpersist()
    topics.unpersist()


def test_extract_elements_attribute_and_text_modes(spark):
    pages = spark.createDataFrame([
        ("p1", '<a class="x" href="/one">One <b>1</b></a><A CLASS="y x" href="/two"> Two </A>'
               '<a class="xy" href="/no">no</a><a class="x">no href</a>'),
        ("p2", None),
    ], "url string, html string")
    hrefs = [(r.url, r.pos, r.value) for r in
             FO.extract_elements(pages, "a", "x", attr="href").orderBy("url", "pos").collect()]
    assert hrefs == [("p1", 0, "/one"), ("p1", 1, "/two"), ("p1", 2, None)]
    trim = [r.value for r in FO.extract_elements(pages, "a", "x").orderBy("pos").collect()]
    assert trim == ["One 1", "Two", "no href"]
    compact = [r.value for r in FO.extract_elements(pages, "a", "x", text_mode="compact")
               .orderBy("pos").collect()]
    assert compact == ["One1", "Two", "no href"]
    with pytest.raises(ValueError):
        FO.extract_elements(pages, "a", text_mode="raw")


def test_repeated_topics_carry_equal_details(spark, small):
    listing = read_table(spark, small, "listing_pages")
    threads = FO.parse_threads(read_table(spark, small, "thread_pages"))
    topics = FO.extract_topics(FO.listing_page_scan(listing))
    rows = FO.collect_discussions(topics, threads).where("url != ''").collect()
    by_url = {}
    for r in rows:
        details = (r.content, r.media, r.comments)
        assert by_url.setdefault(r.url, details) == details
    assert len(by_url) < len(rows)  # the tables list some topics more than once


@pytest.mark.parametrize("cut", ['<div class="comm', "</di", "<br", "<a href='x"])
def test_a_half_cut_tag_is_no_text(spark, cut):
    pages = spark.createDataFrame([("u", f"<div class='c'>1 < 2 ab {cut}")], "url string, html string")
    found = FO.extract_elements(pages, "div", "c", None, "compact").collect()
    assert [r.value for r in found] == ["1 < 2 ab"]
