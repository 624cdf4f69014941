"""Per-page extraction of forum listing and topic pages (Arrow batch functions).

Each function maps an iterator of Arrow record batches to batches of
extracted rows and is meant for ``DataFrame.mapInArrow``: Spark partitions
the pages, and each Python task parses its pages one at a time with
``voxlake.functions.html``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

from voxlake.functions import html as H
from voxlake.functions.columns import COUNTED_IMAGE_ENDINGS, VIDEO_TAGS

LINK = pa.struct([("type", pa.string()), ("url", pa.string())])
MEDIA = pa.struct([("image_count", pa.int64()), ("video_count", pa.int64()),
                   ("media_links", pa.list_(LINK))])
COMMENT = pa.struct([("author", pa.string()), ("content", pa.string()), ("date", pa.string()),
                     ("media", MEDIA)])

TOPIC_FIELDS = [("pos", pa.int32()), ("title", pa.string()), ("url", pa.string()),
                ("reply_text", pa.string()), ("author", pa.string()), ("date", pa.string())]
THREAD_FIELDS = [("url", pa.string()), ("found", pa.bool_()), ("has_post", pa.bool_()),
                 ("content", pa.string()), ("media", MEDIA), ("comments", pa.list_(COMMENT))]
ELEMENT_FIELDS = [("pos", pa.int32()), ("value", pa.string())]

# Rows leave a task once the pages they come from hold this many characters.
PIECE_CHARS = 1_000_000

_TOPIC = H.matcher("div", "forum_topic")
_TOPIC_NAME = H.matcher("div", "forum_topic_name")
_TOPIC_LINK = H.matcher("a", "forum_topic_overlay")
_TOPIC_REPLIES = H.matcher("div", "forum_topic_reply_count")
_TOPIC_OP = H.matcher("div", "forum_topic_op")
_TOPIC_LASTPOST = H.matcher("div", "forum_topic_lastpost")
_POST = H.matcher("div", "forum_op")
_POST_BODY = H.matcher("div", "content")
_COMMENT_BLOCK = H.matcher("div", exact_classes=("commentthread_comment", "responsive_body_text"))
_COMMENT_AUTHOR = H.matcher("div", "commentthread_comment_author")
_COMMENT_AUTHOR_LINK = H.matcher("a", "commentthread_author_link")
_COMMENT_TEXT = H.matcher("div", "commentthread_comment_text")
_COMMENT_TIME = H.matcher("span", "commentthread_comment_timestamp")
_IMG = H.matcher("img")
_VIDEO = H.matcher(VIDEO_TAGS)


def _media(scope: H.Element | None) -> dict:
    """Counted images, all videos, and links (images first) within ``scope``."""
    if scope is None:
        return {"image_count": 0, "video_count": 0, "media_links": []}
    images = H.find_all(scope, _IMG)
    videos = H.find_all(scope, _VIDEO)
    links = [{"type": "image", "url": img.get("src")} for img in images if img.get("src")]
    links += [{"type": "video", "url": v.get("src")} for v in videos if v.get("src")]
    counted = sum(1 for img in images if (img.get("src") or "").endswith(COUNTED_IMAGE_ENDINGS))
    return {"image_count": counted, "video_count": len(videos), "media_links": links}


def topics_of(html: str | None) -> list[dict]:
    """Every topic block of a listing page, in document order."""
    root = H.parse(html)
    out = []
    for pos, block in enumerate(H.find_all(root, _TOPIC)):
        link = H.find(block, _TOPIC_LINK)
        replies = H.find(block, _TOPIC_REPLIES)
        lastpost = H.find(block, _TOPIC_LASTPOST)
        out.append({
            "pos": pos,
            "title": H.text_trim(H.find(block, _TOPIC_NAME)),
            "url": (link.get("href") or "") if link is not None else "",
            "reply_text": H.text_trim(replies) if replies is not None else None,
            "author": H.text_trim(H.find(block, _TOPIC_OP)),
            "date": (lastpost.get("title") or "") if lastpost is not None else "",
        })
    return out


def thread_of(url: str, html: str | None, failed: bool) -> dict:
    """Opening post, its media and the kept comments of one topic page."""
    if failed:
        return {"url": url, "found": False, "has_post": False, "content": "",
                "media": _media(None), "comments": []}
    root = H.parse(html)
    post = H.find(root, _POST)
    comments = []
    for block in H.find_all(root, _COMMENT_BLOCK):
        author_box = H.find(block, _COMMENT_AUTHOR)
        if author_box is None:
            author = "Unknown"
        else:
            link = H.find(author_box, _COMMENT_AUTHOR_LINK)
            if link is None:
                continue  # an author block without its link drops the comment
            author = H.text_trim(link)
        text_box = H.find(block, _COMMENT_TEXT)
        comments.append({
            "author": author,
            "content": H.text_compact(text_box),
            "date": H.text_trim(H.find(block, _COMMENT_TIME)),
            "media": _media(text_box),
        })
    return {
        "url": url, "found": True, "has_post": post is not None,
        "content": H.text_compact(H.find(post, _POST_BODY)),
        "media": _media(post), "comments": comments,
    }


def elements_of(html: str | None, tag: str, css_class: str | None, attr: str | None,
                text_mode: str) -> list[dict]:
    """Matching elements of a page with one attribute or their text."""
    root = H.parse(html)
    out = []
    for pos, el in enumerate(H.find_all(root, H.matcher(tag, css_class))):
        value = el.get(attr) if attr else H.text_of(el, text_mode)
        out.append({"pos": pos, "value": value})
    return out


def _in_pieces(batches: Iterable[pa.RecordBatch], rows_of: Callable[[dict], list[dict]],
               schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows of every page, one page at a time. A task holds the rows of a few pages
    only, however many pages a batch brings."""
    for batch in batches:
        rows, chars = [], 0
        for i in range(batch.num_rows):
            page = batch.slice(i, 1).to_pylist()[0]
            rows += rows_of(page)
            chars += len(page["html"] or "")
            if chars >= PIECE_CHARS:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, chars = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def listing_batches(batches: Iterator[pa.RecordBatch], keep: list[str],
                    keep_types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Topics of each listing page; the ``keep`` columns are copied per topic."""
    def rows_of(page: dict) -> list[dict]:
        base = {name: page[name] for name in keep}
        return [{**base, **topic} for topic in topics_of(page["html"])]
    return _in_pieces(batches, rows_of, pa.schema(list(zip(keep, keep_types)) + TOPIC_FIELDS))


def thread_batches(batches: Iterator[pa.RecordBatch], keep: tuple = (),
                   keep_types: tuple = ()) -> Iterator[pa.RecordBatch]:
    """One extracted row per topic page (columns ``url``, ``html``, ``failed``);
    the ``keep`` columns are copied through."""
    def rows_of(page: dict) -> list[dict]:
        thread = thread_of(page["url"], page["html"], bool(page["failed"]))
        return [thread | {name: page[name] for name in keep}]
    return _in_pieces(batches, rows_of, pa.schema(THREAD_FIELDS + list(zip(keep, keep_types))))


def element_batches(batches: Iterator[pa.RecordBatch], key: str, tag: str,
                    css_class: str | None, attr: str | None,
                    text_mode: str) -> Iterator[pa.RecordBatch]:
    def rows_of(page: dict) -> list[dict]:
        return [{key: page[key], **el} for el in elements_of(page["html"], tag, css_class, attr, text_mode)]
    return _in_pieces(batches, rows_of, pa.schema([(key, pa.string())] + ELEMENT_FIELDS))
