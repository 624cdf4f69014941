"""Plain-Python versions of the review jobs, used to check the Spark plans.

They follow the written rules one record at a time, with the standard
``json`` module and no Spark, so they share no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

MIN_EPOCH, MAX_EPOCH = -62135596800, 253402300799


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def failed(row) -> bool:
    s = row["status"]
    return s is None or s < 200 or s > 299 or row["body"] is None


def current_pages(rows: list[dict]) -> dict:
    best = {}
    for r in rows:
        key = (r["crawl_id"], r["page_no"])
        if key not in best or (r["fetched_at"], r["fetch_id"]) > (best[key]["fetched_at"],
                                                                  best[key]["fetch_id"]):
            best[key] = r
    return best


def classify(row):
    """(reason, doc) of a current page."""
    if failed(row):
        return "failed", None
    try:
        doc = json.loads(row["body"])
    except ValueError:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_json", None
    if not doc.get("success"):
        return "unsuccessful", doc
    reviews = doc.get("reviews")
    if not isinstance(reviews, list) or not reviews:
        return "no_reviews", doc
    return None, doc


def cursor_missing(doc) -> bool:
    if doc is None or "cursor" not in doc:
        return True
    c = doc["cursor"]
    return c is None or c == ""


def cutoff(rows: list[dict], max_pages: int = 10):
    """{(crawl_id, page_no): (row, doc)} of pages the pager reads."""
    cur = current_pages(rows)
    by_crawl = defaultdict(dict)
    for (crawl, page), r in cur.items():
        by_crawl[crawl][page] = r
    kept = {}
    for crawl, pages in by_crawl.items():
        p = 1
        while p <= max_pages and p in pages:
            reason, doc = classify(pages[p])
            if reason is not None:
                break
            kept[(crawl, p)] = (pages[p], doc)
            if cursor_missing(doc):
                break
            p += 1
    return kept


def record_reason(rec):
    if not isinstance(rec, dict):
        return "not_object"
    ts = rec.get("timestamp_created")
    if not is_number(ts) or ts == 0 or ts < MIN_EPOCH or ts > MAX_EPOCH:
        return "bad_timestamp"
    author = rec.get("author")
    if not isinstance(author, dict):
        return "no_author"
    if "playtime_forever" in author and not is_number(author["playtime_forever"]):
        return "bad_playtime"
    return None


def _text(obj, key, default):
    if key not in obj:
        return default
    v = obj[key]
    return v if isinstance(v, str) else None


def _count(obj, key, default=0):
    if key not in obj:
        return default
    v = obj[key]
    return int(v) if is_number(v) else None


def to_ts(secs):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs)


def normalized(rows: list[dict], max_pages: int = 10) -> list[tuple]:
    out = []
    for (crawl, page), (row, doc) in cutoff(rows, max_pages).items():
        for pos, rec in enumerate(doc["reviews"]):
            if record_reason(rec) is not None:
                continue
            author = rec["author"]
            out.append((
                crawl, row["app_id"], page, pos, row["fetched_at"],
                rec.get("recommendationid") if isinstance(rec.get("recommendationid"), str) else None,
                _text(author, "userid", "Unknown"),
                _count(author, "playtime_forever"),
                _text(rec, "review", ""),
                _text(rec, "language", "unknown"),
                to_ts(rec["timestamp_created"]),
                _count(rec, "votes_up"), _count(rec, "votes_funny"),
                rec.get("voted_up") is True,
                _count(rec, "comment_count"),
            ))
    return out


def invalid_records(rows: list[dict]) -> list[tuple]:
    out = []
    for (crawl, page), (row, doc) in cutoff(rows).items():
        for pos, rec in enumerate(doc["reviews"]):
            reason = record_reason(rec)
            if reason is not None:
                out.append((crawl, page, pos, row["app_id"], reason))
    return out


def invalid_pages(rows: list[dict]) -> list[tuple]:
    out = []
    for (crawl, page), r in current_pages(rows).items():
        reason, _ = classify(r)
        if reason is not None:
            out.append((crawl, page, r["app_id"], r["fetch_id"], r["status"], reason))
    return out


def percent(part, total):
    """round-half-even of ((part / total) * 100) * 10, divided by 10."""
    if not total:
        return None
    x = ((part / total) * 100) * 10
    return round(x) / 10


def daily_sentiment(reviews: list[tuple]) -> list[tuple]:
    total, pos = Counter(), Counter()
    for r in reviews:
        key = (r[1], r[10].date())
        total[key] += 1
        pos[key] += bool(r[13])
    out = []
    for key, n in total.items():
        p = percent(pos[key], n)
        out.append((key[0], key[1], n, pos[key], n - pos[key], p, f"{p:.1f}%"))
    return out


def hours_label(minutes: int) -> str:
    return "%.1f" % (minutes / 60)


def mean(values):
    vals = [v for v in values if v is not None]
    return sum(vals) / len(vals) if vals else 0.0


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
