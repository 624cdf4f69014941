"""CSV exports read back exactly. The texts are made up for the test."""

import csv
import datetime as dt
import glob
import io
import json
import tempfile

from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from voxlake.operators.forum import COMMENT, MEDIA
from voxlake.sources import csv_export as X

TEXTS = [' 정말 "재미" \n있어요 ', "", None, "a,b", "tab\there", "emoji 🎮 and \r\n crlf",
         "  edge  ", "quote \" only"]


def _read(path):
    out = []
    for f in sorted(glob.glob(f"{path}/*/*/*.csv")):
        raw = open(f, "rb").read()
        assert raw[:3] == b"\xef\xbb\xbf"
        reader = csv.reader(io.StringIO(raw[3:].decode("utf-8"), newline=""),
                            quoting=csv.QUOTE_NOTNULL)
        rows = list(reader)
        out.append((f, rows[0], rows[1:]))
    return out


def test_review_export_round_trip(spark):
    rows = [(str(i % 2), t, i, t, "koreana" if i else None, dt.datetime(2025, 3, 1, 10, 0, i),
             i, None if i == 3 else i, i % 2 == 0, i) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "app_id string, author string, playtime long, content string,"
                               " language string, timestamp timestamp, votes_up long, "
                               "votes_funny long, recommended boolean, comment_count long")
    path = tempfile.mkdtemp() + "/reviews"
    summary = X.export_reviews_csv(df, path, dt.date(2025, 7, 1)).orderBy("app_id").collect()
    assert [tuple(r) for r in summary] == [("0", dt.date(2025, 7, 1), 4),
                                           ("1", dt.date(2025, 7, 1), 4)]
    files = _read(path)
    assert all(header == list(X.REVIEW_EXPORT_COLUMNS) for _, header, _ in files)
    assert all("export_date=20250701" in f for f, _, _ in files)
    got = sorted((r[2] is None, r[2] or "", r[4] or "", r[7]) for _, _, rows in files
                 for r in rows)
    want = sorted((t is None, t or "", "2025-03-01 10:00:%02d" % i, "true" if i % 2 == 0
                   else "false") for i, t in enumerate(TEXTS))
    assert got == want
    texts = sorted((r[0] is None, r[0] or "") for _, _, rows in files for r in rows)
    assert texts == sorted((t is None, t or "") for t in TEXTS)


def test_discussion_export_serialises_nested_values(spark):
    comments = [{"author": "a", "content": 'x "q"\n', "date": "",
                 "media": {"image_count": 1, "video_count": 0,
                           "media_links": [{"type": "image", "url": "i.png"}]}}]
    schema = StructType([StructField("app_id", StringType()), StructField("title", StringType()),
                         StructField("url", StringType()), StructField("reply_count", LongType()),
                         StructField("author", StringType()), StructField("date", StringType()),
                         StructField("content", StringType()), StructField("media", MEDIA),
                         StructField("comments", ArrayType(COMMENT))])
    media = {"image_count": 0, "video_count": 0, "media_links": []}
    df = spark.createDataFrame([("9", " 제목 ", "u", 3, "op", "d", "", media, comments)], schema)
    path = tempfile.mkdtemp() + "/discussions"
    X.export_discussions_csv(df, path, "2025-07-01").collect()
    [(_, header, rows)] = _read(path)
    assert header == list(X.DISCUSSION_EXPORT_COLUMNS)
    row = dict(zip(header, rows[0]))
    assert row["title"] == " 제목 " and row["content"] == ""
    assert json.loads(row["comments"]) == comments
    assert json.loads(row["media"]) == media


def test_export_counts_products_without_an_id_and_reads_back(spark):
    rows = [("0042", "a", "1"), ("0042", "", "2"), ("", None, "3"), (None, "two\nlines", None)]
    df = spark.createDataFrame(rows, "app_id string, author string, votes string")
    path = tempfile.mkdtemp() + "/export"
    counts = X.export_csv(df, path, ["author", "votes"], "2025-07-01", byte_order_mark=False).collect()
    assert {(r.app_id, r["rows"]) for r in counts} == {("0042", 2), (None, 2)}
    schema = StructType([StructField(c, StringType()) for c in ("author", "votes", "app_id", "export_date")])
    back = {(r.app_id, r.author, r.votes) for r in X.read_export(spark, path, schema).collect()}
    assert back == {("0042", "a", "1"), ("0042", "", "2"), (None, None, "3"), (None, "two\nlines", None)}
