"""Alerts while pages land equal the alerts of a batch run over all pages so far. The reviews are made up."""

import datetime as dt
import json

from tests.helpers import tuples
from voxlake.operators import review_insights as I
from voxlake.operators.review_pages import normalized_reviews
from voxlake.operators.reviews import review_versions_latest
from voxlake.sources.table_store import BatchLog
from voxlake.sources.tables import REVIEW_PAGES
from voxlake.streaming.review_ingest import ReviewIngest
from voxlake.streaming.surge_alerts import ALERT, run_surge_alerts

DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _page(fetch, reviews):
    """One crawl of one page; a review is (id, day, recommended)."""
    at = DAY + dt.timedelta(days=60, hours=fetch)
    records = [{"recommendationid": i, "author": {"userid": i, "playtime_forever": 60}, "language": "english", "review": "text",
                "timestamp_created": int((DAY + dt.timedelta(days=day)).timestamp()), "timestamp_updated": int(at.timestamp()),
                "voted_up": good} for i, day, good in reviews]
    body = json.dumps({"success": 1, "reviews": records, "cursor": "next"})
    return (fetch, fetch, "1", 1, 200, at, at, body)


def _negative(name, day, n):
    return [(f"{name}{i}", day, False) for i in range(n)]


def test_alerts_are_raised_extended_and_withdrawn(spark, tmp_path):
    surge, next_day = _negative("a", 30, 6), _negative("b", 31, 8)
    batches = [[_page(1, surge), _page(2, [("good", 10, True)])],
               [_page(3, next_day), _page(1, surge)],
               # Many earlier complaints arrive late; and one of the surge is taken back.
               [_page(4, [r for day in range(9, 28) for r in _negative(f"c{day}-", day, 4)]), _page(5, [("a0", 30, True)])]]
    expected = [[(30, 30, 6, 0)], [(30, 31, 14, 0)], []]
    landed = []
    for pages, alerts in zip(batches, expected):
        landed += pages
        spark.createDataFrame(pages, REVIEW_PAGES).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        live = run_surge_alerts(spark, *(str(tmp_path / f) for f in ("landing", "state", "checkpoint")), buckets=2)
        got = [(r.first_day, r.last_day, r.negative, r.negative_before) for r in live.current().collect()]
        assert got == [((DAY + dt.timedelta(days=a)).date(), (DAY + dt.timedelta(days=b)).date(), n, before) for a, b, n, before in alerts]
        versions = review_versions_latest(normalized_reviews(spark.createDataFrame(landed, REVIEW_PAGES), with_updated=True))
        assert tuples(live.current()) == tuples(I.surge_alerts(I.review_surges(versions)).select(*ALERT))
    # Nothing new has landed, so nothing is told again.
    live = run_surge_alerts(spark, *(str(tmp_path / f) for f in ("landing", "state", "checkpoint")), buckets=2)
    assert [(r.change, r.negative) for r in live.changes().orderBy("batch").collect()] == [("raised", 6), ("changed", 14), ("withdrawn", 14)]


def test_reviews_of_a_batch_are_gathered_once_for_all_lookups(spark, tmp_path, monkeypatch):
    kept, key_set = {}, BatchLog.key_set

    def watched(log, keys):
        kept.setdefault(log.root.rpartition("/")[2], []).append(keys.storageLevel.useMemory)
        return key_set(log, keys)

    monkeypatch.setattr(BatchLog, "key_set", watched)
    pages = spark.createDataFrame([_page(1, _negative("a", 30, 6))], REVIEW_PAGES)
    ingest = ReviewIngest(spark, str(tmp_path), outputs=("versions",), buckets=2)
    ingest.apply(pages, 0)
    assert kept["version_log"] == [True] and kept["review_log"][-1]
    assert ingest.current_reviews().count() == 6
