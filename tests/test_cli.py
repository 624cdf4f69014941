"""The command-line entry resolves jobs by module and name."""

import pytest

from voxlake.__main__ import main, resolve
from voxlake.operators.review_pages import normalized_reviews
from voxlake.plans import forum_jobs, review_jobs, run_jobs
from voxlake.sources.tables import read_table


def test_resolve_names_jobs():
    assert resolve("review_jobs.daily_sentiment") is review_jobs.daily_sentiment
    for bad in ("daily_sentiment", "os.path", "review_jobs._state", "review_jobs.nothing"):
        with pytest.raises(SystemExit):
            resolve(bad)


def test_writes_a_new_folder(spark, tiny, tmp_path):
    out = tmp_path / "daily"
    main(["review_jobs.daily_review_counts", tiny, "--output", str(out)])
    assert spark.read.parquet(str(out)).count() > 0
    with pytest.raises(Exception):
        main(["review_jobs.daily_review_counts", tiny, "--output", str(out)])


def test_refuses_choices_a_job_does_not_have(tiny):
    with pytest.raises(SystemExit, match="min_hours"):
        main(["review_jobs.daily_review_counts", tiny, "--min-hours", "3"])


def test_analysis_of_chosen_products(spark, tiny, tmp_path):
    choices = dict(start=None, end=None, min_hours=1, max_review_pages=2, max_listing_pages=1)
    ids = ["2100001", "none", "2100001"]
    got = {r.app_id: r for r in run_jobs.analysis_run(spark, tiny, ids, **choices).collect()}
    assert len(got) == 2 and set(got["none"][1:]) == {0}
    reviews = normalized_reviews(read_table(spark, tiny, "review_pages"), 2).where(
        "app_id = '2100001' and playtime >= 60")
    topics = forum_jobs.discussions(spark, tiny).where("app_id = '2100001' and page_no = 1").collect()
    row = got["2100001"]
    assert row.total_reviews == reviews.count() > 0
    assert row.topics == len(topics) > 0
    assert row.topic_comments == sum(len(t.comments) for t in topics)
    out = tmp_path / "analysis"
    main(["run_jobs.analysis_run", tiny, "--app-ids", "2100001", "2100002", "--min-hours", "1",
          "--start", "2000-01-01", "--end", "2100-01-01", "--max-review-pages", "2",
          "--max-listing-pages", "1", "--output", str(out)])
    assert row in spark.read.parquet(str(out)).collect()
