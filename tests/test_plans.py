"""Physical plans have the shape the jobs rely on at scale."""

import contextlib
import io
import re

from voxlake.operators import keywords as K
from voxlake.operators.latest import current_thread_pages
from voxlake.plans import forum_jobs, review_jobs
from voxlake.sources.tables import read_table

PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas",
                 "FlatMapGroupsInPandas")


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_review_reports_stay_in_the_jvm(spark, small):
    for job in (review_jobs.daily_sentiment, review_jobs.review_summary,
                review_jobs.review_listing, review_jobs.crawl_health):
        text = plan(job(spark, small))
        assert not any(stage in text for stage in PYTHON_STAGES), job.__name__


def test_page_range_and_columns_reach_the_scan(spark, small):
    text = plan(review_jobs.daily_sentiment(spark, small))
    details = re.search(r"\(\d+\) Scan parquet.*?\n\n", text, re.S).group(0)
    assert "LessThanOrEqual(page_no,10)" in details.split("PushedFilters")[1]
    assert "landed_at" not in details.split("ReadSchema")[1]


def test_reports_shuffle_no_page_bodies(spark, small):
    for job in (review_jobs.daily_sentiment, review_jobs.review_summary, review_jobs.review_surges):
        text = plan(job(spark, small))
        inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", text)
        assert inputs and not any(re.search(r"\b(body|content)#", i) for i in inputs), job.__name__


def test_copies_collapse_before_the_shuffle(spark, small):
    text = plan(review_jobs.normalized(spark, small))
    partial = text.index("WindowGroupLimit")
    assert "Partial" in text and text.count("WindowGroupLimit") >= 2
    assert text.index("Exchange", partial) > 0
    threads = plan(current_thread_pages(read_table(spark, small, "thread_pages")))
    assert "Partial" in threads and "WindowGroupLimit" in threads


def test_stop_lists_are_broadcast_after_a_size_check(spark, small):
    toks = spark.createDataFrame([(1, 1, 0, "1", 0, "en", "word")],
                                 "crawl_id long, page_no int, pos int, app_id string, "
                                 "token_pos int, lang string, word string")
    text = plan(K.remove_stop_words(toks, read_table(spark, small, "stop_words")))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_html_is_parsed_in_arrow_batches_once_per_page(spark, small):
    text = plan(forum_jobs.discussions(spark, small), "simple")
    assert text.count("MapInArrow") == 2  # one pass over listing pages, one over topic pages


def test_per_crawl_reports_collect_no_lists(spark, small):
    for job in (review_jobs.crawl_health, review_jobs.review_page_counts,
                review_jobs.review_listing):
        text = plan(job(spark, small), "simple")
        assert "collect_set" not in text and "collect_list" not in text, job.__name__
