"""Alerts on surges of negative reviews while review pages are still landing.

Each micro-batch goes through the review ingest, which knows the current version of
every review. What the batch changed is added to the counts per product and day, and
surges are looked for in those. A later page can extend an alert, change its numbers or prove it wrong;
``changes`` tells what each batch did, so that a reader learns of every alert once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.operators.review_insights import daily_negatives, surge_alerts, surges_of
from voxlake.sources.table_store import VersionedTable
from voxlake.streaming.review_ingest import FILES_PER_BATCH, ReviewIngest, add_delta, follow_pages

ALERT = ["app_id", "first_day", "last_day", "negative", "negative_before"]


class SurgeAlerts:
    """State under ``state_root``: the reviews, the daily counts, the current
    alerts, and a log of their changes by batch. Applying a batch again replaces what it wrote."""

    def __init__(self, spark: SparkSession, state_root: str, buckets: int | None = None):
        root = state_root.rstrip("/")
        self.spark = spark
        self.reviews = ReviewIngest(spark, f"{root}/reviews", outputs=("versions",), buckets=buckets)
        self.daily = VersionedTable(spark, f"{root}/daily_negatives")
        self.alerts = VersionedTable(spark, f"{root}/alerts")
        self.log = VersionedTable(spark, f"{root}/alert_changes")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of landed review-page rows."""
        n = batch_id + 1
        self.reviews.apply(batch, batch_id)
        before, after = self.reviews.version_changes(n)
        delta = daily_negatives(after)
        if before is not None:
            delta = delta.unionByName(daily_negatives(before).withColumns({c: -F.col(c) for c in ("reviews", "negative")}))
        delta = delta.groupBy("app_id", "date").agg(*[F.sum(c).alias(c) for c in ("reviews", "negative")])
        self.daily.commit(add_delta(self.daily.read_before(n), delta, ["app_id", "date"], ["reviews", "negative"]), n)
        self.alerts.commit(surge_alerts(surges_of(self.daily.read(n))).select(*ALERT), n)
        self.log.commit(_changes(self.alerts.read_before(n), self.alerts.read(n)), n)

    def current(self) -> DataFrame:
        """One row per surge that still holds."""
        return self.alerts.read()

    def changes(self) -> DataFrame:
        """Every alert ``raised``, ``changed`` or ``withdrawn``, with the number of its batch."""
        return self.spark.read.parquet(self.log.root).withColumnRenamed("v", "batch")


def _changes(before: DataFrame | None, now: DataFrame) -> DataFrame:
    """An alert that shares a day with an earlier one is that alert, changed."""
    if before is None:
        return now.withColumn("change", F.lit("raised"))
    old, new = before.alias("old"), now.alias("new")
    shared = ((F.col("old.app_id") == F.col("new.app_id")) & (F.col("old.first_day") <= F.col("new.last_day"))
              & (F.col("new.first_day") <= F.col("old.last_day")))
    fresh = now.exceptAll(before).alias("new")
    raised = fresh.join(old, shared, "left_anti").withColumn("change", F.lit("raised"))
    changed = fresh.join(old, shared, "left_semi").withColumn("change", F.lit("changed"))
    withdrawn = old.join(new, shared, "left_anti").withColumn("change", F.lit("withdrawn"))
    return raised.union(changed).union(withdrawn)


def run_surge_alerts(spark: SparkSession, landing_dir: str, state_root: str, checkpoint_dir: str,
                     max_files_per_trigger: int = FILES_PER_BATCH, buckets: int | None = None) -> SurgeAlerts:
    """Process every file of review-page rows landed so far in ``landing_dir`` and stop;
    a later call resumes from the checkpoint."""
    alerts = SurgeAlerts(spark, state_root, buckets)
    follow_pages(spark, landing_dir, checkpoint_dir, alerts.apply, max_files_per_trigger)
    return alerts
