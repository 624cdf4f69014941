"""Session settings and shared scratch folders.

Jobs that cut lineage or write intermediate tables put them under the shared
folder named by ``spark.checkpoint.dir``. On a cluster that setting must name a
folder every executor can reach; the helpers here never fall back to a
machine-local folder unless the session runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar days, AQE for runtime re-planning
# (partition coalescing and skew-join splitting), and Arrow batches for the
# few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # As in most JSON parsers, the last value of a repeated key counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep Python stages (HTML parsing, language scoring) spread over cores
    # when the data is small; large inputs are split by the advisory size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove checkpointed tables once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Python stages receive whole HTML pages; small batches bound their memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def build_session(master: str | None = None, app_name: str = "voxlake",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder). Only a local-mode session without one gets a fresh folder of its
    own, so that tests and single-machine runs work unconfigured.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="voxlake-checkpoints-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique (not yet existing) folder path under the checkpoint root
    for one run's tables; writers create it."""
    root = checkpoint_root(spark)
    return f"{root}/voxlake-work/{name}-{uuid.uuid4().hex[:12]}"
