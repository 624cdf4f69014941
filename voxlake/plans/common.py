"""Helpers shared by the job modules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voxlake.session import new_work_dir
from voxlake.sources.table_store import write_table


def pin_utc(spark: SparkSession) -> None:
    """Calendar days, labels and exported times are UTC in every job, and of a
    repeated JSON key the last value counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def written(spark: SparkSession, df: DataFrame, name: str,
            partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new folder of this run and return a reader of it,
    columns in their original order. Cuts the lineage of what follows."""
    schema = df.schema
    path = write_table(df, new_work_dir(spark, name), partition_by)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
