"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what it keeps. All but the
last return the columns of ``documents``. ``run`` stores each stage's result in the
shared checkpoint folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.llm import decontamination, jobs, packing, secret_scan, simhash, spans, toxicity
from voxlake.plans.common import written

SECRET_MARK = "[removed]"


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below the toxicity threshold. The model is fitted on
    the labelled documents of the folder."""
    model = jobs.toxicity_model(jobs.table(spark, root, "documents"), jobs.table(spark, root, "labels"))
    return docs.where(toxicity.toxicity("text", model)["score"] < jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id. Rows
    without an id stay, as do rows that repeat the id that is kept. Of an id with
    several texts only the copies go."""
    text_hash = F.xxhash64("text")
    groups = simhash.near_duplicates(docs.select("doc_id", "text", text_hash.alias("text_hash")), 3, 2, "text_hash")
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id"), "text_hash").distinct()
    same = (docs["doc_id"] == copies["copy_id"]) & (F.xxhash64(docs["text"]) == copies["text_hash"])
    return docs.join(copies, same, "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no ten-word window with a benchmark item."""
    whole = docs.select(F.struct("*").alias("document"), "text")
    found = decontamination.benchmark_matches(whole, jobs.table(spark, root, "benchmark"), window=10)
    return found.where(F.size("found.hits") == 0).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with each secret replaced by a mark."""
    found = docs.withColumn("text", spans.masked("text", secret_scan.find_secrets, SECRET_MARK))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in sequences of 4096."""
    return packing.pack_documents(docs, jobs.tokenizer_path(), room=4096, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, root), name.replace(" ", "-"))
    return docs
