"""Training-data jobs of (spark, folder): each applies one operator to a whole
table of the folder. Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names."""

from __future__ import annotations

import hashlib
import itertools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.llm import (clustering, decontamination, mixing, packing, personal_data, secret_scan, sharding, simhash,
                         token_counts, toxicity, url_rules, vectors)
from voxlake.llm.frames import checkpointed
from voxlake.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
TOXIC_FROM = 0.3
HELD_OUT_PART = 2
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]
SOURCE_WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer_path(), limit=2048)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group of near
    duplicates, linked at two differing bits or fewer."""
    return simhash.near_duplicates(table(spark, root, "documents"), shingle_words=3, max_bits=2)


def documents_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers and other personal data of every document."""
    return personal_data.personal_data_digest(personal_data.personal_data(table(spark, root, "documents")))


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of all ids, whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == HELD_OUT_PART


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.SentenceModel:
    return toxicity.fit_toxicity(documents, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document with its worst sentences, by a model fitted on
    the labels of the documents that aren't held out."""
    documents = table(spark, root, "documents")
    scored = toxicity.toxic_documents(documents, toxicity_model(documents, table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "sentences")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of the embeddings at a cosine of 0.95 or more."""
    return vectors.near_vectors(table(spark, root, "embeddings"), min_cosine=0.95)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a ten-word window of a benchmark item."""
    found = decontamination.contaminated_documents(table(spark, root, "documents"), table(spark, root, "benchmark"), window=10)
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into as few sequences of 4096 tokens as possible."""
    return (packing.pack_documents(table(spark, root, "documents"), tokenizer_path(), room=4096, end_id=1)
            .withColumn("piece", F.col("piece").cast("int")))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = ", ".join(f"('{rule}', '{verdict}')" for rule, verdict in URL_RULES)
    return url_rules.judge_urls(table(spark, root, "pages"), spark.sql(f"SELECT * FROM VALUES {rules} AS t(rule, verdict)"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys, tokens and other random strings in every document."""
    return secret_scan.secrets_digest(secret_scan.secrets(table(spark, root, "documents")))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    return (sharding.shard_by_size(table(spark, root, "documents"), shards=24)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix as large as the corpus takes each document. Sources in the
    order of their names weigh 5, 2, 1 and so on again; none is repeated over three times."""
    documents = table(spark, root, "documents")
    names = sorted((r.source for r in documents.select("source").distinct().collect()), key=lambda s: (s is None, s or ""))
    mix = mixing.mix_documents(documents, dict(zip(names, itertools.cycle(SOURCE_WEIGHTS))), most_repeats=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"))


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings in 16 clusters after three rounds, with the sum of squared
    distances within each cluster and over all."""
    assigned, centroids = clustering.cluster_vectors(table(spark, root, "embeddings"), clusters=16, rounds=3)
    assigned = checkpointed(assigned)
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(c, i, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, i in inertia.items()]
    # One row per cluster.
    return assigned.join(F.broadcast(spark.createDataFrame(
        about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
