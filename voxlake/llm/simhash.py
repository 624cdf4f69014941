"""SimHash fingerprints and the documents that they link."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxlake.llm.frames import checkpointed, connected_components

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 65_536
# Fingerprints that share a signature and are compared pair by pair; signatures
# with more members are resolved through their neighbours instead.
CROWDED = 1_000


def simhash(text: Column | str, shingle_words: int) -> Column:
    """Fingerprint (bigint, the 64 bits as they are) of a text's shingles of
    ``shingle_words`` words, repeats included: a bit is 1 if it is set in over
    half of their XXH64 hashes. A-Z count as a-z and words are split at ASCII
    white space. A text with fewer words is one shingle; NULL and texts without
    words give 0."""
    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_fingerprint((t.as_py() or "").encode(), shingle_words) for t in batch], pa.int64())

    return fingerprints(text)


def _fingerprint(text: bytes, size: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) > size else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[start:start + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_links(prints: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``fingerprint`` values of ``prints``
    that differ in ``max_bits`` (1 or 2) bits or fewer. ``prints`` holds each
    fingerprint once.

    The 64 bits are cut into max_bits // 2 + 1 segments. Two fingerprints within
    the distance then have a segment that differs in one bit at most, so they
    agree on it once that bit is masked. Every fingerprint is indexed under each
    segment with each bit masked; an equality join on these signatures brings
    candidates together and the whole distance decides.

    Pairs of a crowded signature would grow with its square. Its members are
    grouped instead by the values one bit away from them (``max_bits`` 2) or with
    one bit masked (1). All members of such a group, 65 at most, are within the
    distance, and every pair within it shares a group, so a link from each to
    the smallest connects the same fingerprints.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    segments = max_bits // 2 + 1
    width = BITS // segments
    masks = [((1 << width) - 1) << (width * s) for s in range(segments)]
    signatures = F.array(*(F.struct(F.lit(bit).alias("bit"),
                                    F.col("fingerprint").bitwiseAND(F.lit(_signed(masks[bit // width] & ~(1 << bit)))).alias("rest"))
                           for bit in range(BITS)))
    indexed = prints.select("fingerprint", F.explode(signatures).alias("signature")).select("fingerprint", "signature.*")
    # Most signatures have one member; only the others are joined.
    shared = checkpointed(indexed.groupBy("bit", "rest").agg(F.count("*").alias("members")).where("members > 1"))
    members = indexed.join(shared, ["bit", "rest"])
    few = members.where(F.col("members") <= crowded)
    others = few.select("bit", "rest", F.col("fingerprint").alias("b"))
    near = (few.withColumnRenamed("fingerprint", "a").join(others, ["bit", "rest"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b"))
    if shared.where(F.col("members") > crowded).isEmpty():
        return near.distinct()
    many = members.where(F.col("members") > crowded).select("fingerprint").distinct()
    bits = [F.lit(_signed(1 << bit)) for bit in range(BITS)]
    around = (F.array("fingerprint", *(F.col("fingerprint").bitwiseXOR(bit) for bit in bits)) if max_bits == 2
              else F.array(*(F.col("fingerprint").bitwiseAND(F.bitwise_not(bit)) for bit in bits)))
    place = F.posexplode(around).alias("masked", "centre")
    grouped = many.select("fingerprint", place).withColumn("masked", F.lit(0) if max_bits == 2 else F.col("masked"))
    smallest = grouped.groupBy("masked", "centre").agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("all"))
    spread = smallest.select("a", F.explode("all").alias("b")).where("a <> b")
    return near.union(spread).distinct()


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, *also: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text`` and the columns ``also``; others are not read):
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` that can be reached over fingerprints at most ``max_bits`` apart.
    NULL and wordless texts share the fingerprint 0. Rows without ``doc_id`` are
    returned with the component of their fingerprint's other rows, else NULL."""
    rows = checkpointed(docs.select("doc_id", *also, simhash("text", shingle_words).alias("fingerprint")))
    # Copies share a fingerprint and are represented by their smallest id.
    prints = checkpointed(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = fingerprint_links(prints.where("first_id IS NOT NULL"), max_bits)
    of_a = prints.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("id_a"))
    of_b = prints.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("id_b"))
    edges = links.join(of_a, "a").join(of_b, "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    linked = connected_components(edges)
    classes = checkpointed(prints.join(linked, F.col("first_id") == F.col("node"), "left")
                           .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return (rows.join(classes, "fingerprint")
            .select("doc_id", *also, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
