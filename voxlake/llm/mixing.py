"""Mixing sources to target weights: which documents a training mix takes, how
often, and into which of its shards they go."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voxlake.llm.frames import checkpointed

WORDS = r"[^\x20\x09-\x0D]+"
DOCS_PER_BLOCK = 1_000
WORDS_PER_SHARD = 5_000_000


def mix_targets(sizes: list[int], weights: list[float], total: float, most_repeats: int) -> list[float]:
    """``total`` shared by weight, no source above ``most_repeats`` times its
    size. What exceeds that is shared again among the others."""
    targets = [0.0] * len(sizes)
    sharing = {i for i, w in enumerate(weights) if w > 0}
    while sharing:
        share = total / sum(weights[i] for i in sharing)
        full = {i for i in sharing if share * weights[i] > most_repeats * sizes[i]}
        for i in full or sharing:
            targets[i] = float(most_repeats * sizes[i]) if full else share * weights[i]
        total -= sum(targets[i] for i in full)
        sharing = sharing - full if full else set()
    return targets


class SplittingTree:
    """Deals every source's blocks to ``shards`` shards that differ by one block
    at most, each with a random composition.

    ``quotas`` are the blocks that the mix takes of each source. A node of the
    tree halves its shards and draws, without replacement, how many blocks of
    each source go to the left half: a multivariate hypergeometric draw. Its random
    numbers depend on the seed and the node alone, so that all tasks agree
    without talking to each other, also after a restart.
    """

    def __init__(self, quotas: list[int], shards: int, seed: int):
        self.quotas, self.shards, self.seed = np.array(quotas, dtype=np.int64), shards, seed
        self.drawn: dict[tuple[int, int], np.ndarray] = {}

    def _left(self, first: int, end: int, quotas: np.ndarray) -> np.ndarray:
        if (first, end) not in self.drawn:
            middle = (first + end) // 2
            blocks = int(quotas.sum()) * (middle - first) // (end - first)
            draw = np.random.default_rng((self.seed, first, end))
            self.drawn[first, end] = draw.multivariate_hypergeometric(quotas, blocks, method="marginals")
        return self.drawn[first, end]

    def shard_of(self, source: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The shard of the block at ``place`` in the order of its source. Each shard
        takes a run of that order, so no two shards share a block."""
        shard = np.zeros(len(source), dtype=np.int32)
        open_nodes = [(0, self.shards, self.quotas, np.arange(len(source)), place)]
        while open_nodes:
            first, end, quotas, at, place = open_nodes.pop()
            if not len(at):
                continue
            if end - first == 1:
                shard[at] = first
                continue
            left = self._left(first, end, quotas)
            ahead = left[source[at]]
            middle, on_left = (first + end) // 2, place < ahead
            open_nodes += [(first, middle, left, at[on_left], place[on_left]),
                           (middle, end, quotas - left, at[~on_left], (place - ahead)[~on_left])]
        return shard


def _shards(source: Column | str, places: Column, quotas: list[int], shards: int, seed: int) -> Column:
    """The shards of a document's ``places``, array<int>."""
    @F.arrow_udf("array<int>")
    def dealt(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tree = SplittingTree(quotas, shards, seed)
        for numbers, places in batches:
            counts = places.value_lengths().to_numpy(zero_copy_only=False)
            found = tree.shard_of(np.repeat(numbers.to_numpy(zero_copy_only=False), counts), places.flatten().to_numpy())
            yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(found))

    return dealt(source, places)


def _block_orders(blocks: int, passes: int, draw: np.random.Generator) -> list[tuple[int, int]]:
    """For each pass a random (step, start): block b stands at place
    (step * b + start) mod ``blocks``. A step without a common factor makes that a permutation."""
    steps = []
    while len(steps) < passes:
        step = int(draw.integers(1, blocks + 1))
        if math.gcd(step, blocks) == 1:
            steps.append(step)
    return [(step, int(draw.integers(blocks))) for step in steps]


def word_count(text: Column | str = "text") -> Column:
    """Words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def mix_documents(docs: DataFrame, weights: dict[str | None, float], total: float | None = None, most_repeats: int = 3,
                  words_per_shard: int = WORDS_PER_SHARD, seed: int = 1) -> DataFrame:
    """Draw a mix of ``total`` words (default: as many as ``docs`` has) from
    ``docs`` (``doc_id``, ``text``, ``source``; other columns are not read).

    Returns every row of ``docs`` with ``size`` (its words), ``source_size`` and
    ``target`` (words of its source, and those that the mix wants of it) and
    ``copies``: one (``shard``, ``position``) for each time that the mix takes the
    document, ``most_repeats`` at most. Positions order a shard at random;
    ``mixed_shards`` lays the documents out that way.

    Each source is dealt at random into blocks of about ``DOCS_PER_BLOCK``
    documents. The mix goes through the blocks in a random order, a new one for each pass,
    until the target is reached. Of the last block it takes, in random order, each document
    that still fits, so that a source misses its target by less than its shortest document left out
    of that block. A ``SplittingTree`` deals the blocks to shards. Documents are only
    looked at one by one: what travels is a row per block and a row per source.

    The sources are as many as ``weights`` has, whose table is broadcast; others are
    not taken. NULL can be a source. Copies of a row are taken together. An empty table gives an empty result.
    """
    sized = docs.select("doc_id", "text", "source", word_count().alias("size"), F.xxhash64("doc_id", "text").alias("key"))
    rows = checkpointed(sized.select("source", "size", "key"))
    found = {r.source: r for r in rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    sizes = [found[s].size for s in names]
    targets = mix_targets(sizes, [weights.get(s, 0) for s in names], sum(sizes) if total is None else total, most_repeats)
    draw = np.random.default_rng(seed)
    sources = []
    for number, (name, size, target) in enumerate(zip(names, sizes, targets)):
        blocks = -(-found[name].n // DOCS_PER_BLOCK)
        passes = int(target // size) if size else 0
        sources.append((name, number, size, target, blocks, passes, target - passes * size, _block_orders(blocks, most_repeats, draw)))
    spark = docs.sparkSession
    table = spark.createDataFrame(sources, "name string, number int, source_size bigint, target double, blocks bigint, passes int, "
                                           "rest double, orders array<struct<step:bigint,start:bigint>>")
    last = {r.number: r for r in _last_blocks(_with_source(rows, table)).collect()}
    ends = [(i, passes * blocks + (last[i].place + 1 if i in last else 0), last[i]["keys"] if i in last else [])
            for _, i, _, _, blocks, passes, _, _ in sources]
    table = table.join(spark.createDataFrame(ends, "number int, quota bigint, last_keys array<bigint>"), "number")

    places = F.transform("orders", lambda order, turn: turn * F.col("blocks") + _place(order))
    taken = F.filter(places, lambda p: (p < F.col("quota")) & (
        (p < F.col("quota") - 1) | (F.col("rest") == 0) | F.array_contains("last_keys", F.col("key"))))
    tree = [quota for _, quota, _ in ends], max(1, round(sum(targets) / words_per_shard)), seed
    copy = F.transform(_shards("number", taken, *tree), lambda shard, turn: F.struct(
        shard.alias("shard"), F.xxhash64("key", turn, F.lit(seed)).alias("position")))
    return _with_source(sized, table).select("doc_id", "text", "source", "size", "source_size", "target", copy.alias("copies"))


def _with_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with what ``table`` says of their source, and their block there."""
    # One row for each source, which the mix has to give a weight.
    return (rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name")))
            .withColumn("block", F.pmod("key", "blocks")))


def _place(order: Column) -> Column:
    return (order["step"] * F.col("block") + order["start"]) % F.col("blocks")


def _last_blocks(rows: DataFrame) -> DataFrame:
    """For each source that is taken in part: the ``place`` of the block in which its
    target is reached, and the ``keys`` of that block's documents that still fit."""
    blocks = (rows.where("rest > 0").groupBy("number", "block", "rest", _place(F.col("orders")[F.col("passes")]).alias("place"))
              .agg(F.sum("size").alias("words")))
    upto = F.sum("words").over(Window.partitionBy("number").orderBy("place"))
    reached = (blocks.withColumn("upto", upto).where("upto > rest").groupBy("number")
               .agg(F.min_by(F.struct("block", "place", (F.col("rest") - F.col("upto") + F.col("words")).alias("room")), "place").alias("last")))
    inside = (rows.select("number", "block", "key", "size").join(reached.select("number", "last.*"), ["number", "block"])
              .groupBy("number", "place", "room", "key").agg(F.sum("size").alias("words")))
    docs = F.array_sort(F.collect_list(F.struct(F.xxhash64("key").alias("order"), "key", "words")))
    none = F.struct(F.lit(0).cast("bigint").alias("words"), F.array().cast("array<bigint>").alias("keys"))
    fitting = F.aggregate("docs", none, lambda taken, doc: F.when(
        taken["words"] + doc["words"] <= F.col("room"),
        F.struct((taken["words"] + doc["words"]).alias("words"), F.array_append(taken["keys"], doc["key"]).alias("keys"))).otherwise(taken))
    return (inside.groupBy("number", "place", "room").agg(docs.alias("docs"))
            .select("number", "place", fitting["keys"].alias("keys")))


def mixed_shards(mix: DataFrame) -> DataFrame:
    """The texts of a mix as its shards hold them: ``shard``, ``position``,
    ``doc_id``, ``source``, ``text``. A shard's rows stand together in the order
    of their positions, ready to be written."""
    return (mix.select(F.explode("copies").alias("copy"), "doc_id", "source", "text").select("copy.*", "doc_id", "source", "text")
            .repartition("shard").sortWithinPartitions("shard", "position"))
