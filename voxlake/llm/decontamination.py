"""Finding benchmark text inside documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxlake.llm.frames import checkpointed

# Benchmark text (in characters) that is matched at once. A larger benchmark is
# matched in several such blocks, one after the other on the same rows, and each
# block's matches are stored before the next block is indexed.
BLOCK_CHARS = 4_000_000
# Lower case for ASCII letters, a space for other ASCII characters but digits.
_LOWER = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, a-z and non-ASCII characters; A-Z count as a-z."""
    return (text or "").encode().translate(_LOWER).split()


class Window(NamedTuple):
    """``words`` of benchmark items, whose rarest is at ``offset``."""
    offset: int
    words: tuple[bytes, ...]
    items: tuple[int, ...]


def windows_of(words: list[bytes], size: int) -> list[tuple[bytes, ...]]:
    """The distinct windows of ``size`` words of an item; one with fewer words is
    a window itself, one without words has none."""
    starts = range(max(1, len(words) - size + 1)) if words else ()
    return list(dict.fromkeys(tuple(words[i:i + size]) for i in starts))


def by_rarest_word(windows: dict[tuple[bytes, ...], list[int]], frequency: dict[bytes, int]) -> dict[bytes, list[Window]]:
    """Order each window's words by rarity. A document can only contain the whole
    window if it contains every prefix of that order, so the first word is enough
    to look for."""
    index = defaultdict(list)
    for words, items in windows.items():
        rarest = min(words, key=lambda w: (frequency.get(w, 0), w))
        index[rarest].append(Window(words.index(rarest), words, tuple(items)))
    return dict(index)


def word_frequencies(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many rows of ``docs`` each word of ``vocabulary`` occurs. Tasks count,
    and only words of the vocabulary leave them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(vocabulary.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    found = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in found.toLocalIterator()}


def matches(text: Column | str, index: dict[bytes, list[Window]]) -> Column:
    """``n_words`` of a text, the positions of its ``hits`` (words inside any
    occurrence of a window) and the ``items`` that the windows come from."""
    row = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n_words:bigint,hits:array<int>,items:array<bigint>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_search(words_of(t.as_py()), index) for t in batch], row)

    return search(text)


def _search(words: list[bytes], index: dict[bytes, list[Window]]) -> dict:
    hits: set[int] = set()
    items: set[int] = set()
    if not index.keys().isdisjoint(words):
        for at, word in enumerate(words):
            for window in index.get(word, ()):
                # Where the rare word stands fixes where the window must start and end.
                start, end = at - window.offset, at - window.offset + len(window.words)
                if start >= 0 and end <= len(words) and tuple(words[start:end]) == window.words:
                    hits.update(range(start, end))
                    items.update(window.items)
    return {"n_words": len(words), "hits": sorted(hits), "items": sorted(items)}


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a column ``found``: ``n_words``, ``hits`` and ``items`` of its
    ``text`` against all of ``benchmark`` (``item_id``, ``text``). Items without an
    id or words are ignored; texts of a repeated id all count."""
    blocks = _blocks(benchmark, block_chars)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return docs.withColumn("found", _block_matches(docs, first, window))
    rows = checkpointed(docs.withColumn("_row", F.monotonically_increasing_id()))
    stored = None
    for block in chain((first, second), blocks):
        here = checkpointed(rows.select("_row", _block_matches(rows, block, window).alias("found"))).select("_row", "found.*")
        # The first block keeps a row for every text, the others only add matches.
        stored = here if stored is None else stored.union(here.where(F.size("hits") > 0))
    merged = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items")]
    found = stored.groupBy("_row").agg(F.max("n_words").alias("n_words"), *merged)
    return rows.join(found.select("_row", F.struct("n_words", "hits", "items").alias("found")), "_row").drop("_row")


def _block_matches(docs: DataFrame, block: list[tuple[int, str]], window: int) -> Column:
    windows: dict[tuple[bytes, ...], list[int]] = defaultdict(list)
    for item, text in block:
        for words in windows_of(words_of(text), window):
            windows[words].append(item)
    frequency = word_frequencies(docs, frozenset(w for words in windows for w in words)) if windows else {}
    return matches("text", by_rarest_word(windows, frequency))


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """At least one block, even of nothing."""
    block, size, ended = [], 0, 0
    for row in benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= block_chars:
            yield block
            block, size, ended = [], 0, ended + 1
    if block or not ended:
        yield block


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``; other columns are not read):
    ``n_words``, ``n_hit`` words in benchmark windows, the ``items`` they belong
    to and whether it is ``contaminated``. NULL and empty texts have no words."""
    return (benchmark_matches(docs.select("doc_id", "text"), benchmark, window)
            .select("doc_id", "found.n_words", F.size("found.hits").cast("bigint").alias("n_hit"),
                    F.col("found.items").alias("items"), (F.size("found.hits") > 0).alias("contaminated")))
