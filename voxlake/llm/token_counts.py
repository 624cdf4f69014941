"""Tokens per document, counted once per distinct pre-token."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from operator import mul

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxlake.llm.pieces import piece_table

TEXTS_AT_ONCE = 64


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Tokens (bigint) that the ``tokenizers`` file at the path ``tokenizer``
    makes of a text, without added special tokens.

    A task takes each text's pre-token frequencies, has the pieces of every new
    pre-token counted once, joins the two and sums. Ids of a document never
    exist, and memory holds one batch and a bounded pre-token table. The pairs
    of document and pre-token stay in the task: they outweigh the texts, so a
    shuffle of them would cost more than counting anew in each worker.
    NULL counts as the empty text, which has no tokens.
    """
    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = piece_table(tokenizer, True)
        for batch in batches:
            counts = []
            for texts in itertools.batched(batch, TEXTS_AT_ONCE):
                texts = [t.as_py() or "" for t in texts]
                split = [table.pre_tokens(t) for t in texts]
                frequencies = [None if s is None else Counter(s) for s in split]
                table.learn(set().union(*(f for f in frequencies if f)))
                counts += [len(table.encode(t)) if f is None else sum(map(mul, f.values(), map(table.get, f)))
                           for t, f in zip(texts, frequencies)]
            yield pa.array(counts, pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``; others are not read): UTF-8
    bytes, tokens, and whether the tokens exceed ``limit``. Repeated rows are
    counted each; a NULL text is empty."""
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                        token_count("text", tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
