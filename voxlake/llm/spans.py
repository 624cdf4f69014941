"""Spans found in texts: array of (kind, start, end, score), in code points."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class Span(NamedTuple):
    kind: str
    start: int
    end: int  # exclusive
    score: float = 1.0


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def spans_in(text: Column | str, find: Callable[[str], Iterable[Span]]) -> Column:
    """What ``find`` returns for each text; NULL is the empty text."""
    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[s._asdict() for s in find(t.as_py() or "")] for t in batch], SPANS)

    return search(text)


def of_kinds(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listed(spans: Column | str) -> Column:
    """``kind:start:end`` of all spans in their order, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def masked(text: Column | str, find: Callable[[str], Iterable[Span]], by: str) -> Column:
    """``text`` with ``by`` in place of every span that ``find`` returns;
    overlapping spans are one. NULL stays NULL."""
    @F.arrow_udf("string")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([t and mask(t, find(t), by) for t in (v.as_py() for v in batch)], pa.string())

    return cut(text)


def mask(text: str, spans: Iterable[Span], by: str) -> str:
    kept, end = [], 0
    for span in sorted(spans, key=lambda s: s.start):
        if span.start >= end:
            kept += [text[end:span.start], by]
        end = max(end, span.end)
    return "".join(kept) + text[end:]
