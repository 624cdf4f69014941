"""Shared test helpers."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq


def arrow_rows(root: str, table: str) -> list[dict]:
    """Rows of a landed table read with pyarrow (no Spark), timestamps naive UTC."""
    rows = pq.read_table(f"{root}/{table}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def tuples(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(a, b) -> bool:
    """Equal as multisets of rows."""
    return Counter(map(_freeze, a)) == Counter(map(_freeze, b))


def _freeze(x):
    if isinstance(x, (list, tuple)):
        return tuple(_freeze(v) for v in x)
    if isinstance(x, dict):
        return tuple(sorted((k, _freeze(v)) for k, v in x.items()))
    if hasattr(x, "asDict"):
        return _freeze(tuple(x))
    return x


def diff(a, b, limit: int = 5):
    ca, cb = Counter(map(_freeze, a)), Counter(map(_freeze, b))
    return list((ca - cb).items())[:limit], list((cb - ca).items())[:limit]
