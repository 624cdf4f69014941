"""Packing documents into sequences of equal room, with certified counts."""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxlake.llm.frames import checkpointed
from voxlake.llm.pieces import ID_BYTES, id_bytes, piece_table

TEXTS_AT_ONCE = 64
# Pieces that one packing task takes, so that its memory is bounded.
PIECES_PER_PART = 50_000
MOST_ROUNDS = 6


def token_pieces(text: Column | str, tokenizer: str, room: int, end_id: int) -> Column:
    """A text's token ids and then ``end_id``, cut every ``room`` ids:
    array of (length, CRC-32 of the ids as little-endian 32-bit integers).
    NULL is the empty text, whose only id is ``end_id``."""
    end, step = id_bytes([end_id]), room * ID_BYTES

    @F.arrow_udf("array<struct<length:bigint,ids_crc32:bigint>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = piece_table(tokenizer, False)
        for batch in batches:
            found = []
            for texts in itertools.batched(batch, TEXTS_AT_ONCE):
                texts = [t.as_py() or "" for t in texts]
                split = [table.pre_tokens(t) for t in texts]
                table.learn(set().union(*(s for s in split if s)))
                for text, words in zip(texts, split):
                    ids = (id_bytes(table.encode(text)) if words is None else b"".join(map(table.get, words))) + end
                    parts = (ids[i:i + step] for i in range(0, len(ids), step))
                    found.append([{"length": len(p) // ID_BYTES, "ids_crc32": zlib.crc32(p)} for p in parts])
            yield pa.array(found, pa.list_(pa.struct([("length", pa.int64()), ("ids_crc32", pa.int64())])))

    return cut(text)


def fewest_sequences(lengths: np.ndarray, room: int) -> int:
    """A lower bound on the sequences that ``lengths`` need.

    A dual-feasible function maps lengths so that whatever fits into one
    sequence still has a sum of at most ``room``; the mapped total over
    ``room`` is then a bound. For each threshold t up to half the room: pieces
    over room - t count as a full sequence, those under t as nothing, all
    others as they are. The best threshold wins; t = 0 is the plain total.
    """
    count = np.bincount(lengths, minlength=room + 1)
    pieces = np.cumsum(count)
    total = np.cumsum(count * np.arange(room + 1))
    t = np.arange(1, room // 2 + 1)
    mapped = (pieces[room] - pieces[room - t]) * room + total[room - t] - total[t - 1]
    return int(max(-(-total[room] // room), (-(-mapped // room)).max(initial=0)))


def best_fit_decreasing(lengths: Iterable[int], room: int) -> list[int]:
    """The sequence of each length, of lengths sorted from long to short: the
    fullest one that still has room for it, else a new one."""
    by_gap: list[list[int]] = [[] for _ in range(room + 1)]
    gaps = 0  # bit g is set while a sequence with gap g is open
    placed, used = [], 0
    for length in lengths:
        fitting = gaps >> length
        if fitting:
            gap = (fitting & -fitting).bit_length() - 1 + length
            sequence = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, sequence, used = room, used, used + 1
        placed.append(sequence)
        if gap > length:
            by_gap[gap - length].append(sequence)
            gaps |= 1 << (gap - length)
    return placed


def pack(pieces: DataFrame, room: int, part_size: int = PIECES_PER_PART) -> DataFrame:
    """Place ``pieces`` (``length`` from 1 to ``room``, and any other columns
    but those added here) into as few sequences as possible: adds
    ``sequence_id`` and ``offset`` (gapless from 0 in each sequence).

    Pieces are dealt to parts of about ``part_size`` and each part is packed
    best-fit decreasing. A part whose sequences are as many as its lower bound
    is certified: nothing can be gained inside it, so only its emptiest sequence is
    opened again. A part with more keeps its full sequences and gives up all
    that have gaps. The pieces given up are dealt anew, now with others, and
    packed again, until they fit one part or a round saves nothing. An empty
    table gives an empty result. ``pieces`` must be a stored table, since a task
    that runs again has to deal its rows as before.
    """
    columns = pieces.columns
    names = [*columns, "sequence_id", "offset", "is_open"]
    todo, done, before = pieces, None, None
    for turn in range(MOST_ROUNDS):
        n = todo.count()
        parts = max(1, -(-n // part_size))
        last = parts == 1 or n == before or turn == MOST_ROUNDS - 1
        before = n
        dealt = todo.withColumn("part", F.floor(F.rand(turn) * parts))
        schema = dealt.drop("part").withColumns(
            {"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint"), "is_open": F.lit(False)}).schema

        packed = checkpointed(dealt.groupBy("part").applyInArrow(_packer(room, turn, last), schema).select(*names))
        kept = packed.where("NOT is_open").drop("is_open")
        done = kept if done is None else done.union(kept)
        if last:
            break
        todo = packed.where("is_open").select(*columns)
    return done


def _packer(room: int, turn: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    def place(table: pa.Table) -> pa.Table:
        return _pack_part(table, room, turn, last)

    return place


def _pack_part(table: pa.Table, room: int, turn: int, last: bool) -> pa.Table:
    part = table["part"][0].as_py()
    table = table.drop_columns(["part"]).sort_by([("length", "descending")])
    lengths = table["length"].to_numpy()
    sequence = np.array(best_fit_decreasing(lengths.tolist(), room), dtype=np.int64)
    order = np.argsort(sequence, kind="stable")
    table, lengths, sequence = table.take(order), lengths[order], sequence[order]
    filled = np.bincount(sequence, weights=lengths).astype(np.int64)
    offset = np.cumsum(lengths) - lengths - (np.cumsum(filled) - filled)[sequence]
    reopened = np.zeros(len(filled), dtype=bool)
    if not last:
        certified = len(filled) == fewest_sequences(lengths, room)
        reopened = np.arange(len(filled)) == filled.argmin() if certified else filled < room
    # Rounds, parts and sequences in one number: a part has under 2^24 sequences.
    ids = (turn << 56) + (part << 24) + sequence
    return (table.append_column("sequence_id", pa.array(ids))
            .append_column("offset", pa.array(offset))
            .append_column("is_open", pa.array(reopened[sequence])))


def pack_documents(docs: DataFrame, tokenizer: str, room: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all texts of ``docs`` (``doc_id``, ``text``; other columns are not
    read) into sequences of ``room`` tokens: one row per piece with ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Only documents longer than a sequence are cut, and their full
    pieces are sequences of their own. Repeated rows are packed each; NULL and
    empty texts take one token."""
    pieces = checkpointed(
        docs.select("doc_id", F.posexplode(token_pieces("text", tokenizer, room, end_id)).alias("piece", "found"))
        .select("doc_id", "piece", (F.col("piece").cast("bigint") * room).alias("start"), "found.*"))
    full = pieces.where(F.col("length") == room)
    # Negative numbers keep these apart from the packed sequences.
    alone = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                        F.lit(0).cast("bigint").alias("offset"))
    return pack(pieces.where(F.col("length") < room), room).unionByName(alone)
