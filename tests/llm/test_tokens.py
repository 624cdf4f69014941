import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import ODD_TEXTS, by_id, documents
from voxlake.llm import jobs, packing, pieces, token_counts


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_tokenizer_for_whole_texts(spark, tiny, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ODD_TEXTS + [r.text for r in jobs.table(spark, tiny, "documents").collect()]
    counted = by_id(token_counts.count_tokens(documents(spark, texts), path, limit=100))
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert counted[i][1:] == (len((text or "").encode()), n, n > 100)


def test_a_full_pre_token_table_starts_afresh(monkeypatch):
    monkeypatch.setattr(pieces, "KEPT_PRE_TOKENS", 3)
    table = pieces.PieceTable(jobs.tokenizer_path(), count_only=False)
    for text in ("one two three four, five", "two, six", "don't one!"):
        words = table.pre_tokens(text)
        table.learn(words)
        assert b"".join(table[w] for w in words) == pieces.id_bytes(table.encode(text))


def test_lower_bound_never_exceeds_a_packing_and_sees_what_totals_miss():
    rng = np.random.default_rng(5)
    for _ in range(200):
        lengths = np.sort(rng.integers(1, 101, rng.integers(1, 60)))[::-1]
        placed = packing.best_fit_decreasing(lengths.tolist(), 100)
        assert np.bincount(placed, weights=lengths).max() <= 100
        assert packing.fewest_sequences(lengths, 100) <= max(placed) + 1
    assert packing.fewest_sequences(np.array([60, 60, 60]), 100) == 3


def _check_sequences(rows, room):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
        assert sum(n for _, n in placed) <= room
    return len(sequences)


def test_packed_pieces_restore_every_document(spark, tiny):
    texts = ODD_TEXTS + [r.text for r in jobs.table(spark, tiny, "documents").collect()]
    rows = packing.pack_documents(documents(spark, texts), jobs.tokenizer_path(), room=512, end_id=1).collect()
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    expected = set()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected |= {(i, p, p * 512, len(part), zlib.crc32(part.tobytes()))
                     for p, part in enumerate(ids[s:s + 512] for s in range(0, len(ids), 512))}
    assert {tuple(r)[:5] for r in rows} == expected and len(rows) == len(expected)
    least = packing.fewest_sequences(np.array([r.length for r in rows]), 512)
    assert _check_sequences(rows, 512) <= least * 1.01 + 1


def test_parts_exchange_pieces_until_the_bound_is_near(spark):
    from voxlake.llm.frames import checkpointed
    pieces_ = checkpointed(spark.range(6_000).selectExpr("id", "1 + id * 7919 % 99 AS length"))
    rows = packing.pack(pieces_, 100, part_size=500).collect()
    assert len({r.id for r in rows}) == len(rows) == 6_000
    used = _check_sequences(rows, 100)
    lengths = sorted((r.length for r in rows), reverse=True)
    assert used <= 1.02 * (max(packing.best_fit_decreasing(lengths, 100)) + 1)


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert token_counts.count_tokens(empty, jobs.tokenizer_path()).count() == 0
    assert packing.pack_documents(empty, jobs.tokenizer_path()).count() == 0
