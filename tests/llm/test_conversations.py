"""All chat turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from voxlake.llm import conversations
from voxlake.llm.conversations import Turn, repair_conversations, repair_report, repaired

ORDER = re.compile("(s?(ua)+)?")


def _cheapest(turns):
    """Tries all edits of each turn with up to two insertions before and after it."""
    insertions = ["", "u", "a", "ua", "au"]
    best = None
    choices = []
    for t in turns:
        cut = 3 * (t.fault == "truncated")
        options = [("D", "", 4)]
        if t.fault not in ("blank", "duplicate"):
            options += [("K", t.role[:1] or "?", cut)] + [("R", r, 3 + cut) for r in "ua"]
        choices.append(options)
    for edits in itertools.product(*choices):
        for added in itertools.product(insertions, repeat=len(turns) + 1):
            roles = added[0] + "".join(e[1] + a for e, a in zip(edits, added[1:]))
            if ORDER.fullmatch(roles):
                audit = "I" * len(added[0]) + "".join(e[0] + "I" * len(a) for e, a in zip(edits, added[1:]))
                found = sum(e[2] for e in edits) + 3 * sum(map(len, added)), audit
                best = min(best or found, found)
    return best


def _turns(rng, n):
    return [Turn(i, rng.choice(["user", "assistant", "system", "tool", ""]), f"text {i}", rng.choice([None, None, "blank", "duplicate", "truncated"]))
            for i in range(n)]


def _summary(edits):
    edits = list(edits)
    return sum(e.cost for e in edits), "".join(e.name[0] for e in edits)


def test_repair_equals_trying_all_edits():
    rng = random.Random(1)
    for _ in range(150):
        turns = _turns(rng, rng.randint(0, 4))
        edits = list(repaired(turns))
        assert _summary(edits) == _cheapest(turns)
        assert ORDER.fullmatch("".join(e.role[:1] for e in edits if e.name != "Delete"))
        assert [e.turn for e in edits if e.turn] == turns


def test_long_conversations_are_settled_on_the_way(monkeypatch):
    rng = random.Random(2)
    turns = _turns(rng, 3_000)
    whole = None
    for every in (1, 64, 10**9):
        monkeypatch.setattr(conversations, "SETTLE_EVERY", every)
        whole = whole or _summary(repaired(turns))
        assert _summary(repaired(turns)) == whole
    monkeypatch.setattr(conversations, "SETTLE_EVERY", 64)
    read = 0

    def counted():
        nonlocal read
        for t in turns:
            read += 1
            yield t

    behind = [read - e.turn.turn for e in repaired(counted()) if e.turn]
    assert max(behind) < 300


def test_open_ways_with_equal_costs_are_compared_to_their_end():
    # An instruction and then empty turns: whether it stays is only known at the end.
    blanks = [Turn(i, "user", "", "blank") for i in range(1, 500)]
    system, user, answer = Turn(0, "system", "Be brief.", None), Turn(500, "user", "Hello?", None), Turn(501, "assistant", "Hi.", None)
    assert _summary(repaired([system, *blanks])) == (500 * 4, "D" * 500)
    assert _summary(repaired([system, *blanks, user, answer])) == (499 * 4, "K" + "D" * 499 + "KK")


def _faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        letters = text.encode().strip(b"\t\n\x0b\x0c\r ")
        found.append("blank" if not letters else "duplicate" if (role, text) in seen else None if letters[-1:] in (b".", b"!", b"?") else "truncated")
        seen.add((role, text))
    return found


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_report_of_odd_conversations(spark, id_type):
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "cut off", " \t", "", None, "Ends.\n  ", "日本語。", "x" * 50_000 + "."]
    rows = [(c, rng.choice([None, *range(-2, 9)]), rng.choice(["user", "assistant", "user", "assistant", "system", None]), rng.choice(texts))
            for c in range(60) for _ in range(rng.randint(1, 9))]
    rows += rows[:20]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    table = table.withColumn("conv_id", table.conv_id.cast(id_type))
    edits = repair_conversations(table)
    found = {int(r.conv_id): r for r in repair_report(edits).collect()}
    kept = {}
    for e in edits.where("edit <> 'Delete'").orderBy("conv_id", "place").collect():
        kept.setdefault(int(e.conv_id), []).append(f"{e.role}:{e.text}")
    assert set(found) == set(range(60))
    for c, r in found.items():
        own = sorted(((t, role or "", text or "") for i, t, role, text in rows if i == c), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        faults = _faults(own)
        numbers = {t for t, _, _ in own if t is not None}
        initials = [role[:1] for _, role, _ in own]
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert (r.cost, r.audit) == _summary(repaired(Turn(*t, f) for t, f in zip(own, faults)))
        assert r.repaired_sha256 == hashlib.sha256("\n".join(kept.get(c, [])).encode()).hexdigest()
    assert repair_report(repair_conversations(table.limit(0))).count() == 0
