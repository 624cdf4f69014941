"""Credentials in texts: known forms, and strings too random to be words."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxlake.llm.spans import Span, listed, of_kinds, spans_in

KNOWN_FORMS = ("assign", "access", "hex")
ASSIGNMENT = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_STRING = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{32}")

WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{WINDOW},}}+=*")
# Runs of each character class, with the entropy (bits a character) from which a
# window of 20 looks random: a little under what random draws give. The last
# class takes a whole candidate.
CLASSES = [(re.compile(rf"[{members}]{{{WINDOW},}}"), bits) for members, bits in (
    ("0-9a-f", 3.0), ("0-9A-F", 3.0), ("0-9a-z", 3.6), ("0-9A-Z", 3.6), ("0-9A-Za-z+/_=-", 3.8))]
# Long strings that are no secrets: words, numbers and dates, UUIDs, paths of words.
ALLOWED = re.compile(
    r"[A-Za-z+/_=-]+|[0-9+/_=-]+|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|/?(?:[a-z]+|[0-9]{1,4})(?:[/_-](?:[a-z]+|[0-9]{1,4}))+/?")
NUMBERED_WORD = re.compile(r"[A-Za-z]*[0-9]*[A-Za-z]*")
C_LOG_C = [0.0, *(c * math.log2(c) for c in range(1, WINDOW + 1))]


def peak_entropy(text: str) -> float:
    """Highest Shannon entropy of any ``WINDOW`` neighbouring characters. Moving
    on by one character changes two counts, so each step costs the same."""
    counts = Counter(text[:WINDOW])
    mass = least = sum(C_LOG_C[c] for c in counts.values())
    for old, new in zip(text, text[WINDOW:]):
        if old != new:
            counts[old] -= 1
            counts[new] += 1
            mass += C_LOG_C[counts[old]] - C_LOG_C[counts[old] + 1] + C_LOG_C[counts[new]] - C_LOG_C[counts[new] - 1]
            least = min(least, mass)
    return math.log2(WINDOW) - least / WINDOW


def _is_random(text: str) -> bool:
    """Whether any run of one class looks random for that class, so that a prefix
    or path before a key does not raise the key's threshold."""
    if ALLOWED.fullmatch(text):
        return False
    for members, bits in CLASSES:
        for run in members.finditer(text):
            # A run can begin or end inside a word, as "de123" does in "node123".
            in_word = text[max(0, run.start() - 1):run.start()].isalpha() or text[run.end():run.end() + 1].isalpha()
            if not (NUMBERED_WORD if in_word else ALLOWED).fullmatch(run[0]) and peak_entropy(run[0]) >= bits:
                return True
    return False


def _random_strings(text: str, known: list[Span]) -> Iterator[Span]:
    """Random strings outside ``known`` spans. Where one of these cuts a string,
    each side is tested by itself: a key id may be joined to its secret."""
    at = 0
    for start, end in [*sorted((s.start, s.end) for s in known), (len(text), len(text))]:
        for m in CANDIDATE.finditer(text, at, start):
            cut = 0 < at == m.start() or m.end() == start < len(text)
            if not (cut and ALLOWED.fullmatch(m[0].strip("/_-"))) and _is_random(m[0]):
                yield Span("entropy", *m.span())
        at = max(at, end)


def find_secrets(text: str) -> list[Span]:
    """Spans of one text by start, then kind: assignments of a value of eight
    characters or more, access key ids, long hexadecimal strings, and (as
    ``entropy``) random strings that none of these covers."""
    found = [Span("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 8]
    found += [Span("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    if LONG_HEX.search(text):
        found += [Span("hex", *m.span()) for m in HEX_STRING.finditer(text) if len(m[0]) >= 32]
    found += [*_random_strings(text, found)]
    return sorted(found, key=lambda s: s.start)


def secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of each row of ``docs`` (``doc_id``, ``text``;
    other columns are not read). Repeated rows are searched each; NULL and empty
    texts have no spans."""
    return docs.select("doc_id", spans_in("text", find_secrets).alias("spans"))


def secrets_digest(found: DataFrame) -> DataFrame:
    """Per document the counts of the known forms, a SHA-256 of their positions
    and all spans as text."""
    counts = [F.size(of_kinds("spans", k)).cast("bigint").alias(f"n_{k}") for k in KNOWN_FORMS]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds("spans", *KNOWN_FORMS)), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
