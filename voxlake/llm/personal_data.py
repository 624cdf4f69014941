"""Personal data: patterns propose, checksums confirm, context adjusts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxlake.llm.spans import Span, listed, of_kinds, spans_in

EXACT_KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
NUMBER = re.compile(r"[0-9]+")
ACCOUNT_START = re.compile(r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}")
# Characters of an account number (IBAN) by country code; no other codes are in use.
ACCOUNT_LENGTHS = {code: length for length, codes in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for code in codes.split()}
ACCOUNTS = {length: re.compile(rf"[A-Z0-9](?: ?[A-Z0-9]){{{length - 1}}}(?![A-Za-z0-9])") for length in {*ACCOUNT_LENGTHS.values()}}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.6


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an account number's check digits are right."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Goes from @ to @ and takes the name before it, in time linear in the text."""
    end = at = 0
    while (found := text.find("@", at)) >= 0:
        before = text[max(end, at):found]
        name = len(before) - len(before.rstrip(LOCAL_PART))
        at = found + 1
        if name and (domain := DOMAIN.match(text, at)):
            end = domain.end()
            yield found - name, end


def _ips(text: str) -> Iterator[tuple[int, int]]:
    """Numbers joined by dots are taken in fours."""
    for chain in DOTTED_NUMBERS.finditer(text):
        if chain[0].count(".") >= 3:
            parts = [*NUMBER.finditer(text, chain.start(), chain.end())]
            for i in range(0, len(parts) - 3, 4):
                values = [p[0].lstrip("0") for p in parts[i:i + 4]]
                if all(len(v) <= 3 and int(v or 0) <= 255 for v in values):
                    yield parts[i].start(), parts[i + 3].end()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """The country code says where a number ends, as capitals and digits that
    follow it look like more of it."""
    for start in ACCOUNT_START.finditer(text):
        length = ACCOUNT_LENGTHS.get(start[0][:2])
        if length and (m := ACCOUNTS[length].match(text, start.start())) and mod_97(m[0].replace(" ", "")):
            yield m.span()


def _matches(pattern: str, confirm: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text) if confirm(m[0]))


class Rule(NamedTuple):
    """``prior`` is the score without a ``context`` word nearby."""
    kind: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    prior: float
    context: re.Pattern


def _words(words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{words})\b", re.IGNORECASE)


PHONE_WORDS = _words("phone|tel|telephone|call|mobile|cell|fax|contact|whatsapp")
# A look behind the first character keeps a pattern from starting inside a word or
# number, and lets the search skip to characters that can begin a match.
# Kinds up to "iban" score enough by themselves, also where digits of one pass as
# another; the others have no country code or checksum and count with a fitting
# word nearby and outside other spans.
RULES = (
    Rule("email", _emails, 0.7, _words("e-?mail|mail|contact|write")),
    Rule("ip", _ips, 0.6, _words("ip|address|host|server|login")),
    Rule("card", _matches(r"[0-9](?:[ -]?[0-9])+", lambda m: 13 <= len(d := _digits(m)) <= 19 and luhn(d)),
         0.7, _words("card|visa|mastercard|amex|credit|debit|payment")),
    Rule("phone", _matches(r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15), 0.6, PHONE_WORDS),
    Rule("iban", _accounts, 0.9, _words("iban|account|bank|konto|transfer")),
    Rule("local_phone", _matches(r"[(0-9](?<![0-9+(.-].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", bool), 0.4, PHONE_WORDS),
    Rule("social_security", _matches(r"[0-8](?<![0-9-].)[0-9]{2}(?<!000|666)-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", bool),
         0.4, _words("ssn|social security|taxpayer")),
)


def find_personal_data(text: str) -> list[Span]:
    """Spans of one text by kind, in the order of ``RULES``, then by start."""
    found: list[Span] = []
    covered = bytearray(len(text))
    for rule in RULES:
        for start, end in rule.propose(text):
            near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
            score = min(1.0, rule.prior + CONTEXT_BONUS * bool(rule.context.search(near)))
            if score < MIN_SCORE or rule.prior < MIN_SCORE and any(covered[start:end]):
                continue
            covered[start:end] = b"\1" * (end - start)
            found.append(Span(rule.kind, start, end, score))
    return found


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of each row of ``docs`` (``doc_id``, ``text``;
    other columns are not read). Repeated rows are searched each; NULL and empty
    texts have no spans."""
    return docs.select("doc_id", spans_in("text", find_personal_data).alias("spans"))


def personal_data_digest(found: DataFrame) -> DataFrame:
    """Per document the counts of the exact kinds, a SHA-256 of their positions
    and all spans as text."""
    counts = [F.size(of_kinds("spans", k)).cast("bigint").alias(f"n_{k}") for k in EXACT_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds("spans", *EXACT_KINDS)), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
