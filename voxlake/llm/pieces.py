"""Tokenizer pieces per pre-token, looked up once and kept."""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

ID_BYTES = 4
# Distinct pre-tokens that one Python worker keeps; at the limit it starts afresh.
KEPT_PRE_TOKENS = 400_000
WORDS_PER_CALL = 50
TRAILING_MARKS = ".,;:!?*#$%&()[]{}\""
# Lead bytes of U+0300..U+037F. These marks combine with ASCII letters, and not
# with the same ones in upper and in lower case.
COMBINING_LEADS = (b"\xcc", b"\xcd")


class PieceTable(dict):
    """Maps a pre-token (UTF-8 bytes without ASCII white space) to its pieces:
    their ids as little-endian 32-bit integers, or just their number.

    Works for tokenizers that drop white space and ignore case, because their
    pieces never reach across white space. ``pre_tokens`` returns None for a
    text that must be encoded whole: any text under other tokenizers, and texts
    with special strings or combining marks.
    """

    def __init__(self, path: str, count_only: bool):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.count_only = count_only
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = self.encode("Ab cD,") == self.encode("ab") + self.encode("\n cd,")
        ends = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for piece, i in vocabulary.items() if ends and piece.endswith(ends)]] = True
        self.marks_end = bool(ends)

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def pre_tokens(self, text: str) -> list[bytes] | None:
        raw = text.encode().lower()
        if not self.by_word or any(s in raw for s in (*self.special, *COMBINING_LEADS)):
            return None
        return raw.split()

    def learn(self, pre_tokens: Iterable[bytes]) -> None:
        """Look up the pre-tokens that are not in the table yet."""
        if len(self) > KEPT_PRE_TOKENS:
            self.clear()
        new = [p for p in pre_tokens if p not in self]
        # A word with punctuation after it has the pieces of both.
        parts = {}
        for pre_token in new:
            text = pre_token.decode()
            word = text.rstrip(TRAILING_MARKS)
            # In lower case, İ ends in a mark that joins the punctuation after it.
            if word and word.isalpha() and max(word) < "ɐ" and "İ" not in word:
                parts[pre_token] = (word.encode(), pre_token[len(word.encode()):])
        wanted = {p for pair in parts.values() for p in pair if p and p not in self}
        whole = [p for p in new if p not in parts]
        words = [p for p in wanted if p[0] > 127 or chr(p[0]).isalpha()]
        self._look_up_words(words)
        self._look_up([*whole, *(wanted.difference(words))])
        for pre_token, (word, marks) in parts.items():
            if marks:
                self[pre_token] = self[word] + self[marks]

    def _look_up(self, pre_tokens: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in pre_tokens], add_special_tokens=False)
        for pre_token, found in zip(pre_tokens, encoded):
            self[pre_token] = len(found.ids) if self.count_only else id_bytes(found.ids)

    def _look_up_words(self, words: list[bytes]) -> None:
        """Letters only: many words share a call, cut at pieces that end a word."""
        if not self.marks_end:
            return self._look_up(words)
        groups = list(itertools.batched(words, WORDS_PER_CALL))
        encoded = self.tokenizer.encode_batch_fast([b" ".join(g).decode() for g in groups], add_special_tokens=False)
        for group, found in zip(groups, encoded):
            ids = np.array(found.ids, dtype="<u4")
            cuts = [0, *(np.flatnonzero(self.ends_word[ids]) + 1).tolist()]
            if len(cuts) != len(group) + 1:
                self._look_up(list(group))
            elif self.count_only:
                self.update(zip(group, np.diff(cuts).tolist()))
            else:
                raw = ids.tobytes()
                self.update((w, raw[a * ID_BYTES:b * ID_BYTES]) for w, a, b in zip(group, cuts, cuts[1:]))


def id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=4)
def piece_table(path: str, count_only: bool) -> PieceTable:
    """The table of this Python worker, kept from task to task."""
    return PieceTable(path, count_only)
