"""Character n-grams of the letters of a text, for language identification.

Only letters count: digits, punctuation, symbols and white space separate
words and never form n-grams, so a text without letters has none. Each
lower-cased word is padded with one space on both sides, and its 1- to
3-grams are taken, so word starts and ends are visible to the model.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa

# Runs of word characters that are neither decimal digits nor '_'. They may still
# hold numbers such as superscripts and fractions.
_LETTER_RUN = re.compile(r"[^\W\d_]+")

MAX_N = 3
# Counts leave a task in batches of about this many.
BATCH_COUNTS = 50_000


def words(text: str | None) -> list[str]:
    """The runs of Unicode letters of a text, in lower case."""
    runs = _LETTER_RUN.findall(text.lower()) if text else []
    if all(map(str.isalpha, runs)):
        return runs
    return "".join(c if c.isalpha() else " " for c in " ".join(runs)).split()


def grams(text: str | None, max_n: int = MAX_N) -> Counter:
    """Counts of the padded 1..max_n-grams of every letter run of ``text``.

    The padded words are laid end to end (" w1  w2 "), every n-gram of that
    string is counted in one C-level pass per n, and the grams that span two
    words (those holding two spaces) or are a lone space are removed.
    """
    found = words(text)
    if not found:
        return Counter()
    line = " " + "  ".join(found) + " "
    out: Counter = Counter()
    for n in range(1, max_n + 1):
        out.update(map("".join, zip(*(line[i:] for i in range(n)))) if n > 1 else line)
    out.pop(" ", None)
    for gram in [g for g in out if "  " in g]:
        del out[gram]
    return out


def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, gram, n)`` of every text of ``(lang, text)``. A text has hundreds of n-grams,
    so a task holds those of a few texts only."""
    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(names, pa.string()), pa.array(counts, pa.int64())],
            names=["lang", "gram", "n"])

    for batch in batches:
        langs, names, counts = [], [], []
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            found = grams(text.as_py())
            langs += [lang.as_py()] * len(found)
            names += found
            counts += found.values()
            if len(names) >= BATCH_COUNTS:
                yield counted()
                langs, names, counts = [], [], []
        yield counted()


def best_label(text: str | None, languages: tuple, index: dict, matrix, unseen,
               fallback: str) -> str:
    """The language whose integer gram scores sum highest for ``text``.

    ``index`` maps a gram to its row in ``matrix`` (int64, grams x
    languages); ``unseen`` is the score vector of grams outside the profile.
    A text without a known gram, or with a tie for the best score, gets ``fallback``.
    """
    import numpy as np
    counts = grams(text)
    if not counts:
        return fallback
    rows = np.fromiter((index.get(g, -1) for g in counts), dtype=np.int64, count=len(counts))
    times = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
    known = rows >= 0
    if not known.any():
        return fallback
    total = matrix[rows[known]].T @ times[known] + unseen * int(times[~known].sum())
    best = np.flatnonzero(total == total.max())
    if len(best) > 1:
        return fallback
    return languages[int(best[0])]
