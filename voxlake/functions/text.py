"""Scalar Column expressions for percentages, labels and text.

All of these stay inside whole-stage code generation; none calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space characters of Python's str.split()/str.strip(), as a Java
# regex character class: U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (r"[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{0085}\x{00A0}"
                    r"\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(part, total) -> Column:
    """``part / total * 100`` to one decimal, an exact half going to even.

    Evaluated as ((part / total) * 100) * 10 in double precision, rounded to
    a whole number half-to-even, then divided by 10. NULL when total is 0.
    """
    ratio = F.try_divide(_col(part).cast("double"), _col(total).cast("double"))
    return F.rint((ratio * F.lit(100.0)) * F.lit(10.0)) / F.lit(10.0)


def one_decimal_label(x) -> Column:
    """A value already rounded to tenths, written as e.g. ``66.7`` or ``100.0``."""
    return F.call_function("format_number", _col(x), F.lit("0.0"))


def percent_label(x) -> Column:
    """A rounded percentage with a ``%`` sign, e.g. ``6.2%``."""
    return F.concat(one_decimal_label(x), F.lit("%"))


def hours_label(minutes) -> Column:
    """Minutes as hours with exactly one decimal, rounded from the exact
    binary value of ``minutes / 60`` (half to even), e.g. 135 -> ``2.2``."""
    return F.call_function("format_number", _col(minutes).cast("double") / F.lit(60.0),
                           F.lit("0.0"))


def first_integer(text) -> Column:
    """The first run of ASCII digits as a number; 0 when there is none.

    ``1,234`` gives 1, as only the first digit run counts."""
    digits = F.regexp_extract(F.coalesce(_col(text), F.lit("")), "[0-9]+", 0)
    return F.coalesce(digits.try_cast("long"), F.lit(0).cast("long"))


def document_text(title, content) -> Column:
    """Title, one space, content."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "),
                    F.coalesce(_col(content), F.lit("")))


def blank(text) -> Column:
    """True when ``text`` holds nothing but white space."""
    return ~_col(text).rlike("[^" + WHITESPACE_CLASS[1:-1] + "]")


def tokens(text) -> Column:
    """Lower-case (full Unicode mapping) and split at runs of white space,
    dropping empty pieces. Punctuation stays attached to its word."""
    pieces = F.split(F.lower(_col(text)), WHITESPACE_CLASS + "+")
    return F.array_remove(pieces, "")
