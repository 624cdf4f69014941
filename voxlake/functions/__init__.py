"""Column expressions shared by the operators (all JVM-side, no Python)."""

from voxlake.functions.text import (WHITESPACE_CLASS, blank, document_text,
                                    first_integer, hours_label, one_decimal_label,
                                    percent, percent_label, tokens)

__all__ = ["WHITESPACE_CLASS", "blank", "document_text", "first_integer", "hours_label",
           "one_decimal_label", "percent", "percent_label", "tokens"]
