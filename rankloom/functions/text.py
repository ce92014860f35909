"""Tokenising and number parsing for the line-oriented text formats.

Fields are separated by runs of ASCII whitespace: space, tab, LF, VT, FF and
CR.  Splitting must not produce empty leading or trailing tokens, because
state lines end with a space and a false empty out-link would change every
degree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate fields: space, tab, LF, VT, FF, CR.
ASCII_WS = " \t\n\x0b\x0c\r"
_WS_CLASS = r"[ \t\n\x0B\f\r]"
_TOKEN_RE = r"[^ \t\n\x0B\f\r]+"
# A plain decimal or E-notation number, optionally signed.
_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER_RE = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(text: Column | str) -> Column:
    """Remove ASCII whitespace from both ends."""
    return F.btrim(_col(text), F.lit(ASCII_WS))


def tokens(text: Column | str) -> Column:
    """All whitespace-separated tokens of a line, as an array (empty for a blank line)."""
    return F.regexp_extract_all(_col(text), F.lit(_TOKEN_RE), 0)


def first_two_tokens(text: Column | str) -> tuple[Column, Column, Column]:
    """``(first, second, count)`` of a line; ``second`` is null below two tokens.

    All three read one token array, which common-subexpression elimination
    computes once per row.
    """
    toks = tokens(text)
    return F.get(toks, 0), F.get(toks, 1), F.size(toks)


def has_two_tokens(text: Column | str) -> Column:
    """True when the line holds at least two tokens (a regex search, no split)."""
    return _col(text).rlike(r"[^ \t\n\x0B\f\r]+[ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r]")


def has_token(text: Column | str) -> Column:
    """True when the line is not blank."""
    return _col(text).rlike(r"[^ \t\n\x0B\f\r]")


def parse_rank(token: Column) -> Column:
    """Decimal or E-notation text to a finite double; null when unreadable."""
    value = F.when(token.rlike(_NUMBER_RE), token.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def is_integer_text(token: Column) -> Column:
    return token.rlike(_INTEGER_RE)
