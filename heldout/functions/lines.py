"""Expressions that take a raw corpus line apart.

A corpus line is ``ngram<TAB>unit<TAB>occurrences[<TAB>more...]``.  Fields are
split on TAB with trailing empty fields ignored, and the n-gram's tokens are
split on single spaces with trailing empty tokens ignored (leading and inner
empty tokens count).  Nothing is trimmed, case-folded or normalised: a
carriage return or a stray space stays part of its field or token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
SPACE = " "

# A valid count: optional sign and ASCII digits, anchored at both ends of the
# field (\A and \z, so a trailing line terminator does not slip through).
COUNT_PATTERN = r"\A[+-]?[0-9]+\z"

MIN_TOKENS = 3


def fields(line: Column) -> Column:
    """TAB-separated fields of ``line``, trailing empty fields dropped."""
    return F.split(F.rtrim(line, F.lit(TAB)), TAB, -1)


def field(line: Column, index: int) -> Column:
    """Field ``index`` (0-based) of ``line``, or null when it is absent."""
    return F.get(fields(line), index)


def tokens(ngram: Column) -> Column:
    """Space-separated tokens of ``ngram``, trailing empty tokens dropped."""
    return F.split(F.rtrim(ngram, F.lit(SPACE)), SPACE, -1)


def token_count(ngram: Column) -> Column:
    """Number of tokens as counted by :func:`tokens` (0 for a null n-gram)."""
    return F.coalesce(F.size(tokens(ngram)), F.lit(0))


def is_kept(ngram: Column) -> Column:
    """True when the n-gram has at least three tokens."""
    return token_count(ngram) >= MIN_TOKENS


def count_is_valid(count_field: Column) -> Column:
    """True when the field is a signed decimal that fits a 64-bit long."""
    return (
        count_field.isNotNull()
        & count_field.rlike(COUNT_PATTERN)
        & count_field.try_cast("long").isNotNull()
    )


def count_value(count_field: Column) -> Column:
    """The count as a long, or null when the field is missing or malformed."""
    return F.when(count_is_valid(count_field), count_field.try_cast("long"))


def context_of(ngram: Column) -> Column:
    """First two tokens joined by one space."""
    w = tokens(ngram)
    return F.concat(F.get(w, 0), F.lit(SPACE), F.get(w, 1))


def word_of(ngram: Column) -> Column:
    """Third token."""
    return F.get(tokens(ngram), 2)
