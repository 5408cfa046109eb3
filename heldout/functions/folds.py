"""Reproducible assignment of records to the two held-out halves."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def fold_of(seed: Column | int, unit: Column, ngram: Column) -> Column:
    """Half (0 or 1) of a record, from a seeded hash of its identity.

    The record goes to half 1 when the first hexadecimal digit of
    ``md5("<seed>|<unit>|<ngram>")`` (UTF-8, seed in decimal) is 0 to 7, and to
    half 0 otherwise.  The hash depends only on the record, so the split is
    the same for any partitioning, order or engine.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    key = F.concat(seed_col.cast("string"), F.lit("|"), unit, F.lit("|"), ngram)
    return F.when(F.substring(F.md5(key), 1, 1) < F.lit("8"), 1).otherwise(0).cast("int")
