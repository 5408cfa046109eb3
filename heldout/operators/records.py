"""From raw corpus lines to typed, split records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.functions import lines as L
from heldout.functions.folds import DEFAULT_SEED, fold_of

# Longest slice of a line quoted in an error message.
_MESSAGE_CHARS = 300


def _bad_count_error(line: Column) -> Column:
    return F.raise_error(
        F.concat(
            F.lit("malformed or missing count in a kept corpus line: "),
            F.to_json(F.array(F.substring(line, 1, _MESSAGE_CHARS))),
        )
    )


def parse_records(lines: DataFrame, line_col: str = "line", carry: Sequence[str] = ()) -> DataFrame:
    """Typed records of the lines whose n-gram has at least three tokens.

    Returns ``carry + (ngram, unit, occurrences)``.  Shorter lines are dropped
    whatever else they hold.  A kept line with a missing or malformed count
    fails the job: the check is part of the row filter, so it runs even when
    a caller later drops the ``occurrences`` column or only counts rows.
    """
    line = F.col(line_col)
    count_field = L.field(line, 2)
    keep = F.when(
        L.is_kept(L.field(line, 0)),
        F.when(L.count_is_valid(count_field), F.lit(True)).otherwise(_bad_count_error(line)),
    ).otherwise(F.lit(False))
    return lines.where(keep).select(
        *carry,
        L.field(line, 0).alias("ngram"),
        L.field(line, 1).alias("unit"),
        count_field.try_cast("long").alias("occurrences"),
    )


def filter_trigrams(df: DataFrame, ngram_col: str = "ngram") -> DataFrame:
    """Rows whose n-gram has at least three space-separated tokens.

    No case folding or stop words; a leading or inner empty token counts, a
    trailing one does not.
    """
    return df.where(L.is_kept(F.col(ngram_col)))


def parse_records_lenient(lines: DataFrame, line_col: str = "line", carry: Sequence[str] = ()) -> DataFrame:
    """Like :func:`parse_records`, but lines with a bad count are left out instead of failing."""
    classified = classify_lines(lines, line_col, carry=(*carry, line_col))
    return classified.where(F.col("outcome") == "keep").select(
        *carry,
        L.field(F.col(line_col), 0).alias("ngram"),
        L.field(F.col(line_col), 1).alias("unit"),
        L.field(F.col(line_col), 2).try_cast("long").alias("occurrences"),
    )


def outcome_columns(line: Column) -> tuple[Column, Column]:
    """``(outcome, reason)`` of a line: keep/ok, drop/short, error/no_count or error/bad_count."""
    count_field = L.field(line, 2)
    kept = L.is_kept(L.field(line, 0))
    outcome = (
        F.when(~kept, F.lit("drop"))
        .when(L.count_is_valid(count_field), F.lit("keep"))
        .otherwise(F.lit("error"))
    )
    reason = (
        F.when(~kept, F.lit("short"))
        .when(count_field.isNull(), F.lit("no_count"))
        .when(L.count_is_valid(count_field), F.lit("ok"))
        .otherwise(F.lit("bad_count"))
    )
    return outcome, reason


def classify_lines(lines: DataFrame, line_col: str = "line", carry: Sequence[str] = ()) -> DataFrame:
    """Every line with its outcome and reason; never fails on a bad count."""
    outcome, reason = outcome_columns(F.col(line_col))
    return lines.select(*carry, outcome.alias("outcome"), reason.alias("reason"))


def kept_occurrences(line: Column) -> Column:
    """The count of a kept, well-formed line; null for every other line."""
    outcome, _ = outcome_columns(line)
    return F.when(outcome == "keep", L.field(line, 2).try_cast("long"))


def assign_folds(records: DataFrame, seed: int | Column = DEFAULT_SEED) -> DataFrame:
    """Adds ``fold`` (0 or 1) from a seeded hash of ``unit`` and ``ngram``.

    Every record goes with its whole count to one half; records with equal
    unit and n-gram share a half.
    """
    return records.withColumn("fold", fold_of(seed, F.col("unit"), F.col("ngram")))


def random_folds(records: DataFrame) -> DataFrame:
    """Adds ``fold`` drawn uniformly at random per record, unseeded, so runs differ."""
    return records.withColumn("fold", F.when(F.rand() < 0.5, 1).otherwise(0).cast("int"))
