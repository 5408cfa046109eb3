"""Scoring, ordering and text output of the model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.functions import lines as L
from heldout.functions.numbers import probability_text


def probability(
    tr01: Column, tr10: Column, n: Column, nr0: Column, nr1: Column, precision: str = "double"
) -> Column:
    """Deleted estimate ``(tr01 + tr10) / (N * (nr0 + nr1))``; null on a zero denominator.

    ``double`` adds the integers exactly and divides once in double.
    ``float`` converts each of the five operands to a 32-bit float and does
    the arithmetic in float, as a 32-bit implementation would.
    """
    if precision == "double":
        num = (tr01 + tr10).cast("double")
        den = n.cast("double") * (nr0 + nr1).cast("double")
        return F.try_divide(num, den).alias("probability")
    if precision == "float":
        num = tr01.cast("float") + tr10.cast("float")
        den = n.cast("float") * (nr0.cast("float") + nr1.cast("float"))
        return F.try_divide(num, den).cast("float").alias("probability")
    raise ValueError(f"precision must be 'double' or 'float', not {precision!r}")


def deleted_estimate(
    stats: DataFrame,
    nr: str = "types",
    total: str = "occurrences",
    precision: str = "double",
    keys: Sequence[str] = (),
) -> DataFrame:
    """``keys + (ngram, probability)`` from the wide statistics table.

    ``nr`` picks the bucket size (``types``: trigrams in the bucket; ``mass``:
    r times that), ``total`` the corpus size (``occurrences`` or ``records``).
    """
    if total not in ("occurrences", "records"):
        raise ValueError(f"total must be 'occurrences' or 'records', not {total!r}")
    p = probability(
        F.col("tr01"),
        F.col("tr10"),
        F.col(f"total_{total}"),
        F.col(f"nr0_{nr}"),
        F.col(f"nr1_{nr}"),
        precision,
    )
    return stats.select(*keys, "ngram", p)


def split_context(model: DataFrame) -> DataFrame:
    """Adds ``context`` (first two tokens) and ``word`` (third token)."""
    n = F.col("ngram")
    return model.withColumn("context", L.context_of(n)).withColumn("word", L.word_of(n))


def model_order(keys: Sequence[str] = ()) -> list[Column]:
    """Context bytes ascending, probability descending with nulls last, then n-gram."""
    return [*(F.col(k).asc() for k in keys), F.col("context").asc(), F.col("probability").desc_nulls_last(), F.col("ngram").asc()]


def sort_model(model: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows with at least three tokens, with context and word, in model order.

    The sort is global (range partitioned), so the partitions, read in order,
    are sorted; a context with many words is split across partitions by the
    probability and n-gram columns of the sort key.
    """
    return _model_rows(model, keys).orderBy(*model_order(keys))


def sort_within_contexts(model: DataFrame) -> DataFrame:
    """:func:`sort_model` for a model whose partitions already follow each other in context order.

    No context may lie in two partitions.  Only the rows inside each partition
    are sorted, so nothing is shuffled.
    """
    return _model_rows(model).sortWithinPartitions(*model_order())


def _model_rows(model: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    shaped = split_context(model.where(L.is_kept(F.col("ngram"))))
    return shaped.select(*keys, "ngram", "context", "word", "probability")


def text_line(context: Column, word: Column, p: Column) -> Column:
    """``w1 w2 w3<TAB>probability`` with null written as ``NaN``."""
    return F.concat(context, F.lit(" "), word, F.lit("\t"), probability_text(p))


def model_text_lines(sorted_model: DataFrame) -> DataFrame:
    """One ``line`` per sorted model row, order kept."""
    return sorted_model.select(text_line(F.col("context"), F.col("word"), F.col("probability")).alias("line"))
