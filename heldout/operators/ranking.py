"""Reading the model: next words per context, ranks and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(p: str = "probability") -> list[Column]:
    return [F.col(p).desc_nulls_last(), F.col("ngram").asc()]


def top_k_in_context(model: DataFrame, k: int, keys: Sequence[str] = ("context",)) -> DataFrame:
    """The first ``k`` rows of each context in model order, with their ``rank``.

    The limit is a constant, so Spark keeps only ``k`` rows per context in
    each task before the shuffle; a context with millions of words sends at
    most ``k`` rows from every task.
    """
    w = Window.partitionBy(*keys).orderBy(*_order())
    return model.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(int(k)))


def context_summary(model: DataFrame) -> DataFrame:
    """Per context: n_rows, n_words (distinct), max and total of non-null probabilities."""
    return model.groupBy("context").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("word").alias("n_words"),
        F.max("probability").alias("max_probability"),
        F.sum("probability").alias("total_probability"),
    )
