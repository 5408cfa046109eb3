"""Approximate summaries that aggregate in one mergeable pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.functions import lines as L


def distinct_trigrams(records: DataFrame, keys: Sequence[str] = ("corpus_id",), rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct n-grams per group (relative standard error ``rsd``)."""
    return records.groupBy(*keys).agg(F.approx_count_distinct("ngram", rsd).cast("double").alias("distinct_trigrams"))


def count_quantiles(counts: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Quantiles of each half's per-trigram count, zeros included.

    The sketch's rank error is at most ``1/accuracy`` of the trigrams.
    """
    halves = counts.select(
        F.inline(F.array(F.struct(F.lit(0).alias("fold"), F.col("r0").alias("r")), F.struct(F.lit(1).alias("fold"), F.col("r1").alias("r"))))
    )
    qarr = F.array(*(F.lit(float(q)) for q in qs))
    est = halves.groupBy("fold").agg(F.percentile_approx("r", qarr, accuracy).alias("rs"))
    return est.select(
        F.col("fold").cast("int").alias("fold"),
        F.inline(F.arrays_zip(qarr.alias("q"), F.col("rs").alias("r"))),
    ).select("fold", F.col("q").cast("double").alias("q"), F.col("r").cast("long").alias("r"))


def top_contexts(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` contexts with the largest total occurrences.

    Totals per context are summed exactly (partial aggregation keeps the
    shuffle to one row per context and task), and only the top ``n`` rows of
    each partition reach the final merge, so the estimate is exact.
    """
    per_context = counts.select(L.context_of(F.col("ngram")).alias("context"), (F.col("r0") + F.col("r1")).alias("occ"))
    totals = per_context.groupBy("context").agg(F.sum("occ").alias("estimate"))
    return totals.orderBy(F.col("estimate").desc(), F.col("context").asc()).limit(n)
