"""Validation reports over raw corpus lines and record files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.operators.records import kept_occurrences, outcome_columns


def shard_quality(lines: DataFrame, shard_col: str = "shard", line_col: str = "line") -> DataFrame:
    """Per shard: lines, kept, dropped, errors, empty, distinct_lines, kept_occurrences.

    Classifying never fails the job.  Distinct lines are counted exactly in
    two aggregation steps, so a line repeated many times is combined on the
    map side before the shuffle.
    """
    line = F.col(line_col)
    outcome, _ = outcome_columns(line)
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    return (
        lines.select(shard_col, line_col, outcome.alias("outcome"), kept_occurrences(line).alias("occ"))
        .groupBy(shard_col)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(F.col("outcome") == "keep", one).otherwise(zero)).alias("kept"),
            F.sum(F.when(F.col("outcome") == "drop", one).otherwise(zero)).alias("dropped"),
            F.sum(F.when(F.col("outcome") == "error", one).otherwise(zero)).alias("errors"),
            F.sum(F.when(line == "", one).otherwise(zero)).alias("empty"),
            F.count_distinct(line).alias("distinct_lines"),
            F.coalesce(F.sum("occ"), zero).alias("kept_occurrences"),
        )
    )


def repeated_records(pairs: DataFrame) -> DataFrame:
    """Record files holding repeated (key, value) pairs, as when a file was loaded twice.

    One row per such file: rows, distinct_records, repeated_rows.
    """
    return (
        pairs.groupBy("file")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("key", "value").alias("distinct_records"))
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_records"))
        .where(F.col("repeated_rows") > 0)
    )


def fold_balance(folded: DataFrame, keys: tuple[str, ...] = ("corpus_id",)) -> DataFrame:
    """Per group and half: records, exact occurrences and distinct trigrams."""
    return folded.groupBy(*keys, "fold").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("occurrences").alias("occurrences"),
        F.count_distinct("ngram").alias("trigrams"),
    )
