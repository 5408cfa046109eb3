"""Several models over the same records in one pass.

A *variant* is a way of training on the records: its own split into halves
and its own subset of records.  All variants are counted in one aggregation
(one wide row per n-gram), then unfolded to one row per (variant, n-gram) and
trained with ``variant`` as a group key, so each gets its own buckets and
corpus size.  Compared with one job per variant this reads and shuffles the
records once, and the rows of one n-gram stay together for the final
per-n-gram comparison.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.plans.train import statistics_from_counts
from heldout.sources.tables import new_run_dir, save_table


def count_variants(records: DataFrame, variants: Mapping[str, tuple[Column, Column]], keys: Sequence[str] = ()) -> DataFrame:
    """Wide counts: per n-gram, ``r0_<v>``, ``r1_<v>`` and ``n_<v>`` for each variant ``v``.

    ``variants`` maps a name to ``(fold, include)``: the half of a record and
    whether the variant uses it.
    """
    occ = F.col("occurrences")
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    aggs = []
    for name, (fold, include) in variants.items():
        aggs += [
            F.sum(F.when(include & (fold == 0), occ).otherwise(zero)).alias(f"r0_{name}"),
            F.sum(F.when(include & (fold == 1), occ).otherwise(zero)).alias(f"r1_{name}"),
            F.sum(F.when(include, one).otherwise(zero)).alias(f"n_{name}"),
        ]
    return records.groupBy(*keys, "ngram").agg(*aggs)


def unfold_variants(wide: DataFrame, names: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """One row per (variant, n-gram) the variant has records of."""
    rows = [
        F.struct(
            F.lit(name).alias("variant"),
            F.col(f"r0_{name}").alias("r0"),
            F.col(f"r1_{name}").alias("r1"),
            F.col(f"n_{name}").alias("n_records"),
        )
        for name in names
    ]
    return wide.select(*keys, "ngram", F.inline(F.array(*rows))).where(F.col("n_records") > 0)


def variant_statistics(
    records: DataFrame,
    variants: Mapping[str, tuple[Column, Column]],
    keys: Sequence[str] = (),
    work_dir: str | None = None,
) -> DataFrame:
    """Wide statistics per (variant, n-gram), as :func:`statistics_from_counts` gives per n-gram."""
    work_dir = work_dir or new_run_dir(records.sparkSession, "variants")
    wide = save_table(count_variants(records, variants, keys), f"{work_dir}/counts")
    long = unfold_variants(wide, list(variants), keys)
    return statistics_from_counts(long, work_dir, [*keys, "variant"])
