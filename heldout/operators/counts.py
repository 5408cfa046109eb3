"""Per-trigram half counts, count buckets and their statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAT_COLUMNS = ("nr0", "nr1", "tr01", "tr10")


def fold_counts(folded: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences per trigram and half: ``keys + (ngram, r0, r1, n_records)``.

    An absent half sums to 0.  Spark aggregates partially before the shuffle,
    so a trigram that fills a third of the corpus still sends one row per map
    task.  Sums are exact 64-bit; an overflow fails the job.
    """
    occ = F.col("occurrences")
    return folded.groupBy(*keys, "ngram").agg(
        F.sum(F.when(F.col("fold") == 0, occ).otherwise(F.lit(0).cast("long"))).alias("r0"),
        F.sum(F.when(F.col("fold") == 1, occ).otherwise(F.lit(0).cast("long"))).alias("r1"),
        F.count(F.lit(1)).alias("n_records"),
    )


def count_buckets(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Frequency of frequencies and held-out totals, from one pass over the counts.

    One row per ``keys``, half ``fold`` and count ``r`` taken by that half
    (``r = 0`` included): ``nr_types`` trigrams have it, ``nr_mass`` is
    ``r * nr_types`` and ``tr`` is what those trigrams total in the other half.
    ``records`` sums their record counts, so corpus totals can be read off the
    fold-0 rows without another pass over the counts.

    The table has at most as many rows per half as there are distinct counts;
    ``k`` distinct positive counts need at least ``k(k+1)/2`` occurrences, so
    it stays small next to the trigram table.
    """
    unpivoted = counts.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("fold"), F.col("r0").alias("r"), F.col("r1").alias("other"), F.col("n_records").alias("nrec")),
                F.struct(F.lit(1).alias("fold"), F.col("r1").alias("r"), F.col("r0").alias("other"), F.col("n_records").alias("nrec")),
            )
        ),
    )
    return (
        unpivoted.groupBy(*keys, "fold", "r")
        .agg(
            F.count(F.lit(1)).alias("nr_types"),
            F.sum("other").alias("tr"),
            F.sum("nrec").alias("records"),
        )
        .withColumn("nr_mass", F.col("r") * F.col("nr_types"))
        .select(*keys, F.col("fold").cast("int").alias("fold"), "r", "nr_types", "nr_mass", "tr", "records")
    )


def frequency_of_frequencies(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``Nr`` per half and count: ``keys + (fold, r, nr_types, nr_mass)``."""
    return count_buckets(counts, keys).select(*keys, "fold", "r", "nr_types", "nr_mass")


def heldout_totals(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``Tr`` per half and count: what the bucket's trigrams total in the other half."""
    return count_buckets(counts, keys).select(*keys, "fold", "r", "tr")


def totals_from_buckets(buckets: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Corpus size per ``keys``: ``total_records`` and ``total_occurrences``.

    Read off the fold-0 buckets: their masses sum to half 0's occurrences and
    their held-out totals to half 1's.
    """
    zero = F.lit(0).cast("long")
    agg = buckets.where(F.col("fold") == 0).groupBy(*keys).agg(
        F.coalesce(F.sum("records"), zero).alias("total_records"),
        F.coalesce(F.sum(F.col("nr_mass") + F.col("tr")), zero).alias("total_occurrences"),
    )
    return agg


def corpus_totals(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``total_records`` and exact ``total_occurrences`` of kept records; 0 and 0 when empty."""
    zero = F.lit(0).cast("long")
    return records.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.coalesce(F.sum("occurrences"), zero).alias("total_occurrences"),
    )


def bucket_lookups(buckets: DataFrame, totals: DataFrame | None, keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Per-half lookup tables keyed by ``keys + r0`` and ``keys + r1``.

    The half-0 table also carries the corpus totals of its key, so the
    trigram table needs only two joins against small tables.
    """
    b0 = buckets.where(F.col("fold") == 0).select(
        *keys,
        F.col("r").alias("r0"),
        F.col("nr_types").alias("nr0_types"),
        F.col("nr_mass").alias("nr0_mass"),
        F.col("tr").alias("tr01"),
    )
    if totals is not None:
        if keys:
            b0 = b0.join(totals, list(keys), "inner")
        else:
            # One corpus: its two totals are scalars, read once from a one-row table.
            row = totals.first()
            b0 = b0.withColumns(
                {
                    "total_records": F.lit(row["total_records"]).cast("long"),
                    "total_occurrences": F.lit(row["total_occurrences"]).cast("long"),
                }
            )
    b1 = buckets.where(F.col("fold") == 1).select(
        *keys,
        F.col("r").alias("r1"),
        F.col("nr_types").alias("nr1_types"),
        F.col("nr_mass").alias("nr1_mass"),
        F.col("tr").alias("tr10"),
    )
    return b0, b1


def attach_bucket_stats(
    counts: DataFrame,
    b0: DataFrame,
    b1: DataFrame,
    keys: Sequence[str] = (),
    broadcast: bool = True,
) -> DataFrame:
    """Gives each trigram the statistics of its two buckets.

    Left joins keep a trigram whose bucket is missing, so
    :func:`require_complete_stats` can see the gap.  With ``broadcast`` the
    lookups are shipped to every task and the trigram table is not shuffled;
    callers pass it only after checking the lookup size.  Otherwise Spark's
    adaptive skew handling splits the heavy ``r = 0`` and ``r = 1`` buckets.
    """
    if broadcast:
        b0, b1 = F.broadcast(b0), F.broadcast(b1)
    return counts.join(b0, [*keys, "r0"], "left").join(b1, [*keys, "r1"], "left")


def select_stats(stats: DataFrame, nr: str = "types", keys: Sequence[str] = ()) -> DataFrame:
    """The statistics table in its published shape for one ``nr`` setting."""
    _check_nr(nr)
    return stats.select(
        *keys,
        "ngram",
        "r0",
        "r1",
        F.col(f"nr0_{nr}").alias("nr0"),
        F.col(f"nr1_{nr}").alias("nr1"),
        "tr01",
        "tr10",
    )


def require_complete_stats(stats: DataFrame, columns: Sequence[str] = STAT_COLUMNS) -> DataFrame:
    """Fails the job if any row lacks one of ``columns``; returns the rows unchanged.

    The check is a row filter, so it cannot be pruned away even when the
    caller only counts rows.
    """
    present = F.lit(True)
    for c in columns:
        present = present & F.col(c).isNotNull()
    check = F.assert_true(present, F.lit("a trigram lacks one of its bucket statistics"))
    return stats.where(check.isNull())


def _check_nr(nr: str) -> None:
    if nr not in ("types", "mass"):
        raise ValueError(f"nr must be 'types' or 'mass', not {nr!r}")
