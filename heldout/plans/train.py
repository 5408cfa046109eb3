"""The deleted-estimation training pipeline.

records -> halves -> per-trigram half counts (saved) -> count buckets and
corpus totals (saved, small) -> each trigram joined to its two buckets ->
probability.  Every step optionally runs per group (``keys``), so one job can
train a model per corpus, per century or per seed without a loop on the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.functions.folds import DEFAULT_SEED
from heldout.functions.lines import context_of
from heldout.operators.counts import (
    attach_bucket_stats,
    bucket_lookups,
    count_buckets,
    fold_counts,
    require_complete_stats,
    totals_from_buckets,
)
from heldout.operators.model import deleted_estimate
from heldout.operators.records import assign_folds
from heldout.sources.tables import new_run_dir, save_table

# Lookup tables up to this many rows are broadcast; larger ones are joined by
# shuffle.  A bucket row is about 60 bytes, so the limit keeps a broadcast
# under roughly 60 MB.
BROADCAST_MAX_ROWS = 1_000_000


@dataclass(frozen=True)
class TrainSettings:
    """How the estimate is computed.

    * ``seed``: the seed of the split into halves.
    * ``nr``: ``types`` counts the trigrams in a bucket (the published
      definition); ``mass`` sums their counts (r times that number).
    * ``total``: ``occurrences`` makes N the corpus's total count (published);
      ``records`` makes it the number of kept records.
    * ``precision``: ``double`` divides exact integer sums once in double;
      ``float`` does the arithmetic in 32-bit floats.
    """

    seed: int = DEFAULT_SEED
    nr: str = "types"
    total: str = "occurrences"
    precision: str = "double"


DEFAULT = TrainSettings()
AS_CODED = TrainSettings(nr="mass", total="records", precision="float")

WIDE_STAT_COLUMNS = ("nr0_types", "nr0_mass", "nr1_types", "nr1_mass", "tr01", "tr10")


def count_halves(records: DataFrame, keys: Sequence[str] = (), seed: int | Column = DEFAULT_SEED) -> DataFrame:
    """Per-trigram half counts of ``records`` split with ``seed``."""
    slim = records.select(*keys, "ngram", "unit", "occurrences")
    return fold_counts(assign_folds(slim, seed), keys)


def count_halves_by_context(records: DataFrame, seed: int | Column = DEFAULT_SEED) -> DataFrame:
    """:func:`count_halves` with partitions that follow each other in context order.

    For n-grams of at least three tokens.  The records are dealt out by ranges
    of contexts and counted where they arrive, so one shuffle serves both the
    counts and the order of the model.  Records are not summed before that
    shuffle, and all records of a context meet in one task: this suits running
    text, where every context is a small part of the whole.
    """
    folded = assign_folds(records.select("ngram", "unit", "occurrences"), seed)
    # A record travels as one string, the n-gram, a tab, its half and its count: most of a short row is column overhead.
    line = F.col("line")
    lines = folded.select(F.concat("ngram", F.lit("\t"), F.col("fold").cast("string"), F.col("occurrences").cast("string")).alias("line"))
    tail = F.substring_index(line, "\t", -1)
    dealt = lines.repartitionByRange(context_of(line)).select(
        context_of(line).alias("context"),
        F.substring(line, F.lit(1), F.length(line) - F.length(tail) - 1).alias("ngram"),
        F.substring(tail, 1, 1).cast("int").alias("fold"),
        F.substring(tail, F.lit(2), F.length(tail)).cast("long").alias("occurrences"),
    )
    return fold_counts(dealt, ("context",)).drop("context").sortWithinPartitions("ngram")


def small_enough_to_broadcast(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when a saved table has at most ``max_rows`` rows (counted, not estimated)."""
    return table.limit(max_rows + 1).count() <= max_rows


def statistics_from_counts(counts: DataFrame, work_dir: str, keys: Sequence[str] = ()) -> DataFrame:
    """Wide statistics per trigram, checked complete.

    ``counts`` should be a saved table: it is read once for the buckets and
    once for the join.  The bucket table is saved under ``work_dir`` and
    counted before it is broadcast.  Columns: ``keys``, ngram, r0, r1,
    n_records, total_records, total_occurrences, nr0_types, nr0_mass, tr01,
    nr1_types, nr1_mass, tr10.
    """
    buckets = save_table(count_buckets(counts, keys), f"{work_dir}/buckets")
    totals = totals_from_buckets(buckets, keys)
    b0, b1 = bucket_lookups(buckets, totals, keys)
    stats = attach_bucket_stats(counts, b0, b1, keys, broadcast=small_enough_to_broadcast(buckets))
    return require_complete_stats(stats, WIDE_STAT_COLUMNS)


def train_statistics(
    records: DataFrame,
    keys: Sequence[str] = (),
    seed: int | Column = DEFAULT_SEED,
    work_dir: str | None = None,
) -> DataFrame:
    """Counts the records (saved under ``work_dir``) and returns the wide statistics."""
    work_dir = work_dir or new_run_dir(records.sparkSession, "train")
    counts = save_table(count_halves(records, keys, seed), f"{work_dir}/counts")
    return statistics_from_counts(counts, work_dir, keys)


def train_model(
    records: DataFrame,
    settings: TrainSettings = DEFAULT,
    keys: Sequence[str] = (),
    work_dir: str | None = None,
) -> DataFrame:
    """The model ``keys + (ngram, probability)``, one row per distinct n-gram per group.

    ``records`` has ``keys + (ngram, unit, occurrences)``; each group gets its
    own halves, counts, buckets and corpus size.  Rows are unordered; see
    :func:`heldout.operators.model.sort_model`.
    """
    stats = train_statistics(records, keys, settings.seed, work_dir)
    return deleted_estimate(stats, settings.nr, settings.total, settings.precision, keys)
