"""How strongly words are tied to the two words before them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.functions import lines as L


def next_word_counts(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences per context and third word: ``keys + (context, word, occurrences)``.

    Records with an occurrence count below 1 are left out.  Longer n-grams
    count under their first three tokens.
    """
    ngram = F.col("ngram")
    return (
        records.where(F.col("occurrences") > 0)
        .groupBy(*keys, L.context_of(ngram).alias("context"), L.word_of(ngram).alias("word"))
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def pointwise_information(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Adds ``context_total``, ``word_total`` and ``pmi`` to a saved :func:`next_word_counts` table.

    ``pmi = log2(occurrences * N / (context_total * word_total))``: above 0 the
    word follows its context more often than chance would have it.  The
    products are taken in double, so counts of any size are safe.  The totals
    are aggregated and joined back; a window over a word that follows most
    contexts would put them all in one task.
    """
    total = lambda by, name: counts.groupBy(*keys, *by).agg(F.sum("occurrences").alias(name))
    joined = counts.join(total(["context"], "context_total"), [*keys, "context"]).join(total(["word"], "word_total"), [*keys, "word"])
    size = total([], "_size")
    joined = joined.join(size, list(keys)) if keys else joined.crossJoin(F.broadcast(size))  # a single row
    double = lambda name: F.col(name).cast("double")
    ratio = double("occurrences") * double("_size") / (double("context_total") * double("word_total"))
    return joined.select(*keys, "context", "word", "occurrences", "context_total", "word_total", F.log2(ratio).alias("pmi"))
