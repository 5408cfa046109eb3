"""How well a model predicts text that it was not trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cross_entropy(records: DataFrame, model: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What ``model(keys, ngram, probability)`` makes of ``records(keys, ngram, occurrences)``.

    Per group: ``test_occurrences``, the ``known_occurrences`` among them whose
    n-gram has a probability above 0, and ``bits``, the mean of
    ``-log2(probability)`` over those, null if there are none.  Records with an
    occurrence count below 1 are left out.  The records are added up per n-gram
    before they meet the model, so a frequent n-gram is a single row there.
    """
    asked = records.where(F.col("occurrences") > 0).groupBy(*keys, "ngram").agg(F.sum("occurrences").alias("n"))
    judged = asked.join(model.select(*keys, "ngram", "probability"), [*keys, "ngram"], "left")
    known = F.col("probability") > 0
    cost = F.sum(F.when(known, -F.log2("probability") * F.col("n").cast("double")))
    known_total = F.sum(F.when(known, F.col("n")).otherwise(F.lit(0).cast("long")))
    return judged.groupBy(*keys).agg(
        F.sum("n").alias("test_occurrences"), known_total.alias("known_occurrences"), F.try_divide(cost, known_total).alias("bits")
    )
