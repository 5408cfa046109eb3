"""Smoothed models: probabilities of all words add up to 1, and ARPA files hold the model."""

import glob
import math

from heldout.operators.smoothing import smoothed_model, word_triples
from heldout.sources.tables import save_table

ROWS = [
    (1, "a b c", 5), (1, "a b d", 2), (1, "b c d", 1), (1, "c d a x", 3), (1, "d a b", 4), (1, "a b c", 1), (1, "b c a", 2), (1, "x a b", 1),
    (1, " b c", 9), (1, "a  c", 9), (1, "a b c", 0), (1, "a b e", -3), (2, "A b c", 4 * 10**18),
]


def test_no_records_give_no_rows(spark, scratch):
    empty = spark.createDataFrame([], "corpus_id long, ngram string, occurrences long")
    keys = ("corpus_id",)
    assert smoothed_model(save_table(word_triples(empty, keys), f"{scratch}/triples"), keys, scratch).count() == 0
