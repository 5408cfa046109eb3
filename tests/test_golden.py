"""Twelve records with fixed halves and exact expected fractions."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from heldout.operators.counts import count_buckets, fold_counts, select_stats, totals_from_buckets
from heldout.operators.model import deleted_estimate, sort_model
from heldout.plans.train import statistics_from_counts

FOLDED = [
    ("the cat sat", "1990", 1, 0),
    ("the cat sat", "1991", 1, 0),
    ("the cat sat", "1992", 3, 1),
    ("the cat ran", "1990", 2, 0),
    ("the cat ran", "1991", 1, 1),
    ("the cat ate", "1990", 1, 1),
    ("the cat hid", "1990", 1, 1),
    ("a dog ran", "1990", 10, 0),
    ("a dog ran", "1991", 3, 1),
    ("a dog sat", "1990", 1, 0),
    ("Zed is here", "1990", 1, 0),
    ("été très chaud", "1990", 4, 1),
]

BUCKETS = [
    (0, 0, 3, 0, 6),
    (0, 1, 2, 2, 0),
    (0, 2, 2, 4, 4),
    (0, 10, 1, 10, 3),
    (1, 0, 2, 0, 2),
    (1, 1, 3, 3, 2),
    (1, 3, 2, 6, 12),
    (1, 4, 1, 4, 0),
]

# ngram, r0, r1, nr0, nr1, tr01, tr10, p default, p as coded; in default order.
EXPECTED = [
    ("Zed is here", 1, 0, 2, 2, 0, 2, Fraction(1, 58), Fraction(1, 12)),
    ("a dog ran", 10, 3, 1, 2, 3, 12, Fraction(5, 29), Fraction(5, 64)),
    ("a dog sat", 1, 0, 2, 2, 0, 2, Fraction(1, 58), Fraction(1, 12)),
    ("the cat sat", 2, 3, 2, 2, 4, 12, Fraction(4, 29), Fraction(2, 15)),
    ("the cat ate", 0, 1, 3, 3, 6, 2, Fraction(4, 87), Fraction(2, 9)),
    ("the cat hid", 0, 1, 3, 3, 6, 2, Fraction(4, 87), Fraction(2, 9)),
    ("the cat ran", 2, 1, 2, 3, 4, 2, Fraction(6, 145), Fraction(1, 14)),
    ("été très chaud", 0, 4, 3, 1, 6, 0, Fraction(3, 58), Fraction(1, 8)),
]


@pytest.fixture()
def folded(spark):
    return spark.createDataFrame(FOLDED, "ngram string, unit string, occurrences long, fold int").repartition(5)


@pytest.fixture()
def stats(spark, folded, scratch):
    counts = fold_counts(folded)
    return statistics_from_counts(counts, scratch)


def test_buckets(folded):
    got = count_buckets(fold_counts(folded)).select("fold", "r", "nr_types", "nr_mass", "tr").collect()
    assert sorted(tuple(r) for r in got) == BUCKETS


def test_totals(folded):
    t = totals_from_buckets(count_buckets(fold_counts(folded))).collect()[0]
    assert (t.total_records, t.total_occurrences) == (12, 29)


def test_statistics(stats):
    got = {r.ngram: tuple(r)[1:] for r in select_stats(stats).collect()}
    assert got == {e[0]: e[1:7] for e in EXPECTED}


def test_default_probabilities_and_order(stats):
    rows = sort_model(deleted_estimate(stats)).collect()
    assert [r.ngram for r in rows] == [e[0] for e in EXPECTED]
    for r, e in zip(rows, EXPECTED):
        assert r.probability == float(e[7])


def test_as_coded_probabilities(stats):
    model = deleted_estimate(stats, "mass", "records", "float")
    assert dict(model.dtypes)["probability"] == "float"
    got = {r.ngram: r.probability for r in model.collect()}
    for e in EXPECTED:
        # Small integers are exact in float, so the quotient is the float nearest the fraction.
        assert got[e[0]] == float(np.float32(e[8].numerator) / np.float32(e[8].denominator))


def test_as_coded_ranks_differently(stats):
    rows = sort_model(deleted_estimate(stats, "mass", "records", "float")).collect()
    dog = [r.ngram for r in rows if r.context == "a dog"]
    assert dog == ["a dog sat", "a dog ran"]


def test_swapping_halves_keeps_probabilities(spark, folded, scratch):
    swapped = folded.withColumn("fold", 1 - F.col("fold"))
    a = {r.ngram: r.probability for r in deleted_estimate(statistics_from_counts(fold_counts(folded), scratch + "/a")).collect()}
    b = {r.ngram: r.probability for r in deleted_estimate(statistics_from_counts(fold_counts(swapped), scratch + "/b")).collect()}
    assert a == b


def test_bucket_projections(folded):
    from heldout.operators.counts import frequency_of_frequencies, heldout_totals

    counts = fold_counts(folded)
    assert sorted(tuple(r) for r in frequency_of_frequencies(counts).collect()) == [b[:4] for b in BUCKETS]
    assert sorted(tuple(r) for r in heldout_totals(counts).collect()) == [(b[0], b[1], b[4]) for b in BUCKETS]


def test_filter_trigrams(spark):
    from heldout.operators.records import filter_trigrams

    df = spark.createDataFrame([("a b c",), ("a b",), ("a b ",), (" a b",), ("a  b",), ("",)], "ngram string")
    assert sorted(r.ngram for r in filter_trigrams(df).collect()) == [" a b", "a  b", "a b c"]
