"""Ordering and text form of the model."""

import os

import pytest

from heldout.operators.model import model_text_lines, sort_model

# Rows listed in the expected order with their text line.
ROWS = [
    ("Z y x", 0.001, "Z y x\t0.001"),
    ("a  b", 0.5, "a  b\t0.5"),
    ("a b z", 0.5, "a b z\t0.5"),
    ("a b c", 0.25, "a b c\t0.25"),
    ("a b d", 0.25, "a b d\t0.25"),
    ("a b c d", 0.00001, "a b c\t1.0E-5"),
    ("é b c", 0.75, "é b c\t0.75"),
    ("é b a", None, "é b a\tNaN"),
]


@pytest.fixture()
def model(spark):
    shuffled = [ROWS[i] for i in (5, 2, 7, 0, 3, 6, 1, 4)]
    return spark.createDataFrame([(n, p) for n, p, _ in shuffled], "ngram string, probability double").repartition(3)


def test_sort_order(model):
    assert [r.ngram for r in sort_model(model).collect()] == [r[0] for r in ROWS]


def test_text_lines(model):
    assert [r.line for r in model_text_lines(sort_model(model)).collect()] == [r[2] for r in ROWS]
