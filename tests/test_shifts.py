"""Shifts of usage on small corpora with known answers."""

import math

from heldout.operators.shifts import usage_shifts, yearly_counts
from heldout.sources.tables import save_table


def test_shift_years(spark, scratch):
    rows = [
        (1, "a b c", "1900", 1), (1, "a b c", "1902", 8), (1, "a b c", "1903", 8), (1, "x y z", "1900", 9), (1, "x y z", "1901", 10),
        (1, "x y z", "1902", 2), (1, "x y z", "1903", 2),
        # no year, outside the corpus's years, or no occurrences
        (1, "a b c", "", 99), (1, "a b c", "19000", 99), (1, "a b c", "1901\n", 99), (1, "a b c", "1850", 99), (1, "q q q", "1901", 0),
        (2, "only one year", "1900", 5),
        # the same share in all years: all splits are equal
        (3, "s s s", "1900", 2), (3, "s s s", "1901", 4), (3, "s s s", "1902", 8),
    ]
    records = spark.createDataFrame(rows, "corpus_id long, ngram string, unit string, occurrences long")
    spans = spark.createDataFrame([(i, 1900, 1950) for i in (1, 2, 3)], "corpus_id long, first_year int, last_year int")
    got = {r.ngram: r for r in usage_shifts(save_table(yearly_counts(records, spans), f"{scratch}/counts")).collect()}
    assert {n: r.shift_year for n, r in got.items()} == {"a b c": 1902, "x y z": 1902, "s s s": 1901}
    first = got["a b c"]
    assert math.isclose(first.share_before, 1 / 20) and math.isclose(first.share_after, 16 / 20)
    assert math.isclose(first.score, 2 * (math.log(40 / (17 * 20)) + 16 * math.log(16 * 40 / (17 * 20))))
    assert got["s s s"].score == 0
