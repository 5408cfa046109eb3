"""Per-century models over a small corpus table written by the test."""

import os

from heldout.plans import jobs

# Corpus lines made up for the test, with odd units: empty, five digits, letters, zero-padded.
LINES = [
    (1, 1, "s1", 1, "a b c\t1987\t2"),
    (2, 1, "s1", 2, "a b d\t1901\t1"),
    (3, 1, "s1", 3, "a b c\t2003\t4"),
    (4, 1, "s1", 4, "a b c\t\t4"),
    (5, 1, "s1", 5, "a b c\t19871\t4"),
    (6, 1, "s1", 6, "a b c\t19a0\t4"),
    (7, 2, "s2", 1, "a b c\t0099\t3"),
    (8, 2, "s2", 2, "x y z\t1999\t1"),
    (9, 2, "s2", 3, "x y\t1999\t1"),
]


def test_models_per_corpus_and_century(spark, scratch):
    tables = os.path.join(scratch, "tables")
    spark.createDataFrame(LINES, "line_id long, corpus_id long, shard string, line_no long, line string").write.parquet(
        os.path.join(tables, "ngram_lines.parquet")
    )
    rows = jobs.train_model_by_century(spark, tables).collect()
    groups = sorted({(r.corpus_id, r.century) for r in rows})
    assert groups == [(1, 1900), (1, 2000), (2, 0), (2, 1900)]
    by_group = {(r.corpus_id, r.century, r.ngram) for r in rows}
    assert by_group == {(1, 1900, "a b c"), (1, 1900, "a b d"), (1, 2000, "a b c"), (2, 0, "a b c"), (2, 1900, "x y z")}
    # A group with one trigram and all counts in one half still gets a probability.
    assert all(r.probability is not None for r in rows)
