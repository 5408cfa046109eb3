"""Approximate summaries and the random split, checked against exact answers and their laws."""

import math

from pyspark.sql import functions as F

from heldout.operators.counts import count_buckets
from heldout.operators.model import deleted_estimate
from heldout.plans import jobs
from heldout.plans.train import statistics_from_counts


def test_distinct_trigrams_within_five_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = {r.corpus_id: r.distinct_trigrams for r in jobs.approx_distinct_trigrams(spark, tables).collect()}
    exact = {
        r.corpus_id: r.n
        for r in jobs.corpus_records(spark, tables, ("corpus_id",)).groupBy("corpus_id").agg(F.count_distinct("ngram").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_count_quantiles_hold_their_position(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = jobs.approx_count_quantiles(spark, tables).collect()
    counts = jobs.train_counts(jobs.corpus_records(spark, tables)).collect()
    v = len(counts)
    for fold in (0, 1):
        values = sorted(r[1 + fold] for r in counts)
        for row in (r for r in got if r.fold == fold):
            positions = [i + 1 for i, x in enumerate(values) if x == row.r]
            target = row.q * v
            assert positions and min(abs(p - target) for p in positions) <= 0.001 * v + 1


def test_random_split_is_self_consistent(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    rows = jobs.train_model_random_split(spark, tables)
    got = rows.collect()
    records = jobs.corpus_records(spark, tables)
    total_records = records.count()
    half1 = sum(r.records_half1 for r in got)
    assert abs(half1 - total_records / 2) <= 2 * math.sqrt(total_records)
    exact = {r.ngram: (r.n, r.occ) for r in records.groupBy("ngram").agg(F.count("*").alias("n"), F.sum("occurrences").alias("occ")).collect()}
    assert {r.ngram: (r.n_records, r.r0 + r.r1) for r in got} == exact
    # Buckets and N recomputed from the returned halves reproduce the probabilities.
    counts = rows.select("ngram", "r0", "r1", "n_records")
    again = {r.ngram: r.probability for r in deleted_estimate(statistics_from_counts(counts, scratch)).collect()}
    assert again == {r.ngram: r.probability for r in got}
    assert count_buckets(counts).count() > 0
