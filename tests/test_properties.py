"""Laws of the counts, buckets and estimate, on random corpora and on the test tables."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heldout.operators.counts import count_buckets, fold_counts
from heldout.operators.model import deleted_estimate
from heldout.operators.records import assign_folds
from heldout.plans import jobs
from heldout.plans.train import statistics_from_counts

WORDS = ["a", "b", "c", "é", "Z", ""]

records_strategy = st.lists(
    st.tuples(
        st.lists(st.sampled_from(WORDS), min_size=3, max_size=4).map(" ".join),
        st.integers(min_value=1900, max_value=1910).map(str),
        st.integers(min_value=-2, max_value=50),
    ),
    min_size=1,
    max_size=40,
)


def check_laws(counts_rows, bucket_rows, kept_occurrences):
    assert sum(r.r0 + r.r1 for r in counts_rows) == kept_occurrences
    half_occ = {0: sum(r.r0 for r in counts_rows), 1: sum(r.r1 for r in counts_rows)}
    for fold in (0, 1):
        rows = [b for b in bucket_rows if b.fold == fold]
        assert sum(b.nr_types for b in rows) == len(counts_rows)
        assert sum(b.tr for b in rows) == half_occ[1 - fold]
        assert sum(b.nr_mass for b in rows) == half_occ[fold]
        assert all(b.nr_mass == b.r * b.nr_types for b in rows)


@settings(max_examples=8, deadline=None)
@given(records_strategy)
def test_laws_on_random_corpora(spark, tmp_path_factory, rows):
    df = spark.createDataFrame(rows, "ngram string, unit string, occurrences long")
    folded = assign_folds(df)
    counts = fold_counts(folded)
    check_laws(counts.collect(), count_buckets(counts).collect(), sum(r[2] for r in rows))
    work = str(tmp_path_factory.mktemp("laws"))
    p1 = {r.ngram: r.probability for r in deleted_estimate(statistics_from_counts(counts, work + "/a")).collect()}
    shuffled = fold_counts(folded.repartition(5).orderBy(F.rand(7)))
    p2 = {r.ngram: r.probability for r in deleted_estimate(statistics_from_counts(shuffled, work + "/b")).collect()}
    assert p1 == p2
    swapped = fold_counts(folded.withColumn("fold", 1 - F.col("fold")))
    p3 = {r.ngram: r.probability for r in deleted_estimate(statistics_from_counts(swapped, work + "/c")).collect()}
    assert p1 == p3


def test_laws_on_the_corpus(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    records = jobs.corpus_records(spark, tables)
    counts = jobs.train_counts(records)
    kept = records.agg(F.sum("occurrences")).first()[0]
    check_laws(counts.collect(), count_buckets(counts).collect(), kept)
