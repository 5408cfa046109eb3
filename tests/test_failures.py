"""Missing statistics, empty corpora and zero counts."""

import pytest
from pyspark.sql import functions as F

from heldout.operators.counts import (
    attach_bucket_stats,
    bucket_lookups,
    count_buckets,
    fold_counts,
    require_complete_stats,
    totals_from_buckets,
)
from heldout.operators.model import deleted_estimate, sort_model
from heldout.plans.train import AS_CODED, TrainSettings, train_model

from tests.test_golden import FOLDED

SCHEMA = "ngram string, unit string, occurrences long"


def test_missing_bucket_fails_even_when_counting(spark):
    folded = spark.createDataFrame(FOLDED, SCHEMA + ", fold int")
    counts = fold_counts(folded)
    buckets = count_buckets(counts).where(~((F.col("fold") == 1) & (F.col("r") == 4)))
    b0, b1 = bucket_lookups(buckets, totals_from_buckets(buckets))
    stats = attach_bucket_stats(counts, b0, b1)
    assert stats.count() == 8
    checked = require_complete_stats(stats, ("nr0_types", "nr1_types", "tr01", "tr10"))
    with pytest.raises(Exception, match="lacks one of its bucket statistics"):
        checked.count()
    with pytest.raises(Exception, match="lacks one of its bucket statistics"):
        checked.collect()


def test_empty_corpus(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    model = train_model(empty, work_dir=scratch)
    assert model.collect() == []
    assert sort_model(model).columns == ["ngram", "context", "word", "probability"]
    totals = totals_from_buckets(spark.read.parquet(scratch + "/buckets")).collect()[0]
    assert (totals.total_records, totals.total_occurrences) == (0, 0)


def test_single_zero_count(spark, scratch):
    one = spark.createDataFrame([("a b c", "1990", 0)], SCHEMA)
    assert [r.probability for r in train_model(one, work_dir=scratch + "/a").collect()] == [None]
    rec = TrainSettings(total="records")
    assert [r.probability for r in train_model(one, rec, work_dir=scratch + "/b").collect()] == [0.0]
    assert [r.probability for r in train_model(one, AS_CODED, work_dir=scratch + "/c").collect()] == [None]


def test_checkpoint_table_round_trip_and_refusal(spark, scratch):
    from heldout.sources.tables import checkpoint_table

    folded = spark.createDataFrame(FOLDED, SCHEMA + ", fold int")
    counts = fold_counts(folded)
    path = scratch + "/counts"
    saved = checkpoint_table(counts, path)
    assert sorted(saved.collect()) == sorted(counts.collect())
    with pytest.raises(Exception):
        checkpoint_table(counts, path)
