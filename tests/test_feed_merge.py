"""Merging feed messages into a saved counts table."""

import datetime as dt

from pyspark.sql import functions as F

from heldout.operators.counts import fold_counts
from heldout.operators.records import assign_folds, parse_records
from heldout.plans.feed import CountsTable, one_delivery
from heldout.streaming.sources import FEED_SCHEMA

T = dt.datetime(2026, 11, 2, 12, 0, 0)

# Corpus lines and feed messages made up for the test.
BASE = ["a b c\t1990\t3", "a b d\t1991\t1", "x y z\t2000\t2"]
FEED = [
    (10, 1, "a b c\t1995\t4", T, T + dt.timedelta(minutes=1)),
    (11, 1, "q r s\t1996\t5", T, T + dt.timedelta(minutes=2)),
    (11, 1, "q r s\t1996\t5", T, T + dt.timedelta(minutes=50)),
    (12, 1, "q r\t1996\t5", T, T + dt.timedelta(minutes=3)),
]


def counts_of(df):
    return sorted(tuple(r) for r in df.select("ngram", "r0", "r1", "n_records").collect())


def test_merge_equals_counting_the_union_and_is_idempotent(spark, scratch):
    base_lines = spark.createDataFrame([(x,) for x in BASE], "line string")
    feed = spark.createDataFrame(FEED, FEED_SCHEMA)
    table = CountsTable(spark, scratch + "/counts")
    table.create(fold_counts(assign_folds(parse_records(base_lines))))
    assert table.merge(feed) is True
    union = parse_records(base_lines).unionByName(parse_records(one_delivery(feed)).select("ngram", "unit", "occurrences"))
    want = counts_of(fold_counts(assign_folds(union)))
    assert counts_of(table.counts()) == want
    assert table.merge(feed) is False
    assert counts_of(table.counts()) == want
    assert dict((r[0], r[3]) for r in want)["q r s"] == 1


def test_a_merge_reads_the_feed_once_for_ids_and_once_for_lines(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(feed_id):
        read.add(1)
        return True

    table = CountsTable(spark, scratch + "/counts")
    table.create(fold_counts(assign_folds(parse_records(spark.createDataFrame([(x,) for x in BASE], "line string")))))
    assert table.merge(spark.createDataFrame(FEED, FEED_SCHEMA).where(seen("feed_id")))
    assert read.value <= 2 * len(FEED)


def test_odd_messages_are_merged_once(spark, scratch):
    # Made up for the test: no line, no arrival time, an n-gram too short, and a message delivered twice.
    odd = [(20, 1, None, T, T), (21, None, "a b c\t1995\t4", None, None), (22, 1, "a b\t1995\t4", T, T), (23, 1, "a b c\t1995\t4", T, T)]
    table = CountsTable(spark, scratch + "/counts")
    table.create(fold_counts(assign_folds(parse_records(spark.createDataFrame([(x,) for x in BASE], "line string")))))
    assert not table.merge(spark.createDataFrame([], FEED_SCHEMA))
    assert table.merge(spark.createDataFrame([*odd, odd[-1]], FEED_SCHEMA))
    assert sorted(r.feed_id for r in table.applied_ids().collect()) == [20, 21, 22, 23]
    # The earliest delivery decides, so a message without an arrival time has no line to count.
    assert {r.ngram: r.r0 + r.r1 for r in table.counts().collect()} == {"a b c": 7, "a b d": 1, "x y z": 2}
    assert not table.merge(spark.createDataFrame(odd, FEED_SCHEMA))


def test_one_delivery_keeps_the_earliest(spark):
    rows = [
        (1, 1, "a b c\t1\t1", None, T + dt.timedelta(minutes=5)),
        (1, 1, "a b c\t1\t1", T, T + dt.timedelta(minutes=9)),
    ]
    got = one_delivery(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
    assert len(got) == 1 and got[0].emitted_at is None and got[0].received_at == T + dt.timedelta(minutes=5)
