"""Streaming jobs over small feeds and shard files built in the tests."""

import datetime as dt
import os

import pytest

from heldout.operators.counts import fold_counts
from heldout.operators.records import assign_folds, parse_records
from heldout.plans.feed import one_delivery
from heldout.streaming import feed as S
from heldout.streaming.shards import stream_shard_counts
from heldout.streaming.sources import FEED_SCHEMA, read_feed_stream, read_shard_stream

T0 = dt.datetime(2026, 11, 1, 0, 0, 0)


def t(hours=0.0, minutes=0.0):
    return T0 + dt.timedelta(hours=hours, minutes=minutes)


# Feed messages made up for the test: (feed_id, corpus_id, line, emitted_at, received_at).
ARRIVALS = [
    [
        (1, 1, "a b c\t1990\t3", t(0), t(0, 1)),
        (2, 1, "a b d\t1991\t2", t(0, 5), t(0, 6)),
        (2, 1, "a b d\t1991\t2", t(0, 5), t(0, 6)),  # exact copy
        (3, 2, "x y\t1990\t4", t(0, 10), t(0, 11)),  # too short: never counted
        (4, 2, "x y z\t2001\t5", None, t(0, 20)),  # no event time
        (5, 1, "a b c\t1992\t1", t(0, 30), t(0, 31)),
        (5, 1, "a b c\t1992\t1", t(0, 31), t(0, 45)),  # later delivery with another event time
    ],
    [
        (2, 1, "a b d\t1991\t2", t(0, 5), t(1, 0)),  # redelivered an hour later
        (6, 1, "a b e\t1993\t7", t(0, 40), t(9, 0)),  # more than six hours late
        (7, 2, "x y z\t2002\t1", t(8, 0), t(8, 1)),
        (8, 2, "x y z\t2003\t2", t(15, 0), t(15, 2)),
    ],
]


@pytest.fixture()
def landed(spark, scratch):
    """Lands the arrivals one file each and returns (landing folder, callback to land the next)."""
    landing = os.path.join(scratch, "landing")
    pending = list(ARRIVALS)

    def land_next():
        rows = pending.pop(0)
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    return landing, land_next


def all_rows():
    return [r for batch in ARRIVALS for r in batch]


def test_first_deliveries_keep_the_earliest(spark, scratch, landed):
    landing, land_next = landed
    for _ in ARRIVALS:
        land_next()
        S.stream_first_deliveries(read_feed_stream(spark, landing), scratch, os.path.join(scratch, "ck"))
    firsts = {r.feed_id: r for r in spark.read.parquet(os.path.join(scratch, "first")).collect()}
    assert sorted(firsts) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert firsts[2].received_at == t(0, 6)
    assert firsts[5].emitted_at == t(0, 30)


def test_replayed_batch_delivers_each_message_once(spark, scratch, landed):
    landing, land_next = landed
    checkpoint = os.path.join(scratch, "ck")
    land_next()
    S.stream_first_deliveries(read_feed_stream(spark, landing), scratch, checkpoint)
    # A stop after the batch was written and before it was noted as done.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    land_next()
    S.stream_first_deliveries(read_feed_stream(spark, landing), scratch, checkpoint)
    firsts = spark.read.parquet(os.path.join(scratch, "first"))
    assert sorted(r.feed_id for r in firsts.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_fold_counts_match_a_batch_count_across_restarts(spark, scratch, landed):
    landing, land_next = landed
    for _ in ARRIVALS:
        land_next()
        S.stream_first_deliveries(read_feed_stream(spark, landing), scratch, os.path.join(scratch, "ck1"))
        S.stream_fold_counts(S.read_first_deliveries(spark, scratch), scratch, os.path.join(scratch, "ck2"))
    # Running again with nothing new changes nothing.
    S.stream_fold_counts(S.read_first_deliveries(spark, scratch), scratch, os.path.join(scratch, "ck2"))
    got = sorted(tuple(r) for r in S.current_counts(spark, scratch).collect())
    feed = spark.createDataFrame(all_rows(), FEED_SCHEMA)
    want = sorted(tuple(r) for r in fold_counts(assign_folds(parse_records(one_delivery(feed)))).collect())
    assert got == want
    assert {r[0]: r[3] for r in got}["a b c"] == 2


def test_late_rows_and_hours(spark, scratch, landed):
    landing, land_next = landed
    for _ in ARRIVALS:
        land_next()
        S.stream_first_deliveries(read_feed_stream(spark, landing), scratch, os.path.join(scratch, "ck1"))
        S.stream_late_rows(S.read_first_deliveries(spark, scratch), scratch, os.path.join(scratch, "ck2"))
        S.stream_hourly_records(S.read_first_deliveries(spark, scratch), scratch, os.path.join(scratch, "ck3"))
    late = {r.feed_id: r.reason for r in S.late_rows(spark, scratch).collect()}
    assert late == {4: "no_event_time", 6: "late"}
    # Before closing only hours that nothing can still join are written.
    before = {(r.corpus_id, r.hour) for r in S.hourly_records(spark, scratch).collect()}
    assert before == {(1, t(0)), (2, t(8))}
    S.close_hourly_records(spark, scratch)
    S.close_hourly_records(spark, scratch)  # closing twice adds nothing
    hours = sorted((r.corpus_id, r.hour, r.records, r.occurrences) for r in S.hourly_records(spark, scratch).collect())
    assert hours == [(1, t(0), 3, 6), (2, t(8), 1, 1), (2, t(15), 1, 2)]


def test_message_dated_ahead_removes_no_other(spark, scratch):
    landing = os.path.join(scratch, "landing")
    line = "a b c\t1990\t1"
    for rows in (
        [(1, 1, line, t(0), t(0, 1)), (2, 1, line, t(50), t(0, 2))],
        [(3, 1, line, t(1), t(1, 1)), (4, 1, line, t(0, 59), t(6, 58))],
        [(5, 1, line, t(9), t(9, 1))],
    ):
        spark.createDataFrame(rows, FEED_SCHEMA).write.mode("append").parquet(landing)
        for _ in range(2):  # the second run finds nothing new
            S.stream_first_deliveries(read_feed_stream(spark, landing), scratch, os.path.join(scratch, "ck1"))
            S.stream_hourly_records(S.read_first_deliveries(spark, scratch), scratch, os.path.join(scratch, "ck2"))
    S.close_hourly_records(spark, scratch)
    hours = sorted((r.hour, r.records) for r in S.hourly_records(spark, scratch).collect())
    assert hours == [(t(0), 2), (t(1), 1), (t(9), 1), (t(50), 1)]


def test_shard_stream_counts_each_file_once_and_fails_on_bad_counts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "g1"))
    # Shard files made up for the test; the second has a carriage return kept in its last field.
    with open(os.path.join(landing, "g1", "s1.tsv"), "w", encoding="utf-8") as fh:
        fh.write("a b c\t1990\t3\n a b\t1991\t1\nx y\t1\tjunk\n")
    with open(os.path.join(landing, "g1", "s2.tsv"), "w", encoding="utf-8") as fh:
        fh.write("a b c\t1991\t2\t1\r\n")
    stream_shard_counts(read_shard_stream(spark, landing), scratch, os.path.join(scratch, "ck"))
    stream_shard_counts(read_shard_stream(spark, landing), scratch, os.path.join(scratch, "ck"))
    got = {r.ngram: (r.r0 + r.r1, r.n_records) for r in S.current_counts(spark, scratch).collect()}
    assert got == {"a b c": (5, 2), " a b": (1, 1)}
    os.makedirs(os.path.join(landing, "g2"))
    with open(os.path.join(landing, "g2", "s3.tsv"), "w", encoding="utf-8") as fh:
        fh.write("a b c\t1990\tx\n")
    with pytest.raises(Exception, match="malformed or missing count"):
        stream_shard_counts(read_shard_stream(spark, landing), scratch, os.path.join(scratch, "ck"))
