"""Model refresh and request answers driven by small streams built in the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from heldout.operators.counts import fold_counts
from heldout.operators.model import sort_model
from heldout.operators.records import assign_folds, parse_records
from heldout.plans.feed import CountsTable, one_delivery
from heldout.plans.train import train_model
from heldout.streaming import feed as S
from heldout.streaming.sources import FEED_SCHEMA, REQUEST_SCHEMA, read_feed_stream, read_request_stream

T = dt.datetime(2026, 11, 3, 9, 0, 0)

# Corpus lines, feed messages and requests made up for the test.
BASE = [("a b c\t1990\t3", 1), ("a b d\t1991\t1", 1), ("x y z\t2000\t2", 2), ("a b e\t1992\t2", 1)]
FEEDS = [
    [(1, 1, "a b d\t1995\t6", T, T), (2, 2, "x y w\t2001\t1", T, T)],
    [(1, 1, "a b d\t1995\t6", T, T + dt.timedelta(hours=1)), (3, 1, "a b f\t1996\t9", T, T + dt.timedelta(hours=2))],
]
REQUESTS = [(100, 1, "a b", 2, T), (101, 2, "x y", 5, T), (102, 1, "A B", 3, T), (103, 7, "a b", 3, T), (104, 1, None, 3, T), (105, 1, "a b", 0, T)]


def base_lines(spark):
    return spark.createDataFrame(BASE, "line string, corpus_id long")


def test_refreshed_model_equals_training_on_the_union(spark, scratch):
    table = CountsTable(spark, os.path.join(scratch, "counts"))
    table.create(fold_counts(assign_folds(parse_records(base_lines(spark)))))
    landing = os.path.join(scratch, "landing")
    for batch in FEEDS:
        spark.createDataFrame(batch, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        S.stream_model_refresh(read_feed_stream(spark, landing), table, scratch, os.path.join(scratch, "ck"))
    got = [tuple(r) for r in sort_model(S.current_model(table, scratch).select("ngram", "probability")).collect()]
    feed = spark.createDataFrame([r for b in FEEDS for r in b], FEED_SCHEMA)
    union = parse_records(base_lines(spark)).unionByName(parse_records(one_delivery(feed)).select("ngram", "unit", "occurrences"))
    want = [tuple(r) for r in sort_model(train_model(union, work_dir=os.path.join(scratch, "w"))).collect()]
    assert got == want


def test_a_refresh_adds_the_counts_up_once(spark, scratch, monkeypatch):
    table = CountsTable(spark, os.path.join(scratch, "counts"))
    table.create(fold_counts(assign_folds(parse_records(base_lines(spark)))))
    table.merge(spark.createDataFrame(FEEDS[0], FEED_SCHEMA))
    added_up, read = table.counts(), spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(ngram):
        read.add(1)
        return True

    monkeypatch.setattr(table, "counts", lambda: added_up.where(seen("ngram")))
    S.refresh_model(table, scratch)
    assert read.value == table.parts.read("counts").count()


def test_answers_use_the_latest_per_corpus_model(spark, scratch):
    table = CountsTable(spark, os.path.join(scratch, "counts"), keys=("corpus_id",))
    base = parse_records(base_lines(spark), carry=("corpus_id",))
    table.create(fold_counts(assign_folds(base), ("corpus_id",)))
    feed_landing, request_landing = os.path.join(scratch, "feed"), os.path.join(scratch, "requests")
    models = os.path.join(scratch, "models")
    for batch in FEEDS:
        spark.createDataFrame(batch, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(feed_landing)
        S.stream_model_refresh(read_feed_stream(spark, feed_landing), table, models, os.path.join(scratch, "ck1"))
    spark.createDataFrame(REQUESTS, REQUEST_SCHEMA).coalesce(1).write.parquet(request_landing)
    S.stream_context_answers(read_request_stream(spark, request_landing), table, models, scratch, os.path.join(scratch, "ck2"))
    answers = sorted(tuple(r) for r in S.context_answers(spark, scratch).collect())
    model = {(r.corpus_id, r.ngram): r.probability for r in S.current_model(table, models).collect()}
    # Corpus 1, context "a b": four words, the two most probable asked for.
    ranked = sorted(((p, n) for (c, n), p in model.items() if c == 1 and n.startswith("a b ")), key=lambda x: (-x[0], x[1]))
    assert [(a[0], a[1], a[3]) for a in answers if a[0] == 100] == [(100, 1, ranked[0][1]), (100, 2, ranked[1][1])]
    assert {a[0] for a in answers} == {100, 101}
    # Corpus 2, context "x y": both words, fewer than the five asked for.
    corpus2 = sorted(((p, n) for (c, n), p in model.items() if c == 2), key=lambda x: (-x[0], x[1]))
    assert [a[3] for a in answers if a[0] == 101] == [n for _, n in corpus2]


def test_replayed_answers_come_from_one_model(spark, scratch):
    table = CountsTable(spark, os.path.join(scratch, "counts"), keys=("corpus_id",))
    table.create(fold_counts(assign_folds(parse_records(base_lines(spark), carry=("corpus_id",))), ("corpus_id",)))
    requests, models = os.path.join(scratch, "requests"), os.path.join(scratch, "models")
    spark.createDataFrame([(100, 1, "a b", 9, T)], REQUEST_SCHEMA).write.parquet(requests)
    # A new checkpoint folder makes the second run repeat batch 0, as after a stop before its commit.
    for attempt in ("first", "second"):
        S.stream_context_answers(read_request_stream(spark, requests), table, models, scratch, os.path.join(scratch, attempt))
        if attempt == "first":
            table.merge(spark.createDataFrame(FEEDS[1], FEED_SCHEMA))
    got = {r.ngram: r.probability for r in S.context_answers(spark, scratch).collect()}
    model = S.current_model(table, models).where("corpus_id = 1 AND context = 'a b'").collect()
    assert got == {r.ngram: r.probability for r in model} and len(got) == 4
    assert S.context_answers(spark, scratch).count() == 4
