"""Streaming jobs over the at-least-once feed of corpus lines.

Every job reads the feed with Structured Streaming, keeps its progress in a
checkpoint folder and can be stopped and started again without losing or
double-counting a message:

* ``stream_first_deliveries``: the earliest delivery of every message,
  written once (streaming state remembers every message, however late a
  redelivery comes); the jobs below read this deduplicated stream.
* ``stream_fold_counts``: per-trigram half counts, each message counted at
  its first delivery.
* ``stream_late_rows``: messages without an event time or whose first
  delivery came too late, set aside for review.
* ``stream_hourly_records``: kept records per corpus and hour of counting,
  each hour written once, when arrivals are so late that no message of it
  can still count.
* ``stream_model_refresh``: the model rebuilt from all counts after each
  batch of arrivals.
* ``stream_context_answers``: next-word requests answered as they arrive,
  against per-corpus models refreshed by the feed.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.folds import DEFAULT_SEED
from heldout.operators.counts import fold_counts
from heldout.operators.model import deleted_estimate, sort_model, split_context
from heldout.operators.records import assign_folds, parse_records
from heldout.plans.feed import CountsTable, add_up
from heldout.plans.train import DEFAULT, statistics_from_counts
from heldout.sources import files
from heldout.sources.parts import Parts
from heldout.sources.tables import save_table
from heldout.sources.text import write_model_text
from heldout.streaming.changes import append_changes, run_available
from heldout.streaming.sources import FEED_SCHEMA

# --- first deliveries ----------------------------------------------------------------


def stream_first_deliveries(feed: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Writes the earliest delivery of every message once, to ``out_dir/first``.

    The state keeps each message's earliest delivery and the times of the first
    and last batch that brought it.  A message is written by the batch after
    which the two are equal, which is the first; a redelivery is dropped
    however late it comes.  Copies are reduced before they are shuffled.

    A batch appears in ``first`` as a whole, and a batch replayed after a stop
    finds itself there, so downstream streams read every message exactly once
    (:func:`read_first_deliveries`).
    """
    spark = feed.sparkSession
    values = [c for c in feed.columns if c != "feed_id"]
    firsts = (
        feed.withColumn("batch_time", F.current_timestamp())
        .groupBy("feed_id")
        .agg(
            F.min_by(F.struct(*values), "received_at").alias("first"),
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
        .where("first_batch = last_batch")
        .select("feed_id", *(F.col(f"first.{c}").alias(c) for c in values))
    )
    files.make_dir(spark, f"{out_dir}/first")

    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch is computed in full too, as its state must be saved.
        written, target = f"{out_dir}/first-attempts/{batch_id}-{uuid.uuid4().hex[:12]}", f"{out_dir}/first/batch={batch_id}"
        batch.write.parquet(written)
        if not files.exists(spark, target):
            files.rename(spark, written, target)

    run_available(firsts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir))


def read_first_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The first-delivery table as a stream."""
    return spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{out_dir}/first")


# --- half counts ---------------------------------------------------------------------


def add_batch_counts(lines: DataFrame, line_col: str, out_dir: str, checkpoint_dir: str, seed: int = DEFAULT_SEED) -> None:
    """Adds each batch's half counts as a part of the table under ``out_dir/counts``, until caught up.

    The stream keeps no state: a trigram's counts are added up when they are
    read.  A batch replayed after a stop finds its number taken and adds nothing.
    """
    parts = Parts(lines.sparkSession, f"{out_dir}/counts")
    merged = lambda some: {"counts": add_up(parts.read("counts", some))}

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = fold_counts(assign_folds(parse_records(batch, line_col), seed))
        if parts.add({"counts": counts}, batch_id + 1):
            parts.merge_small(merged)

    run_available(lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir))


def stream_fold_counts(firsts: DataFrame, out_dir: str, checkpoint_dir: str, seed: int = DEFAULT_SEED) -> None:
    """Keeps per-trigram half counts current while first deliveries arrive, until caught up.

    ``firsts`` is the stream of :func:`read_first_deliveries`, so each
    message counts once, at its first delivery.
    """
    add_batch_counts(firsts, "line", out_dir, checkpoint_dir, seed)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts as of the last completed batch; no rows before the first one."""
    counts = Parts(spark, f"{out_dir}/counts").read("counts")
    if counts is None:
        return spark.createDataFrame([], "ngram string, r0 long, r1 long, n_records long")
    return add_up(counts)


# --- late and untimed messages -------------------------------------------------------


def late_reason(emitted_at, received_at, max_delay_hours: int):
    limit = emitted_at + F.make_interval(hours=F.lit(max_delay_hours))
    return F.when(emitted_at.isNull(), F.lit("no_event_time")).when(received_at > limit, F.lit("late"))


def stream_late_rows(firsts: DataFrame, out_dir: str, checkpoint_dir: str, max_delay_hours: int = 6) -> None:
    """Writes messages with no event time, or whose first delivery came too late, to a side table.

    ``firsts`` is the first-delivery stream, so no state is needed here; the
    file sink writes each message once.
    """
    reason = late_reason(F.col("emitted_at"), F.col("received_at"), max_delay_hours)
    late = firsts.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "feed_id", "corpus_id", "emitted_at", F.col("received_at").alias("first_received_at"), "reason"
    )
    writer = (
        late.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/late")
        .option("checkpointLocation", checkpoint_dir)
    )
    run_available(writer)


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The side table: one row per message left out of the hourly counts."""
    path = f"{out_dir}/late"
    if not files.exists(spark, path):
        return spark.createDataFrame([], "feed_id long, corpus_id long, emitted_at timestamp, first_received_at timestamp, reason string")
    return spark.read.parquet(path)


# --- hourly records ------------------------------------------------------------------


def _hourly(on_time: DataFrame) -> DataFrame:
    records = parse_records(on_time, "line", carry=("corpus_id", "emitted_at"))
    return (
        records.groupBy("corpus_id", F.window("emitted_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum("occurrences").alias("occurrences"))
        .select("corpus_id", F.col("window.start").alias("hour"), "records", "occurrences")
    )


def _on_time(feed: DataFrame, max_delay_hours: int) -> DataFrame:
    return feed.where(late_reason(F.col("emitted_at"), F.col("received_at"), max_delay_hours).isNull())


def stream_hourly_records(firsts: DataFrame, out_dir: str, checkpoint_dir: str, max_delay_hours: int = 6):
    """Counts kept records per corpus and hour of ``emitted_at``, writing each hour once.

    ``firsts`` is the first-delivery stream; a message counts only when its
    first delivery came at most ``max_delay_hours`` after its event time.
    Arrival times are the clock: once one lies ``max_delay_hours`` past the end
    of an hour, nothing of that hour can still count, and it is written.  A
    message dated ahead of its arrival therefore closes nothing early.

    Every batch keeps its own partial sums in a folder of its own, so a batch
    replayed after a stop counts once.  :func:`close_hourly_records` writes the
    hours that are open when the feed ends.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = _hourly(_on_time(batch, max_delay_hours))
        part.write.mode("overwrite").parquet(f"{out_dir}/hour-parts/batch={batch_id}")
        clock = batch.agg(F.max("received_at")).first()[0]
        if clock is not None:
            _write_closed_hours(batch.sparkSession, out_dir, batch_id, F.lit(clock) - F.make_interval(hours=F.lit(max_delay_hours + 1)))

    return run_available(firsts.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir))


def _write_closed_hours(spark: SparkSession, out_dir: str, batch_id: int, last_hour) -> None:
    """Writes the hours starting at or before ``last_hour`` that no other batch has written."""
    due = spark.read.parquet(f"{out_dir}/hour-parts").where(F.col("hour") <= last_hour)
    due = due.groupBy("corpus_id", "hour").agg(F.sum("records").alias("records"), F.sum("occurrences").alias("occurrences"))
    if files.exists(spark, f"{out_dir}/hours"):
        written = spark.read.parquet(f"{out_dir}/hours").where(F.col("batch") != batch_id)
        due = due.join(written.select("corpus_id", "hour"), ["corpus_id", "hour"], "left_anti")
    due.write.mode("overwrite").parquet(f"{out_dir}/hours/batch={batch_id}")


def close_hourly_records(spark: SparkSession, out_dir: str) -> None:
    """Writes the hours still open when a bounded feed has ended; closing twice changes nothing."""
    if files.exists(spark, f"{out_dir}/hour-parts"):
        _write_closed_hours(spark, out_dir, -1, F.lit("9999-12-31").cast("timestamp"))


def hourly_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """All hours written so far, by the stream and by closing."""
    if not files.exists(spark, f"{out_dir}/hours"):
        return spark.createDataFrame([], "corpus_id long, hour timestamp, records long, occurrences long")
    return spark.read.parquet(f"{out_dir}/hours").drop("batch")


# --- model refresh -------------------------------------------------------------------


def _latest_committed(spark: SparkSession, folder: str) -> str | None:
    attempts = [a for a in files.list_children(spark, folder) if files.is_complete(spark, f"{folder}/{a}/done")]
    return f"{folder}/{attempts[-1]}" if attempts else None


def refresh_model(table: CountsTable, out_dir: str, write_text: bool = True) -> str:
    """Builds the model of the table's current counts unless it exists; returns its folder.

    Buckets and N are recomputed from all counts, so every probability can
    change.  The model of a counts version is written once; an attempt cut
    short is ignored and redone in a new folder.
    """
    spark = table.spark
    folder = f"{out_dir}/models/{table.version()}"
    done = _latest_committed(spark, folder)
    if done is not None:
        return done
    attempt = f"{folder}/{uuid.uuid4().hex[:12]}"
    # Added up once for the buckets and the model.  The table can be large, so it waits on disk, not in memory.
    counts = table.counts().persist(StorageLevel.DISK_ONLY)
    try:
        stats = statistics_from_counts(counts, attempt, table.keys)
        model = save_table(split_context(deleted_estimate(stats, keys=table.keys)), f"{attempt}/model")
    finally:
        counts.unpersist()
    if write_text:
        write_model_text(sort_model(model.drop("context", "word"), table.keys), f"{attempt}/text", table.keys)
    spark.createDataFrame([], "done string").write.parquet(f"{attempt}/done")
    return attempt


def stream_model_refresh(feed: DataFrame, table: CountsTable, out_dir: str, checkpoint_dir: str) -> None:
    """Merges each batch of arrivals into ``table`` and rewrites the model from all counts.

    The table remembers applied message ids, so a redelivered message or a
    batch replayed after a restart changes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)
        refresh_model(table, out_dir)

    run_available(feed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir))


def current_model(table: CountsTable, out_dir: str) -> DataFrame:
    """The model of the table's current counts (keys, ngram, probability, context, word)."""
    folder = refresh_model(table, out_dir)
    return table.spark.read.parquet(f"{folder}/model")


# --- answering requests --------------------------------------------------------------


def stream_context_answers(requests: DataFrame, table: CountsTable, models_dir: str, out_dir: str, checkpoint_dir: str) -> None:
    """Answers each batch of requests against the latest per-corpus model.

    ``table`` holds per-corpus counts kept current by the feed (see
    :func:`stream_model_refresh`); answers go to ``out_dir/answers`` with the
    batch id and the attempt.  A replayed batch may meet a newer model;
    :func:`context_answers` then takes all answers to a request from the later
    attempt, so they never mix two models.
    """
    from heldout.plans.jobs import answer_requests

    def handle(batch: DataFrame, batch_id: int) -> None:
        model = current_model(table, models_dir)
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        answers = answer_requests(model, batch, f"{out_dir}/work/{batch_id:09d}-{attempt}")
        answers = answers.withColumn("attempt", F.lit(attempt))
        append_changes(f"{out_dir}/answers")(answers, batch_id)

    run_available(requests.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir))


def context_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every request's answers, all from the last attempt that answered it."""
    path = f"{out_dir}/answers"
    if not files.exists(spark, path):
        return spark.createDataFrame([], "query_id long, rank int, word string, ngram string, probability double")
    answers = spark.read.parquet(path).withColumn("given", F.struct("batch_id", "attempt"))
    last = answers.groupBy("query_id").agg(F.max("given").alias("given"))
    return answers.join(last, ["query_id", "given"]).select("query_id", "rank", "word", "ngram", "probability").distinct()
