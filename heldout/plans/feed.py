"""Corpus lines delivered on an at-least-once feed, merged into saved counts.

The counts table is kept in parts (:mod:`heldout.sources.parts`).  A merge adds
a part with the counts and the ids of the messages that are new, so its cost
follows what arrives; reading adds the parts up.  Applying the same messages
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.operators.counts import fold_counts
from heldout.operators.records import assign_folds, parse_records
from heldout.sources.parts import Part, Parts

COUNT_COLUMNS = ("ngram", "r0", "r1", "n_records")


def one_delivery(feed: DataFrame) -> DataFrame:
    """The earliest delivery (by ``received_at``) of every message id."""
    cols = [c for c in feed.columns if c != "feed_id"]
    first = F.min_by(F.struct(*cols), F.col("received_at")).alias("d")
    return feed.groupBy("feed_id").agg(first).select("feed_id", *(F.col(f"d.{c}").alias(c) for c in cols))


def feed_records(feed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Kept records of feed lines, parsed exactly like corpus lines."""
    return parse_records(feed, "line", carry)


def add_up(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per n-gram and group from several partial counts."""
    return counts.groupBy(*keys, "ngram").agg(*(F.sum(c).alias(c) for c in COUNT_COLUMNS[1:]))


# The level of the part that a table starts with; feed messages are merged among themselves.
BASE_LEVEL = 50


class CountsTable:
    """A per-trigram counts table that feed messages are merged into."""

    def __init__(self, spark: SparkSession, root: str, seed: int = 42, keys: tuple[str, ...] = ()):
        self.spark = spark
        self.parts = Parts(spark, root)
        self.seed = seed
        self.keys = tuple(keys)

    def version(self) -> str:
        """Names the current counts; merging parts does not change it."""
        return f"v-{self.parts.last():09d}"

    def counts(self) -> DataFrame:
        live = self.parts.live()
        if not live:
            raise RuntimeError(f"no counts table at {self.parts.root}")
        counts = self.parts.read("counts", live).select(*self.keys, *COUNT_COLUMNS)
        return counts if len(live) == 1 else add_up(counts, self.keys)

    def applied_ids(self) -> DataFrame:
        return self.parts.read("applied").select("feed_id")

    def create(self, counts: DataFrame) -> None:
        """Writes the base counts as the first part."""
        if self.parts.last():
            raise RuntimeError(f"a counts table already exists at {self.parts.root}")
        no_ids = self.spark.createDataFrame([], "feed_id long")
        self.parts.add({"counts": counts.select(*self.keys, *COUNT_COLUMNS), "applied": no_ids}, level=BASE_LEVEL)

    def merge(self, feed: DataFrame) -> bool:
        """Adds the records of messages not applied before; returns False when there were none."""
        delivered = one_delivery(feed.select("feed_id", *self.keys, "line", "received_at"))
        # only ids are compared, and only those delivered are looked for
        known = self.applied_ids().join(delivered.select("feed_id"), "feed_id", "left_semi")
        # kept while the part is written: its counts and its ids both come from these messages
        fresh = delivered.join(known, "feed_id", "left_anti").select("feed_id", *self.keys, "line").persist()
        try:
            if fresh.isEmpty():
                return False
            delta = fold_counts(assign_folds(feed_records(fresh, self.keys), self.seed), self.keys)
            self.parts.add({"counts": delta, "applied": fresh.select("feed_id")})
        finally:
            fresh.unpersist()
        self.parts.merge_small(self._merged)
        return True

    def _merged(self, parts: list[Part]) -> dict[str, DataFrame]:
        counts = self.parts.read("counts", parts)
        return {"counts": add_up(counts, self.keys), "applied": self.parts.read("applied", parts).select("feed_id")}
