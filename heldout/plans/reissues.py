"""Counts of a corpus whose shard files may be issued again under their old names.

The counts are kept per shard, in parts.  An update lists the files, counts
only those that are new or whose length or time has changed, and adds them as a
part.  Of every shard only the newest part is read, so replaced lines leave the
counts, and those of a removed file do too.  Nothing else is counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.folds import DEFAULT_SEED
from heldout.operators.counts import fold_counts
from heldout.operators.records import assign_folds, parse_records
from heldout.plans.feed import COUNT_COLUMNS, add_up
from heldout.sources.parts import PART, Part, Parts
from heldout.sources.text import list_files, read_text_lines

STATUS = ("length", "modified")


class ShardCounts:
    """Half counts per shard file of a folder of text shards."""

    def __init__(self, spark: SparkSession, root: str, seed: int = DEFAULT_SEED):
        self.spark = spark
        self.parts = Parts(spark, root)
        self.seed = seed

    def update(self, corpus_dir: str) -> list[str]:
        """Brings the counts up to date with ``corpus_dir``; returns the paths that had changed.

        A file is unchanged if its path, length and modification time are.  The
        changed paths reach the driver, as Spark's reader needs them there; a
        removed or emptied file is noted without a length.
        """
        files = list_files(self.spark, corpus_dir)
        known = self._newest()
        if known is not None:
            was = known.where("length IS NOT NULL").select("shard", *(F.col(c).alias(f"old_{c}") for c in STATUS))
            files = files.join(was, "shard", "full")
            same = F.lit(True)
            for c in STATUS:
                same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
            files = files.where(~same).select("shard", "path", *STATUS)
        changed = files.collect()
        if not changed:
            return []
        present = [r["path"] for r in changed if r["length"] is not None]
        lines = read_text_lines(self.spark, *present).select("value", F.col("_metadata.file_path").alias("shard")) if present else None
        if lines is None:
            counts = self.spark.createDataFrame([], "shard string, ngram string, r0 long, r1 long, n_records long")
        else:
            counts = fold_counts(assign_folds(parse_records(lines, "value", ("shard",)), self.seed), ("shard",))
        noted = self.spark.createDataFrame(changed, files.schema).select("shard", *STATUS)
        self.parts.add({"counts": counts, "files": noted.coalesce(1)})
        self.parts.merge_small(self._merged)
        return sorted(r["shard"] for r in changed)

    def _newest(self, parts: list[Part] | None = None) -> DataFrame | None:
        """The newest status of every shard ever seen, and the part that has it."""
        files = self.parts.read("files", parts)
        if files is None:
            return None
        newest = F.max_by(F.struct(*STATUS), PART).alias("status")
        return files.groupBy("shard").agg(newest, F.max(PART).alias(PART)).select("shard", PART, *(f"status.{c}" for c in STATUS))

    def _valid(self, parts: list[Part] | None = None) -> DataFrame:
        """The counts per shard that no later part replaces."""
        return self.parts.read("counts", parts).join(self._newest(parts), ["shard", PART], "left_semi")

    def _merged(self, parts: list[Part]) -> dict[str, DataFrame]:
        return {"counts": self._valid(parts).drop(PART), "files": self._newest(parts).select("shard", *STATUS)}

    def counts(self) -> DataFrame:
        """Half counts per trigram of the corpus as of the last update."""
        return add_up(self._valid().select(*COUNT_COLUMNS))
