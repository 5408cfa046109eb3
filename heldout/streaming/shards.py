"""Half counts kept current while corpus shard files land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heldout.functions.folds import DEFAULT_SEED
from heldout.streaming.feed import add_batch_counts


def stream_shard_counts(lines: DataFrame, out_dir: str, checkpoint_dir: str, seed: int = DEFAULT_SEED) -> None:
    """Counts the trigrams of every new shard file per half, until caught up.

    The file source records which files it has read in the checkpoint, so a
    shard is counted once even when the job stops while reading it.  Read the
    counts with :func:`heldout.streaming.feed.current_counts`.  A malformed
    count in a kept line fails the stream.
    """
    add_batch_counts(lines, "value", out_dir, checkpoint_dir, seed)
