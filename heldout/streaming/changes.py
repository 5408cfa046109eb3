"""Writing what each micro-batch of a stream gives, and running a stream until it is caught up."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_changes(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def run_available(writer) -> None:
    """Starts a stream writer that processes everything available now, then waits for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
