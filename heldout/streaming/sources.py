"""Streaming sources: feed messages and corpus shard files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = "feed_id long, corpus_id long, line string, emitted_at timestamp, received_at timestamp"
REQUEST_SCHEMA = "query_id long, corpus_id long, context string, top_k int, asked_at timestamp"


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Feed messages from Parquet files landing under ``path``; all new files are one batch unless limited."""
    return _landing_stream(spark, FEED_SCHEMA, files_per_batch).parquet(path)


def read_request_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Next-word requests from Parquet files landing under ``path``, in batches like the feed."""
    return _landing_stream(spark, REQUEST_SCHEMA, files_per_batch).parquet(path)


def _landing_stream(spark: SparkSession, schema: str, files_per_batch: int | None):
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader


def read_shard_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the text shard files landing anywhere under ``path`` (``value`` column).

    Lines end only at ``\\n``, so a carriage return stays in its line.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)
