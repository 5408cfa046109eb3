"""Corpora stored as Hadoop SequenceFiles of (long key, text line) records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LONG_WRITABLE = "org.apache.hadoop.io.LongWritable"
TEXT = "org.apache.hadoop.io.Text"


def read_sequence_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """The text values of the SequenceFiles at ``path`` as a ``value`` column; keys are dropped.

    Block- and record-compressed files are read through Hadoop's codecs.
    Every record gives a row, so a file loaded twice gives its rows twice.
    Values pass through Python workers on their way into the DataFrame, so a
    large corpus is best converted once with :func:`convert_sequence_lines`
    and read as Parquet afterwards.
    """
    pairs = spark.sparkContext.sequenceFile(path, LONG_WRITABLE, TEXT, minSplits=min_partitions)
    return spark.createDataFrame(pairs.map(lambda kv: (kv[1],)), "value string")


def convert_sequence_lines(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Reads the SequenceFile corpus once, saves its lines as Parquet and returns that table."""
    read_sequence_lines(spark, path).write.mode("errorifexists").parquet(table_path)
    return spark.read.parquet(table_path)
