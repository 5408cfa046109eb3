"""Token totals for every context limit from one exact histogram of text lengths.

Every text is encoded once.  Counting the texts per encoded length gives a
table whose size depends on the longest text, not on the corpus.  Sums over
its upper end then answer how many tokens there are, how long a share of the
texts is, and how many tokens remain when texts are cut at any limit.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.llm.byte_pairs import ranks_of_lines, text_encoder
from heldout.sources.tables import new_run_dir, read_table, save_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
RANGE = 256


def encoded_lengths(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``tokens`` for every row of ``docs``; a null or empty text has none.

    ``ranks_path`` names a byte-pair rank file that the driver can read; its
    content, about a megabyte, is broadcast.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = text_encoder(ranks_of_lines(ranks.value))
        for batch in batches:
            lengths = [len(encode_text(text or "")) for text in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(lengths, pa.int64())], names=["tokens"])

    return docs.select(text_col).mapInArrow(encode, "tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``tokens, documents``: how many rows of ``lengths(tokens)`` have each length."""
    return lengths.groupBy("tokens").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What every length of a saved ``histogram`` means as a context limit.

    Returns per length ``context_limit``: the ``documents`` of that length,
    ``longer_documents``, ``kept_tokens`` when longer texts are cut at the
    limit, ``lost_tokens``, and ``share``, the part of all documents that fits.
    Between two lengths the kept tokens grow by one per longer document.

    Sums go over ranges of lengths first and within a range afterwards.
    """
    table = histogram.withColumn("range", F.floor(F.col("tokens") / RANGE))
    weight = F.col("tokens") * F.col("documents")
    ranges = table.groupBy("range").agg(F.sum("documents").alias("d"), F.sum(weight).alias("t"))
    above = Window.orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "range", F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d_above"), F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above")
    )
    total = table.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum(weight), F.lit(0))).first()
    within = Window.partitionBy("range").orderBy(F.col("tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("d_above") + F.coalesce(F.sum("documents").over(within), F.lit(0))
    tokens_longer = F.col("t_above") + F.coalesce(F.sum(weight).over(within), F.lit(0))
    lost = F.col("tokens_longer") - F.col("tokens") * F.col("longer")
    return (
        table.join(ranges, "range").withColumns({"longer": longer, "tokens_longer": tokens_longer})
        .select(
            F.col("tokens").alias("context_limit"), "documents", F.col("longer").alias("longer_documents"),
            (F.lit(total[1]) - lost).alias("kept_tokens"), lost.alias("lost_tokens"),
            (1 - F.col("longer") / F.lit(total[0])).alias("share"),
        )
    )


def length_quantile(totals: DataFrame, share: float) -> int | None:
    """The smallest limit that at least ``share`` of the documents fit in; None without documents."""
    return totals.where(F.col("share") >= share).agg(F.min("context_limit")).first()[0]


def document_token_totals(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals of ``documents`` for every context limit.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    histogram = length_histogram(encoded_lengths(read_table(spark, tables_dir, "documents"), ranks))
    return context_totals(save_table(histogram, f"{new_run_dir(spark, 'token-lengths')}/histogram"))
