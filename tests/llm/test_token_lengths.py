"""Context totals against sums over all texts."""

import os

import pytest

from heldout.llm.token_lengths import RANKS_FILE, context_totals, document_token_totals, encoded_lengths, length_histogram, length_quantile


def test_totals_equal_plain_sums(spark):
    lengths = [0, 0, 3, 3, 5, 300, 301, 9000]
    totals = context_totals(length_histogram(spark.createDataFrame([(n,) for n in lengths], "tokens long")))
    for r in totals.collect():
        assert r.kept_tokens == sum(min(n, r.context_limit) for n in lengths)
        assert r.longer_documents == sum(n > r.context_limit for n in lengths)
        assert r.lost_tokens == sum(lengths) - r.kept_tokens
    assert totals.count() == 6 and length_quantile(totals, 0.5) == 3 and length_quantile(totals, 1) == 9000
    assert length_quantile(context_totals(length_histogram(spark.range(0).toDF("tokens"))), 0.5) is None


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_encoded_lengths(spark):
    docs = spark.createDataFrame([(None, 1), ("", 1), ("the the", 1), ("x" * 100_000, 1)], "text string, tokens int").coalesce(1)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    assert [r.tokens for r in encoded_lengths(docs, ranks).collect()][:3] == [0, 0, 2]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_very_long_white_space(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    # the last space goes with the word; a run of other white space has a token for each character
    cases = [(" " * 3_000_000 + "the", 3_000_000), ("the" + " " * 3_000_000, 3_000_001), ("the" + " " * 60_000 + "the" + "\t" * 60_000, 120_001)]
    docs = spark.createDataFrame(cases, "text string, tokens int").coalesce(1)
    assert [r.tokens for r in encoded_lengths(docs, ranks).collect()] == [n for _, n in cases]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_registered_totals(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    totals = document_token_totals(spark, tables).collect()
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    lengths = [r.tokens for r in encoded_lengths(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)).collect()]
    assert len(lengths) == docs.count() and {r.context_limit for r in totals} == set(lengths)
    for r in totals:
        assert r.documents == lengths.count(r.context_limit) and r.kept_tokens == sum(min(n, r.context_limit) for n in lengths)
