"""Row numbers within groups, against a brute-force numbering."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from heldout.operators.sorted_rank import row_number_in_group


def brute(rows):
    out = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2] if r[2] is not None else float("inf"), r[1]))
        for i, r in enumerate(members, 1):
            out[r[1]] = i
    return out


def test_matches_brute_force_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        # One group holds about a third of the rows; probabilities tie often; some are missing.
        g = "hot" if i % 3 == 0 else f"g{rng.randint(0, 200)}"
        p = None if i % 97 == 0 else rng.choice([0.1, 0.2, 0.3, rng.random()])
        rows.append((g, f"n{i:05d}", p))
    df = spark.createDataFrame(rows, "context string, ngram string, probability double")
    ranked = row_number_in_group(df, "context", [F.col("probability").desc_nulls_last(), F.col("ngram")], partitions=7)
    got = {r.ngram: r.rank for r in ranked.collect()}
    assert got == brute(rows)


def test_matches_window_on_many_partitions(spark):
    df = spark.range(20000).select(
        (F.col("id") % 5).cast("string").alias("context"),
        F.format_string("n%06d", "id").alias("ngram"),
        (F.col("id") % 13).cast("double").alias("probability"),
    )
    order = [F.col("probability").desc_nulls_last(), F.col("ngram")]
    ours = {r.ngram: r.rank for r in row_number_in_group(df, "context", order, partitions=16).collect()}
    window = df.withColumn("rank", F.row_number().over(Window.partitionBy("context").orderBy(*order)))
    assert ours == {r.ngram: r.rank for r in window.collect()}


def test_numbers_survive_merged_partitions_and_unions(spark):
    df = spark.range(5000).select((F.col("id") % 3).cast("string").alias("context"), F.format_string("n%05d", "id").alias("ngram"))
    ranked = row_number_in_group(df, "context", [F.col("ngram")], partitions=32)
    want = sorted(map(tuple, ranked.collect()))
    assert sorted(map(tuple, ranked.coalesce(1).collect())) == want
    assert sorted(map(tuple, spark.createDataFrame([], ranked.schema).union(ranked).collect())) == want
    assert [r[2] for r in want if r[0] == "0"] == list(range(1, 1668))


def test_empty_input(spark):
    df = spark.createDataFrame([], "context string, ngram string, probability double")
    assert row_number_in_group(df, "context", [F.col("ngram")]).collect() == []
