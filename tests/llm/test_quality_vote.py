"""Held-out accuracy of the quality vote, and odd rows."""

from pyspark.sql import functions as F

from heldout.llm.quality_vote import document_quality, fit_quality, keep_good, score_quality


def test_held_out_accuracy(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = document_quality(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 40
    assert sum(r.predicted == r.quality for r in rows) >= 0.93 * len(rows)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame(
        [(i, "good plain words of text" if i % 2 else "## !! ## !! ##", 1) for i in range(40)]
        + [(None, None, 2), (41, "", 2), (42, "x" * 200_000, 2), (1, "good plain words of text", 1)],
        "doc_id long, text string, score int",
    )
    labels = docs.where("doc_id < 40").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scores = score_quality(docs, fit_quality(docs, labels), score_col="s").collect()
    assert len(scores) == 44 and all(0 <= r.s <= 1 for r in scores)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.where("doc_id < 40 AND score = 1").collect()} == set(range(1, 40, 2))
    assert keep_good(docs, labels.limit(0)).count() == 44
    assert keep_good(docs.limit(0), labels).count() == 0
