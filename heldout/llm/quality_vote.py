"""Text quality by a vote of the nearest labelled texts.

Every text becomes a vector of weighted byte trigrams and of its shape: word
repetition, symbols, capitals and length.  A latent semantic projection, fitted
on a bounded sample of labelled texts, shortens the vectors.  The labelled
vectors are broadcast; every document is compared with all of them in blocks of
exact cosine products, and its nearest neighbours vote with their similarity.

The broadcast is bounded by the sample: ``per_label`` texts for either label,
``dimensions`` numbers each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.shingles import text_bytes, word_hashes
from heldout.sources.tables import read_table

TRIGRAM_CELLS = 2048
BLOCK = 512
SHAPE_WEIGHT = 0.35
SHARES = np.array([0.003, 0.01, 0.03, 0.1, 0.2, 0.4, 0.7])
LENGTHS = np.array([1, 10, 30, 100, 300, 1000, 3000])
LEVELS = len(SHARES) + 1
SHAPES = 5
NO_LABELS = 0.5

_CAPITAL, _SYMBOL = np.zeros(256, bool), np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_SYMBOL[list(b"#*$%&|<>!{}[]^~\\=+@_")] = True


@dataclass(frozen=True)
class QualityModel:
    """Labelled vectors of length one, their labels, and how to make such vectors."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int


def raw_features(data: np.ndarray) -> np.ndarray:
    """Damped trigram counts of a text in UTF-8, followed by one mark per shape measure."""
    out = np.zeros(TRIGRAM_CELLS + SHAPES * LEVELS, np.float32)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        cells = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
        out[:TRIGRAM_CELLS] = np.log1p(np.bincount(cells, minlength=TRIGRAM_CELLS))
    words = word_hashes(data)
    n = max(len(words), 1)
    repeated = np.count_nonzero(words[1:] == words[:-1]) / n
    ordered = np.sort(words)
    known = np.count_nonzero(ordered[1:] == ordered[:-1]) / n
    shares = [repeated, known, np.count_nonzero(_CAPITAL[data]) / max(len(data), 1), np.count_nonzero(_SYMBOL[data]) / n]
    levels = [*np.searchsorted(SHARES, shares, side="right"), np.searchsorted(LENGTHS, len(words), side="right")]
    out[TRIGRAM_CELLS + np.arange(SHAPES) * LEVELS + np.array(levels)] = 1
    return out


def weighted(raw: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Rows of `raw_features` with rare trigrams weighing more and every text alike."""
    out = raw.copy()
    out[:, :TRIGRAM_CELLS] *= rarity
    norms = np.linalg.norm(out[:, :TRIGRAM_CELLS], axis=1, keepdims=True)
    out[:, :TRIGRAM_CELLS] /= np.maximum(norms, 1e-9)
    out[:, TRIGRAM_CELLS:] *= SHAPE_WEIGHT
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum of the id: never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(
    docs: DataFrame, labels: DataFrame, per_label: int = 1000, dimensions: int = 64, neighbours: int = 25
) -> QualityModel | None:
    """Learns from ``docs(doc_id, text)`` with ``labels(doc_id, quality)``; None without labels.

    At most ``per_label`` texts of each label are used, chosen by a hash of
    their ids.  Held-out documents and rows with a null label or id are not.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = [
        usable.where(F.col("quality") == label).groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        for label in (0, 1)
    ]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [raw_features(data).tobytes() for data in text_bytes(batch.column("text"))]
            yield pa.record_batch([batch.column("quality"), pa.array(rows, pa.binary())], names=["quality", "features"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    rows = sample.select("quality", "text").mapInArrow(features, "quality int, features binary").limit(2 * per_label).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["features"], r["quality"]))
    raw = np.stack([np.frombuffer(r["features"], np.float32) for r in rows])
    rarity = np.log((1 + len(raw)) / (1 + np.count_nonzero(raw[:, :TRIGRAM_CELLS], axis=0))).astype(np.float32) + 0.1
    terms = weighted(raw, rarity)
    # subspace iteration towards the leading right singular vectors
    basis = np.random.default_rng(0).standard_normal((terms.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(terms.T @ (terms @ basis))
    _, _, turn = np.linalg.svd(terms @ basis, full_matrices=False)
    projection = (basis @ turn.T[:, :dimensions]).astype(np.float32)
    return QualityModel(rarity, projection, unit(terms @ projection), np.array([r["quality"] for r in rows], np.float32), neighbours)


def vote(model: QualityModel, raw: np.ndarray) -> np.ndarray:
    """The share of label 1 among the nearest labelled texts, weighted by similarity."""
    similarity = unit(weighted(raw, model.rarity) @ model.projection) @ model.vectors.T
    count = min(model.neighbours, similarity.shape[1])
    nearest = np.argpartition(-similarity, count - 1, axis=1)[:, :count]
    weight = np.maximum(np.take_along_axis(similarity, nearest, axis=1), 1e-3) ** 8
    return (weight * model.labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def score_quality(
    docs: DataFrame, model: QualityModel | None, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """``docs`` with a column ``score_col`` from 0 to 1; higher means that label 1 is likelier.

    The score depends on the text alone.  Null counts as an empty text, which
    is judged like the shortest labelled ones.  Without a model every score is
    0.5.  An existing column of that name is replaced.
    """
    kept = [c for c in docs.columns if c != score_col]
    if model is None:
        return docs.select(*kept, F.lit(NO_LABELS).alias(score_col))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(text_bytes(batch.column(text_col)))
            blocks = [np.stack([raw_features(t) for t in texts[i : i + BLOCK]]) for i in range(0, len(texts), BLOCK)]
            scores = np.concatenate([np.empty(0), *(vote(shared.value, block) for block in blocks)])
            # rounding leaves votes a little outside of 0 to 1
            column = pa.array(np.clip(scores, 0, 1).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], column], names=[*kept, score_col])

    schema = docs.select(*kept, F.lit(0.0).alias(score_col)).schema
    return docs.select(*kept).mapInArrow(score, schema)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with their columns."""
    scored = score_quality(docs, fit_quality(docs, labels), score_col="_quality")
    return scored.where(F.col("_quality") >= least).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score and verdict for every document of ``documents``, learnt from ``labels``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
