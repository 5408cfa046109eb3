"""Dating changes in language: the year from which a phrase's share of the corpus differs most from before."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cells of the table of phrases and years that a task works on at a time.
CELLS = 1 << 20


def yearly_counts(records: DataFrame, spans: DataFrame) -> DataFrame:
    """Positive occurrences per phrase and year: ``corpus_id, ngram, year, n``.

    Units that are no year of one to four digits, or lie outside their corpus's
    ``first_year`` to ``last_year`` in ``spans``, are left out.
    """
    year = F.when(F.regexp_like("unit", F.lit(r"\A[0-9]{1,4}\z")), F.col("unit").try_cast("int"))
    dated = records.where(F.col("occurrences") > 0).select("corpus_id", "ngram", year.alias("year"), "occurrences")
    counts = dated.groupBy("corpus_id", "ngram", "year").agg(F.sum("occurrences").alias("n"))
    return counts.join(spans, "corpus_id").where("year BETWEEN first_year AND last_year").select("corpus_id", "ngram", "year", "n")


def clearest_split(counts: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per row of ``counts`` (phrases by years): the split's place, both shares and the log-likelihood ratio."""
    before, size = np.cumsum(counts, axis=1)[:, :-1], counts.sum(axis=1, keepdims=True)
    t1, t = np.cumsum(totals)[:-1], totals.sum()
    after, t2 = size - before, t - t1
    term = lambda k, part: k * np.log(np.where(k > 0, k / size * (t / part), 1.0))
    score = 2 * (term(before, t1) + term(after, t2))
    best = score.max(axis=1, keepdims=True)
    place = np.argmax(score >= best - 1e-9 * np.abs(best), axis=1)  # the earliest of equals
    row = np.arange(len(counts))
    return place + 1, before[row, place] / t1[place], after[row, place] / t2[place], score[row, place]


def usage_shifts(counts: DataFrame) -> DataFrame:
    """``corpus_id, ngram, shift_year, share_before, share_after, score`` of a saved `yearly_counts` table.

    The yearly totals are collected: at most 10,000 years per corpus.  A
    phrase has no more years than that either, however often it occurs.
    """
    totals: dict[int, dict[int, float]] = {}
    for r in counts.groupBy("corpus_id", "year").agg(F.sum("n").alias("n")).orderBy("year").collect():
        totals.setdefault(r["corpus_id"], {})[r["year"]] = float(r["n"])

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for corpus, group in batch.groupby("corpus_id"):
                years = np.array(list(totals[corpus]))
                if len(years) < 2:
                    continue
                rows = max(CELLS // len(years), 1)
                for part in (group.iloc[i : i + rows] for i in range(0, len(group), rows)):
                    table = np.zeros((len(part), len(years)))
                    row = np.repeat(np.arange(len(part)), part["years"].map(len))
                    table[row, np.searchsorted(years, np.concatenate(part["years"].to_list()))] = np.concatenate(part["counts"].to_list())
                    place, share_before, share_after, score = clearest_split(table, np.array(list(totals[corpus].values())))
                    yield pd.DataFrame({
                        "corpus_id": corpus, "ngram": part["ngram"].to_numpy(), "shift_year": years[place],
                        "share_before": share_before, "share_after": share_after, "score": score,
                    })

    phrases = counts.groupBy("corpus_id", "ngram").agg(F.collect_list(F.struct("year", "n")).alias("by_year"))
    phrases = phrases.select("corpus_id", "ngram", F.col("by_year.year").alias("years"), F.col("by_year.n").alias("counts"))
    return phrases.mapInPandas(shifts, "corpus_id long, ngram string, shift_year int, share_before double, share_after double, score double")
