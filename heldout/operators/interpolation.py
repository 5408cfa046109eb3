"""Mixing trigram, bigram and unigram frequencies so that they predict unseen text best.

The frequencies come from half 0 of a split corpus, and the weights are fitted
on half 1.  The table of frequencies stays on the cluster: each round sends a
value, three slopes and six curvatures per corpus to the driver, which moves
the weights.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.functions import lines as L

FREQUENCIES = ("f1", "f2", "f3")


def triple_counts(folded: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Positive occurrences of the first three tokens ``a, b, c`` per half: ``keys + (a, b, c, n, heldout)``."""
    words = L.tokens(F.col("ngram"))
    half = lambda fold: F.sum(F.when(F.col("fold") == fold, F.col("occurrences")).otherwise(F.lit(0).cast("long")))
    return (
        folded.where(F.col("occurrences") > 0)
        .groupBy(*keys, *(F.get(words, i).alias(c) for i, c in enumerate("abc")))
        .agg(half(0).alias("n"), half(1).alias("heldout"))
    )


def heldout_frequencies(triples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """How often half 0 has each combination of frequencies that half 1 asks for.

    ``triples`` is a saved :func:`triple_counts` table.  Every triple of half 1
    gets ``f3 = n(a,b,c) / n(a,b)``, ``f2 = n(b,c) / n(b)`` and
    ``f1 = n(c) / n()``, each 0 without a denominator.  Triples with equal
    frequencies are added up: ``keys + (f1, f2, f3, heldout)``.  Sums are
    aggregated and joined back, so that no task holds all triples of a word.
    """
    seen = triples.where(F.col("n") > 0)
    total = lambda by: seen.groupBy(*keys, *by).agg(F.sum("n").alias("n_" + "".join(by)))
    asked = triples.where(F.col("heldout") > 0)
    for by in (["a", "b"], ["b", "c"], ["b"], ["c"]):
        asked = asked.join(total(by), [*keys, *by], "left")
    size = total([])
    asked = asked.join(size, list(keys), "left") if keys else asked.crossJoin(F.broadcast(size))  # a single row
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))
    named = asked.select(
        *keys, share("n_c", "n_").alias("f1"), share("n_bc", "n_b").alias("f2"), share("n", "n_ab").alias("f3"), "heldout"
    )
    return named.groupBy(*keys, *FREQUENCIES).agg(F.sum("heldout").alias("heldout"))


def _sums(table: DataFrame, keys: Sequence[str], weights: dict[tuple, np.ndarray]) -> dict[tuple, tuple]:
    """Per group: mean log-likelihood in bits, its slope and its curvature at the group's weights."""
    spark = table.sparkSession
    names = ("w1", "w2", "w3")
    rows = [(*group, *map(float, w)) for group, w in weights.items()]
    schema = [*(table.schema[k] for k in keys), *(f"{n} double" for n in names)]
    ddl = ", ".join(c if isinstance(c, str) else f"{c.name} {c.dataType.simpleString()}" for c in schema)
    joined = table.join(F.broadcast(spark.createDataFrame(rows, ddl)), list(keys))  # a row per corpus
    p = sum((F.col(w) * F.col(f) for w, f in zip(names, FREQUENCIES)), F.lit(0.0))
    joined = joined.withColumn("_p", p)
    h = F.col("heldout").cast("double")
    pairs = list(itertools.combinations_with_replacement(FREQUENCIES, 2))
    row = joined.groupBy(*keys).agg(
        F.sum(h).alias("h"),
        F.sum(h * F.log(F.col("_p"))).alias("value"),
        *(F.sum(h * F.col(f) / F.col("_p")).alias(f) for f in FREQUENCIES),
        *(F.sum(h * (F.col(a) / F.col("_p")) * (F.col(b) / F.col("_p"))).alias(a + b) for a, b in pairs),
    )
    out = {}
    for r in row.collect():
        slope = np.array([r[f] for f in FREQUENCIES]) / r["h"]
        curve = np.zeros((3, 3))
        for a, b in pairs:
            i, j = FREQUENCIES.index(a), FREQUENCIES.index(b)
            curve[i, j] = curve[j, i] = -r[a + b] / r["h"]
        out[tuple(r[k] for k in keys)] = (r["value"] / r["h"], slope, curve)
    return out


def best_of_model(weights: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """The weights (at least 0, summing to 1) at which the second-order model of the likelihood is highest."""
    best, best_gain = weights, 0.0
    pull = curve @ weights - slope
    for size in (1, 2, 3):
        for kept in itertools.combinations(range(3), size):
            idx = list(kept)
            system = np.ones((size + 1, size + 1))
            system[:size, :size], system[size, size] = curve[np.ix_(idx, idx)], 0.0
            solution = np.linalg.lstsq(system, np.append(pull[idx], 1.0), rcond=None)[0]
            candidate = np.zeros(3)
            candidate[idx] = solution[:size]
            if candidate.min() < 0 or abs(candidate.sum() - 1) > 1e-9:
                continue
            step = candidate - weights
            gain = slope @ step + step @ curve @ step / 2
            if gain > best_gain:
                best, best_gain = candidate, gain
    return best


def fit_weights(table: DataFrame, keys: Sequence[str], tolerance: float = 1e-5, max_rounds: int = 200) -> dict[tuple, tuple]:
    """The weights of each group of a saved :func:`heldout_frequencies` table, with their cost in bits.

    Only rows with ``f1`` above 0 may be given, so that some mix predicts every
    row.  Each round takes a Newton step towards the best weights and halves it
    where it did not help.  The likelihood is concave, so the largest slope
    bounds what any other weights could gain; a group is done when that is
    below ``tolerance`` bits.
    """
    found = {tuple(r): None for r in table.select(*keys).distinct().collect()}
    weights = {group: np.full(3, 1 / 3) for group in found}
    before: dict[tuple, tuple] = {}
    for _ in range(max_rounds):
        if not weights:
            return found
        for group, (value, slope, curve) in _sums(table, keys, weights).items():
            w = weights[group]
            if group in before and value < before[group][1]:
                weights[group] = (w + before[group][0]) / 2
                continue
            if math.log2(max(slope.max(), 1.0)) <= tolerance:
                found[group] = (w, -value / math.log(2))
                del weights[group]
                continue
            before[group] = (w, value)
            # a trace of the old weights stays, so that no row becomes impossible
            weights[group] = 0.999 * best_of_model(w, slope, curve) + 0.001 * w
    raise RuntimeError(f"no weights within {tolerance} bits of the best after {max_rounds} rounds")


def interpolation_weights(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: ``w1, w2, w3``, ``bits`` per word, ``heldout`` occurrences predicted, and ``unseen`` ones.

    ``unseen`` occurrences end in a word that half 0 does not have; no weights
    predict them.  Groups without any others give no row.  The result has one
    row per group, built from the fitted weights.
    """
    known = F.col("f1") > 0
    fitted = fit_weights(frequencies.where(known), keys)
    some = lambda condition: F.sum(F.when(condition, F.col("heldout")).otherwise(F.lit(0).cast("long")))
    totals = frequencies.groupBy(*keys).agg(some(known).alias("heldout"), some(~known).alias("unseen")).where("heldout > 0")
    rows = [(*group, *map(float, w), float(bits)) for group, (w, bits) in fitted.items()]
    types = ", ".join(f"{k} {frequencies.schema[k].dataType.simpleString()}" for k in keys)
    weights = frequencies.sparkSession.createDataFrame(rows, f"{types}, w1 double, w2 double, w3 double, bits double")
    return totals.join(F.broadcast(weights), list(keys)).select(*keys, "w1", "w2", "w3", "bits", "heldout", "unseen")
