"""Interpolated Kneser-Ney smoothing: probabilities also for word sequences that never occurred.

A triple's probability mixes its own discounted frequency with that of its last
two words, and that one with how many different words the last one follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.functions import lines as L
from heldout.sources.tables import save_table

DISCOUNT = 0.75
# What ARPA files write for the logarithm of 0.
NO_CHANCE = -99.0


def word_triples(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Positive occurrences of the first three tokens ``a, b, c``, none of them empty: ``keys + (a, b, c, n)``."""
    words = L.tokens(F.col("ngram"))
    named = records.where(F.col("occurrences") > 0).select(*keys, *(F.get(words, i).alias(c) for i, c in enumerate("abc")), "occurrences")
    return named.where("a <> '' AND b <> '' AND c <> ''").groupBy(*keys, "a", "b", "c").agg(F.sum("occurrences").alias("n"))


def _pairs(triples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every adjacent pair ``x, y`` with its occurrences and followers as a context, and the words before it.

    ``n`` and ``followers`` are null for a pair that starts no triple, and
    ``before`` is null for one that ends none.
    """
    starts = triples.groupBy(*keys, F.col("a").alias("x"), F.col("b").alias("y")).agg(F.sum("n").alias("n"), F.count("*").alias("followers"))
    ends = triples.groupBy(*keys, F.col("b").alias("x"), F.col("c").alias("y")).agg(F.count("*").alias("before"))
    return starts.join(ends, [*keys, "x", "y"], "full")


def _words(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every token ``w``: its ending pairs as first word (``ways`` in all, ``followers`` distinct) and as last (``ended``)."""
    ending = F.col("before").isNotNull().cast("long")
    none = F.lit(0).cast("long")
    roles = F.array(
        F.struct(F.col("x").alias("w"), F.coalesce("before", none).alias("ways"), ending.alias("followers"), none.alias("ended")),
        F.struct(F.col("y").alias("w"), none.alias("ways"), none.alias("followers"), ending.alias("ended")),
    )
    rows = pairs.select(*keys, F.inline(roles))
    return rows.groupBy(*keys, "w").agg(*(F.sum(c).alias(c) for c in ("ways", "followers", "ended")))


def _left_over(followers: str, total: str) -> Column:
    """The share that discounting leaves to shorter sequences; 1 for a context that was never continued."""
    return F.when(F.col(total) > 0, DISCOUNT * F.col(followers) / F.col(total)).otherwise(1.0)


def smoothed_model(triples: DataFrame, keys: Sequence[str], run_dir: str) -> DataFrame:
    """The model of a saved `word_triples` table: ``keys + (size, ngram, probability, backoff)``.

    One row per distinct triple, adjacent pair and token.  ``probability`` is
    the last token's after those before it.  A longer sequence that has no row
    has the probability of its last words times the ``backoff`` of its first
    ones.  Pairs and tokens are saved under ``run_dir``.

    All totals are aggregated and joined back, so that a frequent word's
    sequences are never gathered in one task.
    """
    keys = list(keys)
    pairs = save_table(_pairs(triples, keys), f"{run_dir}/pair-counts")
    words = _words(pairs, keys)
    words = save_table(words.withColumn("backoff", _left_over("followers", "ways")), f"{run_dir}/word-counts")
    ended = words.groupBy(*keys).agg(F.sum("ended").alias("all_ended"))
    # one row per group of keys
    words = words.join(F.broadcast(ended), keys) if keys else words.crossJoin(F.broadcast(ended))
    words = words.withColumn("p", F.col("ended") / F.col("all_ended"))

    first = words.select(*keys, F.col("w").alias("x"), "ways", F.col("backoff").alias("rest"))
    last = words.select(*keys, F.col("w").alias("y"), F.col("p").alias("p_last"))
    own = F.greatest(F.coalesce("before", F.lit(0)) - DISCOUNT, F.lit(0.0))
    p = F.when(F.col("ways") > 0, own / F.col("ways")).otherwise(0.0) + F.col("rest") * F.col("p_last")
    pairs = pairs.join(first, [*keys, "x"]).join(last, [*keys, "y"])
    pairs = pairs.select(*keys, "x", "y", "n", p.alias("p"), _left_over("followers", "n").alias("backoff"))
    pairs = save_table(pairs, f"{run_dir}/pairs")

    context = pairs.select(*keys, F.col("x").alias("a"), F.col("y").alias("b"), F.col("n").alias("total"), "backoff")
    ending = pairs.select(*keys, F.col("x").alias("b"), F.col("y").alias("c"), F.col("p").alias("p_last"))
    joined = triples.join(context, [*keys, "a", "b"]).join(ending, [*keys, "b", "c"])
    p = (F.col("n") - DISCOUNT) / F.col("total") + F.col("backoff") * F.col("p_last")

    def rows(table: DataFrame, tokens: list[str], p: Column, backoff: Column) -> DataFrame:
        ngram = F.concat_ws(L.SPACE, *tokens).alias("ngram")
        return table.select(*keys, F.lit(len(tokens)).alias("size"), ngram, p.alias("probability"), backoff.alias("backoff"))

    triple_rows = rows(joined, ["a", "b", "c"], p, F.lit(None).cast("double"))
    pair_rows = rows(pairs, ["x", "y"], F.col("p"), F.col("backoff"))
    return triple_rows.unionByName(pair_rows).unionByName(rows(words, ["w"], F.col("p"), F.col("backoff")))


def arpa_lines(model: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The lines of an ARPA file per group: ``keys + (section, place, ngram, line)``, to be sorted by these."""
    log = lambda p: F.format_string("%.7f", F.when(p > 0, F.log10(p)).otherwise(NO_CHANCE))
    line = F.concat_ws("\t", log(F.col("probability")), "ngram", F.when(F.col("size") < 3, log(F.col("backoff"))))
    body = model.select(*keys, F.col("size").alias("section"), F.lit(1).alias("place"), "ngram", line.alias("line"))
    sizes = (1, 2, 3)
    counts = model.groupBy(*keys).agg(*(F.count_if(F.col("size") == s).alias(f"n{s}") for s in sizes))
    frame = [(0, 0, F.lit("\\data\\")), *((0, s, F.format_string(f"ngram {s}=%d", f"n{s}")) for s in sizes), (0, 4, F.lit(""))]
    for s in sizes:
        frame += [(s, 0, F.lit(f"\\{s}-grams:")), (s, 2, F.lit(""))]
    frame.append((4, 0, F.lit("\\end\\")))
    structs = [F.struct(F.lit(a).alias("section"), F.lit(b).alias("place"), F.lit("").alias("ngram"), c.alias("line")) for a, b, c in frame]
    return body.unionByName(counts.select(*keys, F.inline(F.array(*structs))))
