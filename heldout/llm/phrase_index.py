"""Benchmark decontamination with a positional inverted index of the training texts.

Terms are runs of letters, digits and non-ASCII characters; A-Z are lower-cased.
For every window of a benchmark item the index needs only the postings of its
rarest term, where rarity is counted over all training texts.  A posting holds
the term's position and the terms around it, which is the part of the other
terms' lists that an offset-adjusted intersection reads.  Intersecting is then
one comparison per posting and item position, without a join per term.

Everything is DataFrame code.  Only the benchmark's terms are broadcast, in
parts of a checked size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.sizes import broadcast_slices
from heldout.sources.tables import new_run_dir, read_table, save_table

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_terms(text: Column) -> Column:
    """The terms of a text in order, not yet lower-cased; a null text has none."""
    return F.coalesce(F.array_remove(F.split(text, SEPARATORS), ""), F.array().cast("array<string>"))


def fold(term: Column) -> Column:
    """The term with A-Z lower-cased and all other characters as they are."""
    return F.when(F.lower(term) == term, term).otherwise(F.translate(term, UPPER, LOWER))


def text_key(text: Column) -> Column:
    """Tells rows apart that repeat an id with another text."""
    return F.xxhash64(text)


def item_terms(items: DataFrame) -> DataFrame:
    """``item, at, term, words`` for every term of every benchmark item."""
    words = items.select(F.col("item_id").alias("item"), F.transform(split_terms(F.col("text")), fold).alias("words"))
    return words.select("item", "words", F.posexplode("words").alias("at", "term"))


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each term of a saved table ``terms(term)`` occurs in all texts; terms may repeat there."""
    tokens = docs.select(F.explode(split_terms(F.col("text"))).alias("term")).select(fold(F.col("term")).alias("term"))
    parts = [tokens.join(F.broadcast(part.distinct()), "term").groupBy("term").count() for part in broadcast_slices(terms, "term")]
    return reduce(DataFrame.unionByName, parts)


def rarest_anchors(terms: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The rarest term of every ``window`` consecutive terms of an item, with the item's terms around it."""
    starts = F.sequence(F.greatest(F.col("at") - window + 1, F.lit(0)), F.least("at", F.greatest(F.size("words") - window, F.lit(0))))
    rarest = (
        terms.join(counts, "term", "left").fillna(0, ["count"]).withColumn("start", F.explode(starts))
        .groupBy("item", "words", "start").agg(F.min(F.struct("count", "at", "term")).alias("rarest"))
    )
    return (
        rarest.select("item", "words", "rarest.at", "rarest.term").distinct()
        .select("item", "term", F.least(F.size("words"), F.lit(window)).alias("needed"), *_around("words", "at", window, "item"))
    )


def _around(words: str, at: str, window: int, name: str) -> list[Column]:
    """The up to ``window - 1`` terms before ``at``, nearest first, and those after it."""
    first = F.greatest(F.col(at) - (window - 1), F.lit(0))
    return [
        F.reverse(F.slice(words, first + 1, F.col(at) - first)).alias(f"{name}_before"),
        F.slice(words, F.col(at) + 2, F.lit(window - 1)).alias(f"{name}_after"),
    ]


def build_index(docs: DataFrame, anchors: DataFrame, window: int) -> DataFrame:
    """Postings of the anchor terms: ``doc_id, key, term, pos`` and the terms around each."""
    words = docs.select("doc_id", text_key(F.col("text")).alias("key"), split_terms(F.col("text")).alias("words"))
    tokens = words.select("*", F.posexplode("words").alias("pos", "word")).withColumn("term", fold(F.col("word")))
    parts = [
        tokens.join(F.broadcast(part.distinct()), "term").select("doc_id", "key", "term", "pos", *_around("words", "pos", window, "doc"))
        for part in broadcast_slices(anchors.select("term"), "term")
    ]
    folded = [F.transform(c, fold).alias(c) for c in ("doc_before", "doc_after")]
    return reduce(DataFrame.unionByName, parts).select("doc_id", "key", "term", "pos", *folded)


def _equal_run(a: str, b: str) -> Column:
    """How many leading elements of two arrays agree."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    first_difference = F.array_position(same, False)
    return F.when(first_difference == 0, F.size(same)).otherwise((first_difference - 1).cast("int"))


def find_matches(docs: DataFrame, items: DataFrame, window: int = 10, near: float | None = None) -> DataFrame:
    """Where texts of ``docs(doc_id, text)`` repeat phrases of ``items(item_id, text)``.

    One row per match: ``doc_id, key, item_id, first, last, exact``, with the
    0-based term positions it covers.  An exact match repeats ``window``
    consecutive terms of an item, or a whole shorter item.  With ``near`` set,
    matches are also returned whose neighbourhood holds at least that share of
    the item's terms around its rarest one, in any order; their ``exact`` is
    false.  Texts and items that are null or have no terms match nothing.
    Repeated rows match alike.  ``key`` is the text's hash (`text_key`).
    """
    run_dir = new_run_dir(docs.sparkSession, "phrase-index")
    terms = save_table(item_terms(items), f"{run_dir}/item-terms")
    anchors = save_table(rarest_anchors(terms, term_counts(docs, terms.select("term")), window), f"{run_dir}/anchors")
    index = save_table(build_index(docs, anchors, window), f"{run_dir}/postings")
    before, after = _equal_run("doc_before", "item_before"), _equal_run("doc_after", "item_after")
    pairs = index.join(anchors, "term").withColumns({"before": before, "after": after})
    exact = F.col("before") + F.col("after") + 1 >= F.col("needed")
    if near is not None:
        around = F.array_distinct(F.concat("item_before", "item_after"))
        found = F.size(F.array_intersect(around, F.concat("doc_before", "doc_after")))
        pairs = pairs.where(exact | (found >= near * F.size(around)))
        reach = {"before": F.size("doc_before"), "after": F.size("doc_after")}
        pairs = pairs.withColumn("exact", exact).withColumns({k: F.when(exact, F.col(k)).otherwise(v) for k, v in reach.items()})
    else:
        pairs = pairs.where(exact).withColumn("exact", F.lit(True))
    return pairs.select(
        "doc_id", "key", F.col("item").alias("item_id"),
        (F.col("pos") - F.col("before")).alias("first"), (F.col("pos") + F.col("after")).alias("last"), "exact",
    ).distinct()


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that repeat no phrase of ``items``, with all their columns."""
    hits = find_matches(docs.select("doc_id", "text"), items, window).select("doc_id", "key").distinct()
    hits = hits.select(F.col("doc_id").alias("_hit_id"), F.col("key").alias("_hit_key"))
    same = docs["doc_id"].eqNullSafe(hits["_hit_id"]) & (text_key(docs["text"]) == hits["_hit_key"])
    return docs.join(hits, same, "left_anti")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` with the words it shares with ``benchmark`` phrases."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    matches = find_matches(docs, read_table(spark, tables_dir, "benchmark").select("item_id", "text"))
    hits = (
        matches.select("doc_id", "key", "item_id", F.explode(F.sequence("first", "last")).alias("pos"))
        .groupBy("doc_id", "key")
        .agg(F.count_distinct("pos").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
        .withColumnRenamed("doc_id", "hit_id")
    )
    sizes = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.size(split_terms(F.col("text"))).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    joined = sizes.join(hits, sizes["doc_id"].eqNullSafe(hits["hit_id"]) & (sizes["key"] == hits["key"]), "left")
    return joined.select(
        "doc_id", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
