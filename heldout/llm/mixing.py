"""Mixing document sources to target weights by weighted sampling without replacement.

Every source gets a share of the mix by its weight, at most ``max_epochs``
times its own size.  Whole epochs of a source come first.  What then remains of
its target is filled in the order of Efraimidis and Spirakis: each document
draws an exponential key divided by its quality weight, and the smallest keys
are taken until the word budget is reached.

The keys are hashes of the documents, so a rerun takes the same words.  Running
totals go through key ranges: ranges below the budget are taken whole, and only
the one range in which the budget ends is put in exact order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.sources.tables import new_run_dir, read_table, save_table

KEY_RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs without white space in a text; 0 for null."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """Between 0 and 1: the more markup and filler symbols per word, the lower."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>!]")), F.lit(0))
    return F.when(size == 0, F.lit(1.0)).otherwise(size / (size + symbols))


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: int, run_dir: str
) -> DataFrame:
    """``source, source_size, target`` for ``sizes(source, source_size)``.

    Sources in code point order, null last, take ``weights`` in turn.  Targets
    add up to ``share`` times all sizes where the caps allow it.  A source
    above ``max_epochs`` times its size is cut to that, and the excess goes to
    the others by weight until none is above.
    """
    order = F.col("source").asc_nulls_last()
    ranged = save_table(sizes.repartitionByRange(order).withColumn("part", F.spark_partition_id()), f"{run_dir}/sources")
    before = ranged.groupBy("part").count().select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before")
    )
    rank = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    cycle = F.array(*map(F.lit, map(float, weights)))
    weighted = ranged.join(before, "part").select(
        "source", "source_size",
        F.get(cycle, (rank % len(weights)).cast("int")).alias("weight"),
        (F.col("source_size") * max_epochs).cast("double").alias("cap"),
    )
    weighted = save_table(weighted, f"{run_dir}/weights")
    total = (weighted.agg(F.sum("source_size")).first()[0] or 0) * share
    level, capped_before = 0.0, -1
    while True:
        full = F.col("cap") <= F.lit(level) * F.col("weight")
        capped, caps, open_weight = weighted.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if capped == capped_before or not open_weight:
            break
        level, capped_before = (total - caps) / open_weight, capped
    return weighted.select("source", "source_size", F.least("cap", F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 17,
    key_ranges: int = KEY_RANGES,
) -> DataFrame:
    """How much of each row of ``docs(doc_id, text, source)`` the mix takes.

    Returns ``doc_id, key, size, source_size, target, taken`` per row: the
    text's hash, its words, the words and target of its source, and the words
    taken, repeats counted.  The last document of a source is cut where the
    target is reached.  Null and empty texts have size 0 and are never taken.
    Repeated rows are separate documents.  Null is a source of its own.
    """
    run_dir = new_run_dir(docs.sparkSession, "mix")
    size = word_count(F.col("text"))
    sized = docs.select("doc_id", "source", F.xxhash64("text").alias("key"), size.alias("size"), quality_weight(F.col("text"), size).alias("quality"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "key"), 11) + 0.5) / float(1 << 53)
    sized = sized.withColumn("draw", -F.log(uniform) / F.col("quality"))
    sized = sized.withColumn("range", F.floor((1 - F.exp(-F.col("draw"))) * key_ranges).cast("int")).drop("quality")
    sized = save_table(sized, f"{run_dir}/sized")

    ranges = save_table(sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")), f"{run_dir}/ranges")
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, max_epochs, run_dir
    )
    epochs = F.when(F.col("source_size") == 0, F.lit(0)).otherwise(F.floor(F.col("target") / F.col("source_size")))
    targets = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    )
    so_far = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    plan = ranges.withColumn("before", so_far).withColumnRenamed("source", "of")
    plan = plan.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    plan = save_table(plan.withColumnRenamed("range", "plan_range"), f"{run_dir}/plan")

    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("plan_range")))
    splits = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("range_size") > F.col("rest"))
    whole = rows.where(~splits).withColumn("part", F.when(F.col("before") < F.col("rest"), F.col("size")).otherwise(0))
    in_order = Window.partitionBy("source", "range").orderBy("draw", "doc_id", "key")
    earlier = F.col("before") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    cut = rows.where(splits).withColumn("part", F.greatest(F.lit(0), F.least("size", F.col("rest") - earlier)))
    return whole.unionByName(cut).select(
        "doc_id", "key", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``size`` and ``taken`` added.

    ``taken`` may exceed ``size``: the document then repeats.  Rows that repeat
    both id and text share evenly what is taken of them, rounded up.
    """
    taken = (
        mix_sources(docs, **settings).groupBy("doc_id", "key")
        .agg(F.max("size").alias("size"), F.ceil(F.avg("taken")).alias("taken")).where("taken > 0")
        .select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), F.struct("size", "taken").alias("_mix"))
    )
    same = docs["doc_id"].eqNullSafe(taken["_id"]) & (F.xxhash64(docs["text"]) == taken["_key"])
    own = [docs[c] for c in docs.columns if c not in ("size", "taken")]
    return docs.join(taken, same).select(*own, "_mix.size", "_mix.taken")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes, by source weight."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).drop("key")
