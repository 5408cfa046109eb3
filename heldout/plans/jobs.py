"""Ready-to-run jobs over a folder of corpus tables.

Each job takes a session and the folder holding the Parquet tables
(``ngram_lines``, ``seq_pairs``, ``line_feed``, ``context_queries``,
``corpora``), writes whatever it must keep under a fresh run folder in the
cluster's shared checkpoint folder, and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions import lines as L
from heldout.functions.folds import fold_of
from heldout.operators import counts as C
from heldout.operators import quality as Q
from heldout.operators import records as R
from heldout.operators.model import deleted_estimate, probability, sort_model, sort_within_contexts, split_context
from heldout.operators.ranking import context_summary as summary
from heldout.operators.ranking import top_k_in_context
from heldout.operators.sketches import count_quantiles, distinct_trigrams, top_contexts
from heldout.operators.sorted_rank import row_number_in_group
from heldout.plans import stages as S
from heldout.plans.feed import CountsTable, feed_records, one_delivery
from heldout.plans.reissues import ShardCounts
from heldout.plans.train import (
    AS_CODED,
    DEFAULT,
    TrainSettings,
    count_halves,
    count_halves_by_context,
    small_enough_to_broadcast,
    statistics_from_counts,
    train_statistics,
)
from heldout.plans.train import train_model as train
from heldout.plans.variants import variant_statistics
from heldout.sources.tables import new_run_dir, read_table, save_table
from heldout.sources.text import read_text_lines, write_model_text


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ngram_lines")


def corpus_records(spark: SparkSession, tables_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Kept records of the text corpus; fails on a bad count in a kept line."""
    return R.parse_records(corpus_lines(spark, tables_dir), "line", carry)


# --- the four stages, each over the whole corpus -------------------------------------


def parse_trigram_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records (line_id, ngram, unit, occurrences) of the kept corpus lines."""
    return corpus_records(spark, tables_dir, ("line_id",))


def assign_folds(spark: SparkSession, tables_dir: str, seed: int = DEFAULT.seed) -> DataFrame:
    """Kept records with their half from the seeded hash."""
    return R.assign_folds(corpus_records(spark, tables_dir, ("line_id",)), seed)


def split_and_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 1: per-trigram half counts, saved with the corpus totals beside them."""
    run = new_run_dir(spark, "split_and_count")
    counts, _ = S.split_and_count(corpus_records(spark, tables_dir), run)
    return counts


def corpus_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N as kept records and as total occurrences (one row)."""
    return C.corpus_totals(corpus_records(spark, tables_dir))


def count_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of frequencies and held-out totals per half and count."""
    run = new_run_dir(spark, "count_buckets")
    counts = save_table(train_counts(corpus_records(spark, tables_dir)), f"{run}/counts")
    return C.count_buckets(counts).select("fold", "r", "nr_types", "nr_mass", "tr")


def train_counts(records: DataFrame, seed: int = DEFAULT.seed) -> DataFrame:
    """Per-trigram half counts of records over the whole corpus."""
    return count_halves(records, (), seed)


def bucket_statistics(spark: SparkSession, tables_dir: str, nr: str = DEFAULT.nr) -> DataFrame:
    """Stage 2: each trigram's bucket sizes and held-out totals, saved."""
    run = new_run_dir(spark, "bucket_statistics")
    counts, _ = S.split_and_count(corpus_records(spark, tables_dir), run)
    return S.bucket_statistics(counts, run, nr)


def require_complete_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics table, checked to hold all four statistics for every trigram."""
    return C.require_complete_stats(bucket_statistics(spark, tables_dir))


def generate_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 3: the model (ngram, probability), saved; rows unordered."""
    run = new_run_dir(spark, "generate_probability")
    counts, totals = S.split_and_count(corpus_records(spark, tables_dir), run)
    stats = S.bucket_statistics(counts, run)
    return S.generate_probability(stats, totals, run)


def sort_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 4: the model as sorted text lines, written to the run folder."""
    model = generate_probability(spark, tables_dir)
    run = new_run_dir(spark, "sort_results")
    return S.sort_results(model, run)


# --- whole trainings -----------------------------------------------------------------


def sort_and_write(model: DataFrame, text_path: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sorts a model once, writes its text lines to ``text_path`` and returns the sorted rows.

    ``model`` is a saved table, which the sort samples and reads.  The sorted
    rows are checkpointed, which keeps their order; the text and the caller both
    read them from there.
    """
    ordered = sort_model(model, keys).checkpoint()
    write_model_text(ordered, text_path, keys)
    return ordered


def train_and_write(records: DataFrame, run_dir: str, settings: TrainSettings = DEFAULT) -> DataFrame:
    """Trains, writes the sorted text model to ``run_dir/text`` and returns the sorted rows."""
    model = save_table(train(records, settings, work_dir=run_dir), f"{run_dir}/model")
    return sort_and_write(model, f"{run_dir}/text")


def train_running_text(records: DataFrame, run_dir: str, settings: TrainSettings = DEFAULT) -> DataFrame:
    """:func:`train_and_write` for the n-grams of running text, most of which occur once.

    Such a model is several times as large as its text, so each n-gram is
    shuffled once and saved once, with its counts.  The text, compressed with
    gzip, and the returned rows are both sorted from there.
    """
    counts = count_halves_by_context(records, settings.seed).checkpoint()
    stats = statistics_from_counts(counts, run_dir)
    model = deleted_estimate(stats, settings.nr, settings.total, settings.precision)
    # Only a broadcast of the bucket table leaves the n-grams in their partitions.
    in_place = small_enough_to_broadcast(records.sparkSession.read.parquet(f"{run_dir}/buckets"))
    ordered = sort_within_contexts(model) if in_place else sort_model(model)
    write_model_text(ordered, f"{run_dir}/text", compression="gzip")
    return ordered


def train_from_text(spark: SparkSession, corpus_path: str, name: str = "train_model") -> DataFrame:
    """The default model over a corpus of text files, written as sorted text and returned in order."""
    return train_and_write(R.parse_records(read_text_lines(spark, corpus_path), "value"), new_run_dir(spark, name))


def train_from_reissued_shards(counts: ShardCounts, corpus_path: str) -> DataFrame:
    """Brings ``counts`` up to date with the text files at ``corpus_path`` and returns their default model.

    Only new and changed files are read.  The model is written as sorted text and returned in order.
    """
    counts.update(corpus_path)
    run = new_run_dir(counts.spark, "reissued_shards")
    stats = statistics_from_counts(save_table(counts.counts(), f"{run}/counts"), run)
    return sort_and_write(save_table(deleted_estimate(stats), f"{run}/model"), f"{run}/text")


def train_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default model over the corpus table, written as sorted text and returned in order."""
    return train_and_write(corpus_records(spark, tables_dir), new_run_dir(spark, "train_model"))


def train_model_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model with bucket mass for Nr, record count for N and 32-bit float arithmetic."""
    return train_and_write(corpus_records(spark, tables_dir), new_run_dir(spark, "train_model_as_coded"), AS_CODED)


# --- validation reports --------------------------------------------------------------


def record_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seq_pairs")


def classify_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the key/value corpus with outcome keep/drop/error and its reason."""
    return R.classify_lines(record_pairs(spark, tables_dir), "value", carry=("key", "file"))


def shard_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard of the text corpus: kept, dropped, fatal, empty and distinct lines, kept occurrences."""
    return Q.shard_quality(corpus_lines(spark, tables_dir))


def duplicate_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record files loaded more than once."""
    return Q.repeated_records(record_pairs(spark, tables_dir))


def fold_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the seeded split shares each corpus's records, occurrences and trigrams."""
    folded = R.assign_folds(corpus_records(spark, tables_dir, ("corpus_id",)), DEFAULT.seed)
    return Q.fold_balance(folded)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains on the key/value corpus, setting fatal lines aside instead of failing.

    Error rows go to ``quarantine`` (file, key, value, reason) in the run
    folder; the model is trained from the kept rows and written as text.
    """
    run = new_run_dir(spark, "quarantine_bad_lines")
    pairs = record_pairs(spark, tables_dir)
    classified = R.classify_lines(pairs, "value", carry=("file", "key", "value"))
    save_table(classified.where(F.col("outcome") == "error").select("file", "key", "value", "reason"), f"{run}/quarantine")
    records = R.parse_records_lenient(pairs, "value")
    return train_and_write(records, run)


# --- several models at once ----------------------------------------------------------


def model_setting_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trigram scored under both bucket sizes and both corpus sizes, from one statistics table."""
    stats = train_statistics(corpus_records(spark, tables_dir), work_dir=new_run_dir(spark, "model_setting_grid"))
    cols = [F.col("ngram")]
    for nr in ("types", "mass"):
        for total, tag in (("occurrences", "occ"), ("records", "rec")):
            p = probability(F.col("tr01"), F.col("tr10"), F.col(f"total_{total}"), F.col(f"nr0_{nr}"), F.col(f"nr1_{nr}"))
            cols.append(p.alias(f"p_{nr}_{tag}"))
    return stats.select(*cols)


def compare_settings_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the default and as-coded settings place each trigram in its context's ranking."""
    stats = train_statistics(corpus_records(spark, tables_dir), work_dir=new_run_dir(spark, "compare_settings_rank"))
    both = stats.select(
        "ngram",
        L.context_of(F.col("ngram")).alias("context"),
        probability(F.col("tr01"), F.col("tr10"), F.col("total_occurrences"), F.col("nr0_types"), F.col("nr1_types")).alias("p_default"),
        probability(F.col("tr01"), F.col("tr10"), F.col("total_records"), F.col("nr0_mass"), F.col("nr1_mass"), "float").alias("p_coded"),
    )
    # Ranks come from a global sort rather than a window per context, so a
    # context with a large share of all trigrams is split across tasks.
    by_default = row_number_in_group(both, "context", [F.col("p_default").desc_nulls_last(), F.col("ngram")], "rank_default")
    ranked = row_number_in_group(by_default, "context", [F.col("p_coded").desc_nulls_last(), F.col("ngram")], "rank_as_coded")
    return ranked.select(
        "ngram",
        "context",
        F.col("rank_default").cast("int").alias("rank_default"),
        F.col("rank_as_coded").cast("int").alias("rank_as_coded"),
        (F.col("rank_default") != F.col("rank_as_coded")).alias("moved"),
    )


def default_model(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The default model over the whole corpus with context and word, unordered."""
    return split_context(train(corpus_records(spark, tables_dir), DEFAULT, work_dir=new_run_dir(spark, name)))


def top_k_next_words(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For every context, its ``k`` most probable next words."""
    top = top_k_in_context(default_model(spark, tables_dir, "top_k_next_words"), k)
    return top.select("context", F.col("rank").cast("int").alias("rank"), "word", "ngram", "probability")


def context_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per context: rows, distinct words, largest and total probability."""
    return summary(default_model(spark, tables_dir, "context_summary"))


def train_model_per_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One independent model per corpus, each written to its own folder as sorted text."""
    run = new_run_dir(spark, "train_model_per_corpus")
    model = train(corpus_records(spark, tables_dir, ("corpus_id",)), DEFAULT, keys=("corpus_id",), work_dir=run)
    ordered = sort_and_write(save_table(model, f"{run}/model"), f"{run}/text", ("corpus_id",))
    return ordered.select("corpus_id", "ngram", "context", "word", "probability")


def train_model_by_century(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One independent model per corpus and century of the records' years."""
    records = corpus_records(spark, tables_dir, ("corpus_id",))
    dated = records.where(F.col("unit").rlike(r"\A[0-9]{1,4}\z")).withColumn(
        "century", (F.floor(F.col("unit").cast("int") / 100) * 100).cast("int")
    )
    model = train(dated, DEFAULT, keys=("corpus_id", "century"), work_dir=new_run_dir(spark, "train_model_by_century"))
    return model.select("corpus_id", "century", "ngram", "probability")


def model_seed_sweep(spark: SparkSession, tables_dir: str, seeds: tuple[int, ...] = tuple(range(1, 9))) -> DataFrame:
    """Spread of each trigram's default probability over several seeds of the split."""
    variants = {f"s{s}": (fold_of(s, F.col("unit"), F.col("ngram")), F.lit(True)) for s in seeds}
    stats = variant_statistics(corpus_records(spark, tables_dir), variants, work_dir=new_run_dir(spark, "model_seed_sweep"))
    p = deleted_estimate(stats, keys=("variant",))
    return p.groupBy("ngram").agg(
        F.min("probability").alias("p_min"),
        F.max("probability").alias("p_max"),
        F.avg("probability").alias("p_mean"),
        F.sum(F.when(F.col("probability").isNull(), 1).otherwise(0)).cast("int").alias("n_null"),
    )


def train_model_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model with each record sent to a random half, unseeded; runs differ.

    The counts are saved right after the draw, so the returned halves,
    buckets and probabilities all come from the same draw.
    """
    run = new_run_dir(spark, "train_model_random_split")
    folded = R.random_folds(corpus_records(spark, tables_dir))
    counts = folded.groupBy("ngram").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.col("fold").cast("long")).alias("records_half1"),
        F.sum(F.when(F.col("fold") == 0, F.col("occurrences")).otherwise(F.lit(0).cast("long"))).alias("r0"),
        F.sum(F.when(F.col("fold") == 1, F.col("occurrences")).otherwise(F.lit(0).cast("long"))).alias("r1"),
    )
    counts = save_table(counts, f"{run}/counts")
    stats = statistics_from_counts(counts, run)
    counted = ("n_records", "records_half1", "r0", "r1")
    return deleted_estimate(stats, keys=counted).select("ngram", *counted, "probability")


# --- approximate summaries -----------------------------------------------------------


def approx_distinct_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trigrams per corpus, estimated with HyperLogLog++."""
    return distinct_trigrams(corpus_records(spark, tables_dir, ("corpus_id",)))


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of the per-half trigram counts."""
    run = new_run_dir(spark, "approx_count_quantiles")
    counts = save_table(train_counts(corpus_records(spark, tables_dir)), f"{run}/counts")
    return count_quantiles(counts)


def approx_top_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred contexts with the most occurrences."""
    return top_contexts(train_counts(corpus_records(spark, tables_dir)))


# --- the feed ------------------------------------------------------------------------


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "line_feed")


def upsert_counts_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the corpus counts, merges the feed into them and returns the merged table."""
    table = CountsTable(spark, new_run_dir(spark, "upsert_counts_from_feed") + "/counts")
    table.create(train_counts(corpus_records(spark, tables_dir)))
    table.merge(feed_lines(spark, tables_dir))
    return table.counts()


def corpus_and_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records of the corpus (``_src`` 0) and of one delivery per feed message (``_src`` 1)."""
    base = corpus_records(spark, tables_dir).withColumn("_src", F.lit(0))
    fed = feed_records(one_delivery(feed_lines(spark, tables_dir))).withColumn("_src", F.lit(1))
    return base.unionByName(fed)


def union_corpus_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default model retrained on the corpus together with every delivered feed line."""
    records = corpus_and_feed_records(spark, tables_dir).drop("_src")
    return train_and_write(records, new_run_dir(spark, "union_corpus_model"))


def model_change_after_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trigram's probability before and after the feed is merged, from one pass over both."""
    records = corpus_and_feed_records(spark, tables_dir)
    fold = fold_of(DEFAULT.seed, F.col("unit"), F.col("ngram"))
    variants = {"before": (fold, F.col("_src") == 0), "after": (fold, F.lit(True))}
    stats = variant_statistics(records, variants, work_dir=new_run_dir(spark, "model_change_after_feed"))
    p = deleted_estimate(stats, keys=("variant",))
    both = p.groupBy("ngram").agg(
        F.max(F.when(F.col("variant") == "before", F.col("probability"))).alias("p_before"),
        F.max(F.when(F.col("variant") == "after", F.col("probability"))).alias("p_after"),
    )
    return both.withColumn("change", F.col("p_after") - F.col("p_before"))


# --- answering requests --------------------------------------------------------------


def lookup_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each request, the ``top_k`` most probable next words of its corpus's model and context."""
    run = new_run_dir(spark, "lookup_contexts")
    model = split_context(train(corpus_records(spark, tables_dir, ("corpus_id",)), DEFAULT, ("corpus_id",), run))
    requests = read_table(spark, tables_dir, "context_queries")
    return answer_requests(model, requests, run)


# Up to this limit Spark keeps only the first rows of each context in every task, before it shuffles them.
WINDOW_LIMIT = 1000


def answer_requests(model: DataFrame, requests: DataFrame, run_dir: str) -> DataFrame:
    """Ranked next words for each (query_id, corpus_id, context, top_k) request.

    Only requested contexts are ranked, each as far as its largest ``top_k``
    goes, and joined back to the requests.  Contexts of which more than
    `WINDOW_LIMIT` words are wanted are ranked by a global sort, so that one of
    them may spread over many tasks.  Contexts and words are free text, so the
    joins carry no broadcast hint: Spark decides by their bytes.
    """
    keys = ["corpus_id", "context"]
    valid = requests.where(F.col("context").isNotNull() & (F.col("top_k") > 0)).select("query_id", *keys, "top_k")
    wanted = save_table(valid.groupBy(*keys).agg(F.max("top_k").alias("kmax")), f"{run_dir}/requested")
    few, most = wanted.agg(F.max(F.when(F.col("kmax") <= WINDOW_LIMIT, F.col("kmax"))), F.max("kmax")).first()
    candidates = model.join(wanted, keys).select(*keys, "kmax", "ngram", "word", "probability")
    top = top_k_in_context(candidates.where(F.col("kmax") <= WINDOW_LIMIT), few or 0, keys=keys)
    if most is not None and most > WINDOW_LIMIT:
        many = candidates.where(F.col("kmax") > WINDOW_LIMIT).withColumn("_group", F.concat_ws(" ", *keys))
        order = [F.col("probability").desc_nulls_last(), F.col("ngram")]
        top = top.unionByName(row_number_in_group(many, "_group", order).drop("_group"))
    top = save_table(top.where("rank <= kmax").drop("kmax"), f"{run_dir}/ranked")
    answers = valid.join(top, keys).where(F.col("rank") <= F.col("top_k"))
    return answers.select("query_id", F.col("rank").cast("int").alias("rank"), "word", "ngram", "probability")


# --- staged runs ---------------------------------------------------------------------


def resume_after_stop(spark: SparkSession, tables_dir: str, run_dir: str | None = None, stop_after: str | None = None) -> DataFrame | None:
    """Trains in four saved stages; run again with the same ``run_dir`` to resume.

    Completed stages are read back instead of recomputed, a partly written
    stage is redone, and the sorted text is written once.  Returns the
    sorted model, or None when ``stop_after`` ended the run before the model.
    """
    run_dir = run_dir or new_run_dir(spark, "resume_after_stop")
    run = S.run_stages(corpus_lines(spark, tables_dir).select("line"), run_dir, DEFAULT, stop_after=stop_after)
    if run.failed:
        raise RuntimeError(f"stage {run.failed} failed: {run.error}")
    if run.model is None:
        return None
    return sort_model(run.model)


# --- diagnostics ---------------------------------------------------------------------


def heldout_adjusted_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out re-estimate of every count: per half and count ``r``, ``Tr / Nr``.

    A trigram seen ``r`` times in one half is seen, on average,
    ``adjusted_count`` times in the other half; the gap between ``r`` and
    ``adjusted_count`` is how much the estimator discounts rare trigrams.
    Computed from the bucket table alone.
    """
    run = new_run_dir(spark, "heldout_adjusted_counts")
    counts = save_table(train_counts(corpus_records(spark, tables_dir)), f"{run}/counts")
    buckets = C.count_buckets(counts)
    return buckets.select(
        "fold",
        "r",
        "nr_types",
        "tr",
        (F.col("tr").cast("double") / F.col("nr_types").cast("double")).alias("adjusted_count"),
    )
