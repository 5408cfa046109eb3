"""Continuing contexts into phrases, always by the most probable next word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.functions import lines as L
from heldout.sources.tables import save_table

KEYS = ("corpus_id", "context")


def best_next_words(model: DataFrame) -> DataFrame:
    """Each context's first word in model order: ``corpus_id, context, word``.

    The first row is an aggregate's minimum, so a context with very many words
    sends one row from every task.
    """
    p = F.col("probability")
    first = F.min(F.struct(p.isNull().alias("unknown"), (-p).alias("p"), "ngram"))
    ngram = F.col("first.ngram")
    return model.groupBy(*KEYS).agg(first.alias("first")).select(*KEYS, L.word_of(ngram).alias("word"))


def following(context: Column, word: Column) -> Column:
    """The context after ``word`` was added: the old one's second token and the word."""
    return F.concat(F.substring_index(context, L.SPACE, -1), F.lit(L.SPACE), word)


def single_leaps(best: DataFrame) -> DataFrame:
    """Leaps of one word: ``corpus_id, context, contexts, words, landing``."""
    return best.select(
        *KEYS, F.array("context").alias("contexts"), F.array("word").alias("words"), following(F.col("context"), F.col("word")).alias("landing")
    )


def double_leaps(leaps: DataFrame) -> DataFrame:
    """Leaps of up to twice as many words: each goes on from where it landed."""
    onward = leaps.select("corpus_id", F.col("context").alias("landing"), *(F.col(c).alias(f"_{c}") for c in ("contexts", "words", "landing")))
    joined = leaps.join(onward, ["corpus_id", "landing"], "left")
    longer = lambda c: F.concat(c, F.coalesce(f"_{c}", F.array().cast("array<string>"))).alias(c)
    return joined.select(*KEYS, longer("contexts"), longer("words"), F.coalesce("_landing", "landing").alias("landing"))


def follow(requests: DataFrame, best: DataFrame, run_dir: str, longest_leap: int = 16) -> DataFrame:
    """Phrases of the distinct ``requests(corpus_id, context)`` that gain a word.

    Returns ``corpus_id, context, phrase, added``.  A phrase ends where the
    model does not know its last two words, or where it has been extended from
    them before.

    All phrases grow at the same time.  A leap table holds the next words of
    every context; it doubles from round to round up to ``longest_leap`` words,
    so long phrases need few rounds.  ``best`` and the rounds are saved under
    ``run_dir``.
    """
    leaps = save_table(single_leaps(best), f"{run_dir}/leaps-1")
    no_words = F.array().cast("array<string>")
    growing = requests.where(F.col("context").isNotNull()).select(*KEYS).distinct().select(
        *KEYS, F.col("context").alias("at"), no_words.alias("seen"), no_words.alias("added")
    )
    finished, length, turn = [], 1, 0
    while True:
        turn += 1
        leap = leaps.select("corpus_id", F.col("context").alias("at"), "contexts", "words", "landing")
        joined = growing.join(leap, ["corpus_id", "at"], "left")
        path = F.concat("seen", F.coalesce("contexts", no_words))
        words = F.concat("added", F.coalesce("words", no_words))
        # the path ends before the first context that it has been at already
        repeats = F.transform(path, lambda context, i: F.array_position(path, context) <= i)
        back = F.array_position(repeats, F.lit(True)).cast("int")
        length_kept = F.when(back > 0, back - 1).otherwise(F.size(path))
        stepped = joined.select(
            *KEYS, F.col("landing").alias("at"), F.slice(path, 1, length_kept).alias("seen"), F.slice(words, 1, length_kept).alias("added"),
            (F.col("landing").isNull() | (back > 0)).alias("done"),
        )
        stepped = save_table(stepped, f"{run_dir}/phrases-{turn}")
        finished.append(stepped.where("done AND size(added) > 0"))
        growing = stepped.where("NOT done").drop("done")
        if growing.isEmpty():
            break
        if length < longest_leap:
            length *= 2
            leaps = save_table(double_leaps(leaps), f"{run_dir}/leaps-{length}")
    phrases = finished[0]
    for more in finished[1:]:
        phrases = phrases.unionByName(more)
    return phrases.select(
        *KEYS, F.concat_ws(L.SPACE, "context", F.array_join("added", L.SPACE)).alias("phrase"), F.size("added").alias("added")
    )
