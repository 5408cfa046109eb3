"""Ready-to-run jobs that use the models: testing, smoothing, phrases and fixed expressions.

Like :mod:`heldout.plans.jobs`, each takes a session and the folder of the
corpus tables, saves what it must keep in a new run folder, and returns a
DataFrame.  The SQL constants state in DuckDB what the jobs return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heldout.operators import shifts
from heldout.operators.collocations import next_word_counts, pointwise_information
from heldout.operators.evaluation import cross_entropy
from heldout.operators.interpolation import heldout_frequencies, interpolation_weights, triple_counts
from heldout.operators.model import split_context
from heldout.operators.phrases import best_next_words, follow
from heldout.operators.records import assign_folds
from heldout.operators.smoothing import smoothed_model, word_triples
from heldout.plans import expected_sql as sql
from heldout.plans.feed import feed_records, one_delivery
from heldout.plans.jobs import corpus_records, feed_lines
from heldout.plans.train import DEFAULT, train_model
from heldout.sources.tables import new_run_dir, read_table, save_table
from heldout.sources.text import write_arpa

CORPUS = ("corpus_id",)


def models_per_corpus(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    """One independent default model per corpus, unordered: ``corpus_id, ngram, probability``."""
    return train_model(corpus_records(spark, tables_dir, CORPUS), DEFAULT, CORPUS, run_dir)


def evaluate_model_on_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the newly delivered lines each corpus's model knows, and how well it predicts that part."""
    model = models_per_corpus(spark, tables_dir, new_run_dir(spark, "evaluate_model_on_feed"))
    fresh = feed_records(one_delivery(feed_lines(spark, tables_dir)), CORPUS)
    return cross_entropy(fresh, model, CORPUS)


def fit_interpolation_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of trigram, bigram and unigram frequencies of one half that best predicts the other half."""
    run = new_run_dir(spark, "fit_interpolation_weights")
    folded = assign_folds(corpus_records(spark, tables_dir, CORPUS), DEFAULT.seed)
    triples = save_table(triple_counts(folded, CORPUS), f"{run}/triples")
    return interpolation_weights(save_table(heldout_frequencies(triples, CORPUS), f"{run}/frequencies"), CORPUS)


def generate_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested context continued by the most probable next word again and again."""
    run = new_run_dir(spark, "generate_phrases")
    best = best_next_words(split_context(models_per_corpus(spark, tables_dir, run)))
    requests = read_table(spark, tables_dir, "context_queries").select("query_id", "corpus_id", "context")
    return requests.join(follow(requests, best, run), ["corpus_id", "context"]).select("query_id", "phrase", "added")


def collocation_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more often each word follows its two-word context than chance would have it."""
    run = new_run_dir(spark, "collocation_strength")
    counts = save_table(next_word_counts(corpus_records(spark, tables_dir, CORPUS), CORPUS), f"{run}/counts")
    return pointwise_information(counts, CORPUS)


def train_smoothed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Kneser-Ney model per corpus, which also rates unseen word sequences, written as one ARPA file each."""
    run = new_run_dir(spark, "train_smoothed_model")
    triples = save_table(word_triples(corpus_records(spark, tables_dir, CORPUS), CORPUS), f"{run}/triples")
    model = save_table(smoothed_model(triples, CORPUS, run), f"{run}/model")
    write_arpa(model, f"{run}/arpa", CORPUS)
    return model


def usage_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each phrase, the year from which its share of its corpus rose or fell most clearly."""
    spans = read_table(spark, tables_dir, "corpora").select("corpus_id", "first_year", "last_year")
    counts = shifts.yearly_counts(corpus_records(spark, tables_dir, CORPUS), spans)
    return shifts.usage_shifts(save_table(counts, f"{new_run_dir(spark, 'usage_shifts')}/counts"))


MODEL_ON_FEED = "WITH " + sql.kept_records() + ", " + sql.model_ctes(keys=CORPUS) + """,
feed_once AS (
  SELECT feed_id, arg_min(corpus_id, received_at) AS corpus_id, arg_min(line, received_at) AS line FROM line_feed GROUP BY feed_id
), feed_split AS (
  SELECT corpus_id, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM feed_once
), test AS (
  SELECT corpus_id, f[1] AS ngram, CAST(f[3] AS BIGINT) AS n FROM feed_split WHERE len(string_split(rtrim(f[1], ' '), ' ')) >= 3
)
SELECT t.corpus_id, CAST(sum(n) AS BIGINT) AS test_occurrences,
       CAST(coalesce(sum(n) FILTER (WHERE probability > 0), 0) AS BIGINT) AS known_occurrences,
       sum(CASE WHEN probability > 0 THEN -log2(probability) * n END) / sum(n) FILTER (WHERE probability > 0) AS bits
FROM test t LEFT JOIN model m ON m.corpus_id = t.corpus_id AND m.ngram = t.ngram
WHERE n > 0 GROUP BY t.corpus_id"""

COLLOCATIONS = "WITH " + sql.kept_records() + """,
rows AS (
  SELECT corpus_id, w[1] || ' ' || w[2] AS context, w[3] AS word, sum(occurrences) AS n
  FROM (SELECT *, string_split(rtrim(ngram, ' '), ' ') AS w FROM kept WHERE occurrences > 0) GROUP BY ALL
), totals AS (
  SELECT *, sum(n) OVER (PARTITION BY corpus_id, context) AS ct, sum(n) OVER (PARTITION BY corpus_id, word) AS wt,
         sum(n) OVER (PARTITION BY corpus_id) AS size
  FROM rows
)
SELECT corpus_id, context, word, CAST(n AS BIGINT) AS occurrences, CAST(ct AS BIGINT) AS context_total, CAST(wt AS BIGINT) AS word_total,
       log2(CAST(n AS DOUBLE) * CAST(size AS DOUBLE) / (CAST(ct AS DOUBLE) * CAST(wt AS DOUBLE))) AS pmi
FROM totals"""

PHRASES = "WITH RECURSIVE " + sql.kept_records() + ", " + sql.model_ctes(keys=CORPUS) + """,
best AS (
  SELECT corpus_id, w[1] || ' ' || w[2] AS context, w[2] AS second, w[3] AS word FROM shaped
  QUALIFY row_number() OVER (PARTITION BY corpus_id, w[1] || ' ' || w[2] ORDER BY probability DESC NULLS LAST, ngram) = 1
), steps AS (
  SELECT query_id, corpus_id, context AS at, context AS phrase, 0 AS added, CAST([] AS VARCHAR[]) AS seen
  FROM context_queries WHERE context IS NOT NULL
  UNION ALL
  SELECT query_id, s.corpus_id, b.second || ' ' || b.word, phrase || ' ' || b.word, added + 1, list_append(seen, s.at)
  FROM steps s JOIN best b ON b.corpus_id = s.corpus_id AND b.context = s.at
  WHERE NOT list_contains(seen, s.at)
)
SELECT query_id, arg_max(phrase, added) AS phrase, CAST(max(added) AS INTEGER) AS added FROM steps GROUP BY query_id HAVING max(added) > 0"""


SMOOTHED_MODEL = "WITH " + sql.kept_records() + """,
abc AS (
  SELECT corpus_id, w[1] AS a, w[2] AS b, w[3] AS c, sum(occurrences) AS n
  FROM (SELECT *, string_split(rtrim(ngram, ' '), ' ') AS w FROM kept WHERE occurrences > 0)
  WHERE w[1] <> '' AND w[2] <> '' AND w[3] <> '' GROUP BY ALL
), ab AS (SELECT corpus_id, a, b, sum(n) AS n, count(*) AS t FROM abc GROUP BY ALL),
bc AS (SELECT corpus_id, b, c, count(*) AS m FROM abc GROUP BY ALL),
mid AS (SELECT corpus_id, b, sum(m) AS m, count(*) AS u FROM bc GROUP BY ALL),
size AS (SELECT corpus_id, count(*) AS pairs FROM bc GROUP BY ALL),
tokens AS (
  SELECT corpus_id, a AS w FROM abc UNION SELECT corpus_id, b FROM abc UNION SELECT corpus_id, c FROM abc
), p1 AS (
  SELECT t.corpus_id, w, (SELECT count(*) FROM bc WHERE bc.corpus_id = t.corpus_id AND bc.c = t.w) / CAST(pairs AS DOUBLE) AS p
  FROM tokens t JOIN size USING (corpus_id)
), pairs AS (
  SELECT corpus_id, a AS x, b AS y FROM ab UNION SELECT corpus_id, b, c FROM bc
), p2 AS (
  SELECT q.corpus_id, x, y,
         CASE WHEN mid.m > 0 THEN (greatest(coalesce(bc.m, 0) - 0.75, 0) + 0.75 * mid.u * p1.p) / mid.m ELSE p1.p END AS p
  FROM pairs q JOIN p1 ON p1.corpus_id = q.corpus_id AND p1.w = y
  LEFT JOIN mid ON mid.corpus_id = q.corpus_id AND mid.b = x
  LEFT JOIN bc ON bc.corpus_id = q.corpus_id AND bc.b = x AND bc.c = y
)
SELECT corpus_id, 3 AS size, a || ' ' || b || ' ' || c AS ngram, (abc.n - 0.75 + 0.75 * t * p) / ab.n AS probability, NULL AS backoff
FROM abc JOIN ab USING (corpus_id, a, b) JOIN p2 ON p2.corpus_id = abc.corpus_id AND x = b AND y = c
UNION ALL
SELECT p2.corpus_id, 2, x || ' ' || y, p, coalesce(0.75 * t / n, 1) FROM p2 LEFT JOIN ab ON ab.corpus_id = p2.corpus_id AND a = x AND b = y
UNION ALL
SELECT p1.corpus_id, 1, w, p, coalesce(0.75 * u / m, 1) FROM p1 LEFT JOIN mid ON mid.corpus_id = p1.corpus_id AND b = w"""


USAGE_SHIFTS = """WITH units AS (SELECT corpus_id, string_split(line, chr(9))[2] AS unit, string_split(line, chr(9))[1] AS ngram,
                 CAST(string_split(line, chr(9))[3] AS BIGINT) AS n
          FROM ngram_lines WHERE len(string_split(rtrim(string_split(line, chr(9))[1], ' '), ' ')) >= 3),
yearly AS (
  SELECT corpus_id, ngram, CAST(unit AS INTEGER) AS year, sum(n) AS n FROM units JOIN corpora USING (corpus_id)
  WHERE n > 0 AND regexp_full_match(unit, '[0-9]{1,4}') AND TRY_CAST(unit AS INTEGER) BETWEEN first_year AND last_year GROUP BY ALL
), totals AS (
  SELECT corpus_id, year, sum(sum(n)) OVER (PARTITION BY corpus_id ORDER BY year) - sum(n) AS t1, sum(sum(n)) OVER (PARTITION BY corpus_id) AS t
  FROM yearly GROUP BY corpus_id, year
), splits AS (
  SELECT y.corpus_id, ngram, c.year, CAST(coalesce(sum(n) FILTER (WHERE y.year < c.year), 0) AS DOUBLE) AS k1, CAST(sum(n) AS DOUBLE) AS k,
         CAST(t1 AS DOUBLE) AS t1, CAST(t AS DOUBLE) AS t
  FROM yearly y JOIN totals c ON c.corpus_id = y.corpus_id AND c.t1 > 0 GROUP BY y.corpus_id, ngram, c.year, t1, t
), scored AS (
  SELECT *, 2 * (CASE WHEN k1 > 0 THEN k1 * ln(k1 / k * (t / t1)) ELSE 0 END
                 + CASE WHEN k > k1 THEN (k - k1) * ln((k - k1) / k * (t / (t - t1))) ELSE 0 END) AS score
  FROM splits
), near AS (SELECT *, max(score) OVER (PARTITION BY corpus_id, ngram) AS best FROM scored)
SELECT corpus_id, ngram, year AS shift_year, k1 / t1 AS share_before, (k - k1) / (t - t1) AS share_after, score
FROM near WHERE score >= best - 1e-9 * abs(best) QUALIFY row_number() OVER (PARTITION BY corpus_id, ngram ORDER BY year) = 1"""
