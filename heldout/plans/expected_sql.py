"""DuckDB SQL stating what the jobs return, used to test them.

Each constant is one query over the corpus tables registered as views under
their own names (``ngram_lines``, ``seq_pairs``, ``line_feed``,
``context_queries``).  They are written for clarity, not speed.  The model
steps are generated for a list of group columns, so the per-corpus,
per-century and per-seed statements share one definition.
"""

from __future__ import annotations


def kept_records(table: str = "ngram_lines", line: str = "line", carry: tuple[str, ...] = ("line_id", "corpus_id"), lenient: bool = False) -> str:
    """CTEs ``fields`` and ``kept``: records of lines whose n-gram has at least three tokens.

    Fields and tokens lose trailing empties.  A bad count in a kept line makes
    the cast fail, unless ``lenient``, where such lines are left out.
    """
    cols = "".join(f"{c}, " for c in carry)
    count = "TRY_CAST(f[3] AS BIGINT)" if lenient else "CAST(f[3] AS BIGINT)"
    valid = " AND regexp_full_match(coalesce(f[3], ''), '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL" if lenient else ""
    return f"""
fields AS (
  SELECT {cols}string_split(rtrim({line}, chr(9)), chr(9)) AS f FROM {table}
), kept AS (
  SELECT {cols}f[1] AS ngram, f[2] AS unit, {count} AS occurrences
  FROM fields
  WHERE len(string_split(rtrim(f[1], ' '), ' ')) >= 3{valid}
)"""


def _fold(seed: str) -> str:
    return f"CASE WHEN substr(md5(CAST({seed} AS VARCHAR) || '|' || unit || '|' || ngram), 1, 1) < '8' THEN 1 ELSE 0 END"


def model_ctes(records: str = "kept", keys: tuple[str, ...] = (), seed: str = "42") -> str:
    """CTEs ``folded``, ``counts``, ``buckets``, ``totals``, ``stats``, ``model`` and ``shaped``.

    ``model`` holds ``probability`` (the default setting) and
    ``probability_as_coded`` (bucket mass, record count, 32-bit floats).
    """
    k = "".join(f"{x}, " for x in keys)

    def on(a: str, b: str) -> str:
        return "".join(f" AND {a}.{x} = {b}.{x}" for x in keys)

    ck = "".join(f"c.{x}, " for x in keys)
    group = f"GROUP BY {k}" if keys else ""
    return f"""
folded AS (
  SELECT *, {_fold(seed)} AS fold FROM {records}
), counts AS (
  SELECT {k}ngram,
         CAST(sum(CASE WHEN fold = 0 THEN occurrences ELSE 0 END) AS BIGINT) AS r0,
         CAST(sum(CASE WHEN fold = 1 THEN occurrences ELSE 0 END) AS BIGINT) AS r1,
         CAST(count(*) AS BIGINT) AS n_records
  FROM folded GROUP BY {k}ngram
), buckets AS (
  SELECT {k}0 AS fold, r0 AS r, CAST(count(*) AS BIGINT) AS nr_types, CAST(sum(r1) AS BIGINT) AS tr FROM counts GROUP BY {k}r0
  UNION ALL
  SELECT {k}1 AS fold, r1 AS r, CAST(count(*) AS BIGINT) AS nr_types, CAST(sum(r0) AS BIGINT) AS tr FROM counts GROUP BY {k}r1
), totals AS (
  SELECT {k}CAST(sum(n_records) AS BIGINT) AS total_records, CAST(sum(r0 + r1) AS BIGINT) AS total_occurrences
  FROM counts {group.rstrip(', ')}
), stats AS (
  SELECT {ck}c.ngram, c.r0, c.r1, c.n_records, b0.nr_types AS nr0_types, b0.r * b0.nr_types AS nr0_mass, b0.tr AS tr01,
         b1.nr_types AS nr1_types, b1.r * b1.nr_types AS nr1_mass, b1.tr AS tr10,
         t.total_records, t.total_occurrences
  FROM counts c
  JOIN buckets b0 ON b0.fold = 0 AND b0.r = c.r0{on('b0', 'c')}
  JOIN buckets b1 ON b1.fold = 1 AND b1.r = c.r1{on('b1', 'c')}
  JOIN totals t ON TRUE{on('t', 'c')}
), model AS (
  SELECT {k}ngram, r0, r1, n_records, nr0_types, nr1_types, nr0_mass, nr1_mass, tr01, tr10, total_records, total_occurrences,
         CASE WHEN CAST(total_occurrences AS DOUBLE) * CAST(nr0_types + nr1_types AS DOUBLE) = 0 THEN NULL
              ELSE CAST(tr01 + tr10 AS DOUBLE) / (CAST(total_occurrences AS DOUBLE) * CAST(nr0_types + nr1_types AS DOUBLE))
         END AS probability,
         CASE WHEN CAST(total_records AS FLOAT) * (CAST(nr0_mass AS FLOAT) + CAST(nr1_mass AS FLOAT)) = 0 THEN NULL
              ELSE CAST((CAST(tr01 AS FLOAT) + CAST(tr10 AS FLOAT))
                        / (CAST(total_records AS FLOAT) * (CAST(nr0_mass AS FLOAT) + CAST(nr1_mass AS FLOAT))) AS FLOAT)
         END AS probability_as_coded
  FROM stats
), shaped AS (
  SELECT *, string_split(rtrim(ngram, ' '), ' ') AS w FROM model
)"""


def _grid_p(nr: str, total: str) -> str:
    den = f"CAST(total_{total} AS DOUBLE) * CAST(nr0_{nr} + nr1_{nr} AS DOUBLE)"
    return f"CASE WHEN {den} = 0 THEN NULL ELSE CAST(tr01 + tr10 AS DOUBLE) / ({den}) END"


def _outcome(f: str = "f") -> str:
    return f"""CASE WHEN len(string_split(rtrim({f}[1], ' '), ' ')) < 3 THEN 'drop'
       WHEN regexp_full_match(coalesce({f}[3], ''), '[+-]?[0-9]+') AND TRY_CAST({f}[3] AS BIGINT) IS NOT NULL THEN 'keep'
       ELSE 'error' END"""


def _reason(f: str = "f") -> str:
    return f"""CASE WHEN len(string_split(rtrim({f}[1], ' '), ' ')) < 3 THEN 'short'
       WHEN {f}[3] IS NULL THEN 'no_count'
       WHEN regexp_full_match({f}[3], '[+-]?[0-9]+') AND TRY_CAST({f}[3] AS BIGINT) IS NOT NULL THEN 'ok'
       ELSE 'bad_count' END"""


_CORPUS = kept_records()
_FEED_RECORDS = """
feed_once AS (
  SELECT feed_id, arg_min(line, received_at) AS line FROM line_feed GROUP BY feed_id
), feed_fields AS (
  SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM feed_once
), both_sources AS (
  SELECT ngram, unit, occurrences, 0 AS src FROM kept
  UNION ALL
  SELECT f[1], f[2], CAST(f[3] AS BIGINT), 1 FROM feed_fields WHERE len(string_split(rtrim(f[1], ' '), ' ')) >= 3
)"""

_ORDERED = "ORDER BY context, probability DESC NULLS LAST, ngram"
_SORTED_COLS = "ngram, w[1] || ' ' || w[2] AS context, w[3] AS word"

PARSED_RECORDS = "WITH " + _CORPUS + "\nSELECT line_id, ngram, unit, occurrences FROM kept"

FOLDED_RECORDS = "WITH " + _CORPUS + ", " + model_ctes() + "\nSELECT line_id, ngram, unit, occurrences, fold FROM folded"

HALF_COUNTS = "WITH " + _CORPUS + ", " + model_ctes() + "\nSELECT ngram, r0, r1, n_records FROM counts"

CORPUS_TOTALS = "WITH " + _CORPUS + """
SELECT CAST(count(*) AS BIGINT) AS total_records, CAST(coalesce(sum(occurrences), 0) AS BIGINT) AS total_occurrences FROM kept"""

COUNT_BUCKETS = "WITH " + _CORPUS + ", " + model_ctes() + "\nSELECT fold, r, nr_types, r * nr_types AS nr_mass, tr FROM buckets"

BUCKET_STATISTICS = "WITH " + _CORPUS + ", " + model_ctes() + """
SELECT ngram, r0, r1, nr0_types AS nr0, nr1_types AS nr1, tr01, tr10 FROM stats"""

MODEL_PROBABILITIES = "WITH " + _CORPUS + ", " + model_ctes() + "\nSELECT ngram, probability FROM model"

SORTED_MODEL = "WITH " + _CORPUS + ", " + model_ctes() + f"\nSELECT {_SORTED_COLS}, probability FROM shaped {_ORDERED}"

SORTED_MODEL_AS_CODED = "WITH " + _CORPUS + ", " + model_ctes() + f"""
SELECT {_SORTED_COLS}, probability_as_coded AS probability FROM shaped
ORDER BY context, probability_as_coded DESC NULLS LAST, ngram"""

CLASSIFIED_RECORDS = f"""
WITH fields AS (SELECT key, file, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM seq_pairs)
SELECT key, file, {_outcome()} AS outcome, {_reason()} AS reason FROM fields"""

SHARD_QUALITY = f"""
WITH fields AS (SELECT shard, line, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM ngram_lines),
classified AS (SELECT shard, line, f, {_outcome()} AS outcome FROM fields)
SELECT shard, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE outcome = 'keep') AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE outcome = 'drop') AS BIGINT) AS dropped,
       CAST(count(*) FILTER (WHERE outcome = 'error') AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE line = '') AS BIGINT) AS empty,
       CAST(count(DISTINCT line) AS BIGINT) AS distinct_lines,
       CAST(coalesce(sum(CASE WHEN outcome = 'keep' THEN CAST(f[3] AS BIGINT) END), 0) AS BIGINT) AS kept_occurrences
FROM classified GROUP BY shard"""

REPEATED_RECORD_FILES = """
SELECT file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT (key, value)) AS BIGINT) AS distinct_records,
       CAST(count(*) - count(DISTINCT (key, value)) AS BIGINT) AS repeated_rows
FROM seq_pairs GROUP BY file HAVING count(*) > count(DISTINCT (key, value))"""

FOLD_BALANCE = "WITH " + _CORPUS + ", " + model_ctes() + """
SELECT corpus_id, fold, CAST(count(*) AS BIGINT) AS records, CAST(sum(occurrences) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT ngram) AS BIGINT) AS trigrams
FROM folded GROUP BY corpus_id, fold"""

QUARANTINED_MODEL = (
    "WITH "
    + kept_records("seq_pairs", "value", (), lenient=True)
    + ", "
    + model_ctes()
    + f"\nSELECT {_SORTED_COLS}, probability FROM shaped {_ORDERED}"
)

SETTING_GRID = "WITH " + _CORPUS + ", " + model_ctes() + f"""
SELECT ngram, {_grid_p('types', 'occurrences')} AS p_types_occ, {_grid_p('types', 'records')} AS p_types_rec,
       {_grid_p('mass', 'occurrences')} AS p_mass_occ, {_grid_p('mass', 'records')} AS p_mass_rec
FROM stats"""

SETTING_RANKS = "WITH " + _CORPUS + ", " + model_ctes() + """,
ranked AS (
  SELECT ngram, w[1] || ' ' || w[2] AS context,
         row_number() OVER (PARTITION BY w[1] || ' ' || w[2] ORDER BY probability DESC NULLS LAST, ngram) AS rd,
         row_number() OVER (PARTITION BY w[1] || ' ' || w[2] ORDER BY probability_as_coded DESC NULLS LAST, ngram) AS rc
  FROM shaped
)
SELECT ngram, context, CAST(rd AS INTEGER) AS rank_default, CAST(rc AS INTEGER) AS rank_as_coded, rd <> rc AS moved FROM ranked"""

TOP_3_NEXT_WORDS = "WITH " + _CORPUS + ", " + model_ctes() + """,
ranked AS (
  SELECT w[1] || ' ' || w[2] AS context, w[3] AS word, ngram, probability,
         row_number() OVER (PARTITION BY w[1] || ' ' || w[2] ORDER BY probability DESC NULLS LAST, ngram) AS rank
  FROM shaped
)
SELECT context, CAST(rank AS INTEGER) AS rank, word, ngram, probability FROM ranked WHERE rank <= 3"""

CONTEXT_SUMMARY = "WITH " + _CORPUS + ", " + model_ctes() + """
SELECT w[1] || ' ' || w[2] AS context, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT w[3]) AS BIGINT) AS n_words,
       max(probability) AS max_probability, sum(probability) AS total_probability
FROM shaped GROUP BY context"""

MODEL_PER_CORPUS = "WITH " + _CORPUS + ", " + model_ctes(keys=("corpus_id",)) + f"""
SELECT corpus_id, {_SORTED_COLS}, probability FROM shaped
ORDER BY corpus_id, context, probability DESC NULLS LAST, ngram"""

MODEL_PER_CENTURY = (
    "WITH "
    + _CORPUS
    + """, dated AS (
  SELECT *, CAST(floor(CAST(unit AS INTEGER) / 100) * 100 AS INTEGER) AS century
  FROM kept WHERE regexp_full_match(unit, '[0-9]{1,4}')
), """
    + model_ctes("dated", ("corpus_id", "century"))
    + "\nSELECT corpus_id, century, ngram, probability FROM model"
)

SEED_SWEEP = (
    "WITH "
    + _CORPUS
    + """, seeded AS (
  SELECT kept.*, s.seed FROM kept, range(1, 9) s(seed)
), """
    + model_ctes("seeded", ("seed",), "seed")
    + """
SELECT ngram, min(probability) AS p_min, max(probability) AS p_max, avg(probability) AS p_mean,
       CAST(count(*) FILTER (WHERE probability IS NULL) AS INTEGER) AS n_null
FROM model GROUP BY ngram"""
)

TOP_100_CONTEXTS = "WITH " + _CORPUS + ", " + model_ctes() + """
SELECT w[1] || ' ' || w[2] AS context, CAST(sum(r0 + r1) AS BIGINT) AS estimate
FROM (SELECT *, string_split(rtrim(ngram, ' '), ' ') AS w FROM counts)
GROUP BY context ORDER BY estimate DESC, context LIMIT 100"""

MERGED_COUNTS = (
    "WITH " + _CORPUS + ", " + _FEED_RECORDS + ", " + model_ctes("both_sources") + "\nSELECT ngram, r0, r1, n_records FROM counts"
)

UNION_MODEL = (
    "WITH "
    + _CORPUS
    + ", "
    + _FEED_RECORDS
    + ", "
    + model_ctes("both_sources")
    + f"\nSELECT {_SORTED_COLS}, probability FROM shaped {_ORDERED}"
)

MODEL_CHANGE = (
    "WITH "
    + _CORPUS
    + ", "
    + _FEED_RECORDS
    + """, variants AS (
  SELECT ngram, unit, occurrences, 'before' AS variant FROM both_sources WHERE src = 0
  UNION ALL
  SELECT ngram, unit, occurrences, 'after' AS variant FROM both_sources
), """
    + model_ctes("variants", ("variant",))
    + """
SELECT ngram, max(probability) FILTER (WHERE variant = 'before') AS p_before,
       max(probability) FILTER (WHERE variant = 'after') AS p_after,
       max(probability) FILTER (WHERE variant = 'after') - max(probability) FILTER (WHERE variant = 'before') AS change
FROM model GROUP BY ngram"""
)

LOOKUP_ANSWERS = "WITH " + _CORPUS + ", " + model_ctes(keys=("corpus_id",)) + """,
ranked AS (
  SELECT corpus_id, w[1] || ' ' || w[2] AS context, w[3] AS word, ngram, probability,
         row_number() OVER (PARTITION BY corpus_id, w[1] || ' ' || w[2] ORDER BY probability DESC NULLS LAST, ngram) AS rank
  FROM shaped
)
SELECT q.query_id, CAST(r.rank AS INTEGER) AS rank, r.word, r.ngram, r.probability
FROM context_queries q JOIN ranked r ON r.corpus_id = q.corpus_id AND r.context = q.context
WHERE r.rank <= q.top_k"""

ADJUSTED_COUNTS = "WITH " + _CORPUS + ", " + model_ctes() + """
SELECT fold, r, nr_types, tr, CAST(tr AS DOUBLE) / CAST(nr_types AS DOUBLE) AS adjusted_count FROM buckets"""
