"""Reports, per-group models and feed merges against their DuckDB statements."""

import pytest

from heldout.plans import jobs
from heldout.plans import expected_sql as Q

from tests.helpers import duck, first_difference, same_rows

CASES = [
    ("classify_lines", jobs.classify_lines, Q.CLASSIFIED_RECORDS, False),
    ("shard_quality_report", jobs.shard_quality_report, Q.SHARD_QUALITY, False),
    ("duplicate_records_report", jobs.duplicate_records_report, Q.REPEATED_RECORD_FILES, False),
    ("fold_balance", jobs.fold_balance, Q.FOLD_BALANCE, False),
    ("quarantine_bad_lines", jobs.quarantine_bad_lines, Q.QUARANTINED_MODEL, True),
    ("model_setting_grid", jobs.model_setting_grid, Q.SETTING_GRID, False),
    ("compare_settings_rank", jobs.compare_settings_rank, Q.SETTING_RANKS, False),
    ("top_k_next_words", jobs.top_k_next_words, Q.TOP_3_NEXT_WORDS, False),
    ("context_summary", jobs.context_summary, Q.CONTEXT_SUMMARY, False),
    ("train_model_per_corpus", jobs.train_model_per_corpus, Q.MODEL_PER_CORPUS, True),
    ("train_model_by_century", jobs.train_model_by_century, Q.MODEL_PER_CENTURY, False),
    ("model_seed_sweep", jobs.model_seed_sweep, Q.SEED_SWEEP, False),
    ("approx_top_contexts", jobs.approx_top_contexts, Q.TOP_100_CONTEXTS, True),
    ("upsert_counts_from_feed", jobs.upsert_counts_from_feed, Q.MERGED_COUNTS, False),
    ("union_corpus_model", jobs.union_corpus_model, Q.UNION_MODEL, True),
    ("model_change_after_feed", jobs.model_change_after_feed, Q.MODEL_CHANGE, False),
    ("lookup_contexts", jobs.lookup_contexts, Q.LOOKUP_ANSWERS, False),
    ("heldout_adjusted_counts", jobs.heldout_adjusted_counts, Q.ADJUSTED_COUNTS, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, name, job, sql, ordered):
    tables = f"{data_dir}/sf0.01"
    got = job(spark, tables).collect()
    want = duck(tables).execute(sql).fetchall()
    assert same_rows(got, want, ordered=ordered, rel=1e-9), first_difference(got, want)
