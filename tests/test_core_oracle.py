"""The core jobs against the DuckDB statements of what they return."""

import pytest

from heldout.plans import jobs
from heldout.plans import expected_sql as Q

from tests.helpers import duck, first_difference, same_rows

CASES = [
    ("parse_trigram_records", jobs.parse_trigram_records, Q.PARSED_RECORDS, False),
    ("assign_folds", jobs.assign_folds, Q.FOLDED_RECORDS, False),
    ("split_and_count", jobs.split_and_count, Q.HALF_COUNTS, False),
    ("corpus_totals", jobs.corpus_totals, Q.CORPUS_TOTALS, False),
    ("count_buckets", jobs.count_buckets, Q.COUNT_BUCKETS, False),
    ("bucket_statistics", jobs.bucket_statistics, Q.BUCKET_STATISTICS, False),
    ("generate_probability", jobs.generate_probability, Q.MODEL_PROBABILITIES, False),
    ("train_model", jobs.train_model, Q.SORTED_MODEL, True),
    ("train_model_as_coded", jobs.train_model_as_coded, Q.SORTED_MODEL_AS_CODED, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, name, job, sql, ordered):
    tables = f"{data_dir}/sf0.01"
    got = job(spark, tables).collect()
    want = duck(tables).execute(sql).fetchall()
    assert same_rows(got, want, ordered=ordered), first_difference(got, want)
