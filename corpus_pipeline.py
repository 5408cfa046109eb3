"""From raw documents to a training mix.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the corpus tables.  Its result is written as Parquet and read
again, so a lost executor or a stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heldout.llm.mixing import mixed_documents
from heldout.llm.personal_data import mask_personal_data
from heldout.llm.phrase_index import decontaminate
from heldout.llm.quality_vote import keep_good
from heldout.llm.similar_sets import keep_one_per_group
from heldout.sources.tables import new_run_dir, read_table, save_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are mostly of good quality."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a ten-word phrase of a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the training mix, with the words that it takes of each."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_people),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result."""
    run_dir = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = save_table(stage(spark, docs, sf_dir), f"{run_dir}/stage-{number}")
    return docs
