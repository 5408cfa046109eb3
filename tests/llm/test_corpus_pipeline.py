"""The whole pipeline over a small corpus."""

import corpus_pipeline
from heldout.sources.tables import read_table


def test_pipeline_keeps_clean_documents_and_applies_every_stage(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = read_table(spark, tables, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns, name
    final = corpus_pipeline.run(spark, tables)
    assert 0 < final.count() <= docs.count()
    assert final.where("text RLIKE '[A-Za-z0-9]@[a-z0-9]+[.]'").count() == 0
    assert final.where("taken > 2 * size").count() == 0
