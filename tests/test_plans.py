"""Shape of the physical plans: broadcast lookups, pruned scans, no Python in the model."""

from heldout.operators.model import sort_model
from heldout.plans import jobs
from heldout.plans.train import train_model


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_plan(spark, data_dir, scratch):
    records = jobs.corpus_records(spark, f"{data_dir}/sf0.01")
    plan = plan_text(sort_model(train_model(records, work_dir=scratch)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Window" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The saved counts are read with only the columns the model needs.
    assert "ReadSchema: struct<ngram:string,r0:bigint,r1:bigint>" in sort_model(train_model(records, work_dir=scratch + "/b"))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    plan = plan_text(jobs.top_k_next_words(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in plan


def test_bucket_filters_reach_the_scan(spark, data_dir, scratch):
    records = jobs.corpus_records(spark, f"{data_dir}/sf0.01")
    df = train_model(records, work_dir=scratch)
    text = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(fold), EqualTo(fold,0)" in text
