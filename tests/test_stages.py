"""Saved stages: resuming after a stop, partial outputs, and the record-file run."""

import os
from dataclasses import replace

import pytest

from heldout.operators.model import sort_model
from heldout.operators.records import parse_records
from heldout.plans import stages as S
from heldout.plans.train import train_model
from heldout.sources.files import list_children

# Corpus lines made up for the test.
LINES = [
    "the cat sat\t1990\t1",
    "the cat sat\t1991\t4",
    "the cat ran\t1990\t2",
    "the cat ran\t1992\t1",
    "a dog ran\t1990\t10",
    "a dog ran\t1995\t3",
    "a dog\t1990\t5",
    "a dog sat here\t1990\t1",
    "été très chaud\t1990\t4",
    "the cat ate\t1993\t1",
]


def lines_df(spark, rows=LINES):
    return spark.createDataFrame([(x,) for x in rows], "line string")


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_resume_after_each_stage_gives_identical_rows(spark, scratch):
    lines = lines_df(spark)
    want = rows_of(sort_model(train_model(parse_records(lines), work_dir=os.path.join(scratch, "plain"))))
    for stop in S.STAGES[:-1]:
        run_dir = os.path.join(scratch, f"stop-{stop}")
        first = S.run_stages(lines, run_dir, stop_after=stop)
        assert first.completed[-1] == stop and not first.reused
        second = S.run_stages(lines, run_dir)
        assert second.succeeded
        assert second.reused == list(S.STAGES[: S.STAGES.index(stop) + 1])
        assert rows_of(sort_model(second.model)) == want
        text_attempts = list_children(spark, os.path.join(run_dir, "text"))
        assert len(text_attempts) == 1


def test_partly_written_stage_is_redone(spark, scratch):
    lines = lines_df(spark)
    run_dir = os.path.join(scratch, "run")
    S.run_stages(lines, run_dir, stop_after="counts")
    # A statistics attempt that never committed: some output but no marker.
    partial = os.path.join(run_dir, "statistics", "attempt-0001", "statistics")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000.parquet"), "wb") as fh:
        fh.write(b"cut short")
    run = S.run_stages(lines, run_dir)
    assert run.succeeded and run.reused == ["counts"]
    assert sorted(list_children(spark, os.path.join(run_dir, "statistics"))) == ["attempt-0001", "attempt-0002"]
    want = rows_of(sort_model(train_model(parse_records(lines), work_dir=os.path.join(scratch, "plain"))))
    assert rows_of(sort_model(run.model)) == want


def write_sequence_file(spark, rows, path, codec="org.apache.hadoop.io.compress.DefaultCodec"):
    # Keys above 2**31 reach Hadoop as LongWritable.
    rdd = spark.sparkContext.parallelize([(2**40 + i, v) for i, v in enumerate(rows)], 2)
    rdd.saveAsSequenceFile(path, codec)


def test_cluster_run_on_clean_record_files_equals_training(spark, scratch):
    path = os.path.join(scratch, "records")
    write_sequence_file(spark, LINES + LINES[:2], path)
    run, model = S.cluster_run(spark, path, os.path.join(scratch, "run"))
    assert run.succeeded
    want = rows_of(sort_model(train_model(parse_records(lines_df(spark, LINES + LINES[:2])), work_dir=os.path.join(scratch, "plain"))))
    assert rows_of(model) == want


def test_cluster_run_stops_at_the_first_failure(spark, scratch):
    path = os.path.join(scratch, "records")
    write_sequence_file(spark, LINES + ["a b c\t1990\t1.5"], path)
    run_dir = os.path.join(scratch, "run")
    run, model = S.cluster_run(spark, path, run_dir)
    assert run.failed == "counts" and run.completed == []
    assert model.collect() == []
    assert not {"statistics", "model", "text"} & set(list_children(spark, run_dir))


def test_sequence_lines_round_trip(spark, scratch):
    from heldout.sources.sequence import read_sequence_lines

    # Values made up for the test: tabs, carriage returns, spaces, empties and a long token.
    values = ["a b c\t1\t2\r", "", "  x  ", "é\tè", "w" * 5000] * 3
    for codec in ("org.apache.hadoop.io.compress.DefaultCodec", None):
        path = os.path.join(scratch, f"records-{codec is None}")
        write_sequence_file(spark, values, path, codec)
        assert sorted(r.value for r in read_sequence_lines(spark, path).collect()) == sorted(values)


def test_another_run_is_not_resumed(spark, scratch):
    run_dir = os.path.join(scratch, "run")
    S.run_stages(lines_df(spark), run_dir, stop_after="counts")
    with pytest.raises(ValueError, match="other settings or another corpus"):
        S.run_stages(lines_df(spark), run_dir, replace(S.DEFAULT, seed=7))
    with pytest.raises(ValueError, match="other settings or another corpus"):
        S.run_stages(lines_df(spark, LINES[1:]), run_dir)
    assert S.run_stages(lines_df(spark), run_dir).reused == ["counts"]
