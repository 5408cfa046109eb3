"""Tables kept in parts, counts of reissued shards, and what they leave alone. All lines are made up for the test."""

import os
import random

import pytest

from heldout.operators.counts import fold_counts
from heldout.operators.records import assign_folds, parse_records
from heldout.plans.feed import CountsTable
from heldout.plans.jobs import answer_requests, train_and_write
from heldout.plans.reissues import ShardCounts
from heldout.plans.stages import run_stages
from heldout.sources.parts import Parts


def all_files(folder):
    """Every file below ``folder`` with its time and size."""
    found = {}
    for base, _, names in os.walk(folder):
        for name in names:
            status = os.stat(os.path.join(base, name))
            found[os.path.join(base, name)] = (status.st_mtime_ns, status.st_size)
    return found


def counts_of(df):
    return sorted(tuple(r) for r in df.select("ngram", "r0", "r1", "n_records").collect())


def plain_counts(spark, lines):
    return counts_of(fold_counts(assign_folds(parse_records(spark.createDataFrame([(x,) for x in lines], "line string")))))


def test_merges_add_files_and_change_none(spark, scratch):
    lines = [f"w{i % 7} b c\t{i}\t{i + 1}" for i in range(40)]
    table = CountsTable(spark, scratch)
    table.create(fold_counts(assign_folds(parse_records(spark.createDataFrame([(x,) for x in lines[:10]], "line string")))))
    schema = "feed_id long, line string, received_at long"
    for batch in range(6):
        before = all_files(scratch)
        feed = [(i, lines[i], i) for i in range(10 + 5 * batch, 15 + 5 * batch)]
        assert table.merge(spark.createDataFrame(feed, schema))
        after = all_files(scratch)
        assert len(after) > len(before) and before.items() <= after.items()
        assert counts_of(table.counts()) == plain_counts(spark, lines[: 15 + 5 * batch])
    version = table.version()
    assert not table.merge(spark.createDataFrame([(i, lines[i], i + 99) for i in range(10, 40)], schema))
    assert all_files(scratch) == after and table.version() == version
    assert [(p.first, p.last) for p in table.parts.live()] == [(1, 1), (2, 5), (6, 6), (7, 7)]


def test_cut_short_and_repeated_parts(spark, scratch):
    parts = Parts(spark, scratch, fan_in=2)
    rows = lambda n: {"t": spark.range(n)}
    assert parts.read("t") is None and parts.last() == 0
    assert parts.add(rows(1), 1) and not parts.add(rows(5), 1) and parts.add(rows(2), 4)
    os.makedirs(f"{scratch}/part-000000005-000000005-00-cut/t")
    parts.merge_small(lambda some: {"t": parts.read("t", some).select("id")})
    assert [(p.first, p.last, p.level) for p in parts.live()] == [(1, 4, 1)] and parts.read("t").count() == 3


def test_only_changed_shards_are_counted_again(spark, scratch):
    corpus = f"{scratch}/corpus"
    os.mkdir(corpus)
    rng = random.Random(6)
    line = lambda: f"{rng.choice('ab')} {rng.choice('ab')} {rng.choice('abc')}\t{rng.randint(1990, 2000)}\t{rng.randint(1, 9)}"
    shards = {f"s {i}.tsv": [line() for _ in range(20)] for i in range(4)} | {"empty.tsv": []}

    def issue(*names):
        for name in names:
            with open(f"{corpus}/{name}", "w") as file:
                file.writelines(f"{x}\n" for x in shards[name])

    everything = lambda: [x for lines in shards.values() for x in lines]
    counts = ShardCounts(spark, f"{scratch}/counts")
    issue(*shards)
    assert len(counts.update(corpus)) == 4  # an empty file is as good as none
    assert counts_of(counts.counts()) == plain_counts(spark, everything())
    before = all_files(f"{scratch}/counts")
    assert counts.update(corpus) == [] and all_files(f"{scratch}/counts") == before
    for turn in range(5):  # enough updates for parts to be merged
        name = f"s {turn % 3}.tsv"
        shards[name] = [line() for _ in range(15 + turn)]
        issue(name)
        assert [os.path.basename(p) for p in counts.update(corpus)] == [name.replace(" ", "%20")]
        assert counts_of(counts.counts()) == plain_counts(spark, everything())
    os.remove(f"{corpus}/s 3.tsv")
    del shards["s 3.tsv"]
    shards["s 2.tsv"] = []
    issue("s 2.tsv")
    assert len(counts.update(corpus)) == 2 and counts.update(corpus) == []
    assert counts_of(counts.counts()) == plain_counts(spark, everything())


def test_a_corpus_replaced_under_its_names_is_not_resumed(spark, scratch):
    path = f"{scratch}/lines.txt"
    with open(path, "w") as file:
        file.write("a b c\t1990\t3\n")
    lines = lambda: spark.read.text(path)
    run_stages(lines(), f"{scratch}/run", line_col="value", stop_after="counts")
    assert run_stages(lines(), f"{scratch}/run", line_col="value", stop_after="counts").reused == ["counts"]
    with open(path, "w") as file:
        file.write("a b c\t1990\t35\n")
    with pytest.raises(ValueError, match="another corpus"):
        run_stages(lines(), f"{scratch}/run", line_col="value")


def test_the_model_is_sorted_once(spark, scratch):
    records = parse_records(spark.createDataFrame([(f"a b w{i}\t1990\t{i % 5}",) for i in range(50)], "line string"))
    rows = train_and_write(records, scratch)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    text = [r.value for r in spark.read.text(f"{scratch}/text").collect()]
    assert len(text) == 50 and sorted(text) == sorted(f"{r.ngram}\t{r.probability}" for r in rows.collect())


def test_very_long_answers(spark, scratch):
    model = [(1, "hot word", f"hot word w{i:05d}", f"w{i:05d}", (i * 7919 % 6000) / 6000) for i in range(6000)] + [(1, "a b", "a b c", "c", None)]
    model = spark.createDataFrame(model, "corpus_id long, context string, ngram string, word string, probability double")
    asked = [(1, 1, "hot word", 5000), (2, 1, "hot word", 3), (3, 1, "a b", 2), (4, 2, "hot word", 2000), (5, 1, "a b", 0)]
    answers = answer_requests(model, spark.createDataFrame(asked, "query_id long, corpus_id long, context string, top_k int"), scratch).collect()
    ranked = [r.ngram for r in model.where("context = 'hot word'").orderBy(model.probability.desc(), "ngram").collect()]
    for query, want in ((1, ranked[:5000]), (2, ranked[:3]), (3, ["a b c"])):
        got = sorted((r["rank"], r.ngram) for r in answers if r.query_id == query)
        assert got == list(enumerate(want, 1))
    assert len(answers) == 5004
