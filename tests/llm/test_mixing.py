"""Source targets against exact fractions, and what a mix takes of each document."""

from collections import defaultdict
from fractions import Fraction

import pytest

from heldout.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes):
    """Shares by weight, cut at twice a source's size, the excess shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_sources, target = Fraction(3, 2) * sum(sizes.values()), set(order), {}
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] >= 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_sources}
        target |= {s: Fraction(2 * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        open_sources -= full
    return target


def made_up_rows():
    rows = [(i, "w " * (i * 7 % 40), ["b", "a", "é", "z", None, "Z"][i * i % 6 if i % 3 else 0]) for i in range(300)]
    return rows + [(900, None, "a"), (901, " \t", "only empty"), (5, "w w w", "a"), (5, "w w w", "a"), (None, "x y", None)]


def test_targets_sizes_and_budget(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = expected_targets(sizes)
    source_of = defaultdict(set)
    for i, text, source in rows:
        source_of[i].add(source)
    got = mix_sources(docs, key_ranges=8).collect()
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        source = next(s for s in source_of[r.doc_id] if sizes[s] == r.source_size and float(targets[s]) == pytest.approx(r.target))
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_reruns_and_partitions_agree_and_weights_matter(spark):
    rows = [(i, "w " * 10 + ("# " * 10 if i % 2 else "v " * 10), s) for i in range(400) for s in ("a", "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    first = sorted(map(tuple, mix_sources(docs, share=0.3).collect()))
    assert first == sorted(map(tuple, mix_sources(docs.repartition(7), share=0.3, key_ranges=3).collect()))
    taken = {odd: sum(r[5] for r in first if r[0] % 2 == odd) for odd in (0, 1)}
    assert taken[0] > 1.2 * taken[1]


def test_mixed_documents_keep_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 5, 1), (1, "a b", "s", 5, 1), (2, None, "s", 6, 1)], SCHEMA + ", taken int, key int")
    got = mixed_documents(docs)
    assert got.columns == ["doc_id", "text", "source", "key", "size", "taken"]
    assert [tuple(r) for r in got.collect()] == [(1, "a b", "s", 1, 2, 3)] * 2
    assert mix_sources(docs.limit(0)).count() == 0
