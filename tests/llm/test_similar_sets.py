"""The similarity join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction

import numpy as np

from heldout.llm.similar_sets import _odd_cells, _parity_sketch, keep_one_per_group, similar_components

SPACES = " \t\n\x0b\x0c\r"


def words_of(text):
    for c in SPACES:
        text = text.replace(c, " ")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w]


def shingles(text, width):
    words = words_of(text or "")
    size = min(width, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_force(rows, threshold, width):
    sets = {i: shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            x, y = sets[a], sets[b]
            if a < b and x and y and len(x & y) >= threshold * len(x | y):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_documents(seed):
    """Invented texts: chains of edited copies, shared passages, short and odd texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice("ab é ñu Ko li me no pu ra si tu".split()) + str(rng.randrange(60))
    common = [word() for _ in range(25)]
    texts = [None, "", " \n ", "One", "one", "one two", "ONE\ttwo", "É é", "é é", "a b c d", "x " * 3000]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(4, 90))]
        if rng.random() < 0.5:
            base = common + base
        texts.append(" ".join(base))
        for _ in range(rng.randrange(9)):
            base = list(base)
            for _ in range(rng.randrange(3)):
                base[rng.randrange(len(base))] = word()
            texts.append(" ".join(base))
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def run(spark, rows, threshold, width):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = similar_components(docs, threshold, width, frequency_cells=1 << 10).collect()
    return {r.doc_id: (r.n_shingles, r.component_id) for r in out}


def test_equals_brute_force_at_ninety_percent(spark):
    rows = made_up_documents(1)
    assert run(spark, rows, Fraction(9, 10), 3) == brute_force(rows, Fraction(9, 10), 3)


def test_equals_brute_force_with_many_loose_links(spark):
    rows = made_up_documents(2)
    assert run(spark, rows, Fraction(6, 10), 2) == brute_force(rows, Fraction(6, 10), 2)


def test_sketches_never_differ_in_more_cells_than_the_sets_in_shingles():
    rng = np.random.default_rng(3)
    for _ in range(300):
        a, b, both = (rng.integers(0, 1 << 63, rng.integers(0, 400), dtype=np.uint64) for _ in range(3))
        first, second = np.unique(np.append(a, both)), np.unique(np.append(b, both))
        apart = len(np.setxor1d(first, second))
        assert _odd_cells(_parity_sketch(first), _parity_sketch(second)) <= apart
    unrelated = [_parity_sketch(rng.integers(0, 1 << 63, 1000, dtype=np.uint64)) for _ in range(2)]
    assert _odd_cells(*unrelated) > 0.4 * 1000


def test_odd_rows_extra_columns_and_repeated_ids(spark):
    rows = [(1, "a b c d", 5, b"x"), (2, "a b c d", 6, None), (2, "p q r s", 6, None), (3, "p q r s", 7, None),
            (None, "p q r s", 8, None), (None, "alone here", 9, None), (4, None, 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, digest binary")
    got = similar_components(docs, frequency_cells=1 << 10)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, 1, 1), (2, 1, 1), (2, 1, 1), (3, 1, 1), (None, 1, 1), (None, 1, None), (4, 0, 4)], key=str
    )


def test_empty_table(spark):
    assert similar_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_text_vanishes_where_ids_repeat(spark):
    a, b = "one two three four five six seven", "red green blue black white brown grey"
    rows = [(1, a), (2, a), (2, b), (3, b), (None, b), (None, "seen only here once"), (4, ""), (4, ""), (5, None)]
    kept = keep_one_per_group(spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, size int"))
    assert kept.columns == ["doc_id", "text", "size"]
    texts = [r.text for r in kept.collect()]
    assert sorted(texts, key=str) == sorted([a, b, "seen only here once", "", None], key=str)
    unique = spark.createDataFrame([(3, a), (2, a), (5, b)], "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_one_per_group(unique).collect()) == [2, 5]
