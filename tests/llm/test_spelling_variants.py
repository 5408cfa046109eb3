"""Spelling variants against all pairs of words. The words are made up for the test."""

import random

from heldout.llm.spelling_variants import frequent_words, letter_runs, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter parts two words."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts, times=10):
    rows, form = set(), {}
    found = {w: [v for v in counts if near(w, v)] for w in counts}
    for w, others in found.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= times * counts[w]:
            form[w] = best
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(found[w]), counts.get(form.get(w))))
    return rows


def test_variants_equal_all_pairs(spark, scratch):
    rng = random.Random(3)
    parts = ["ab", "ba", "ca", "é", "ñ", "aa", "zz", "b"]
    words = {"".join(rng.choices(parts, k=rng.randint(3, 5))) for _ in range(500)}
    # long words, letters that share a group, a chain of forms, and ties between them
    words |= {"a" * 3000, "a" * 3001, "a" * 1500 + "b" + "a" * 1499, "日本語日本語", "日本語日本", "kettle", "kettles", "kettless", "settle", "nettle"}
    counts = {w: 10 ** rng.randint(0, 5) for w in words} | {"kettle": 10**6, "kettles": 10**4, "kettless": 10**2, "settle": 10**7, "nettle": 10**7}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = brute_force(counts)
    assert sum(r[1] is not None for r in want) > 50
    for cell_words in (10, 20_000):
        got = [tuple(r) for r in spelling_variants(table, f"{scratch}/{cell_words}", cell_words=cell_words).collect()]
        assert set(got) == want and len(got) == len(want)


def test_words_of_odd_texts(spark, scratch):
    rows = [(1, "Kitchen kitchen's KITCHEN"), (1, None), (2, ""), (3, "Éclairs éclairs Éclairs x_kitchens7kitchens"), (None, "y" * 100_000)]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, word int")
    words = frequent_words(letter_runs(docs).withColumnRenamed("run", "word"))
    assert {tuple(r) for r in words.collect()} == {("kitchen", 3), ("Éclairs", 2), ("kitchens", 2)}
    assert spelling_variants(words.limit(0), scratch).collect() == []
