"""Phrase matches against a brute-force search for every window of every item."""

import random
import re
from hashlib import sha256

from heldout.llm.phrase_index import benchmark_overlap, decontaminate, find_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def overlap(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, phrase in items:
        p = words_of(phrase)
        size = min(10, len(p))
        windows = {tuple(p[i : i + size]) for i in range(len(p) - size + 1)} if p else set()
        for i in range(len(words)):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    digest = sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


def made_up_tables(seed):
    """Invented texts that quote invented items whole, in part, with changes, or not at all."""
    rng = random.Random(seed)
    words = lambda n: [rng.choice("The of And É é ß x9 übung la zu".split()) for _ in range(n)]
    items = [(i, " ".join(words(n))) for i, n in enumerate([3, 9, 10, 11, 30, 45, 2, 14])] + [(90, None), (91, ""), (92, "...")]
    items += [(93, items[5][1]), (5, items[5][1]), (94, "the THE the the the the the the the the the the")]
    docs = [(1, None), (2, ""), (3, "--- ---"), (4, "the " * 400), (5, "É")]
    for i in range(10, 60):
        quoted = words_of(rng.choice(items[:8])[1])
        a = rng.randrange(len(quoted))
        text = words(rng.randrange(30)) + quoted[a if rng.random() < 0.5 else 0 :] + words(rng.randrange(30))
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    return docs, items


def test_overlap_equals_brute_force(spark, scratch):
    docs, items = made_up_tables(3)
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r[0]: tuple(r[1:]) for r in benchmark_overlap(spark, scratch).collect()}
    assert got == {i: overlap(t, items) for i, t in docs}


def test_decontaminate_keeps_clean_rows_whole(spark):
    leak = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, f"so {leak} it is", 7, 1), (2, "clean", 8, 2), (2, "clean", 8, 2), (None, leak, 9, 3), (None, None, 9, 4)],
        "doc_id long, text string, key long, pos int",
    )
    items = spark.createDataFrame([(1, leak)], "item_id long, text string")
    kept = decontaminate(docs, items)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(2, "clean", 8, 2), (2, "clean", 8, 2), (None, None, 9, 4)]
    assert decontaminate(docs, items.limit(0)).count() == 5
    assert decontaminate(docs.limit(0), items).count() == 0


def test_proximity_finds_reordered_phrase(spark):
    docs = spark.createDataFrame([(1, "b a d c f e h g j i"), (2, "a k l m n o p q r s")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    assert find_matches(docs, items).count() == 0
    near = find_matches(docs, items, near=0.8).collect()
    assert {(r.doc_id, r.exact) for r in near} == {(1, False)}
