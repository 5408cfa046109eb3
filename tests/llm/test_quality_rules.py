"""Measurements against a plain count, policies and ablations."""

import random
import re

from heldout.llm.quality_rules import ablation, document_rules, rule_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_count(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    dup = sum(line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(covered), failed


def made_up_texts():
    rng = random.Random(9)
    word = lambda: rng.choice(["a", "É", "é", "The", "the", "😀#", "x|y", "\n", "\n", "\r", "word" + str(rng.randrange(99))])
    return [None, "", " \n\n", "a", "a a", "a a a a", "\n".join(["same line here"] * 40)] + [
        " ".join(word() for _ in range(rng.randrange(150))) for _ in range(60)
    ]


def test_measures_equal_plain_count(spark, scratch):
    texts = dict(enumerate(made_up_texts()))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for row in document_rules(spark, scratch).collect():
        assert tuple(row[1:7]) == plain_count(texts[row.doc_id]), repr(texts[row.doc_id])
        assert not (row.base_failed and row.kept)


def test_ablation_counts_each_rule(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, "too short", 1), (2, clean, 1), (3, clean.upper(), 1), (4, "A B", 1)], "doc_id int, text string, failed int")
    ledger = rule_ledger(docs)
    got = {r.rule: (r.failing, r.failing_alone) for r in ablation(ledger, "web-1").collect()}
    assert got["few_words"] == (2, 1) and got["shouting"] == (2, 1) and got["many_symbols"] == (0, 0)
    assert ablation(rule_ledger(docs.limit(0)), "web-1").count() == 0
