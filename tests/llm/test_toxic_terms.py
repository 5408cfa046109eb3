"""The term automaton against plain edit distances, and scores of labelled and odd texts. All words are made up for the test."""

import random

from pyspark.sql import functions as F

from heldout.llm.toxic_terms import build_automaton, document_toxicity, find_terms, fit_toxicity, score_toxicity


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_automaton_equals_edit_distances():
    rng = random.Random(2)
    make = lambda low, high: "".join(rng.choices("abñ", k=rng.randint(low, high)))
    terms = sorted({make(4, 7) + "$" for _ in range(25)} | {make(4, 6) for _ in range(5)})
    words = [make(3, 9) for _ in range(3000)]
    words += [t.removesuffix("$") for t in terms] + ["", "aa1ba", "日本語"]
    texts = [" ".join(words[i : i + 7]).upper() for i in range(0, len(words), 7)] + ["", "  .. "]
    text, term, misspelt, _ = find_terms(build_automaton(terms), texts)
    want = set()
    for i, content in enumerate(texts):
        for word in content.lower().split():
            for j, t in enumerate(terms):
                if t.endswith("$"):
                    if word == t[:-1]:
                        want.add((i, j, False))
                    elif len(t) > 5 and one_edit(word, t[:-1]):
                        want.add((i, j, True))
                elif word.startswith(t):
                    want.add((i, j, False))
    assert {(int(a), int(b), bool(c)) for a, b, c in zip(text, term, misspelt)} == want and len(want) > 100


def test_quotation_misspelling_and_odd_rows(spark, scratch):
    rng = random.Random(4)
    plain = ["river", "stone", "paper", "window", "garden", "silver", "market", "letter"]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=12)
        if i % 3 == 0:
            words[5] = "grobbel"
        rows.append((i, " ".join(words), i % 3 == 0))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels, scratch)
    cases = {
        "abuse": "you grobbel of a stone", "misspelt": "you GROBEL, paper", "quoted": 'they wrote "you grobbel" in a letter', "clean": "a letter from the market",
        "empty": "", "null": None, "long": "river " * 300_000, "long word": "grobbel" * 50_000,
    }
    odd = spark.createDataFrame([(k, t, "x") for k, t in cases.items()], "doc_id string, text string, score string")
    scores = {r.doc_id: r.score for r in score_toxicity(odd, model).collect()}
    assert min(scores["abuse"], scores["misspelt"]) > 0.5 > 0.3 > scores["clean"] == scores["empty"] == scores["null"] == scores["long"] == scores["long word"]
    assert scores["clean"] < scores["quoted"] < scores["misspelt"] < scores["abuse"]
    assert fit_toxicity(docs, labels.limit(0), f"{scratch}/none") is None
    assert {r.score for r in score_toxicity(odd, None).collect()} == {0.5} and score_toxicity(odd.limit(0), model).count() == 0


def test_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = document_toxicity(spark, tables).join(labels, "doc_id").where(F.col("held_out")).collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    wrong = [r.predicted for r in rows if r.toxic == 0]
    assert len(caught) > 100 and sum(caught) >= 0.8 * len(caught) and sum(wrong) <= 0.02 * len(wrong)
