"""Model tests, phrases, fixed expressions and interpolation weights against SQL and plain computations."""

import collections
import itertools
import math
import random

import pytest

from heldout.operators.collocations import next_word_counts, pointwise_information
from heldout.operators.evaluation import cross_entropy
from heldout.operators.interpolation import heldout_frequencies, interpolation_weights, triple_counts
from heldout.operators.phrases import best_next_words, follow
from heldout.plans import word_jobs as W
from heldout.plans.feed import one_delivery
from tests.helpers import duck, first_difference, same_rows

CASES = [
    (W.evaluate_model_on_feed, W.MODEL_ON_FEED),
    (W.collocation_strength, W.COLLOCATIONS),
    (W.generate_phrases, W.PHRASES),
    (W.train_smoothed_model, W.SMOOTHED_MODEL),
    (W.usage_shifts, W.USAGE_SHIFTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    tables = f"{data_dir}/sf0.01"
    got = job(spark, tables).collect()
    want = duck(tables).execute(sql).fetchall()
    assert same_rows(got, want, rel=1e-9), first_difference(got, want)


def plain_frequencies(folded):
    """(f1, f2, f3, held-out occurrences) of every triple of half 1, by nested counters."""
    n = collections.Counter()
    for ngram, occurrences, fold in folded:
        a, b, c = ngram.split(" ")[:3]
        if fold == 0 and occurrences > 0:
            for key in ("abc", a, b, c), ("ab", a, b), ("bc", b, c), ("b", b), ("c", c), ("",):
                n[key] += occurrences
    rows = []
    for ngram, occurrences, fold in folded:
        a, b, c = ngram.split(" ")[:3]
        if fold == 1 and occurrences > 0:
            share = lambda x, y: n[x] / n[y] if n[y] else 0.0
            rows.append((share(("c", c), ("",)), share(("bc", b, c), ("b", b)), share(("abc", a, b, c), ("ab", a, b)), occurrences))
    return rows


def grid_bits(rows, steps=200):
    """The least cost in bits on a fine grid of weights."""
    known = [r for r in rows if r[0] > 0]
    total = sum(r[3] for r in known)
    best = math.inf
    for i, j in itertools.product(range(steps + 1), repeat=2):
        if i + j <= steps:
            w = (i / steps, j / steps, (steps - i - j) / steps)
            p = [sum(x * y for x, y in zip(w, r)) for r in known]
            if min(p) > 0:
                best = min(best, -sum(r[3] * math.log2(q) for r, q in zip(known, p)) / total)
    return best, total, sum(r[3] for r in rows) - total


def test_weights_are_as_good_as_a_grid_search(spark):
    rng = random.Random(5)
    corpora = {
        # random words, so that single-word frequencies predict best and other weights are near 0
        1: [(" ".join(rng.choices("abcd", k=3)), rng.randint(1, 9), rng.randint(0, 1)) for _ in range(300)],
        # equal halves, so that single-word frequencies are of no use
        2: [(t, n, fold) for t, n in (("a b c", 5), ("a b d", 3), ("b c d", 9), ("c d e x", 2)) for fold in (0, 1)],
        # a word that half 0 lacks, counts below 1, and an empty token
        3: [("a b c", 4, 0), ("a b z", 2, 1), ("a b c", 1, 1), (" b c", 3, 1), ("a b c", -7, 0), ("a b c", 0, 1)],
        # nothing in half 0
        4: [("a b c", 4, 1)],
    }
    rows = [(k, *r) for k, part in corpora.items() for r in part]
    folded = spark.createDataFrame(rows, "corpus_id long, ngram string, occurrences long, fold int")
    keys = ("corpus_id",)
    got = {r.corpus_id: r for r in interpolation_weights(heldout_frequencies(triple_counts(folded, keys), keys), keys).collect()}
    assert sorted(got) == [1, 2, 3]
    for corpus, r in got.items():
        bits, total, unseen = grid_bits(plain_frequencies(corpora[corpus]))
        assert r.bits <= bits + 1e-4 and (r.heldout, r.unseen) == (total, unseen)
        assert min(r.w1, r.w2, r.w3) >= 0 and math.isclose(r.w1 + r.w2 + r.w3, 1)
    assert got[2].w1 < 0.01


def plain_phrase(best, context):
    phrase, seen, at = context, set(), context
    while at in best and at not in seen:
        seen.add(at)
        phrase += " " + best[at]
        at = at.split(" ")[1] + " " + best[at]
    return phrase, len(seen)


def test_phrases_equal_a_plain_loop(spark, scratch):
    rng = random.Random(1)
    words = [str(i) for i in range(12)]
    best = {f"{a} {b}": rng.choice(words) for a in words for b in words if rng.random() < 0.95}
    best |= {f"x{i} x{i + 1}": f"x{i + 2}" for i in range(50)}  # longer than the longest leap
    best |= {"o o": "o", " e": "", "e ": "e"}  # a word that follows itself, and empty tokens
    rows = [(1, c, w) for c, w in best.items()]
    requests = [(1, c) for c in [*best, "nothing here", None, "o o", "o  o", "x0", ""]] + [(2, "o o")]
    got = follow(
        spark.createDataFrame(requests, "corpus_id long, context string"), spark.createDataFrame(rows, "corpus_id long, context string, word string"), scratch
    ).collect()
    assert {r.context: (r.phrase, r.added) for r in got} == {c: plain_phrase(best, c) for c in best}
    assert len(got) == len(best)


def test_best_next_word_order(spark):
    rows = [("a b c", 0.1), ("a b d", None), ("a b ca", 0.2), ("a b cb", 0.2), ("e f g", None), ("e f a", None)]
    model = spark.createDataFrame([(1, n, n[:3], p) for n, p in rows], "corpus_id long, ngram string, context string, probability double")
    assert {(r.context, r.word) for r in best_next_words(model).collect()} == {("a b", "ca"), ("e f", "a")}


def test_information_beyond_64_bits(spark):
    rows = [("a b c", 4 * 10**18), ("a b d", 10**18), ("x y c", 10**18), ("x y c", -5)]
    counts = next_word_counts(spark.createDataFrame(rows, "ngram string, occurrences long"))
    got = {(r.context, r.word): r for r in pointwise_information(counts).collect()}
    assert got["a b", "c"].context_total == 5 * 10**18 and got["a b", "c"].word_total == 5 * 10**18
    assert math.isclose(got["a b", "c"].pmi, math.log2(4 * 6 / 25)) and math.isclose(got["a b", "d"].pmi, math.log2(6 / 5))


def test_cross_entropy_ignores_redeliveries(spark):
    feed = [(1, 7, "a b c", 3, 10), (2, 7, "a b d", 5, 11), (1, 7, "a b c", 3, 12), (3, 8, "a b c", 2, 13), (4, 7, "a b c", -9, 14), (5, 7, "a b c", 3, 15)]
    model = spark.createDataFrame([(7, "a b c", 0.25), (7, "a b d", None), (7, "x y z", 0.5)], "corpus_id long, ngram string, probability double")
    for rows in (feed, feed[::-1]):
        once = one_delivery(spark.createDataFrame(rows, "feed_id long, corpus_id long, ngram string, occurrences long, received_at long"))
        got = {tuple(r) for r in cross_entropy(once, model, ["corpus_id"]).collect()}
        assert got == {(7, 11, 6, 2.0), (8, 2, 0, None)}
