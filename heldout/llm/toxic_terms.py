"""Toxicity by a lexicon of abusive terms that also catches misspelt ones.

The lexicon is learnt from labelled texts: whole words, and stems that start
many words, which toxic texts use far more often than others.  The terms form
a trie.  Its intersection with the Levenshtein automata of all terms is one
deterministic automaton, which reads every word of every text once and accepts
terms as they are written and whole words with one letter wrong.

What a match counts for depends on the text around it: a term inside quotation
marks is more likely reported than meant.  A logistic regression over the
matched terms gives the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.sources.tables import new_run_dir, read_table, save_table

STEM_LENGTHS = range(4, 11)
LONGEST_TERM = 30
MISSPELT_FROM = 5
MISSPELT_VALUE = 0.7
QUOTES = '"“”„«»‟‹›'
WINDOW = 200
CHARACTERS_AT_ONCE = 4_000_000
NO_LABELS = 0.5
END = "$"
# how sure a match is meant before any text was seen: outside and inside of quotation marks
PRIOR, PRIOR_MATCHES = np.array([0.9, 0.2]), 20

_CODES = 0x3000
_IN_WORD = np.array([chr(i).isalnum() for i in range(_CODES)])
_IS_QUOTE = np.isin(np.arange(_CODES), [ord(c) for c in QUOTES])


@dataclass
class Automaton:
    """A deterministic automaton over lower-case words; state 0 is dead and state 1 the start."""

    terms: list[str]
    letters: np.ndarray  # the column of each character in `moves`; 0 for those in no term
    moves: np.ndarray
    ending: dict[int, list[tuple[int, bool]]] = field(default_factory=dict)  # (term, misspelt) at the end of a word
    passing: dict[int, list[tuple[int, bool]]] = field(default_factory=dict)  # stems, accepted within a word


def build_automaton(terms: list[str]) -> Automaton:
    """The automaton of whole words, written with a final ``$``, and stems."""
    children: list[dict[str, int]] = [{}]
    whole: dict[int, int] = {}
    stems: dict[int, int] = {}
    for number, term in enumerate(terms):
        node = 0
        for letter in term.removesuffix(END):
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
            node = children[node][letter]
        (whole if term.endswith(END) else stems)[node] = number

    def with_gaps(places: set[tuple[int, int]]) -> frozenset:
        """``places`` and those reached by leaving out a letter of the term."""
        return frozenset(places | {(child, 1) for node, wrong in places if not wrong for child in children[node].values()})

    def move(places: frozenset, letter: str | None) -> frozenset:
        out = set()
        for node, wrong in places:
            if letter in children[node]:
                out.add((children[node][letter], wrong))
            if not wrong:
                out.add((node, 1))
                out |= {(child, 1) for child in children[node].values()}
        return with_gaps(out)

    alphabet = sorted({letter for node in children for letter in node})
    start = with_gaps({(0, 0)})
    numbers, rows, queue = {frozenset(): 0, start: 1}, [[0] * (len(alphabet) + 1)], [start]
    automaton = Automaton(terms, np.zeros(_CODES, np.int32), np.empty(0))
    for places in queue:
        known = {letter for node, _ in places for letter in children[node]}
        targets = {letter: move(places, letter) for letter in [None, *known]}
        for target in targets.values():
            if target not in numbers:
                numbers[target] = len(numbers)
                queue.append(target)
        rows.append([numbers[targets.get(letter, targets[None])] for letter in [None, *alphabet]])
        state = numbers[places]
        ends = {whole[node]: True for node, wrong in places if wrong and node in whole and len(terms[whole[node]]) > MISSPELT_FROM}
        ends |= {whole[node]: False for node, wrong in places if not wrong and node in whole}
        passed = [(stems[node], False) for node, wrong in places if not wrong and node in stems]
        if ends:
            automaton.ending[state] = list(ends.items())
        if passed:
            automaton.passing[state] = passed
    automaton.moves = np.array(rows, np.int32)
    automaton.letters[[ord(letter) for letter in alphabet]] = np.arange(1, len(alphabet) + 1)
    return automaton


def find_terms(automaton: Automaton, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every match in ``texts``, as arrays: text, term, whether misspelt, whether quoted.

    All words are read side by side, a letter at a time; most are dead after a few.
    """
    joined = "\n".join(texts).lower() if len(texts) > 1 else texts[0].lower()
    lengths = np.array([len(text.lower()) for text in texts])
    codes = np.minimum(np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), _CODES - 1)
    bounds = np.flatnonzero(np.diff(np.concatenate(([False], _IN_WORD[codes], [False])).astype(np.int8)))
    starts, ends = bounds[::2], bounds[1::2]
    letters = automaton.letters[codes]
    passing, ending = (np.isin(np.arange(len(automaton.moves)), list(found)) for found in (automaton.passing, automaton.ending))
    at, state, word = starts.copy(), np.ones(len(starts), np.int32), np.arange(len(starts))
    found = []
    while len(at):
        state = automaton.moves[state, letters[at]]
        at += 1
        over = at == ends[word]
        for accepted, table in ((passing[state], automaton.passing), (over & ending[state], automaton.ending)):
            found += [(starts[word[i]], *match) for i in np.flatnonzero(accepted) for match in table[int(state[i])]]
        alive = (state > 0) & ~over
        at, state, word = at[alive], state[alive], word[alive]
    if not found:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, bool, bool))
    place, term, misspelt = (np.array(column) for column in zip(*found))
    # inside: an odd number of marks since the line began, and another one soon after
    marks = np.append(0, np.cumsum(_IS_QUOTE[codes]))
    lines = np.append(0, np.flatnonzero(codes == 10) + 1)
    line = lines[np.searchsorted(lines, place, side="right") - 1]
    quoted = ((marks[place] - marks[line]) % 2 == 1) & (marks[np.minimum(place + WINDOW, len(codes))] > marks[place])
    text = np.searchsorted(np.cumsum(lengths + 1), place, side="right")
    return text, term, misspelt, quoted


def term_counts(texts: Iterator[str]) -> Counter:
    """How many of ``texts`` have each whole word and each stem."""
    counts: Counter = Counter()
    for text in texts:
        words = set("".join(c if c.isalnum() else " " for c in text.lower()).split())
        known = {word + END for word in words if 3 <= len(word) <= LONGEST_TERM}
        known.update(word[:n] for word in words for n in STEM_LENGTHS if n < len(word))
        counts.update(known)
    return counts


def surprise(toxic: Column, other: Column, toxic_texts: int, other_texts: int) -> Column:
    """The log-likelihood ratio (G squared) of a term's counts against equal shares."""
    whole = toxic_texts + other_texts
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    both = toxic + other
    cells = [(toxic, toxic_texts, both), (other, other_texts, both), (toxic_texts - toxic, toxic_texts, whole - both), (other_texts - other, other_texts, whole - both)]
    return 2 * sum((part(seen, total * margin / whole) for seen, total, margin in cells), F.lit(0.0))


def choose_terms(counted: list[tuple[str, int]]) -> list[str]:
    """The most telling terms: a stem is left out if a longer term is found in nearly the same toxic texts."""
    toxic = dict(counted)
    follower: dict[str, int] = {}
    for term, count in counted:
        bare = term.removesuffix(END)
        for n in range(min(STEM_LENGTHS), len(bare) + term.endswith(END)):
            follower[bare[:n]] = max(follower.get(bare[:n], 0), count)
    return [term for term in toxic if follower.get(term, 0) < 0.95 * toxic[term]]


@dataclass
class ToxicityModel:
    automaton: Automaton
    misspelt: np.ndarray  # which terms may be misspelt
    meant: np.ndarray  # how much a match counts, outside and inside of quotation marks
    weights: np.ndarray
    bias: float


def match_values(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    """One row per text, one column per term: what its best match counts for."""
    values = np.zeros((len(texts), len(model.automaton.terms)), np.float32)
    text, term, misspelt, quoted = find_terms(model.automaton, texts)
    usable = ~misspelt | model.misspelt[term]
    value = np.where(misspelt, MISSPELT_VALUE, 1.0) * model.meant[quoted.astype(int)]
    np.maximum.at(values, (text[usable], term[usable]), value[usable])
    return values


def fit_regression(values: np.ndarray, labels: np.ndarray, weight: np.ndarray, ridge: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression, by Newton's method."""
    rows = np.hstack([values.astype(np.float64), np.ones((len(values), 1))])
    penalty = np.append(np.full(values.shape[1], ridge), 1e-3)
    solution = np.zeros(rows.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ solution, -30, 30)))
        slope = rows.T @ (weight * (labels - p)) - penalty * solution
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        solution += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return solution[:-1], float(solution[-1])


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by checksum of the id: never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The rows of ``batches`` in blocks of a bounded number of characters, a longer text alone."""
    for batch in batches:
        texts = [text or "" for text in batch.column(column).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            if i > start and size + len(text) > CHARACTERS_AT_ONCE:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text)
        if texts:
            yield batch.slice(start), texts[start:]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, run_dir: str, toxic_texts: int = 3000, other_texts: int = 6000, max_terms: int = 400
) -> ToxicityModel | None:
    """Learns from ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``; None without labels.

    At most ``toxic_texts`` and ``other_texts`` texts of either label are used,
    chosen by a hash of their ids, and saved under ``run_dir``.  Held-out
    documents and rows with a null label or id are not.  At most ``max_terms``
    terms reach the driver.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    available = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    chosen = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label, most in ((0, other_texts), (1, toxic_texts))]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    sample = save_table(sample.select("toxic", "text"), f"{run_dir}/sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()))
            toxic, other = (term_counts(text or "" for label, text in texts if label == wanted) for wanted in (1, 0))
            terms = [*toxic, *(other.keys() - toxic.keys())]
            yield pa.record_batch(
                [pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()), pa.array([other[t] for t in terms], pa.int64())],
                names=["term", "toxic", "other"],
            )

    counts = sample.mapInArrow(count, "term string, toxic long, other long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    telling = surprise(F.col("toxic"), F.col("other"), sizes[1], sizes[0])
    likelier = (F.col("toxic") + 0.5) * sizes[0] >= 5 * (F.col("other") + 0.5) * sizes[1]
    best = counts.where(likelier & (F.col("toxic") >= 3)).withColumn("telling", telling).where("telling > 25")
    terms = choose_terms([(r["term"], r["toxic"]) for r in best.orderBy(F.desc("telling"), "term").limit(4 * max_terms).collect()])[:max_terms]
    automaton = build_automaton(terms)
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, "text"):
            found = find_terms(shared.value, texts)
            by_text = [[] for _ in texts]
            for text, *match in {tuple(map(int, m)) for m in zip(*found)}:
                by_text[text].append(match)
            yield pa.record_batch([rows.column("toxic"), pa.array(by_text, pa.list_(pa.list_(pa.int32())))], names=["toxic", "found"])

    # a row per sampled text, with its distinct matches
    rows = sorted((r["toxic"], sorted(map(tuple, r["found"]))) for r in sample.mapInArrow(matches, "toxic int, found array<array<int>>").collect())
    label = np.array([r[0] for r in rows], np.float64)
    flat = np.array([(i, *match) for i, (_, found) in enumerate(rows) for match in found], np.int64).reshape(-1, 4)
    text, term, misspelt, quoted = flat.T
    # misspellings that are ordinary words elsewhere do not count
    ordinary = np.bincount(term[(misspelt == 1) & (label[text] == 0)], minlength=len(terms))
    model = ToxicityModel(automaton, ordinary <= 0.002 * sizes[0], PRIOR.copy(), np.zeros(len(terms)), 0.0)
    for place in (0, 1):
        here = label[text[(quoted == place) & (misspelt == 0)]]
        model.meant[place] = (here.sum() + PRIOR[place] * PRIOR_MATCHES) / (len(here) + PRIOR_MATCHES)
    values = np.zeros((len(rows), len(terms)), np.float32)
    counted = (misspelt == 0) | model.misspelt[term]
    value = np.where(misspelt == 1, MISSPELT_VALUE, 1.0) * model.meant[quoted]
    np.maximum.at(values, (text[counted], term[counted]), value[counted])
    # the sample has more toxic texts than the labels; weights restore their share
    share = np.array([available[0] / sizes[0], available[1] / sizes[1]])
    weight = share[label.astype(int)] / share.max()
    model.weights, model.bias = fit_regression(values, label, weight)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a column ``score_col`` from 0 to 1; higher means that the text is likelier toxic.

    The score depends on the text alone; null counts as an empty text, which
    has no terms.  Without a model every score is 0.5.  An existing column of
    that name is replaced.
    """
    kept = [c for c in docs.columns if c != score_col]
    if model is None:
        return docs.select(*kept, F.lit(NO_LABELS).alias(score_col))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, text_col):
            total = match_values(shared.value, texts) @ shared.value.weights + shared.value.bias
            scores = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in kept], pa.array(scores.astype(np.float64))], names=[*kept, score_col])

    schema = docs.select(*kept, F.lit(0.0).alias(score_col)).schema
    return docs.select(*kept).mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document of ``documents``, learnt from ``labels``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"), new_run_dir(spark, "toxicity"))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
