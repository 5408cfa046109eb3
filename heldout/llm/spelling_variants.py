"""Grouping words that differ by one letter under the most frequent of them.

Every word becomes a vector of letter counts.  One inserted, deleted or
replaced letter changes it by at most one letter more and one letter fewer, so
near words are found by range searches in k-d trees over these vectors: a
branch is skipped when its bounding box needs more.  The order of the letters
is checked last.

Words are searched per pair of lengths, equal or one apart.  The vectors of a
frequent length are first parted into cells, by a k-d tree fitted on a sample
of them; each word goes to its own cell and, to be looked up, to those cells
whose boxes it may reach.  A cell is the work of one task.

Counts are written in unary: three bits for each of 64 groups of letters say
whether the count is above 0, 1 and 2.  The bounding box of a set of vectors is
then the AND and the OR of their bits, and a distance is a number of set bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.sources.tables import save_table

GROUPS, LEVELS = 64, 3
CELL_WORDS = 20_000
SAMPLE_PER_CELL = 60
MAX_CELLS = 10_000
LEAF_WORDS = 64
PAIRS_AT_ONCE = 1 << 18
LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``doc_id, run``: every run of at least ``min_length`` letters, with A-Z in lower case; a null text has none."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).withColumn("run", F.translate("run", UPPER, LOWER))


def frequent_words(runs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: the distinct values of ``runs(word)`` that are long and frequent enough."""
    return runs.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def letter_codes(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, a row each."""
    return np.array(words, dtype=f"U{length}").view(np.uint32).reshape(len(words), length)


def count_bits(codes: np.ndarray) -> np.ndarray:
    """The letter counts of each row in unary, as `GROUPS` times `LEVELS` columns of 0 and 1.

    The letters a to z have a group each; other characters share the rest.
    """
    group = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % 38).astype(np.int64)
    place = group + np.arange(len(codes))[:, None] * GROUPS
    counts = np.bincount(place.ravel(), minlength=len(codes) * GROUPS).reshape(-1, GROUPS)
    return (counts[:, :, None] > np.arange(LEVELS)).reshape(len(codes), GROUPS * LEVELS).astype(np.uint8)


def pack(bits: np.ndarray) -> np.ndarray:
    """The rows of `count_bits` as columns of three 64-bit numbers."""
    return np.ascontiguousarray(np.packbits(bits, axis=1).view(np.uint64).T)


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters of packed ``a`` are matched by letters of ``b``."""
    shared = np.bitwise_count(a[0] & b[0])
    for x, y in zip(a[1:], b[1:]):
        shared += np.bitwise_count(x & y)
    return shared


def size(packed: np.ndarray) -> np.ndarray:
    return common(packed, packed)


def in_reach(a: np.ndarray, b: np.ndarray, more: int, fewer: int) -> np.ndarray:
    """Whether ``a`` (rows) has at most ``more`` letters that ``b`` (columns) lacks, and ``b`` at most ``fewer`` that ``a`` lacks."""
    shared = common(a[:, :, None], b[:, None])
    # never below 0, so unsigned numbers are safe
    return (size(a)[:, None] - shared <= more) & (size(b) - shared <= fewer)


def best_split(bits: np.ndarray) -> int | None:
    """The column that parts the rows most evenly; None if all rows are alike."""
    share = np.minimum(ones := bits.sum(axis=0, dtype=np.int64), len(bits) - ones)
    return int(share.argmax()) if share.any() else None


def reachable_pairs(
    points: np.ndarray, queries: np.ndarray, more: int, fewer: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of points that have at most ``more`` letters that the query lacks, and lack at most ``fewer`` of its letters.

    ``points`` and ``queries`` are rows of `count_bits`.  Yields blocks of
    (points, queries).
    """
    packed, asked = pack(points), pack(queries)
    open_nodes = [(np.arange(len(points)), np.arange(len(queries)))]
    while open_nodes:
        members, visitors = open_nodes.pop()
        here, there = packed[:, members], asked[:, visitors]
        least, most = np.bitwise_and.reduce(here, axis=1)[:, None], np.bitwise_or.reduce(here, axis=1)[:, None]
        inside = (size(least) - common(least, there) <= more) & (size(there) - common(most, there) <= fewer)
        visitors = visitors[inside]
        if not len(visitors):
            continue
        column = best_split(points[members]) if len(members) > LEAF_WORDS else None
        if column is not None:
            right = points[members, column] == 1
            open_nodes += [(members[right], visitors), (members[~right], visitors)]
            continue
        step = max(1, PAIRS_AT_ONCE // len(members))
        for start in range(0, len(visitors), step):
            some = visitors[start : start + step]
            p, q = np.nonzero(in_reach(here, asked[:, some], more, fewer))
            yield members[p], some[q]


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of equal length differ in exactly one place."""
    return np.count_nonzero(a != b, axis=1) == 1


def one_inserted(long: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Whether each row of ``long`` is that of ``short`` with one more letter."""
    width = short.shape[1]
    head, tail = short == long[:, :-1], (short == long[:, 1:])[:, ::-1]
    run = lambda same: np.where(same.all(axis=1), width, same.argmin(axis=1))
    return run(head) + run(tail) >= width


class Cells:
    """The cells that words of one length are parted into, as boxes of letter counts."""

    def __init__(self, sample: np.ndarray, count: int):
        """Splits the rows of ``sample``, in the form of `count_bits`, into about ``count`` boxes."""
        full = np.ones(GROUPS * LEVELS, np.uint8)
        boxes = [(np.arange(len(sample)), np.zeros_like(full), full)]
        done = []
        while boxes and len(boxes) + len(done) < count:
            boxes.sort(key=lambda box: len(box[0]))
            rows, least, most = boxes.pop()
            column = best_split(sample[rows])
            if column is None:
                done.append((rows, least, most))
                continue
            right = sample[rows, column] == 1
            group, level = divmod(column, LEVELS)
            higher, lower = least.copy(), most.copy()
            higher[group * LEVELS : column + 1] = 1  # a count above 1 is above 0 too
            lower[column : (group + 1) * LEVELS] = 0
            boxes += [(rows[right], higher, most), (rows[~right], least, lower)]
        self.least = pack(np.stack([b[1] for b in boxes + done]))
        self.most = pack(np.stack([b[2] for b in boxes + done]))

    def reached(self, packed: np.ndarray, more: int, fewer: int) -> np.ndarray:
        """Which boxes (columns) may hold vectors within reach of each row."""
        lacks = size(self.least) - common(packed[:, :, None], self.least[:, None])
        exceeds = size(packed)[:, None] - common(packed[:, :, None], self.most[:, None])
        return (lacks <= more) & (exceeds <= fewer)


def fit_cells(words: DataFrame, cell_words: int = CELL_WORDS) -> dict[int, Cells]:
    """Cells for every word length that has more than ``cell_words`` words.

    The boxes are fitted on about `SAMPLE_PER_CELL` words for each, chosen by a
    hash, and every word belongs to one of them.  There are at most `MAX_CELLS`
    per length, enough for 200 million distinct words of that length.
    """
    sizes = words.groupBy(F.length("word").alias("length")).count().where(F.col("count") > cell_words).collect()
    wanted = {r["length"]: min(-(-r["count"] // cell_words), MAX_CELLS) for r in sizes}
    if not wanted:
        return {}
    share = {r["length"]: wanted[r["length"]] * SAMPLE_PER_CELL / r["count"] for r in sizes}
    shares = F.create_map(*[F.lit(x) for item in share.items() for x in item])
    chosen = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < F.element_at(shares, F.length("word")) * 1_000_000
    sample: dict[int, list[str]] = {length: [] for length in wanted}
    for row in words.where(F.length("word").isin(list(wanted)) & chosen).select("word").collect():
        sample[len(row["word"])].append(row["word"])
    return {n: Cells(count_bits(letter_codes(sorted(sample[n]), n)), wanted[n]) for n in wanted if sample[n]}


def send_to_cells(words: DataFrame, cells: dict[int, Cells]) -> DataFrame:
    """``length, cell, role, word, n``: every word where it lives and where it must be looked up.

    ``role`` is 0 in a word's own cell, 1 in a later cell of its length, and 2
    in a cell of words one letter longer.  Each pair of near words so meets once.
    """
    shared = words.sparkSession.sparkContext.broadcast(cells)

    def destinations(packed: np.ndarray | None, own: Cells | None, longer: Cells | None, count: int) -> Iterator[tuple]:
        """(letters to add, rows, cells, roles) of ``count`` words of one length."""
        everyone, nowhere = np.arange(count), np.zeros(count, np.int64)
        if own:
            home = own.reached(packed, 0, 0).argmax(axis=1)
            row, cell = np.nonzero(own.reached(packed, 1, 1))
            later = cell >= home[row]
            yield 0, row[later], cell[later], (cell != home[row])[later]
        else:
            yield 0, everyone, nowhere, nowhere
        row, cell = np.nonzero(longer.reached(packed, 1, 0)) if longer else (everyone, nowhere)
        yield 1, row, cell, np.full(len(row), 2)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(word) for word in batch.column("word").to_pylist()], np.int64)
            for length in map(int, np.unique(lengths)):
                rows = np.flatnonzero(lengths == length)
                own, longer = shared.value.get(length), shared.value.get(length + 1)
                packed = None
                if own or longer:
                    packed = pack(count_bits(letter_codes(batch.column("word").take(pa.array(rows)).to_pylist(), length)))
                for more, row, cell, role in destinations(packed, own, longer, len(rows)):
                    sent = batch.take(pa.array(rows[row]))
                    places = [pa.array(np.full(len(row), length + more)), pa.array(cell, pa.int64()), pa.array(role, pa.int64())]
                    yield pa.RecordBatch.from_arrays([*places, *sent.columns], names=["length", "cell", "role", "word", "n"])

    return words.select("word", "n").mapInArrow(route, "length long, cell long, role long, word string, n long")


def near_in_cell(rows: pa.Table) -> pa.Table:
    """For each word of one cell that has near words there: how many, and the most frequent one."""
    rows = rows.sort_by([("role", "ascending"), ("word", "ascending")])
    length = rows["length"][0].as_py()
    words, n = np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy()
    first, second = np.searchsorted(rows["role"].to_numpy(), [1, 2])
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    if first:
        codes = letter_codes(list(words[:second]), length)
        bits = count_bits(codes)
        for p, q in reachable_pairs(bits[:first], bits, 1, 1):
            later = q > p  # a pair within the cell is met twice
            p, q = p[later], q[later]
            near = one_replaced(codes[p], codes[q])
            found.append((p[near], q[near]))
        if second < len(words):
            short = letter_codes(list(words[second:]), length - 1)
            for p, q in reachable_pairs(bits[:first], count_bits(short), 1, 0):
                near = one_inserted(codes[p], short[q])
                found.append((p[near], q[near] + second))
    a, b = (np.concatenate(side) for side in zip(*found))
    word, other = np.append(a, b), np.append(b, a)
    alphabetic = np.empty(len(words), np.int64)
    alphabetic[np.argsort(words)] = np.arange(len(words))
    best_first = np.lexsort((alphabetic[other], -n[other], word))
    word, start, count = np.unique(word[best_first], return_index=True, return_counts=True)
    best = other[best_first][start]
    return pa.table({"word": pa.array(words[word].tolist(), pa.string()), "near": count, "form": pa.array(words[best].tolist(), pa.string()), "form_n": n[best]})


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word, n_near, form, form_n`` for every word of a saved ``words(word, n)`` that has near ones.

    ``form`` is the near word with the largest ``n``; of several, the first by code points.
    """
    sent = send_to_cells(words, fit_cells(words, cell_words))
    found = sent.groupBy("length", "cell").applyInArrow(near_in_cell, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")
    )


def spelling_variants(words: DataFrame, run_dir: str, times: int = 10, cell_words: int = CELL_WORDS) -> DataFrame:
    """The usual spelling of every word of ``words(word, n)``.

    Two words are near if one inserted, deleted or replaced letter parts them.
    A word's ``form`` is its most frequent near word, if that is at least
    ``times`` as frequent as itself; ``root`` is where its forms lead in the
    end, the word itself if it has none.  Returns ``word, form, root, n,
    n_near, form_n``.  Words must be distinct and not null; without words there
    are no rows.

    Counts grow tenfold along the forms, so they end after a few; each round
    halves what is left of the way and is saved under ``run_dir``.
    """
    words = save_table(words.select("word", "n"), f"{run_dir}/words")
    near = words.join(near_words(words, cell_words), "word", "left")
    frequent = F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False))
    named = near.select(
        "word", F.when(frequent, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(frequent, F.col("form_n")).alias("form_n"),
    )
    named = save_table(named, f"{run_dir}/forms")
    ways = named.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for turn in range(1, 100):
        ways = save_table(ways, f"{run_dir}/ways-{turn}")
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if ways.join(onward, "root", "left_semi").isEmpty():
            break
        ways = ways.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return named.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
