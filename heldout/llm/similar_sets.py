"""Exact similarity join of documents on their word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  The join follows the set-relation method: posting lists
are blocked by set size and token position so that whole blocks are skipped,
and a set that is highly similar to an already answered one takes over its
answers, so only what they leave open is compared.

1. Every text becomes a set of hashed shingles.  Equal sets are one class.
2. Shingles are ordered from rare to frequent.  Two similar sets must share a
   shingle among the first few of each, so only those are indexed.
3. In each posting list the entry with the fewest rarer shingles leads.  Every
   other entry is compared with its leaders, and takes over the group of each
   leader it is linked to.
4. Only entries of different groups can still add a link.  Their list blocks
   are paired, blocks that cannot reach the threshold are skipped, and the
   members of the rest are compared.

Before a pair's whole sets are fetched, their parity sketches are compared.
These are a small part of the sets' size and rule out nearly all pairs that
share a shingle by chance, without ever ruling out a link.

Nothing is capped: a posting list is never gathered in one place, and every
pair that could join two groups is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.components import connected_components
from heldout.llm.shingles import shingle_set, text_bytes, word_hashes
from heldout.llm.sizes import broadcast_if_small
from heldout.sources.tables import new_run_dir, read_table, save_table

FREQUENCY_CELLS = 1 << 20


def similar_components(
    docs: DataFrame,
    threshold: Fraction = Fraction(8, 10),
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequency_cells: int = FREQUENCY_CELLS,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, itself included.
    Null texts and texts without words have no shingles and no links.  Rows
    that repeat an id are one document and share its component.  A row with a
    null id still stands for its text: it gets the component of rows with an
    equal set, or null.  Other columns of ``docs`` are ignored.

    ``frequency_cells`` is the size of the table of shingle counts that orders
    the shingles.  It changes the speed only, never the result.
    """
    run_dir = new_run_dir(docs.sparkSession, "similar-sets")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = save_table(_indexed_sets(texts, threshold, width, frequency_cells), f"{run_dir}/sets")
    classes = save_table(
        sets.where("n > 0").groupBy("digest").agg(F.min("id").alias("first_id")).where("first_id IS NOT NULL"),
        f"{run_dir}/classes",
    )
    lists = save_table(_shared_lists(sets, classes), f"{run_dir}/lists")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        pairs = save_table(pairs.where("a <> b").distinct(), f"{run_dir}/{name}-candidates")
        pairs = save_table(_near_by_parity(pairs, sets, threshold).distinct(), f"{run_dir}/{name}-pairs")
        members = _member_sets(texts, pairs, width, f"{run_dir}/{name}-members")
        return save_table(_linked(pairs, members, threshold), f"{run_dir}/{name}-links")

    led = lists.where(_may_reach(threshold, "n", "pos", "lead.n", "lead.pos")).select(
        F.col("lead.id").alias("a"), F.col("id").alias("b")
    )
    links = linked(led, "leader")
    tied = _classes_of_one_id(sets, classes)
    groups = save_table(connected_components(links.unionByName(tied), f"{run_dir}/groups"), f"{run_dir}/groups/all")

    open_pairs = _pairs_between_groups(lists, groups, threshold)
    late = linked(open_pairs, "late")
    joined = _named(late, groups, "a").transform(_named, groups, "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    merged = connected_components(joined, f"{run_dir}/merged").select(
        F.col("node").alias("group"), F.col("component").alias("merged")
    )
    final = groups.select(F.col("node").alias("first_id"), F.col("component").alias("group"))
    component = (
        classes.join(final, "first_id", "left")
        .withColumn("group", F.coalesce("group", "first_id"))
        .join(merged, "group", "left")
        .select("digest", F.coalesce("merged", "group").alias("component"))
    )
    return sets.join(component, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )


def _classes_of_one_id(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the classes that rows with one and the same id belong to."""
    held = sets.join(classes, "digest").select("id", "first_id")
    several = held.groupBy("id").agg(F.min("first_id").alias("b"), F.max("first_id").alias("last")).where("b <> last")
    return held.join(several, "id").select(F.col("first_id").alias("a"), "b")


def _indexed_sets(texts: DataFrame, threshold: Fraction, width: int, cells: int) -> DataFrame:
    """``id, n, digest, parity, tokens``: each set's size, identity, sketch and indexed shingles, rarest first."""
    context = texts.sparkSession.sparkContext
    levels = context.broadcast(_frequency_levels(texts, width, cells))
    shift = np.uint64(64 - (cells.bit_length() - 1))
    up, down = threshold.numerator, threshold.denominator

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches, tokens = [], [], [], []
            for data in text_bytes(batch.column("text")):
                shingles = shingle_set(word_hashes(data), width)
                n = len(shingles)
                kept = n - (-(-up * n // down)) + 1 if n else 0
                order = np.lexsort((shingles, levels.value[shingles >> shift]))[:kept]
                sizes.append(n)
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                sketches.append(_parity_sketch(shingles))
                tokens.append(shingles[order].view(np.int64))
            ends = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
            values = np.concatenate([np.empty(0, np.int64), *tokens])
            yield pa.record_batch(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(sketches, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                ],
                names=["id", "n", "digest", "parity", "tokens"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(index, f"id {kind}, n long, digest binary, parity binary, tokens array<long>")


def _parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per hash cell: whether it holds an odd number of the shingles.

    There are at least as many cells as shingles, and always a power of two,
    so that sketches of different sizes can be folded to the smaller one.
    """
    cells = max(64, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 64
    held = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((held & 1).astype(np.uint8), bitorder="little").tobytes()


def _odd_cells(first: bytes, second: bytes) -> int:
    """In how many cells two sketches differ; never more than the shingles that only one set has."""
    a, b = sorted((np.frombuffer(first, np.uint8), np.frombuffer(second, np.uint8)), key=len)
    folded = np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)
    return int(np.bitwise_count(a ^ folded).sum())


def _near_by_parity(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs ``a, b`` that their sketches do not rule out.

    Sets that reach the threshold differ in at most ``(1 - t) / (1 + t)`` of
    their joint size.
    """
    up, down = threshold.numerator, threshold.denominator

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("parity_a", "parity_b", "size")), strict=True)
            kept = [_odd_cells(a, b) * (up + down) <= size * (down - up) for a, b, size in rows]
            yield batch.filter(pa.array(kept, pa.bool_())).select(["a", "b"])

    kind = pairs.schema["a"].dataType.simpleString()
    side = lambda end: sets.where("n > 0").select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("parity").alias(f"parity_{end}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", "parity_a", "parity_b", (F.col("n_a") + F.col("n_b")).alias("size")).mapInArrow(near, f"a {kind}, b {kind}")


def _frequency_levels(texts: DataFrame, width: int, cells: int) -> np.ndarray:
    """How frequent the shingles of each hash cell are over all texts, in half powers of two.

    Every task counts its shingles per cell and the counts are summed in a
    tree, so the driver sees a few tables of ``cells`` numbers at any scale.
    """
    shift = np.uint64(64 - (cells.bit_length() - 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.float32)
        for batch in batches:
            for data in text_bytes(batch.column("text")):
                np.add.at(total, shingle_set(word_hashes(data), width) >> shift, np.float32(1))
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["counts"])

    def add(a: bytes, b: bytes) -> bytes:
        return (np.frombuffer(a, np.float32) + np.frombuffer(b, np.float32)).tobytes()

    parts = texts.select("text").mapInArrow(count, "counts binary").rdd.map(lambda row: bytes(row[0]))
    total = np.frombuffer(parts.treeReduce(add, depth=3), np.float32)
    return (2 * np.log2(total + 1)).astype(np.uint8)


def _shared_lists(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Posting lists with two or more entries: ``token, pos, n, id`` and the list's ``lead``."""
    firsts = sets.join(classes.select("digest", F.col("first_id").alias("id")), ["digest", "id"], "left_semi")
    postings = firsts.select("id", "n", F.posexplode("tokens").alias("pos", "token"))
    leads = (
        postings.groupBy("token")
        .agg(F.min(F.struct("pos", "n", "id")).alias("lead"), F.count("*").alias("entries"))
        .where("entries > 1")
    )
    return postings.join(leads.drop("entries"), "token")


def _member_sets(texts: DataFrame, pairs: DataFrame, width: int, path: str) -> DataFrame:
    """The whole shingle sets of the documents in ``pairs``, saved at ``path``."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(word_hashes(data), width).tobytes() for data in text_bytes(batch.column("text"))]
            yield pa.record_batch([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    kind = texts.schema["id"].dataType.simpleString()
    ids = save_table(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{path}-ids")
    needed = texts.join(broadcast_if_small(ids), "id", "left_semi")
    return save_table(needed.mapInArrow(hash_texts, f"id {kind}, shingles binary"), path)


def _may_reach(threshold: Fraction, n: str, pos: str, other_n: str, other_pos: str):
    """Whether two entries of one list can still reach the threshold.

    With the shared token at ``pos`` and ``other_pos``, at most the tokens from
    there on can be shared, provided that no earlier token is.
    """
    up, down = threshold.numerator, threshold.denominator
    a, b, p, q = F.col(n), F.col(other_n), F.col(pos), F.col(other_pos)
    return (F.least(a, b) * down >= F.greatest(a, b) * up) & (
        F.least(a - p, b - q) * (up + down) >= (a + b) * up
    )


def _linked(pairs: DataFrame, members: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs ``a, b`` whose whole sets reach the threshold, exactly."""
    up, down = threshold.numerator, threshold.denominator

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for first, second in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = np.frombuffer(first.as_py(), np.uint64), np.frombuffer(second.as_py(), np.uint64)
                both = np.sort(np.concatenate([a, b]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                kept.append(down * shared >= up * (len(a) + len(b) - shared))
            yield batch.filter(pa.array(kept, pa.bool_())).select(["a", "b"])

    kind = pairs.schema["a"].dataType.simpleString()
    return (
        pairs.join(members.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(members.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .mapInArrow(compare, f"a {kind}, b {kind}")
    )


def _named(pairs: DataFrame, groups: DataFrame, end: str) -> DataFrame:
    """Adds the group of one end of each pair; a document without links is its own group."""
    named = groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
    return pairs.join(named, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))


def _pairs_between_groups(lists: DataFrame, groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs of different groups that share a list and are not ruled out by size and position.

    Entries of one list that agree in group, size and position form a block.
    Blocks are paired first; only the members of surviving pairs are listed.
    """
    entries = _named(lists.select("token", "pos", "n", F.col("id").alias("e")), groups, "e").withColumnRenamed("group_e", "group")
    keys = ["token", "group", "n", "pos"]
    blocks = entries.select(keys).distinct()
    left = blocks.select("token", *(F.col(k).alias(f"{k}_a") for k in keys[1:]))
    right = blocks.select("token", *(F.col(k).alias(f"{k}_b") for k in keys[1:]))
    pairs = left.join(right, "token").where(
        (F.col("group_a") < F.col("group_b")) & _may_reach(threshold, "n_a", "pos_a", "n_b", "pos_b")
    )
    for end in "ab":
        members = entries.select("token", *(F.col(k).alias(f"{k}_{end}") for k in keys[1:]), F.col("e").alias(end))
        pairs = pairs.join(members, ["token", *(f"{k}_{end}" for k in keys[1:])])
    return pairs.select("a", "b")


def keep_one_per_group(docs: DataFrame, threshold: Fraction = Fraction(8, 10), width: int = 5) -> DataFrame:
    """``docs`` with one document of each group of similar texts: the one with the smallest ``doc_id``.

    Texts without words are similar to nothing and stay.  Where ids are missing
    or repeat, documents are told apart by id and text, so that different texts
    under one id are not taken for each other; of rows equal in both one stays.
    """
    run_dir = new_run_dir(docs.sparkSession, "one-per-group")
    unclear = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    if unclear.isEmpty():
        return _first_of_groups(docs, "doc_id", threshold, width, run_dir)
    named = docs.withColumn("_document", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return _first_of_groups(named, "_document", threshold, width, run_dir).dropDuplicates(["_document"]).select(*docs.columns)


def _first_of_groups(docs: DataFrame, id_col: str, threshold: Fraction, width: int, run_dir: str) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group."""
    found = similar_components(docs, threshold, width, id_col)
    dropped = save_table(found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), f"{run_dir}/dropped")
    return docs.join(broadcast_if_small(dropped), id_col, "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` that share at least 90% of their three-word shingles."""
    return similar_components(read_table(spark, tables_dir, "documents"), Fraction(9, 10), width=3)
