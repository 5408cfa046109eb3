"""Which tokens of two tokenizers end together, and how often across a corpus.

Both tokenizers read the same bytes.  Where a token of either ends at the same
byte, the text is cut into groups, and the two tokens are linked.  An inverted
index holds, per pair of linked tokens and block of documents, a compressed
bitmap of the documents that link them, and further bitmaps that spell out in
binary how many more links there are than one.  Counting the set bits gives the
pair's documents and links; the same bitmaps then carry the pair's count back
to its documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.byte_pairs import ranks_of_vocabulary, text_encoder
from heldout.sources.tables import new_run_dir, read_table, save_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
PAIR_SHIFT = 32

INDEX_SCHEMA = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "a int, b int, times long, first boolean, dense boolean, bits binary"
)
DOCUMENT_COLUMNS = ["block", "place", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
BITMAP_COLUMNS = ["block", "a", "b", "times", "first", "dense", "bits"]


@dataclass(frozen=True)
class BitmapLimits:
    """A block of documents ends at either limit; places in it take 16 bits."""

    documents: int = 1 << 16
    characters: int = 12_000_000


class TokenizerPair:
    """Two tokenizers, made inside a task from the contents of their files."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        import sentencepiece

        ranks = ranks_of_vocabulary(byte_file)
        self.encode_a = text_encoder(ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_a[rank] = token
        self.bytes_b = [self.piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.length_a, self.length_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        # the text form of every token, by what follows it
        forms = lambda count: [f"{i}{end}" for i in range(count) for end in ",|;"]
        self.text_a, self.text_b = forms(len(self.bytes_a)), forms(len(self.bytes_b))

    def piece_bytes(self, number: int) -> bytes:
        piece = self.pieces.id_to_piece(number)
        return bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The tokens of either tokenizer; None for an empty text or one that they do not keep whole."""
        if not text:
            return None
        spaced = " " + text
        a, b = self.encode_a(spaced), self.pieces.encode(text, num_threads=1)
        content = spaced.encode()
        if b"".join(map(self.bytes_a.__getitem__, a)) != content or b"".join(map(self.bytes_b.__getitem__, b)) != content:
            return None
        return np.array(a), np.array(b)


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens that end together, from the end offsets of both sides."""
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    ends = np.flatnonzero(b[at] == a)
    return ends, at[ends]


def group_text(tokenizers: TokenizerPair, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
    """``a1,a2|b1;a3|b2,b3``: the tokens of every group, side by side."""
    end_a, end_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    end_a[last_a], end_b[last_b] = 1, 2
    # a token's place: its own side's tokens before it, and the other side's in earlier groups (for b, in its own too)
    group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
    place_a = np.arange(len(a)) + np.append(0, last_b + 1)[group_a]
    place_b = np.arange(len(b)) + (last_a + 1)[group_b]
    parts = np.empty(len(a) + len(b), object)
    parts[place_a] = list(map(tokenizers.text_a.__getitem__, (a * 3 + end_a).tolist()))
    parts[place_b] = list(map(tokenizers.text_b.__getitem__, (b * 3 + end_b).tolist()))
    return "".join(parts)[:-1]


def compress(places: np.ndarray, size: int) -> tuple[bool, bytes]:
    """A set of places below ``size``: as bits if that is shorter (True), else as 16-bit numbers."""
    if len(places) * 16 <= size:
        return False, places.astype(np.uint16).tobytes()
    bits = np.zeros(size, np.uint8)
    bits[places] = 1
    return True, np.packbits(bits).tobytes()


def bitmaps(pairs: np.ndarray, places: np.ndarray, size: int) -> Iterator[tuple]:
    """``pair, times, first, dense, bits`` from one entry of ``pairs`` and ``places`` per link.

    The first bitmap of a pair holds the documents that link it and counts
    once.  Each further one counts ``times`` a power of two, and together they
    add the links beyond the first.
    """
    if not len(pairs):
        return
    order = np.lexsort((places, pairs))
    pairs, places = pairs[order], places[order]
    first = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (places[1:] != places[:-1])))
    more = np.diff(np.append(first, len(pairs))) - 1
    pairs, places = pairs[first], places[first]
    planes = [(1, True, np.ones(len(pairs), bool))]
    planes += [(1 << k, False, (more >> k) & 1 == 1) for k in range(int(more.max()).bit_length())]
    for times, presence, chosen in planes:
        some, where = pairs[chosen], places[chosen]
        starts = np.flatnonzero(np.diff(some, prepend=-1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(some)]):
            yield int(some[start]), times, presence, *compress(where[start:end], size)


def link_index(docs: DataFrame, byte_path: str, piece_path: str, limits: BitmapLimits = BitmapLimits()) -> DataFrame:
    """One row per document of ``docs(doc_id, text)``, and one per bitmap of every block of documents.

    Save the result before use: both kinds of rows come from one reading of the
    texts and belong together by ``block``.  The driver reads the two tokenizer
    files, about three megabytes, and broadcasts them.  Documents are never
    compared by id, so repeated and missing ids are safe.
    """
    contents = []
    for path in (byte_path, piece_path):
        with open(path, "rb") as file:
            contents.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(contents))
    schema = pa.schema(
        [
            ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
            ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64()), ("first", pa.bool_()),
            ("dense", pa.bool_()), ("bits", pa.binary()),
        ]
    )

    def rows(block: int, names: list[str], columns: list) -> pa.RecordBatch:
        count = len(columns[0])
        given = {"block": [block] * count} | dict(zip(names[1:], columns))
        return pa.record_batch([pa.array(given[f.name], f.type) if f.name in given else pa.nulls(count, f.type) for f in schema], schema=schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        from pyspark import TaskContext

        tokenizers = TokenizerPair(*shared.value)
        block = TaskContext.get().partitionId() << PAIR_SHIFT
        documents, links, characters = [], [], 0

        def finished() -> Iterator[pa.RecordBatch]:
            yield rows(block, DOCUMENT_COLUMNS, list(zip(*documents)))
            places = np.repeat(np.arange(len(links)), [len(pairs) for pairs in links])
            found = list(zip(*bitmaps(np.concatenate(links), places, len(documents))))
            if found:
                pairs = np.array(found[0])
                yield rows(block, BITMAP_COLUMNS, [pairs >> PAIR_SHIFT, pairs & (1 << PAIR_SHIFT) - 1, *found[1:]])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                tokens = tokenizers.encode(text)
                if tokens is None:
                    documents.append((len(documents), doc_id, 0, 0, 0, ""))
                    links.append(np.empty(0, np.int64))
                else:
                    a, b = tokens
                    last_a, last_b = group_ends(np.cumsum(tokenizers.length_a[a]), np.cumsum(tokenizers.length_b[b]))
                    digest = hashlib.sha256(group_text(tokenizers, a, b, last_a, last_b).encode()).hexdigest()
                    documents.append((len(documents), doc_id, len(a), len(b), len(last_a), digest))
                    links.append((a[last_a] << PAIR_SHIFT) + b[last_b])
                    characters += len(text)
                if len(documents) == limits.documents or characters >= limits.characters:
                    yield from finished()
                    documents, links, characters, block = [], [], 0, block + 1
        if documents:
            yield from finished()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, INDEX_SCHEMA)


def pair_counts(index: DataFrame) -> DataFrame:
    """``a, b, documents, links`` for every pair of linked tokens of a saved `link_index`."""
    members = F.when(F.col("dense"), F.bitmap_count("bits")).otherwise((F.length("bits") / 2).cast("long"))
    return index.where("a IS NOT NULL").groupBy("a", "b").agg(
        F.sum(F.when(F.col("first"), members)).alias("documents"), F.sum(members * F.col("times")).alias("links")
    )


def add_up(bitmaps_of_block: pa.Table) -> pa.Table:
    """Each document's links whose pair is its ``b`` token's most frequent one, and the sum of its pairs' counts."""
    column = lambda name: bitmaps_of_block[name].to_numpy()
    dense, times, bits = column("dense").astype(bool), column("times"), bitmaps_of_block["bits"].to_pylist()
    counts, best = times * column("links"), times * column("best").astype(np.int64)
    packed, sparse = np.flatnonzero(dense), np.flatnonzero(~dense)
    sets = [np.flatnonzero(np.unpackbits(np.frombuffer(bits[i], np.uint8))) for i in packed]
    owners = np.concatenate([np.repeat(sparse, [len(bits[i]) // 2 for i in sparse]), np.repeat(packed, [len(s) for s in sets])]).astype(np.int64)
    places = np.concatenate([np.frombuffer(b"".join(bits[i] for i in sparse), np.uint16).astype(np.int64), *sets])
    totals = np.zeros((2, places.max() + 1), np.int64)
    np.add.at(totals[0], places, best[owners])
    np.add.at(totals[1], places, counts[owners])
    known = np.flatnonzero(totals[1])
    block = np.full(len(known), bitmaps_of_block["block"][0].as_py())
    return pa.table({"block": block, "place": known.astype(np.int32), "n_best": totals[0][known], "count_sum": totals[1][known]})


def link_scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """``block, place, n_best, count_sum`` for every document with links, from a saved index and its saved `pair_counts`."""
    highest = counts.groupBy("b").agg(F.max("links").alias("highest"))
    judged = counts.join(highest, "b").select("a", "b", "links", (F.col("links") == F.col("highest")).alias("best"))
    postings = index.where("a IS NOT NULL").select("block", "a", "b", "times", "dense", "bits").join(judged, ["a", "b"])
    return postings.groupBy("block").applyInArrow(add_up, "block long, place int, n_best long, count_sum long")


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, run_dir: str, limits: BitmapLimits = BitmapLimits()) -> DataFrame:
    """How the tokens of two tokenizers align in every row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``.  ``count_sum`` adds up, over a text's links, how often the
    whole corpus links the same two tokens; ``n_best`` counts the links whose
    pair is the most frequent one of its second token.  Null and empty texts,
    and texts that a tokenizer does not keep whole, have no tokens.  Other
    columns are ignored.  The index and the pair counts are saved under ``run_dir``.
    """
    index = save_table(link_index(docs, byte_path, piece_path, limits), f"{run_dir}/index")
    counts = save_table(pair_counts(index), f"{run_dir}/pairs")
    zero = F.lit(0).cast("long")
    texts = index.where("a IS NULL").select(*DOCUMENT_COLUMNS)
    return texts.join(link_scores(index, counts), ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The alignment of every document of ``documents``.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return align_tokens(docs, os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE), new_run_dir(spark, "token-links"))
