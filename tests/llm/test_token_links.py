"""Token alignment against a plain loop over the tokenizers' own output."""

import collections
import hashlib
import os

import pytest

from heldout.llm.token_links import BYTE_FILE, PIECE_FILE, BitmapLimits, align_tokens, link_index, pair_counts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def plain_alignment(rows, byte_path, piece_path):
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(byte_path), sentencepiece.SentencePieceProcessor(model_file=piece_path)
    first.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = dict(zip(map(chr, printable), printable)) | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    counts, texts = collections.Counter(), []
    for doc_id, text in rows:
        spaced = " " + (text or "")
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(spaced, add_special_tokens=False).ids]
        b = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        if not text or b"".join(t for _, t in a) != spaced.encode() or b"".join(t for _, t in b) != spaced.encode():
            texts.append((doc_id, 0, 0, [], ""))
            continue
        ends = [{}, {}]
        for side, tokens in enumerate((a, b)):
            at = 0
            for place, (_, content) in enumerate(tokens):
                at += len(content)
                ends[side][at] = place
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            p, q = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(str(t) for t, _ in a[i:p]) + "|" + ",".join(str(t) for t, _ in b[j:q]))
            links.append((a[p - 1][0], b[q - 1][0]))
            i, j = p, q
        counts.update(links)
        texts.append((doc_id, len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = collections.Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    result = [
        (doc_id, n_a, n_b, len(links), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links), digest)
        for doc_id, n_a, n_b, links, digest in texts
    ]
    return result, counts


def test_alignment_equals_a_plain_loop(spark, data_dir, scratch):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (BYTE_FILE, PIECE_FILE)]
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(150)
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    odd = ["", None, " ", "  two  spaces ", "\t\n\r\n x", "<|endoftext|> <s> </s> <unk> <0x41>", "▁under▁", "日本語 👩‍👩‍👧 é", "a\0b", "x", "the " * 3000, "​﻿", " " * 70_000 + "end"]
    rows += [(-i, text) for i, text in enumerate(odd)] + [(None, "no id"), (5, "same id"), (5, "same id")]
    table = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, block int").repartition(3)
    want, counts = plain_alignment(rows, *paths)
    got = [tuple(r) for r in align_tokens(table, *paths, scratch).collect()]
    key = lambda row: tuple(str(x) for x in row)
    assert sorted(got, key=key) == sorted(want, key=key)
    pairs = {(r.a, r.b): r.links for r in pair_counts(spark.read.parquet(f"{scratch}/index")).collect()}
    assert pairs == dict(counts)


def test_small_blocks_give_the_same(spark, scratch):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (BYTE_FILE, PIECE_FILE)]
    table = spark.createDataFrame([(i, "some words and some more words " * (i % 5)) for i in range(60)], "doc_id long, text string").coalesce(1)
    one = align_tokens(table, *paths, f"{scratch}/one").collect()
    many = align_tokens(table, *paths, f"{scratch}/many", BitmapLimits(documents=7, characters=100)).collect()
    assert sorted(map(str, one)) == sorted(map(str, many))
    assert spark.read.parquet(f"{scratch}/many/index").select("block").distinct().count() > 5
    assert align_tokens(table.limit(0), *paths, f"{scratch}/none").collect() == []
    assert link_index(table.limit(0), *paths).count() == 0
