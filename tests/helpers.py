"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb

TABLES = ("ngram_lines", "seq_pairs", "line_feed", "context_queries", "corpora", "documents")


def duck(tables_dir: str, names=TABLES):
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def close(a, b, rel=1e-12):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=0.0)
    return a == b


def same_rows(got, want, ordered=False, rel=1e-12):
    """True when two lists of tuples hold the same rows (floats compared closely)."""
    got = [tuple(r) for r in got]
    want = [tuple(r) for r in want]
    if not ordered:
        got, want = sorted(got, key=_row_key), sorted(want, key=_row_key)
    if len(got) != len(want):
        return False
    return all(len(g) == len(w) and all(close(x, y, rel) for x, y in zip(g, w)) for g, w in zip(got, want))


def _row_key(row):
    return tuple((x is None, str(x)) for x in row)


def first_difference(got, want):
    got = sorted(tuple(r) for r in got)
    want = sorted(tuple(r) for r in want)
    for g, w in zip(got, want):
        if g != w:
            return g, w
    return len(got), len(want)
