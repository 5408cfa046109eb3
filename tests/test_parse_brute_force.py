"""Line classification against a plain-Python statement of the rules, on random lines."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from heldout.operators.records import classify_lines, parse_records

PIECES = ["a", "b", "é", " ", " ", "\t", "\t", "0", "7", "+", "-", "x", ".", "٣", "\r", "12", "9223372036854775808"]


def split_dropping_trailing_empties(s, sep):
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def expected(line):
    fields = split_dropping_trailing_empties(line, "\t") or [""]
    tokens = split_dropping_trailing_empties(fields[0], " ")
    if len(tokens) < 3:
        return ("drop", "short", None)
    if len(fields) < 3:
        return ("error", "no_count", None)
    count = fields[2]
    if not re.fullmatch(r"[+-]?[0-9]+", count, flags=re.ASCII) or not (-(2**63) <= int(count) < 2**63):
        return ("error", "bad_count", None)
    return ("keep", "ok", int(count))


free_text = st.lists(st.sampled_from(PIECES), max_size=14).map("".join)
# Lines shaped like corpus lines, with random tokens, unit and count fields.
shaped = st.tuples(
    st.sampled_from(["a b c", "a  b", " a b", "a b c ", "é b a d", "a b"]),
    free_text,
    free_text,
    st.sampled_from(["", "\t1", "\t1\r", "\t\t"]),
).map(lambda t: f"{t[0]}\t{t[1]}\t{t[2]}{t[3]}")


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(free_text, shaped), min_size=20, max_size=60))
def test_classification_matches_the_rules(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r.line_id: (r.outcome, r.reason) for r in classify_lines(df, carry=("line_id",)).collect()}
    for i, line in enumerate(lines):
        assert got[i] == expected(line)[:2], repr(line)
    kept_ok = df.where(df.line_id.isin([i for i, x in enumerate(lines) if expected(x)[0] != "error"]))
    parsed = {r.line_id: r.occurrences for r in parse_records(kept_ok, carry=("line_id",)).collect()}
    assert parsed == {i: expected(x)[2] for i, x in enumerate(lines) if expected(x)[0] == "keep"}
