"""Parsing, filtering, classification and halves of corpus lines."""

import pytest
from pyspark.sql import functions as F

from heldout.operators import records as R

# Lines, outcome and parsed count.  Lines are made up for the test.
LINES = [
    ("a b c\t1990\t3\t2\t1", "keep", 3),
    ("a b c\t1991\t4", "keep", 4),
    ("a  b\t1990\t5", "keep", 5),
    (" a b\t1990\t5", "keep", 5),
    ("a b c \t1990\t5", "keep", 5),
    ("a b c d\t1990\t5", "keep", 5),
    ("a b c\t1992\t-2", "keep", -2),
    ("a b c\t1993\t+2", "keep", 2),
    ("a b c\t1994\t0", "keep", 0),
    ("a b c\t1994\t007", "keep", 7),
    ("\" b c\t1990\t1", "keep", 1),
    ("א ב ג\t1990\t7", "keep", 7),
    ("a b c\t\t7", "keep", 7),
    ("a b c\t1990\t8\t\t", "keep", 8),
    ("a b\t1990\t5", "drop", None),
    ("a b \t1990\t5", "drop", None),
    ("a b\t1990\tx", "drop", None),
    ("", "drop", None),
    ("\t\t", "drop", None),
]

ERRORS = [
    ("a b c\t1990\tx", "bad_count"),
    ("a b c\t1990", "no_count"),
    ("a b c\t1990\t", "no_count"),
    ("a b c\t1990\t 5", "bad_count"),
    ("a b c\t1990\t5\r", "bad_count"),
    ("a b c\t1990\t1.5", "bad_count"),
    ("a b c\t1990\t٥", "bad_count"),
    ("a b c\t1990\t9223372036854775808", "bad_count"),
    ("a b c\t1990\t\t5", "bad_count"),
]


def lines_df(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "line_id long, line string")


def test_parse_keeps_and_drops(spark):
    df = lines_df(spark, [r[0] for r in LINES])
    got = {r.line_id: r for r in R.parse_records(df, carry=("line_id",)).collect()}
    for i, (line, outcome, count) in enumerate(LINES):
        if outcome == "keep":
            assert got[i].occurrences == count, line
            assert got[i].ngram == line.split("\t")[0]
        else:
            assert i not in got, line


def test_parse_keeps_unit_and_raw_ngram(spark):
    df = lines_df(spark, ["a b c \t\t5", "x y z\t2001\t1\t1\r"])
    rows = sorted(R.parse_records(df).collect())
    assert [(r.ngram, r.unit, r.occurrences) for r in rows] == [("a b c ", "", 5), ("x y z", "2001", 1)]


@pytest.mark.parametrize("line,reason", ERRORS)
def test_bad_count_in_kept_line_fails(spark, line, reason):
    df = lines_df(spark, ["a b c\t1990\t1", line])
    with pytest.raises(Exception, match="malformed or missing count"):
        R.parse_records(df).collect()
    # The check survives when only rows are counted.
    with pytest.raises(Exception, match="malformed or missing count"):
        R.parse_records(df).count()


@pytest.mark.parametrize("line,reason", ERRORS)
def test_classify_errors(spark, line, reason):
    df = lines_df(spark, [line])
    row = R.classify_lines(df, carry=("line_id",)).collect()[0]
    assert (row.outcome, row.reason) == ("error", reason)


def test_classify_keep_and_drop(spark):
    df = lines_df(spark, [r[0] for r in LINES])
    got = {r.line_id: (r.outcome, r.reason) for r in R.classify_lines(df, carry=("line_id",)).collect()}
    for i, (line, outcome, _) in enumerate(LINES):
        assert got[i] == (outcome, "ok" if outcome == "keep" else "short"), line


def test_lenient_parse_skips_errors(spark):
    df = lines_df(spark, ["a b c\t1990\t1", "a b c\t1990\tx", "a b\t1\tx"])
    assert [r.occurrences for r in R.parse_records_lenient(df).collect()] == [1]


def test_folds_match_the_seeded_hash(spark):
    units = ["1990", "1991", "1992", "1993", "1994", "1995"]
    df = spark.createDataFrame([("the cat sat", u, 1) for u in units], "ngram string, unit string, occurrences long")
    got = {r.unit: r.fold for r in R.assign_folds(df, 42).collect()}
    assert got == {"1990": 1, "1991": 1, "1992": 1, "1993": 0, "1994": 0, "1995": 1}


def test_folds_do_not_depend_on_partitioning(spark):
    rows = [(f"w{i % 97} x y", str(1700 + i % 300), 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "ngram string, unit string, occurrences long")
    a = sorted(R.assign_folds(df.repartition(7), 42).collect())
    b = sorted(R.assign_folds(df.coalesce(1), 42).collect())
    assert a == b
    share = sum(r.fold for r in a) / len(a)
    assert 0.45 < share < 0.55


def test_random_folds_are_halves(spark):
    df = spark.range(20000).select(F.lit("a b c").alias("ngram"), F.col("id").cast("string").alias("unit"), F.lit(1).alias("occurrences"))
    n1 = R.random_folds(df).where("fold = 1").count()
    assert abs(n1 - 10000) < 2 * 20000**0.5
