"""Positions of regular-expression matches in whole texts, as column expressions.

Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 256
CUT = 4096


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def running(values: Column, join) -> Column:
    """What ``join`` makes of 0 and the values before each one, such as their sum or their largest.

    Growing an array copies it, so whole blocks are joined first and the values
    within each block afterwards.
    """

    def grow(block: Column, start: Column, total) -> Column:
        step = lambda done, value: F.struct(
            join(done["at"], total(value)).alias("at"), F.concat(done["before"], F.array(done["at"])).alias("before")
        )
        zero = F.struct(start.alias("at"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(block, zero, step, lambda done: done["before"])

    def in_blocks(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), (F.size(values) / BLOCK).cast("int")), lambda i: F.slice(values, i * BLOCK + 1, F.lit(BLOCK)))
        whole = lambda block: F.aggregate(block, F.lit(0), join)
        several = lambda blocks: F.flatten(F.zip_with(blocks, grow(blocks, F.lit(0), whole), lambda block, start: grow(block, start, lambda value: value)))
        return let(blocks, several)

    return let(values, in_blocks)


def match_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` in a text that is not null.

    Spark returns matches without positions, so they are added up from the
    lengths of the matches and of the text between them.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(
        matches, F.split(text, pattern, -1), lambda match, gap: F.struct(F.length(gap).alias("gap"), match.alias("match"))
    )
    # the text after the last match has no match of its own
    parts = F.filter(parts, lambda part: part["match"].isNotNull())

    def place(part: Column, at: Column) -> Column:
        start = at + part["gap"]
        return F.struct(start.alias("start"), (start + F.length(part["match"])).alias("end"), part["match"].alias("match"))

    widths = lambda parts: F.transform(parts, lambda part: part["gap"] + F.length(part["match"]))
    return let(parts, lambda parts: F.zip_with(parts, running(widths(parts), lambda total, width: total + width), place))


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that share no position with any of ``others``, by start."""

    def sweep(spans: Column, others: Column) -> Column:
        shape = lambda mine: lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(mine).alias("mine"), (s["match"] if mine else F.lit(None).cast("string")).alias("match")
        )
        both = F.array_sort(F.concat(F.transform(spans, shape(True)), F.transform(others, shape(False))))
        far = 2**31 - 1  # starts count down from here, so that the next one is the largest

        def judge(both: Column) -> Column:
            ends = running(F.transform(both, lambda s: F.when(s["mine"], 0).otherwise(s["end"])), larger)
            later = F.transform(F.reverse(both), lambda s: F.when(s["mine"], 0).otherwise(F.lit(far) - s["start"]))
            starts = F.reverse(running(later, larger))
            free = F.zip_with(
                both, F.arrays_zip(ends.alias("end"), starts.alias("start")),
                lambda s, near: F.when(s["mine"] & (near["end"] <= s["start"]) & (F.lit(far) - near["start"] >= s["end"]), s),
            )
            return F.transform(F.filter(free, lambda s: s.isNotNull()), lambda s: F.struct(s["start"], s["end"], s["match"]))

        return let(both, judge)

    return let(spans, lambda spans: F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(sweep(spans, others)))


def text_blocks(text: Column) -> Column:
    """The text in blocks of `CUT` code points, for `cut`."""
    return F.transform(F.sequence(F.lit(0), (F.length(text) / CUT).cast("int")), lambda i: F.substring(text, i * CUT + 1, F.lit(CUT)))


def cut(text: Column, blocks: Column, start: Column, length: Column) -> Column:
    """``length`` code points from ``start`` on.

    Spark walks through a string from its beginning to find a position.  With
    very many cuts in one long text, walking through one of its `text_blocks`
    is much shorter.
    """
    block = (start / CUT).cast("int")
    inside = start % CUT + length <= CUT
    return F.when(inside, F.substring(F.get(blocks, block), start % CUT + 1, length)).otherwise(F.substring(text, start + 1, length))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def replace_spans(rows: DataFrame, text: str, spans: str, mask) -> DataFrame:
    """``rows`` with every span of the column ``spans`` replaced in ``text`` by ``mask(span)``.

    Of overlapping spans, the first one's mask stands for all they cover.  The
    steps are columns, as Spark plans one deeply nested expression very slowly.
    """
    order = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"])
    steps = rows.withColumn("_ordered", F.array_sort(spans, order)).withColumn("_blocks", text_blocks(F.col(text)))
    steps = steps.withColumn("_ends", F.transform("_ordered", lambda s: s["end"]))
    steps = steps.withColumn("_covered", running(F.col("_ends"), larger))
    piece = lambda span, at: F.when(
        span["start"] >= at, F.concat(cut(F.col(text), F.col("_blocks"), at, span["start"] - at), mask(span))
    ).otherwise("")
    masked = F.array_join(F.zip_with("_ordered", "_covered", piece), "")
    rest = F.substring(F.col(text), F.array_max("_ends") + 1, F.length(text))
    return steps.withColumn(text, F.when(F.size("_ordered") == 0, F.col(text)).otherwise(F.concat(masked, rest))).select(*rows.columns)
