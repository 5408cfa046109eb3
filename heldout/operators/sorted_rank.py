"""Row numbers within groups that may be too large for one task.

A window partitioned by the group puts a whole group in one task; when one
context holds a large share of all rows that task does most of the work.
Here the rows are instead range-sorted by (group, order), which splits a
large group across several partitions, and each row's number is its place
within its partition's run of the group plus the rows of that group in
earlier partitions.  Only the first run of a partition can continue a group
from earlier partitions, so one small summary row per partition is enough
to compute those offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "_sorted_part"


def _partition_summaries(sorted_df: DataFrame, group: str) -> list[tuple]:
    """(partition, first group, rows of it, last group, rows of it, rows) for every partition."""

    def runs(g: pd.Series):
        """(value, length) of consecutive equal values, in order."""
        starts = g.ne(g.shift()).to_numpy()
        starts[0] = True
        idx = starts.nonzero()[0].tolist() + [len(g)]
        values = g.to_numpy()
        return [(values[a], b - a) for a, b in zip(idx[:-1], idx[1:])]

    def summarize(batches):
        pid = None
        first = last = None
        n_first = n_last = rows = 0
        first_closed = False
        for pdf in batches:
            g = pdf[group]
            if g.empty:
                continue
            pid = int(pdf[PART].iloc[0])
            for value, size in runs(g):
                if rows == 0:
                    first, n_first = value, 0
                if not first_closed and value == first:
                    n_first += size
                else:
                    first_closed = True
                if last is not None and value == last:
                    n_last += size
                else:
                    last, n_last = value, size
                rows += size
        if rows:
            yield pd.DataFrame(
                {"pid": [pid], "first": [first], "n_first": [n_first], "last": [last], "n_last": [n_last], "rows": [rows]}
            )

    schema = "pid int, first string, n_first long, last string, n_last long, rows long"
    # One row per partition: bounded by the partition count, not by the data.
    return [tuple(r) for r in sorted_df.select(group, PART).mapInPandas(summarize, schema).collect()]


def _offsets(summaries: list[tuple]) -> dict[int, int]:
    """Rows of each partition's first group that lie in earlier partitions."""
    by_pid = sorted(summaries)
    offsets: dict[int, int] = {}
    for i, (pid, first, _, _, _, rows) in enumerate(by_pid):
        if rows == 0:
            continue
        total = 0
        for _, _, _, last, n_last, prev_rows in reversed(by_pid[:i]):
            if prev_rows == 0:
                continue
            if last != first:
                break
            total += n_last
            if n_last != prev_rows:
                break
        offsets[pid] = total
    return offsets


def row_number_in_group(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row within ``group`` in ``order``.

    ``order`` must make the order total (end it with a unique column), so the
    numbering is well defined.  The sorted rows are checkpointed to the
    session's checkpoint folder together with the number of their partition,
    so the result does not depend on how a caller merges or unions it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    sorted_df = sorted_df.withColumn(PART, F.spark_partition_id()).checkpoint()
    offsets = _offsets(_partition_summaries(sorted_df, group))
    out_schema = T.StructType([*df.schema.fields, T.StructField(name, T.LongType(), False)])

    def number(batches):
        carry_value, carry_count = None, 0
        started = False
        for pdf in batches:
            if pdf.empty:
                continue
            g = pdf[group]
            starts = g.ne(g.shift()).to_numpy()
            starts[0] = True
            run_id = starts.cumsum()
            within = pd.Series(1, index=pdf.index).groupby(run_id).cumsum().to_numpy()
            first_value = g.iloc[0]
            if not started:
                base = offsets.get(int(pdf[PART].iloc[0]), 0)
                started = True
            else:
                base = carry_count if first_value == carry_value else 0
            first_run = run_id == 1
            within = within + first_run * base
            last_run = run_id == run_id[-1]
            carry_value = g.iloc[-1]
            carry_count = int(within[last_run][-1])
            yield pdf.drop(columns=PART).assign(**{name: within.astype("int64")})

    return sorted_df.mapInPandas(number, out_schema)
