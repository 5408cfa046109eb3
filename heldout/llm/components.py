"""Connected components of a link table, with every step a Spark join or aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.sources.tables import save_table

ROWS_PER_FILE = 500_000


def connected_components(links: DataFrame, run_dir: str) -> DataFrame:
    """The smallest node reachable from each node of ``links(a, b)``.

    Returns ``node, component`` for every node that has a link to another
    one.  Links may repeat, run in either direction and join a node to
    itself; links with a null end are ignored.  A node's neighbours are only
    ever aggregated to their minimum, so a node with very many links is no
    burden to one task.  Each round is saved under ``run_dir``, so that a lost
    executor costs at most one round.

    Rounds alternate between hanging every larger neighbour and every smaller
    neighbour of a node on the smallest one, until nothing changes.
    """
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).distinct()
    edges = save_table(edges, f"{run_dir}/edges-0")
    before = _fingerprint(edges)
    step = 0
    while True:
        step += 1
        files = 1 + before[0] // ROWS_PER_FILE
        edges = save_table(_hang_smaller(_hang_larger(edges)).coalesce(files), f"{run_dir}/edges-{step}")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    ends = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return ends.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("high", "low")
    return tuple(edges.agg(F.count("*"), F.sum(hashed % 1_000_000_007), F.bit_xor(hashed)).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node next to it."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (
        both.where("other > node").join(least, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.where("high <> low").unionByName(least.select("high", F.col("least").alias("low"))).distinct()
