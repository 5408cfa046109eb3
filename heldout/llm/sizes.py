"""Deciding by measured size whether a table may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_BYTES = 16 << 20


def broadcast_if_small(table: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``table`` with a broadcast hint if its values take at most ``max_bytes``.

    A larger table is returned as it is and joins by shuffle.  The size is
    measured by a scan, so ``table`` should be a saved one.
    """
    width = sum((F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0)) for c in table.columns), F.lit(16))
    size = table.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(table) if size <= max_bytes else table


def broadcast_slices(table: DataFrame, key: str, max_bytes: int = BROADCAST_MAX_BYTES) -> list[DataFrame]:
    """Disjoint parts of ``table``, split by the hash of ``key``, each small enough to broadcast.

    A caller scans its other side once per part, so a growing table costs more
    passes but never more memory.  ``table`` should be a saved one.
    """
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))) + 16)).first()[0] or 0
    parts = -(-size // max_bytes) or 1
    return [table.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part) for part in range(parts)]
