"""Tables that grow by parts: what arrives is added beside what is there.

A part covers a range of numbers, one per addition.  When several small parts
have gathered, they are merged into a larger one that covers them all, so a
table keeps few parts and each row is rewritten only a few times.  A part
counts once its marker is written, last of all; an attempt cut short is
ignored.  Parts that a larger one covers are no longer read; they stay until an
administrator removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.sources import files

PART = "part"


@dataclass(frozen=True)
class Part:
    path: str
    first: int
    last: int
    level: int


class Parts:
    """The parts under ``root``; each holds the same named tables."""

    def __init__(self, spark: SparkSession, root: str, fan_in: int = 4):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fan_in = fan_in

    def live(self) -> list[Part]:
        """The committed parts that no larger one covers, oldest first."""
        found = []
        for name in files.list_children(self.spark, self.root):
            if name.startswith("part-") and files.is_complete(self.spark, f"{self.root}/{name}/done"):
                first, last, level = map(int, name.split("-")[1:4])
                found.append(Part(f"{self.root}/{name}", first, last, level))
        kept: list[Part] = []
        for part in sorted(found, key=lambda p: (p.first, -p.last, -p.level)):
            if not kept or part.last > kept[-1].last:
                kept.append(part)
        return kept

    def last(self) -> int:
        """The number of the newest addition; 0 when there is none."""
        live = self.live()
        return live[-1].last if live else 0

    def _write(self, tables: dict[str, DataFrame], first: int, last: int, level: int) -> None:
        path = f"{self.root}/part-{first:09d}-{last:09d}-{level:02d}-{uuid.uuid4().hex[:8]}"
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}")
        self.spark.createDataFrame([], "done string").write.parquet(f"{path}/done")

    def add(self, tables: dict[str, DataFrame], number: int | None = None, level: int = 0) -> bool:
        """Adds a part; False if ``number`` was added before.

        A table that is large from the start is given a high ``level``, so that
        small additions are never merged into it.
        """
        last = self.last()
        number = last + 1 if number is None else number
        if number <= last:
            return False
        self._write(tables, number, number, level)
        return True

    def read(self, name: str, parts: list[Part] | None = None) -> DataFrame | None:
        """Table ``name`` of the given or all live parts, with its ``part`` number; None without parts."""
        tables = [self.spark.read.parquet(f"{p.path}/{name}").withColumn(PART, F.lit(p.last).cast("long")) for p in parts or self.live()]
        union = None
        for table in tables:
            union = table if union is None else union.unionByName(table)
        return union

    def merge_small(self, merge: Callable[[list[Part]], dict[str, DataFrame]]) -> None:
        """While the newest ``fan_in`` parts are of one level, replaces them by what ``merge`` makes of them."""
        while True:
            newest = self.live()[-self.fan_in :]
            if len(newest) < self.fan_in or len({p.level for p in newest}) > 1:
                return
            self._write(merge(newest), newest[0].first, newest[-1].last, newest[0].level + 1)
