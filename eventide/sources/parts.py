"""Stored tables cut into parts, of which a change replaces only those it touches.

A part is all rows that share a number, such as the hour of a window or the remainder of a
key's hash. Every change is a version with the new content of its parts; a part's current
content is its latest version's. Nothing is deleted, a change that was already stored is
skipped, and readers see whole versions only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.streaming.runner import committed_attempts, write_once

LATEST = 1 << 62


@dataclass(frozen=True)
class PartedTable:
    """Rows of ``schema`` under ``path``; ``part`` is the whole number of a row's part.

    A part must never lose its last row. With ``appends``, versions add rows instead of
    replacing their parts.
    """

    spark: SparkSession
    path: str
    schema: str
    part: Column
    appends: bool = False

    def _folders(self, before: int) -> dict[int, list[tuple[int, str]]]:
        """The versions of each part and their folders, oldest first."""
        complete = {a: int(a.rpartition("/version=")[2].partition("/")[0]) for a in committed_attempts(self.spark, f"{self.path}/version=*")}
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version=*/attempt=*/part=*")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        parts: dict[int, list[tuple[int, str]]] = {}
        for folder in (status.getPath().toString() for status in found):
            attempt, _, part = folder.rpartition("/part=")
            if complete.get(attempt, before) < before:
                parts.setdefault(int(part), []).append((complete[attempt], folder))
        return {part: sorted(versions) for part, versions in parts.items()}

    def read(self, parts: Iterable[int] | None = None, before: int = LATEST) -> DataFrame:
        """The rows, of some parts only or as they were before version ``before``."""
        folders = self._folders(before)
        wanted = folders if parts is None else set(parts) & set(folders)
        paths = [path for p in wanted for _, path in (folders[p] if self.appends else folders[p][-1:])]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def added(self, version: int) -> DataFrame:
        """The rows that one version stored."""
        paths = [path for versions in self._folders(version + 1).values() for v, path in versions if v == version]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The numbers of the parts that ``rows`` belong to."""
        return sorted(r[0] for r in rows.select(self.part.cast("bigint")).distinct().collect())

    def parts(self) -> list[int]:
        """The numbers of the parts that are stored."""
        return sorted(self._folders(LATEST))

    def latest(self) -> int:
        """The latest version, or -1."""
        return max((v for versions in self._folders(LATEST).values() for v, _ in versions), default=-1)

    def write(self, rows: DataFrame, version: int) -> None:
        """Store ``rows`` as a version: the new content of their parts."""
        columns = self.spark.createDataFrame([], self.schema).columns
        write_once(rows.select(*columns, self.part.cast("bigint").alias("part")).hint("rebalance", "part"),
                   f"{self.path}/version={version}", ["part"])

    def add_up(self, changes: DataFrame, version: int, keys: list[str]) -> list[int]:
        """Add the numbers of ``changes`` to those stored for the same ``keys``; returns the parts changed."""
        parts = self.parts_of(changes)
        rows = self.read(parts, before=version).unionByName(changes)
        sums = [F.sum(c).cast(t).alias(c) for c, t in rows.dtypes if c not in keys]
        if parts:
            self.write(rows.groupBy(*keys).agg(*sums), version)
        return parts

    def add_new(self, rows: DataFrame, version: int) -> DataFrame:
        """Store those distinct ``rows`` that are not there yet, and return them."""
        rows = rows.distinct()
        known = self.read(self.parts_of(rows), before=version)
        same = reduce(Column.__and__, (rows[c].eqNullSafe(known[c]) for c in rows.columns))
        self.write(rows.join(known, same, "left_anti"), version)
        return self.added(version)


def seen_table(spark: SparkSession, path: str, keys: dict[str, str]) -> PartedTable:
    """Which numbers were seen per ``keys`` (name to type): one bit for each, in blocks of 32,768."""
    columns = "".join(f"{k} {t}, " for k, t in keys.items())
    return PartedTable(spark, path, f"{columns}block bigint, seen binary", F.floor(F.col("block") / 1024))


def unseen(rows: DataFrame, seen: PartedTable, number: str, version: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """The rows whose ``number`` comes for the first time, one for each, and note them in ``seen``.

    Repeats are found however the rows are cut into versions. The notes take a bit per number,
    so they stay small on a long topic, gaps or not.
    """
    ids = ["block", *keys]
    bit = F.bitmap_bit_position(F.col(number))
    once = rows.dropDuplicates([*keys, number]).withColumn("block", F.bitmap_bucket_number(F.col(number)))
    parts = seen.parts_of(once)
    before = seen.read(parts, before=version)
    if parts:
        marks = once.groupBy(*ids).agg(F.bitmap_construct_agg(bit).alias("seen"))
        seen.write(before.unionByName(marks).groupBy(*ids).agg(F.bitmap_or_agg("seen").alias("seen")), version)
    byte = F.conv(F.hex(F.substring(F.col("seen"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_seen = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0, F.lit(False))
    return once.join(before, ids, "left").where(~is_seen).select(*rows.columns)


def replace_changed(table: PartedTable, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
    """Rewrite the parts that ``changes`` belong to as ``merge(stored rows, changes)``; returns the latest version."""
    version = table.latest()
    parts = table.parts_of(changes)
    if not parts:
        return version
    table.write(merge(table.read(parts), changes), version + 1)
    return version + 1
