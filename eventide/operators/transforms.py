"""Row-level operators: projection, filtering, tokenizing, fan-out, routing,
redistribution and union. None of them shuffles except ``redistribute``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

from eventide.functions.text import tokens

#: Size of the rows that a task packs at a time when it moves them.
PACKED_BYTES = 16_000_000


def project_map(df: DataFrame, **exprs: Column) -> DataFrame:
    """One row out per row in: keep the columns and add/replace the given expressions."""
    return df.withColumns(exprs)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case, spaces and code points matter)."""
    return df.where(F.col(column) == F.lit(value))


def tokenize(df: DataFrame, line_col: str, id_col: str, token: str = "token", pos: str = "pos") -> DataFrame:
    """One row per token of each line: id, 1-based position and the token unchanged."""
    return df.select(F.col(id_col), F.posexplode(tokens(F.col(line_col))).alias("_p", token)).select(
        id_col, (F.col("_p") + 1).cast("int").alias(pos), token)


def copies_expr(column: str, copies: dict[str, int]) -> Column:
    """Number of copies for each value of ``column``; values not listed get 0."""
    expr = None
    for value, n in copies.items():
        cond = F.col(column) == F.lit(value)
        expr = F.when(cond, F.lit(int(n))) if expr is None else expr.when(cond, F.lit(int(n)))
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


def conditional_fanout(df: DataFrame, column: str, copies: dict[str, int], copy_col: str = "copy_no") -> DataFrame:
    """Emit each row ``copies[value]`` times (0 for unlisted values), numbered from 1."""
    n = copies_expr(column, copies)
    seq = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return df.withColumn(copy_col, F.explode(seq))


def route_outputs(df: DataFrame, column: str, main_value: str, side_values, other: str = "other",
                  main: str = "main", output_col: str = "output") -> DataFrame:
    """Tag each row with its output: ``main`` for ``main_value``, the value itself for a
    listed side output, ``other`` for everything else. Write with ``partitionBy(output)``
    or filter per output to send each to its own place."""
    expr = F.when(F.col(column) == F.lit(main_value), F.lit(main))
    for v in side_values:
        expr = expr.when(F.col(column) == F.lit(v), F.lit(v))
    return df.withColumn(output_col, expr.otherwise(F.lit(other)))


def redistribute(df: DataFrame, n: int, key: str | list[str] | None = None) -> DataFrame:
    """Spread rows over n partitions by hash of ``key`` (equal keys together) or evenly.

    Without a key the rows are numbered across all partitions and dealt out in turn, so
    sizes differ by one row at most. The numbered rows are checkpointed, so that lost
    executors can't change them. Hashing keeps equal keys in one partition by
    definition, so a hot key makes one large partition. Rows travel packed, as one task
    reads all rows of a partition.
    """
    if key is not None:
        keys = [key] if isinstance(key, str) else list(key)
        return _move_packed(df, F.pmod(F.hash(*keys), F.lit(n)), n)
    part, nth, before = "_part", "_nth", "_before"
    numbered = df.withColumns({part: F.spark_partition_id(), nth: F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
    checkpoint_root(df.sparkSession)
    numbered = numbered.checkpoint()
    earlier, offsets = 0, []
    for row in numbered.groupBy(part).count().orderBy(part).collect():  # a row per partition
        offsets.append((row[part], earlier))
        earlier += row["count"]
    starts = df.sparkSession.createDataFrame(offsets, f"{part} int, {before} bigint")
    dealt = numbered.join(F.broadcast(starts), part)
    return _move_packed(dealt, (F.col(before) + F.col(nth)) % n, n, df.columns)


def _move_packed(df: DataFrame, to: Column, n: int, columns: list[str] | None = None) -> DataFrame:
    """Move each row to partition ``to`` of n, with many rows compressed column by column into one."""
    rows = df.select(F.struct(*(columns or df.columns)).alias("row"), to.cast("int").alias("to"))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= PACKED_BYTES:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        numbers = table["to"].to_numpy()
        order = np.argsort(numbers, kind="stable")
        numbers, table = numbers[order], table.select(["row"]).take(pa.array(order))
        cuts = np.flatnonzero(np.diff(numbers, prepend=-1))
        parts = [_to_bytes(table.slice(a, b - a)) for a, b in zip(cuts, [*cuts[1:], len(numbers)], strict=True)]
        return pa.record_batch({"to": pa.array(numbers[cuts], pa.int32()), "rows": pa.array(parts, pa.binary())})

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["rows"]:
                yield from pq.ParquetFile(pa.BufferReader(data.as_buffer())).iter_batches(10_000)

    moved = rows.mapInArrow(pack, "to int, rows binary").repartitionById(n, F.col("to"))
    return moved.mapInArrow(unpack, rows.select("row").schema).select("row.*")


def _to_bytes(table: pa.Table) -> bytes:
    """Rows as a Parquet file, which takes about half of Arrow's compressed stream."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression="zstd", use_dictionary=False, write_statistics=False)
    return sink.getvalue().to_pybytes()


def random_partition(df: DataFrame, n: int, row_key: str, seed: int = 0, out: str = "partition_no") -> DataFrame:
    """Draw one of n partitions for each row, independently of all columns but its unique ``row_key``.

    The draw is a hash of ``row_key``, so a task that runs again sends each row to the same place.
    """
    return df.withColumn(out, F.pmod(F.xxhash64(F.col(row_key), F.lit(seed)), F.lit(n)).cast("int"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge feeds of one schema (matched by column name), keeping every row."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), dfs)
