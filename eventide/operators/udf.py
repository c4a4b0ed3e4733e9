"""Running user-written functions on Spark: row functions, row-to-rows functions with
per-task setup and teardown, mergeable folds and per-window functions.

Built-in column expressions are always faster; these wrappers are for logic that
has no built-in form. All of them move data to Python in Arrow batches (pandas),
never one row at a time.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import Any

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_function(fn: Callable[..., pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a vectorized user function (pandas Series in, Series out) as a column function."""
    return F.pandas_udf(fn, return_type)


def apply_rows(df: DataFrame, fn: Callable[[pd.Series], pd.Series], column: str, out: str,
               return_type: str) -> DataFrame:
    """Add ``out`` = user function of ``column``, evaluated on Arrow batches."""
    return df.withColumn(out, row_function(fn, return_type)(F.col(column)))


def map_with_setup(df: DataFrame, fn: Callable[[Any, pd.DataFrame], pd.DataFrame], schema: str,
                   setup: Callable[[], Any] | None = None,
                   teardown: Callable[[Any], None] | None = None) -> DataFrame:
    """Run a row-to-rows user function over each task's batches.

    ``setup`` runs once per task and its result is passed to every call of
    ``fn(resource, batch)``; ``teardown(resource)`` runs when the task ends,
    also after a failure.
    """

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup() if setup else None
        try:
            for batch in batches:
                out = fn(resource, batch)
                if out is not None and len(out):
                    yield out
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(per_task, schema)


def _same_keys(frame: pd.DataFrame, keys: list[str], row: pd.Series) -> pd.Series:
    """Which rows of ``frame`` have the keys of ``row``; nulls equal each other."""
    same = pd.Series(True, index=frame.index)
    for k in keys:
        same &= frame[k].isna() if pd.isna(row[k]) else (frame[k] == row[k])
    return same


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Recut sorted batches so that no group is divided. Each row is copied once at most."""
    held: list[pd.DataFrame] = []  # the latest group so far, which the next batch may continue
    for batch in batches:
        if not len(batch):
            continue
        last = int(_same_keys(batch, keys, batch.iloc[-1]).to_numpy().argmax())
        if last or (held and not _same_keys(batch.iloc[:1], keys, held[0].iloc[-1]).all()):
            done = [*held, batch.iloc[:last]] if last else held
            yield pd.concat(done, ignore_index=True)
            held = []
        held.append(batch.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def apply_sorted_frames(df: DataFrame, keys: list[str], order: list[str],
                        fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                        partitions: int | None = None) -> DataFrame:
    """Call ``fn`` with frames of many whole groups of equal ``keys``, sorted by ``keys`` and ``order``.

    For functions that handle all groups of a frame in one go, which saves a call per group.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = df.repartition(n, *keys).sortWithinPartitions(*keys, *order)
    return clustered.mapInPandas(lambda batches: map(fn, _whole_groups(batches, keys)), schema)


def apply_sorted_groups(df: DataFrame, keys: list[str], order: list[str],
                        fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                        partitions: int | None = None) -> DataFrame:
    """Call ``fn`` once per group of equal ``keys``, with the group's rows sorted by ``order``.

    Rows are hash-partitioned by the keys and sorted within each partition, so a
    group is a contiguous run; Arrow batches stream through one Python worker per
    partition and a group that spans batches is joined before ``fn`` sees it. This
    costs one shuffle and a sort, and far less per group than a grouped map. A group
    is held in memory while ``fn`` runs.
    """
    columns = [f.name for f in df.sparkSession.createDataFrame([], schema).schema]

    def each_group(frame: pd.DataFrame) -> pd.DataFrame:
        groups = frame.groupby(keys, sort=False, dropna=False)
        outs = [fn(group.reset_index(drop=True)) for _, group in groups]
        outs = [out for out in outs if out is not None and len(out)]
        return pd.concat(outs, ignore_index=True) if outs else pd.DataFrame(columns=columns)

    return apply_sorted_frames(df, keys, order, each_group, schema, partitions)


#: States of one key that are merged in one call, and map tasks whose states meet in a first merge.
STATES_PER_MERGE = 256


def mergeable_fold(df: DataFrame, key: str, fn_schema: str, state_schema: str,
                   accumulate: Callable[[pd.DataFrame], pd.DataFrame],
                   merge: Callable[[pd.DataFrame], pd.DataFrame],
                   finish: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Fold each key's rows with a user-written accumulate / merge / finish.

    ``accumulate(rows)`` turns some rows of one key into one state row;
    ``merge(states)`` combines state rows of one key into one; ``finish(state)``
    turns it into output rows. States are merged in levels, so that however many rows
    a key has, no task receives more than a bounded share of its states: first those of
    every ``STATES_PER_MERGE`` batches where the rows are read, then those of as many map
    tasks, then the rest. ``merge`` must not depend on the order of the states.
    """

    def per_key(frames: list[pd.DataFrame], fn: Callable[[pd.DataFrame], pd.DataFrame]) -> pd.DataFrame:
        groups = pd.concat(frames, ignore_index=True).groupby(key, sort=False, dropna=False)
        return pd.concat([fn(g.reset_index(drop=True)) for _, g in groups], ignore_index=True)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId() // STATES_PER_MERGE
        held: list[pd.DataFrame] = []
        rows = 0
        for batch in batches:
            if not len(batch):
                continue
            held.append(per_key([batch], accumulate))
            rows += len(held[-1])
            if len(held) == STATES_PER_MERGE or rows >= 1_000_000:  # many keys: pass their states on early
                yield per_key(held, merge).assign(_tasks=task)
                held, rows = [], 0
        if held:
            yield per_key(held, merge).assign(_tasks=task)

    states = df.mapInPandas(partial, f"{state_schema}, _tasks long")
    merged = apply_sorted_groups(states, [key, "_tasks"], [], lambda g: merge(g.drop(columns="_tasks")), state_schema)
    return apply_sorted_groups(merged, [key], [], lambda g: finish(merge(g)), fn_schema)


def window_apply(df: DataFrame, key: str, ts: str, size: str, fn: Callable[[Any, Any, Any, list[tuple]], Iterable[tuple]],
                 schema: str, order: list[str] | None = None) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` for each (key, tumbling window).

    ``rows`` holds all rows of the window, sorted by ``order``, as named tuples of the columns of
    ``df``; missing values are None. ``fn`` gives any number of output rows as tuples in the order of
    ``schema``. Most windows hold few rows, so they come as plain tuples, which cost far less per
    call than a frame each. A window's rows are held together by definition, so the window
    size bounds a group.
    """
    w = F.window(F.col(ts), size)
    rows = df.withColumn("_start", w.start).withColumn("_end", w.end)
    columns, fields = df.columns, df.sparkSession.createDataFrame([], schema).schema
    at = columns.index(key)

    def each_window(frame: pd.DataFrame) -> pd.DataFrame:
        row = namedtuple("Row", columns, rename=True)
        starts, ends = _values(frame["_start"]), _values(frame["_end"])
        tuples = map(row._make, zip(*[_values(frame[c]) for c in columns], strict=True))
        out: list[tuple] = []
        for (k, start, end), group in groupby(zip(tuples, starts, ends, strict=True), lambda r: (r[0][at], r[1], r[2])):
            out.extend(fn(k, start, end, [r[0] for r in group]))
        made = zip(*out, strict=True) if out else [()] * len(fields)
        return pd.DataFrame({f.name: pd.Series(values, dtype=object) for f, values in zip(fields, made, strict=True)})

    return apply_sorted_frames(rows, [key, "_start"], order or [ts], each_window, schema)


def _values(column: pd.Series) -> list:
    """The values of a column as Python objects, None where they are missing."""
    return column.astype(object).where(column.notna(), None).tolist()
