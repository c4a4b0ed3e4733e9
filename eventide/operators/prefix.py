"""Running (prefix) aggregates in arrival order that survive hot keys.

A running value per key in ``order`` could be written as one window function
partitioned by the key, but then every row of a key goes to one task: a key with
a third of all rows, or no key at all, puts a third or all of the input in one
task. Instead the order column is cut into ranges ("buckets"):

1. within each (key, bucket) a window function computes the running value;
2. each (key, bucket) is reduced to its total;
3. a window over the small totals table (one row per key and bucket) gives the
   carry-in of everything in earlier buckets of the key;
4. the carry-in is joined back and combined with the in-bucket value.

Buckets are ranges of the first order column cut at its approximate quantiles,
so they hold about equally many rows and a hot key is split across all buckets
its rows span. Only the row count and the boundaries come back to the driver.

Supported kinds: ``count`` (non-null values, or rows when the column is None),
``sum``, ``max``, ``min`` and ``last`` (value of the latest row, nulls
included). With ``include_current=False`` the frame ends at the previous row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1_000_000
# A carry table of at most this many rows is broadcast; a larger one is joined by a shuffle.
BROADCAST_BUCKETS = 65_536


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column, kind and input column."""

    out: str
    kind: str
    col: str | None = None


def _value(spec: Running) -> Column:
    return F.lit(1) if spec.col is None else F.col(spec.col)


def _in_frame(spec: Running, w) -> Column:
    v = _value(spec)
    if spec.kind == "count":
        return F.count(v).over(w)
    if spec.kind == "sum":
        return F.sum(v).over(w)
    if spec.kind == "max":
        return F.max(v).over(w)
    if spec.kind == "min":
        return F.min(v).over(w)
    if spec.kind == "last":
        return F.last(v).over(w)
    raise ValueError(f"unknown running aggregate kind {spec.kind!r}")


def _total(spec: Running, order_struct: Column) -> Column:
    v = _value(spec)
    if spec.kind == "count":
        return F.count(v)
    if spec.kind == "sum":
        return F.sum(v)
    if spec.kind == "max":
        return F.max(v)
    if spec.kind == "min":
        return F.min(v)
    if spec.kind == "last":
        return F.max_by(v, order_struct)
    raise ValueError(spec.kind)


def _carry(spec: Running, name: str, w) -> Column:
    c = F.col(name)
    if spec.kind in ("count", "sum"):
        return F.sum(c).over(w)
    if spec.kind == "max":
        return F.max(c).over(w)
    if spec.kind == "min":
        return F.min(c).over(w)
    if spec.kind == "last":
        return F.last(c).over(w)
    raise ValueError(spec.kind)


def _combine(spec: Running, carry: Column, part: Column, part_rows: Column) -> Column:
    if spec.kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(part, F.lit(0))
    if spec.kind == "sum":
        return F.when(carry.isNull(), part).when(part.isNull(), carry).otherwise(carry + part)
    if spec.kind == "max":
        return F.greatest(carry, part)
    if spec.kind == "min":
        return F.least(carry, part)
    if spec.kind == "last":
        # The in-bucket frame wins when it has rows, even if its value is null.
        return F.when(part_rows > 0, part).otherwise(carry)
    raise ValueError(spec.kind)


def bucket_splits(df: DataFrame, order_col: str, rows_per_bucket: int, min_buckets: int) -> list[float]:
    """Bucket boundaries on ``order_col``: approximate quantiles, so buckets hold about
    equally many rows whatever the spread of the values. Only the boundaries (one
    number per bucket) and the row count reach the driver."""
    n = df.where(F.col(order_col).isNotNull()).count()
    buckets = max(min_buckets, math.ceil(n / max(1, rows_per_bucket)), 1)
    if n == 0 or buckets == 1:
        return [-math.inf, math.inf]
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(order_col, probs, 1.0 / (4 * buckets))
    inner = sorted(set(float(c) for c in cuts if c is not None))
    return [-math.inf, *inner, math.inf]


def _with_bucket(df: DataFrame, order_col: str, splits: list[float], bucket_col: str) -> DataFrame:
    if len(splits) < 3:  # one bucket, and one before it for null order values
        return df.withColumn(bucket_col, F.when(F.col(order_col).isNull(), -1).otherwise(0).cast("bigint"))
    from pyspark.ml.feature import Bucketizer

    tmp = f"{bucket_col}_in"
    staged = df.withColumn(tmp, F.col(order_col).cast("double"))
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol=bucket_col, handleInvalid="keep").transform(staged)
    # Rows with a null order value sort first: they get the bucket before all others.
    return out.withColumn(bucket_col, F.coalesce(F.col(bucket_col).cast("bigint"), F.lit(-1).cast("bigint"))).drop(tmp)


def _null_safe_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by two non-null columns (is-null flag, value or a default), so a
    null key is a group of its own and joins stay plain equi-joins on the same columns
    the windows are partitioned by (no reshuffle for a null-safe join)."""
    types = dict(df.dtypes)
    out = []
    for i, k in enumerate(keys):
        t = types[k]
        if t == "string":
            default = F.lit("")
        elif t in ("boolean",):
            default = F.lit(False)
        elif t.startswith("timestamp") or t == "date":
            default = F.lit(0).cast("timestamp").cast(t)
        else:
            default = F.lit(0).cast(t)
        df = df.withColumn(f"_kn{i}", F.col(k).isNull()).withColumn(f"_kv{i}", F.coalesce(F.col(k), default))
        out += [f"_kn{i}", f"_kv{i}"]
    return df, out


def default_splits(df: DataFrame, order_col: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                   min_buckets: int | None = None) -> list[float]:
    """Bucket boundaries with the session's defaults, to share between passes over the same rows."""
    if min_buckets is None:
        min_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return bucket_splits(df, order_col, rows_per_bucket, min_buckets)


def running_aggregates(df: DataFrame, keys: list[str], order: list[str], specs: list[Running],
                       include_current: bool = True, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                       min_buckets: int | None = None, bucket_col: str = "_bucket",
                       splits: list[float] | None = None) -> DataFrame:
    """Add the running aggregates ``specs`` per ``keys`` in ``order`` to every row.

    ``order`` must be a total order within a key (e.g. a unique arrival number);
    its first column must be numeric. Rows with a null first order column sort
    first in their key. A null key is a key of its own. ``splits`` reuses bucket
    boundaries computed for the same order column (see :func:`default_splits`),
    which saves the passes that find them.
    """
    if splits is None:
        splits = default_splits(df, order[0], rows_per_bucket, min_buckets)
    rows = _with_bucket(df, order[0], splits, bucket_col)
    rows, part_keys = _null_safe_keys(rows, keys)
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    end = 0 if include_current else -1
    w_in = Window.partitionBy(*part_keys, bucket_col).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, end)

    part_names = [f"_part_{s.out}" for s in specs]
    rows = rows.withColumns({n: _in_frame(s, w_in) for n, s in zip(part_names, specs)})
    rows = rows.withColumn("_part_rows", F.count(F.lit(1)).over(w_in))

    order_struct = F.struct(*[F.col(c) for c in order])
    total_names = [f"_total_{s.out}" for s in specs]
    totals = rows.groupBy(*part_keys, bucket_col).agg(
        *[_total(s, order_struct).alias(n) for n, s in zip(total_names, specs)])
    w_carry = Window.partitionBy(*part_keys).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    carry_names = [f"_carry_{s.out}" for s in specs]
    carries = totals.select(*part_keys, bucket_col,
                            *[_carry(s, n, w_carry).alias(c) for s, n, c in zip(specs, total_names, carry_names)])
    if not keys and len(splits) <= BROADCAST_BUCKETS:
        carries = F.broadcast(carries)
    joined = rows.join(carries, on=[*part_keys, bucket_col], how="left")
    out = joined.withColumns({
        s.out: _combine(s, F.col(c), F.col(p), F.col("_part_rows"))
        for s, c, p in zip(specs, carry_names, part_names)
    })
    return out.drop(bucket_col, "_part_rows", *part_keys, *part_names, *carry_names)
