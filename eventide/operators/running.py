"""Running values in arrival order built on the bucketed prefix of ``prefix``.

* ``running_stats``: count, sum and maximum so far per key;
* ``running_mean``: mean of all values so far, over every key;
* ``running_rows_per_distinct``: rows so far divided by distinct keys so far;
* ``running_token_count``: occurrences of each token so far;
* ``previous_value``: the value of the previous row of a key (a skew-safe lag).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.prefix import Running, running_aggregates


def running_stats(df: DataFrame, key: str, order: str, value: str, rows_per_bucket: int | None = None) -> DataFrame:
    """running_count, running_sum (bigint) and running_max of ``value`` per key, rows with a value only."""
    rows = df.where(F.col(value).isNotNull()).withColumn("_v", F.col(value).cast("bigint"))
    kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    out = running_aggregates(rows, [key], [order], [
        Running("running_count", "count", None),
        Running("running_sum", "sum", "_v"),
        Running("running_max", "max", value),
    ], **kw)
    return out.drop("_v")


def running_mean(df: DataFrame, order: str, value: str, out: str = "running_mean",
                 rows_per_bucket: int | None = None) -> DataFrame:
    """Mean of every non-null ``value`` up to and including each row, in ``order`` across all keys."""
    rows = df.where(F.col(value).isNotNull()).withColumn("_v", F.col(value).cast("bigint"))
    kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    res = running_aggregates(rows, [], [order], [Running("_n", "count", None), Running("_s", "sum", "_v")], **kw)
    return res.withColumn(out, F.col("_s").cast("double") / F.col("_n")).drop("_n", "_s", "_v")


def first_occurrence_flag(df: DataFrame, key: str, order: str, flag: str = "_first") -> DataFrame:
    """Flag (1, else null) the earliest row of each non-null key.

    The earliest ``order`` value per key is a plain aggregation; it is joined
    back on ``order`` alone, which must be unique, so a hot key is not a hot
    join key.
    """
    firsts = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias(order))
              .select(order, F.lit(1).alias(flag)))
    return df.join(firsts, on=order, how="left")


def running_rows_per_distinct(df: DataFrame, key: str, order: str, out: str = "running_mean",
                              rows_per_bucket: int | None = None) -> DataFrame:
    """Rows so far divided by distinct non-null keys so far, after every row in ``order``."""
    flagged = first_occurrence_flag(df, key, order)
    kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    res = running_aggregates(flagged, [], [order], [Running("_rows", "count", None),
                                                    Running("_keys", "count", "_first")], **kw)
    return res.withColumn(out, F.when(F.col("_keys") > 0, F.col("_rows").cast("double") / F.col("_keys"))
                          ).drop("_rows", "_keys", "_first")


def running_token_count(tokens: DataFrame, token: str, order: list[str], out: str = "running_count",
                        rows_per_bucket: int | None = None) -> DataFrame:
    """Occurrences of each token up to and including this one, in ``order``."""
    kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    return running_aggregates(tokens, [token], order, [Running(out, "count", None)], **kw)


def previous_values(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                    prefix: str = "prev_", rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``prev_<col>``: the value in the previous row of the key in ``order`` (null for the first)."""
    kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    specs = [Running(prefix + c, "last", c) for c in cols] + [Running("_prev_rows", "count", None)]
    res = running_aggregates(df, keys, order, specs, include_current=False, **kw)
    # A first row has no predecessor: keep its prev_ columns null.
    res = res.withColumns({prefix + c: F.when(F.col("_prev_rows") > 0, F.col(prefix + c)) for c in cols})
    return res.drop("_prev_rows")
