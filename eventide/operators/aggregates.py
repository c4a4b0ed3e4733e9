"""Whole-input and keyed aggregates.

All are built-in, mergeable Spark aggregates, so each aggregates partially on
the map side before its shuffle and a hot key is combined early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import tokens


def keyed_sum(df: DataFrame, key: str, value: str, out: str = "value_sum") -> DataFrame:
    """Sum of non-null ``value`` per key (null when all are null), as a bigint."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def keyed_max(df: DataFrame, key: str, value: str, out: str = "value_max") -> DataFrame:
    """Largest non-null ``value`` per key (null when all are null)."""
    return df.groupBy(key).agg(F.max(value).alias(out))


def global_mean(df: DataFrame, value: str) -> DataFrame:
    """One row: n non-null values, their sum and their true mean (null when n = 0)."""
    v = F.col(value)
    return df.agg(
        F.count(v).alias("n"),
        F.sum(v.cast("bigint")).alias("value_sum"),
    ).select(
        "n", "value_sum",
        F.when(F.col("n") > 0, F.col("value_sum").cast("double") / F.col("n")).alias("mean_value"),
    )


def mean_rows_per_distinct(df: DataFrame, key: str) -> DataFrame:
    """One row: rows, distinct keys and rows per distinct key (null without keys).

    Counted as per-key row counts first, so the distinct step is a plain
    partial/final aggregation rather than one task holding every key.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("clicks"),
        F.count(F.col(key)).cast("bigint").alias("users"),
    ).select(
        "clicks", "users",
        F.when(F.col("users") > 0, F.col("clicks").cast("double") / F.col("users")).alias("mean_per_user"),
    )


def word_count(lines: DataFrame, line_col: str = "line", word: str = "word", out: str = "cnt") -> DataFrame:
    """Occurrences of each token over all lines (tokens split on single spaces)."""
    return (
        lines.select(F.explode(tokens(F.col(line_col))).alias(word))
        .groupBy(word).agg(F.count(F.lit(1)).alias(out))
    )
