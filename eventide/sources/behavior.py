"""Decoding the user-behaviour log.

A line is ``user_id,item_id,category_id,behavior,epoch_seconds`` with no header
and no quoting. It is split on ``,`` with trailing empty fields dropped; it is
valid when at least five fields remain and the fifth is an optional sign and
ASCII digits within the accepted epoch range. Fields after the fifth are
ignored, nothing is trimmed and case is kept. Invalid lines are set aside with a
reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import parse_epoch

FIELDS = ["user_id", "item_id", "category_id", "behavior"]
MIN_FIELDS = 5

REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_TIME = "bad_time"


def _decode(lines: DataFrame, line_col: str) -> DataFrame:
    # Trailing empty fields are stripped before splitting. An empty or all-comma
    # line yields one field here, which is as invalid as none.
    line = F.col(line_col)
    # Only a line ending with the separator has trailing empty fields to strip.
    stripped = F.when(line.endswith(","), F.regexp_replace(line, ",+\\z", "")).otherwise(line)
    fields = F.split(stripped, ",", -1)
    # The one-element generator evaluates the split once per line: filters on
    # the decoded columns cannot be pushed below it, so the optimizer does not
    # copy the split into each predicate.
    split_once = lines.select("*", F.inline(F.array(F.struct(fields.alias("_f")))))
    return (
        split_once.withColumn("_n", F.size("_f"))
        .withColumn("_ts", parse_epoch(F.get(F.col("_f"), 4)))
        .withColumn(
            "_reason",
            F.when(F.col(line_col).isNull() | (F.col("_n") < MIN_FIELDS), F.lit(REASON_TOO_FEW_FIELDS))
            .when(F.col("_ts").isNull(), F.lit(REASON_BAD_TIME)),
        )
    )


def decode_behavior_lines(lines: DataFrame, line_col: str = "line",
                          keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split behaviour lines into (parsed rows, quarantined lines).

    ``keep`` names input columns carried to both outputs (default: all other
    columns). Parsed rows get ``user_id, item_id, category_id, behavior`` as text
    and ``ts`` as a timestamp; quarantined rows keep the line and get ``reason``.
    Both outputs come from one decode expression, so a line lands in exactly one.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    decoded = _decode(lines, line_col)
    parsed = decoded.where(F.col("_reason").isNull()).select(
        *keep,
        *[F.get(F.col("_f"), i).alias(name) for i, name in enumerate(FIELDS)],
        F.col("_ts").alias("ts"),
    )
    quarantined = decoded.where(F.col("_reason").isNotNull()).select(
        *keep, F.col(line_col).alias("line"), F.col("_reason").alias("reason")
    )
    return parsed, quarantined


def behavior_outcomes(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Both outputs of :func:`decode_behavior_lines` in one pass: a row per line.

    ``outcome`` is ``parsed`` or ``quarantined``; a row has null in the other outcome's columns.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    good = F.col("_reason").isNull()
    return _decode(lines, line_col).select(
        *keep, *[F.when(good, F.get(F.col("_f"), i)).alias(name) for i, name in enumerate(FIELDS)], F.when(good, F.col("_ts")).alias("ts"),
        F.when(~good, F.col(line_col)).alias("line"), F.col("_reason").alias("reason"),
        F.when(good, F.lit("parsed")).otherwise(F.lit("quarantined")).alias("outcome"))


def parse_behavior(lines: DataFrame, line_col: str = "line",
                   keep: list[str] | None = None) -> DataFrame:
    """Valid behaviour rows only (see :func:`decode_behavior_lines`)."""
    return decode_behavior_lines(lines, line_col, keep)[0]


def page_views(behavior: DataFrame, view_value: str = "pv") -> DataFrame:
    """Rows whose behaviour equals ``view_value`` exactly (case and spaces matter)."""
    return behavior.where(F.col("behavior") == F.lit(view_value))


def behavior_is(value: str) -> Column:
    return F.col("behavior") == F.lit(value)
