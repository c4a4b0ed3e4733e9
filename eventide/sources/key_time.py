"""Decoding ``key seconds`` text lines (for example ``a 1775433939``).

A line is split on single spaces with trailing empty fields dropped; it is
valid when at least two fields remain and the second is an optional sign and
ASCII digits whose time, in the given unit, lies in the accepted epoch range.
Further fields are ignored, nothing is trimmed and key case is kept. The same
expressions work on a batch or a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import parse_epoch

REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_TIME = "bad_time"


def decode_key_time_lines(lines: DataFrame, line_col: str = "line", unit: str = "seconds",
                          keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(parsed rows with key and ts, quarantined rows with the line and a reason)."""
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    line = F.col(line_col)
    stripped = F.when(line.endswith(" "), F.regexp_replace(line, " +\\z", "")).otherwise(line)
    fields = F.split(stripped, " ", -1)
    # Split once per line (see the behaviour decoder): filters stay above the generator.
    decoded = lines.select("*", F.inline(F.array(F.struct(fields.alias("_f")))))
    decoded = decoded.withColumn("_ts", parse_epoch(F.get(F.col("_f"), 1), unit)).withColumn(
        "_reason",
        F.when(F.col(line_col).isNull() | (F.size("_f") < 2), F.lit(REASON_TOO_FEW_FIELDS))
        .when(F.col("_ts").isNull(), F.lit(REASON_BAD_TIME)))
    parsed = decoded.where(F.col("_reason").isNull()).select(
        *keep, F.get(F.col("_f"), 0).alias("key"), F.col("_ts").alias("ts"))
    quarantined = decoded.where(F.col("_reason").isNotNull()).select(
        *keep, F.col(line_col).alias("line"), F.col("_reason").alias("reason"))
    return parsed, quarantined


def parse_key_time(lines: DataFrame, line_col: str = "line", unit: str = "seconds",
                   keep: list[str] | None = None) -> DataFrame:
    return decode_key_time_lines(lines, line_col, unit, keep)[0]
