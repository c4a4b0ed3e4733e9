"""Rendering ranked window results as text reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_timestamp_utc(ts: Column, session_tz: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` in UTC, fraction without trailing zeros but at least one digit.

    This is the rendering of ``java.sql.Timestamp.toString`` for a UTC clock,
    e.g. ``2026-04-06 01:05:00.0``.
    """
    wall = F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz"))
    base = F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    digits = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+\\z", "")
    frac = F.when(digits == F.lit(""), F.lit("0")).otherwise(digits)
    return F.concat(base, F.lit("."), frac)


def ranked_report(ranked: DataFrame, session_tz: str, key: str, count_col: str,
                  key_label: str = "item", count_label: str = "views") -> DataFrame:
    """One text report per window from its ranked rows.

    ``ranked`` has window_end, rank, key and count columns with few rows per
    window (a top-N). The report is ``window end: <time>`` followed by one line
    ``No.<rank>: <key_label> <key>, <count_label> <count>`` per row in rank
    order, each line ending with a newline.
    """
    line = F.concat(
        F.lit("No."), F.col("rank").cast("string"), F.lit(f": {key_label} "),
        F.col(key).cast("string"), F.lit(f", {count_label} "), F.col(count_col).cast("string"),
    )
    per_window = ranked.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), line.alias("line")))).alias("_rows")
    )
    header = F.concat(F.lit("window end: "), format_timestamp_utc(F.col("window_end"), session_tz))
    body = F.array_join(F.transform(F.col("_rows"), lambda r: r["line"]), "\n")
    report = F.concat(header, F.lit("\n"), body, F.lit("\n"))
    return per_window.select("window_end", report.alias("report"))
