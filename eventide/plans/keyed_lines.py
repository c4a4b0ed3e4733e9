"""Jobs over ``keyed_lines`` (seq, line): key-time ingest, window counts, watermarks
and late data.

Arrival order is ``seq``. Jobs that set rows aside write them to a side output
under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import lateness
from eventide.operators.windows import tumbling_counts
from eventide.session import work_dir
from eventide.sources.key_time import decode_key_time_lines, parse_key_time
from eventide.sources.sinks import write_split
from eventide.sources.tables import read_table

WINDOW = "5 seconds"


def key_time_rows(spark: SparkSession, data_dir: str, unit: str = "seconds") -> DataFrame:
    """Valid key-time rows: seq, key, ts."""
    return parse_key_time(read_table(spark, data_dir, "keyed_lines"), unit=unit, keep=["seq"])


def keyed_tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per key and 5 s event-time window, none dropped for lateness."""
    return tumbling_counts(key_time_rows(spark, data_dir), ["key"], "ts", WINDOW, "cnt")


def watermark_audit(spark: SparkSession, data_dir: str, delay=0) -> DataFrame:
    """Every row with the watermark in force when it arrived."""
    rows = key_time_rows(spark, data_dir)
    return lateness.with_watermark_column(rows, "seq", "ts", delay).select("seq", "key", "ts", "watermark")


def late_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every row flagged late or not; late rows are also a side output, ``<out>/is_late=true``."""
    rows = lateness.flag_late(lateness.with_watermark_column(key_time_rows(spark, data_dir), "seq", "ts"))
    out = out or work_dir(spark, "late_rows")
    write_split(rows.select("seq", "key", "ts", "watermark", "is_late"), "is_late", out)
    return spark.read.schema("seq bigint, key string, ts timestamp, watermark timestamp, is_late boolean").parquet(out)


def classified_lines(spark: SparkSession, data_dir: str, out: str, grace=0) -> DataFrame:
    """Every row with its window and lateness, written once to ``<out>/lateness=<outcome>``."""
    rows = lateness.with_watermark_column(key_time_rows(spark, data_dir), "seq", "ts")
    columns = ["seq", "key", "ts", "window_start", "window_end", "watermark", "lateness"]
    rows = lateness.classify_lateness(lateness.with_window(rows, "ts", WINDOW), grace).select(*columns)
    write_split(rows, "lateness", out)
    return spark.read.schema(rows.schema).parquet(out)


def window_late_split(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Counts per key and 5 s window without rows that came after the window closed.

    Those rows are a second output, ``<out>/lateness=too_late``.
    """
    rows = classified_lines(spark, data_dir, out or work_dir(spark, "window_late_split"))
    return lateness.window_counts_after_close(rows, "key").select("key", "window_start", "window_end", F.col("cnt").cast("bigint"))


def allowed_lateness(spark: SparkSession, data_dir: str, grace: str = "5 seconds", out: str | None = None) -> DataFrame:
    """First and revised counts per key and 5 s window with ``grace`` of allowed lateness.

    Rows later than that are a second output, ``<out>/lateness=too_late``.
    """
    rows = classified_lines(spark, data_dir, out or work_dir(spark, "allowed_lateness"), grace)
    return lateness.allowed_lateness_emissions(rows, "key", "seq")


def parse_key_time_lines_batch(spark: SparkSession, data_dir: str, unit: str = "seconds") -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantined) key-time lines read as a batch."""
    return decode_key_time_lines(read_table(spark, data_dir, "keyed_lines"), unit=unit, keep=["seq"])
