"""Watermarks and late data in batch form.

Rows arrive in arrival order (a unique sequence number). The watermark a row
sees is the largest event time of all earlier rows, over all keys, minus the
allowed delay minus 1 ms; the first row has none and is never late. This is the
schedule a stream follows when it advances its watermark after every row. The
largest earlier time is a global running maximum, computed with the skew-safe
bucketed prefix (no single-task window over all rows).

Classification of a row with watermark ``wm`` against its window end ``E``:

* late row: ``ts < wm``;
* window closed: ``E - 1 ms <= wm`` (the row is dropped from the window count);
* allowed lateness ``g``: on time when ``wm < E - 1 ms``, in grace when
  ``E - 1 ms <= wm < E - 1 ms + g``, too late beyond.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import duration_ms
from eventide.operators.prefix import Running, running_aggregates

ON_TIME, IN_GRACE, TOO_LATE = "on_time", "in_grace", "too_late"


def event_time(df: DataFrame, ts: str, delay="0 seconds") -> DataFrame:
    """Name ``ts`` as the event time of a stream and the disorder tolerated (the watermark delay).

    A time without zone (``timestamp_ntz``) is taken as a UTC wall time, since
    watermarks need a ``timestamp``. On a batch DataFrame Spark ignores the
    watermark; use :func:`with_watermark_column` there.
    """
    d = duration_ms(delay)
    col = F.col(ts)
    if dict(df.dtypes).get(ts) == "timestamp_ntz":
        session_tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
        col = F.convert_timezone(F.lit("UTC"), F.lit(session_tz), col)
    return df.withColumn(ts, col.cast("timestamp")).withWatermark(ts, f"{d} milliseconds")


def with_watermark_column(df: DataFrame, order: str, ts: str, delay=0, out: str = "watermark") -> DataFrame:
    """Add the watermark in force when each row arrived (null for the first row)."""
    d = duration_ms(delay)
    rows = df.withColumn("_t", F.unix_millis(F.col(ts)))
    res = running_aggregates(rows, [], [order], [Running("_max_before", "max", "_t")], include_current=False)
    return res.withColumn(out, F.timestamp_millis(F.col("_max_before") - F.lit(d + 1))).drop("_t", "_max_before")


def with_union_watermark(feeds: dict[str, DataFrame], order: list[str], ts: str, delay=0,
                         source: str = "source", out: str = "watermark") -> DataFrame:
    """Watermark of merged feeds: the least of the feeds' watermarks, set by the slowest feed.

    ``feeds`` maps a source name to a feed of one schema. The merged rows arrive
    in ``order`` (columns present in every feed, ties broken by source name). A
    row's watermark stays null until every feed has sent a row before it.
    """
    d = duration_ms(delay)
    names = sorted(feeds)
    merged = reduce(lambda a, b: a.unionByName(b),
                    [feeds[n].withColumn(source, F.lit(n)).withColumn("_src_rank", F.lit(i))
                     for i, n in enumerate(names)])
    merged = merged.withColumn("_t", F.unix_millis(F.col(ts)))
    for i, _ in enumerate(names):
        merged = merged.withColumn(f"_t{i}", F.when(F.col("_src_rank") == i, F.col("_t")))
    specs = [Running(f"_m{i}", "max", f"_t{i}") for i in range(len(names))]
    res = running_aggregates(merged, [], [*order, "_src_rank"], specs, include_current=False)
    maxes = [F.col(f"_m{i}") for i in range(len(names))]
    all_seen = reduce(lambda a, b: a & b, [m.isNotNull() for m in maxes])
    lowest = F.least(*maxes) if len(maxes) > 1 else maxes[0]
    res = res.withColumn(out, F.when(all_seen, F.timestamp_millis(lowest - F.lit(d + 1))))
    return res.drop("_t", "_src_rank", *[f"_t{i}" for i in range(len(names))], *[f"_m{i}" for i in range(len(names))])


def flag_late(df: DataFrame, ts: str = "ts", watermark: str = "watermark", out: str = "is_late") -> DataFrame:
    """``is_late``: event time strictly behind the watermark (never for a null watermark)."""
    return df.withColumn(out, F.coalesce(F.col(ts) < F.col(watermark), F.lit(False)))


def with_window(df: DataFrame, ts: str, size) -> DataFrame:
    ms = duration_ms(size)
    t = F.unix_millis(F.col(ts))
    start = t - F.pmod(t, F.lit(ms))
    return df.withColumns({"window_start": F.timestamp_millis(start),
                           "window_end": F.timestamp_millis(start + F.lit(ms))})


def classify_lateness(df: DataFrame, grace=0, watermark: str = "watermark", out: str = "lateness") -> DataFrame:
    """Label rows with window_end ``E``: on_time, in_grace or too_late (see module doc)."""
    g = duration_ms(grace)
    wm = F.unix_millis(F.col(watermark))
    close = F.unix_millis(F.col("window_end")) - F.lit(1)
    label = (F.when(wm.isNull() | (wm < close), F.lit(ON_TIME))
             .when(wm < close + F.lit(g), F.lit(IN_GRACE))
             .otherwise(F.lit(TOO_LATE)))
    return df.withColumn(out, label)


def window_counts_after_close(classified: DataFrame, key: str, lateness: str = "lateness",
                              out: str = "cnt") -> DataFrame:
    """Counts per key and window of the rows that were not dropped (on time)."""
    kept = classified.where(F.col(lateness) == F.lit(ON_TIME))
    return kept.groupBy(key, "window_start", "window_end").agg(F.count(F.lit(1)).alias(out))


def allowed_lateness_emissions(classified: DataFrame, key: str, order: str, lateness: str = "lateness") -> DataFrame:
    """Emissions of windows with allowed lateness: key, window, emit_no, cnt, is_first.

    A window with on-time rows first emits their count. Each in-grace row, in
    arrival order, then emits the count so far. The watermark never decreases,
    so all on-time rows of a window arrive before its in-grace rows, and an
    in-grace row's count is the on-time count plus its rank among in-grace rows.
    Grouping is by (key, window), which is bounded by the rows of one key in
    one window.
    """
    counted = classified.where(F.col(lateness) != F.lit(TOO_LATE))
    on_time = counted.groupBy(key, "window_start", "window_end").agg(
        F.sum((F.col(lateness) == F.lit(ON_TIME)).cast("bigint")).alias("_c0"))
    first = on_time.where(F.col("_c0") > 0).select(
        key, "window_start", "window_end", F.lit(1).alias("emit_no"), F.col("_c0").alias("cnt"))
    w = Window.partitionBy(key, "window_start").orderBy(order)
    ranked = counted.where(F.col(lateness) == F.lit(IN_GRACE)).withColumn("_r", F.row_number().over(w))
    c0 = on_time.select(F.col(key).alias("_k"), F.col("window_start").alias("_ws"), "_c0")
    # A null key is a key like any other: join null-safe.
    grace_rows = ranked.join(c0, on=[ranked[key].eqNullSafe(c0["_k"]), ranked["window_start"] == c0["_ws"]],
                             how="left")
    revised = grace_rows.select(
        key, "window_start", "window_end",
        (F.col("_r") + F.when(F.col("_c0") > 0, 1).otherwise(0)).cast("int").alias("emit_no"),
        (F.coalesce(F.col("_c0"), F.lit(0)) + F.col("_r")).cast("bigint").alias("cnt"))
    out = first.unionByName(revised)
    return out.select(key, "window_start", "window_end", F.col("emit_no").cast("int"),
                      F.col("cnt").cast("bigint"), (F.col("emit_no") == 1).alias("is_first"))
