"""Event-time window counts: tumbling and sliding windows aligned to the epoch.

A window is ``[start, start + size)`` for every ``start`` that is a multiple of
the slide. Sliding counts are built from panes: rows are counted once per
(key, slide-long pane), and each pane's count is then added to the
``size / slide`` windows that contain it. The fan-out thus happens on
aggregated panes instead of on raw rows, and the first aggregation combines
map-side, so a hot key never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import duration_ms, epoch_millis, millis_to_ts


def tumbling_counts(df: DataFrame, keys: list[str], ts: str, size, count_name: str = "cnt") -> DataFrame:
    """Rows per key and tumbling window of ``size``: keys, window_start, window_end, count."""
    w = F.window(F.col(ts), f"{duration_ms(size)} milliseconds")
    return (
        df.groupBy(*keys, w.alias("_w"))
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(*keys, F.col("_w.start").alias("window_start"),
                F.col("_w.end").alias("window_end"), count_name)
    )


def tumbling_distinct(df: DataFrame, ts: str, size, value: str, out: str,
                      keys: list[str] | None = None) -> DataFrame:
    """Exact distinct ``value`` per tumbling window, as two aggregations.

    First (window, value) pairs are made distinct, then counted per window, so
    no task ever holds a whole window's set of values; a window with many
    visitors is spread over the first aggregation's partitions.
    """
    keys = keys or []
    w = F.window(F.col(ts), f"{duration_ms(size)} milliseconds")
    pairs = df.select(*keys, w.alias("_w"), F.col(value)).distinct()
    return (
        pairs.groupBy(*keys, "_w").agg(F.count(F.lit(1)).alias(out))
        .select(*keys, F.col("_w.start").alias("window_start"),
                F.col("_w.end").alias("window_end"), out)
    )


def pane_counts(df: DataFrame, keys: list[str], ts: str, slide, count_name: str = "_n") -> DataFrame:
    """Rows per key and epoch-aligned pane of ``slide``: keys, ``_pane`` (start in ms), count."""
    slide_ms = duration_ms(slide)
    ms = epoch_millis(F.col(ts))
    return (
        df.select(*keys, (ms - F.pmod(ms, F.lit(slide_ms))).alias("_pane"))
        .groupBy(*keys, "_pane")
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def windows_from_panes(panes: DataFrame, keys: list[str], size, slide, count_name: str = "cnt",
                       pane_count: str = "_n") -> DataFrame:
    """Sliding-window counts from pane counts (``_pane`` in ms): each pane adds to ``size / slide`` windows.

    Along a key's window starts, a pane's count is added at the first window that holds the pane and
    taken off after the last one. In between the sum stays the same, so a task sorts two rows per
    pane and makes each window's row once, instead of collecting all windows of its keys in memory.
    """
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    if keys:
        # A key has at most one pane per slide of its time range, so hashing panes by
        # key cannot concentrate a hot key; the windows then need no further shuffle,
        # and the fan-out runs in as many tasks as the session's shuffle partitions
        # instead of the few that small pane data coalesces into.
        n = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        panes = panes.repartition(n, *keys)
    changes = panes.select(*keys, F.inline(F.array(
        F.struct((F.col("_pane") - F.lit(size_ms - slide_ms)).alias("_from"), F.col(pane_count).alias("_change")),
        F.struct((F.col("_pane") + F.lit(slide_ms)).alias("_from"), (-F.col(pane_count)).alias("_change")))))
    along = Window.partitionBy(*keys).orderBy("_from")
    sums = changes.select(*keys, "_from", F.sum("_change").over(along).alias("_sum"), F.lead("_from").over(along).alias("_until"))
    # A pane counts for ``size`` at most, so a sum above zero changes within that many starts.
    steps = F.explode(F.array(*[F.lit(k) for k in range(0, size_ms, slide_ms)]))
    return (
        sums.where("_sum > 0 and _from < _until").select("*", steps.alias("_k"))
        .withColumn("_start", F.col("_from") + F.col("_k")).where("_start < _until")
        .select(*keys, millis_to_ts(F.col("_start")).alias("window_start"),
                millis_to_ts(F.col("_start") + F.lit(size_ms)).alias("window_end"),
                F.col("_sum").cast("bigint").alias(count_name))
    )


def sliding_counts(df: DataFrame, keys: list[str], ts: str, size, slide,
                   count_name: str = "cnt") -> DataFrame:
    """Rows per key and sliding window (``size`` long, starting every ``slide``).

    Every row with a time falls in ``size / slide`` windows; ``size`` must be a multiple of
    ``slide``. Output: keys, window_start, window_end, count; only windows with
    rows appear.
    """
    if duration_ms(size) % duration_ms(slide):
        raise ValueError("window size must be a multiple of the slide")
    return windows_from_panes(pane_counts(df, keys, ts, slide), keys, size, slide, count_name)


def leading_panes(panes: DataFrame, key: str, size, slide, n: int) -> DataFrame:
    """Pane counts without those of keys that can't be among a sliding window's ``n`` highest counts.

    If ``n`` keys have at least ``c`` rows in one pane, each window with that pane has ``n`` keys with at
    least ``c`` rows. A key's pane is left out when all windows with it have such a ``c`` above the
    key's rows in all of them together. Counts that can rank, ties included, stay complete.
    """
    slide_ms = duration_ms(slide)
    reach = duration_ms(size) - slide_ms
    panes = panes.repartition(int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
    downwards = Window.partitionBy("_pane").orderBy(F.col("_n").desc())
    sizes = panes.groupBy("_pane", "_n").agg(F.count("*").alias("_keys")).withColumn("_as_many", F.sum("_keys").over(downwards))
    surely = sizes.groupBy("_pane").agg(F.coalesce(F.max(F.when(F.col("_as_many") >= n, F.col("_n"))), F.lit(0)).alias("_least"))
    steps = F.explode(F.sequence(F.lit(0), F.lit(reach), F.lit(slide_ms)))
    per_window = surely.select("_least", "_pane", steps.alias("_k")).groupBy((F.col("_pane") - F.col("_k")).alias("_start")).agg(F.max("_least").alias("_least"))
    per_pane = per_window.select("_least", "_start", steps.alias("_k")).groupBy((F.col("_start") + F.col("_k")).alias("_pane")).agg(F.min("_least").alias("_least"))
    around = F.sum("_n").over(Window.partitionBy(key).orderBy("_pane").rangeBetween(-reach, reach))
    bounded = panes.withColumn("_around", around).join(F.broadcast(per_pane.where("_least > 1")), "_pane", "left")
    return bounded.where(F.col("_least").isNull() | (F.col("_around") >= F.col("_least"))).select(key, "_pane", "_n")


def leading_sliding_counts(df: DataFrame, key: str, ts: str, size, slide, n: int, count_name: str = "cnt") -> DataFrame:
    """:func:`sliding_counts` for ranking: each window's ``n`` highest counts are there, most lower ones are not."""
    panes = leading_panes(pane_counts(df, [key], ts, slide), key, size, slide, n)
    return windows_from_panes(panes, [key], size, slide, count_name)


def window_of(ts: str | Column, size) -> Column:
    """The tumbling window struct ``{start, end}`` of ``size`` holding ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.window(col, f"{duration_ms(size)} milliseconds")


def sessions(df: DataFrame, key: str, ts: str, order: str, gap, entry: str) -> DataFrame:
    """Runs of a key's rows without a pause longer than ``gap``.

    Output: key, session_start, session_end, row_count, first and last ``entry`` in order
    of (ts, order). Rows without a time belong to no session. Rows within one aligned
    stretch as long as ``gap`` always share a session, so they are folded before the
    shuffle and a busy key brings one row per stretch to the window.
    """
    us = duration_ms(gap) * 1000
    at = F.unix_micros(ts)
    row = F.struct(F.col(ts).alias("ts"), F.col(order).alias("at"), F.col(entry).alias("entry"))
    folded = df.where(F.col(ts).isNotNull()).groupBy(F.col(key), (at - F.pmod(at, F.lit(us))).alias("_stretch")).agg(
        F.min(row).alias("_first"), F.max(row).alias("_last"), F.count("*").alias("_n"))
    along = Window.partitionBy(key).orderBy("_stretch")
    pause = F.unix_micros("_first.ts") - F.unix_micros(F.lag("_last.ts").over(along))
    numbered = folded.withColumn("_starts", F.coalesce(pause > us, F.lit(True)).cast("int")).withColumn(
        "_session", F.sum("_starts").over(along))
    return numbered.groupBy(key, "_session").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("row_count")).select(
        key, F.col("_first.ts").alias("session_start"), F.col("_last.ts").alias("session_end"), "row_count",
        F.col("_first.entry").alias("first_entry"), F.col("_last.entry").alias("last_entry"))
