"""Streaming jobs: each reads its tables as streams with fixed schemas, saves its
progress in a checkpoint, writes a sink table and returns the sink's current
content. Running a job again with the same ``work`` folder resumes from the
saved progress.

Each ``*_stream`` job has a ``start_*`` function that builds and starts the
query (for a live deployment, with any trigger) and a reader for its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import tokens
from eventide.functions.time import duration_ms
from eventide.operators.lateness import event_time
from eventide.session import work_dir
from eventide.sources.key_time import decode_key_time_lines
from eventide.sources.parts import PartedTable
from eventide.sources.tables import read_stream_table
from eventide.streaming.runner import (
    committed_attempts,
    epoch_writer,
    latest_per_key,
    read_epoch,
    read_epochs,
    run_available,
    write_once,
)

HOUR_MS = 3_600_000


def _paths(spark: SparkSession, job: str, work: str | None) -> tuple[str, str]:
    base = work or work_dir(spark, job)
    return f"{base}/sink", f"{base}/checkpoint"


# --- word count -----------------------------------------------------------------

def word_count_writer(spark: SparkSession, data_dir: str, sink: str):
    lines = read_stream_table(spark, data_dir, "text_lines")
    counts = (lines.select(F.explode(tokens(F.col("line"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))
    return counts.writeStream.outputMode("update").foreachBatch(epoch_writer(sink))


def read_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(read_epochs(spark, sink, "word string, cnt bigint"), ["word"])


def word_count_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Current count per word, kept by a streaming aggregation across restarts."""
    sink, ck = _paths(spark, "word_count_stream", work)
    run_available(word_count_writer(spark, data_dir, sink), ck)
    return read_word_counts(spark, sink)


# --- key-time lines ------------------------------------------------------------------

def key_time_writer(spark: SparkSession, data_dir: str, sink: str, quarantine: str, unit: str = "seconds"):
    lines = read_stream_table(spark, data_dir, "keyed_lines")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        parsed, bad = decode_key_time_lines(batch, unit=unit, keep=["seq"])
        write_once(parsed, f"{sink}/epoch={epoch_id}")
        write_once(bad, f"{quarantine}/epoch={epoch_id}")
        batch.unpersist()

    return lines.writeStream.outputMode("append").foreachBatch(write)


def parse_key_time_lines(spark: SparkSession, data_dir: str, work: str | None = None,
                         unit: str = "seconds") -> DataFrame:
    """Key-time lines ingested as a stream: valid rows (seq, key, ts); bad lines set aside."""
    base = work or work_dir(spark, "parse_key_time_lines")
    run_available(key_time_writer(spark, data_dir, f"{base}/sink", f"{base}/quarantine", unit),
                  f"{base}/checkpoint")
    return read_epochs(spark, f"{base}/sink", "seq bigint, key string, ts timestamp").select("seq", "key", "ts")


def keyed_window_count_writer(spark: SparkSession, data_dir: str, sink: str, size: str = "5 seconds",
                              delay: str = "0 seconds"):
    """Append-mode window counts: a window is written once the watermark passes its end,
    and rows arriving after that are dropped."""
    lines = read_stream_table(spark, data_dir, "keyed_lines")
    parsed, _ = decode_key_time_lines(lines, keep=["seq"])
    counts = (event_time(parsed, "ts", delay)
              .groupBy("key", F.window("ts", f"{duration_ms(size)} milliseconds").alias("w"))
              .agg(F.count(F.lit(1)).alias("cnt"))
              .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))
    return counts.writeStream.format("parquet").option("path", sink).outputMode("append")


def keyed_window_count_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Closed 5 s windows per key from the key-time lines as a live stream."""
    sink, ck = _paths(spark, "keyed_window_count_stream", work)
    run_available(keyed_window_count_writer(spark, data_dir, sink), ck)
    return spark.read.schema("key string, window_start timestamp, window_end timestamp, cnt bigint").parquet(sink)


# --- clicks on the job's own clock ---------------------------------------------------------

def live_arrival_writer(spark: SparkSession, data_dir: str, sink: str, size: str = "5 seconds"):
    """Clicks per user per window of the time each row reaches the job.

    The watermark lets Spark forget closed windows; its minute allows for a clock set back.
    """
    visits = read_stream_table(spark, data_dir, "url_visits").withColumn("seen_at", F.current_timestamp()).withWatermark("seen_at", "1 minute")
    counts = (visits.groupBy("user", F.window("seen_at", f"{duration_ms(size)} milliseconds").alias("w"))
              .agg(F.count(F.lit(1)).alias("clicks"))
              .select("user", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "clicks"))
    return counts.writeStream.outputMode("update").foreachBatch(epoch_writer(sink))


def live_arrival_click_count(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Clicks per user in 5 s windows of the job's clock, as the stream saw them."""
    sink, ck = _paths(spark, "live_arrival_click_count", work)
    run_available(live_arrival_writer(spark, data_dir, sink), ck)
    changes = read_epochs(spark, sink, "user string, window_start timestamp, window_end timestamp, clicks bigint")
    return latest_per_key(changes, ["user", "window_start"]).select("user", "window_start", "window_end", "clicks")


# --- late rows on a stream ---------------------------------------------------------------

def late_rows_writer(spark: SparkSession, data_dir: str, sink: str, delay: str = "0 seconds"):
    """Tag each key-time row late when it is behind the stream's watermark, and write
    on-time and late rows to separate outputs.

    The watermark a micro-batch sees is the latest event time of all earlier
    micro-batches minus the delay minus 1 ms, as a stream advances it between
    batches. Each batch records its latest event time next to its output, so a
    restarted stream continues from the same watermark.
    """
    d = duration_ms(delay)
    lines = read_stream_table(spark, data_dir, "keyed_lines")
    parsed, _ = decode_key_time_lines(lines, keep=["seq"])

    def write(batch: DataFrame, epoch_id: int) -> None:
        progress = read_epochs(spark, f"{sink}/progress", "max_ms bigint")
        before = progress.where(F.col("epoch") < epoch_id).agg(F.max("max_ms")).first()[0]
        wm = None if before is None else before - d - 1
        batch.persist()
        tagged = batch.withColumn("watermark", F.timestamp_millis(F.lit(wm).cast("bigint"))).withColumn(
            "is_late", F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False)))
        write_once(tagged.where(~F.col("is_late")), f"{sink}/main/epoch={epoch_id}")
        write_once(tagged.where(F.col("is_late")), f"{sink}/late/epoch={epoch_id}")
        write_once(batch.agg(F.max(F.unix_millis("ts")).alias("max_ms")), f"{sink}/progress/epoch={epoch_id}")
        batch.unpersist()

    return parsed.writeStream.outputMode("append").foreachBatch(write)


def late_rows_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Key-time rows flagged late against the stream's watermark; late rows also go to a side output."""
    sink, ck = _paths(spark, "late_rows_stream", work)
    run_available(late_rows_writer(spark, data_dir, sink), ck)
    schema = "seq bigint, key string, ts timestamp, watermark timestamp, is_late boolean"
    main = read_epochs(spark, f"{sink}/main", schema)
    late = read_epochs(spark, f"{sink}/late", schema)
    return main.unionByName(late).select("seq", "key", "ts", "watermark", "is_late")


# --- follow-ups on a stream --------------------------------------------------------------------

def followups_writer(spark: SparkSession, data_dir: str, sink: str, delay: str = "5 seconds",
                     late_limit: str | None = None):
    """One follow-up per (order id, due time), deduplicated in state; ``late_limit``
    bounds the state with a watermark on the due time."""
    orders = read_stream_table(spark, data_dir, "order_events")
    due = orders.select("order_id", (F.col("ts") + F.make_dt_interval(
        secs=F.lit(duration_ms(delay) / 1000.0))).alias("due_ts"))
    if late_limit:
        due = due.withWatermark("due_ts", late_limit)
    return (due.dropDuplicates(["order_id", "due_ts"]).writeStream.format("parquet")
            .option("path", sink).outputMode("append"))


def order_followups_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Follow-ups scheduled from the order stream, each (order id, due time) once."""
    sink, ck = _paths(spark, "order_followups_stream", work)
    run_available(followups_writer(spark, data_dir, sink), ck)
    return spark.read.schema("order_id string, due_ts timestamp").parquet(sink)


# --- one-to-one matching on streams, state kept as a table ------------------------------------------

def _latest_committed_epoch(spark: SparkSession, path: str, before: int) -> int | None:
    """The largest committed ``epoch=<n>`` folder under ``path`` with n < ``before``."""
    done = [int(p.rpartition("/epoch=")[2].partition("/")[0]) for p in committed_attempts(spark, f"{path}/epoch=*")]
    return max((n for n in done if n < before), default=None)


WAITING_SCHEMA = "order_id string, _seq bigint, _ts timestamp, _side int"
MATCH_SCHEMA = ("order_id string, status string, first_side string, order_seq bigint, pay_seq bigint, "
                "order_ts timestamp, pay_ts timestamp")


def one_to_one_table_writer(spark: SparkSession, data_dir: str, sink: str, timeout: str = "5 seconds",
                            max_files_per_trigger: int | None = None):
    """One-to-one matching of the order and payment streams with its state as a table.

    Each micro-batch runs the batch matching over the rows still waiting from the
    previous micro-batch (first in their id) and the new rows. Settled pairs and
    unmatched rows go to ``final``; the last unmatched row of each id, which a
    later row may still match, is written as the new ``waiting`` table. All of it
    is DataFrame work, so many ids cost no more than many rows.
    """
    from eventide.operators.joins import one_to_one_pairs

    o = read_stream_table(spark, data_dir, "order_events", max_files_per_trigger).select(
        "order_id", F.col("seq").alias("_seq"), F.col("ts").alias("_ts"), F.lit(0).alias("_side"))
    p = read_stream_table(spark, data_dir, "pay_events", max_files_per_trigger).select(
        "order_id", F.col("seq").alias("_seq"), F.col("ts").alias("_ts"), F.lit(1).alias("_side"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        prev = _latest_committed_epoch(spark, f"{sink}/waiting", epoch_id)
        if prev is None:
            waiting = spark.createDataFrame([], WAITING_SCHEMA)
        else:
            waiting = read_epoch(spark, f"{sink}/waiting", prev, WAITING_SCHEMA)
        rows = waiting.withColumn("_pri", F.lit(0)).unionByName(batch.withColumn("_pri", F.lit(1)))
        pairs = one_to_one_pairs(rows, "order_id", timeout, waiting_first=True, mark_last=True).persist()
        write_once(pairs.where(~F.col("_last")).drop("_last"), f"{sink}/final/epoch={epoch_id}")
        held = pairs.where(F.col("_last")).select(
            "order_id",
            F.coalesce("order_seq", "pay_seq").alias("_seq"),
            F.coalesce("order_ts", "pay_ts").alias("_ts"),
            F.when(F.col("order_seq").isNotNull(), 0).otherwise(1).alias("_side"))
        write_once(held, f"{sink}/waiting/epoch={epoch_id}")
        pairs.unpersist()

    return o.unionByName(p).writeStream.outputMode("append").foreachBatch(write)


def read_one_to_one_table(spark: SparkSession, sink: str, finished: bool = True) -> DataFrame:
    """Settled rows; with ``finished``, the rows still waiting count as unmatched."""
    final = read_epochs(spark, f"{sink}/final", MATCH_SCHEMA).drop("epoch")
    if not finished:
        return final
    last = _latest_committed_epoch(spark, f"{sink}/waiting", 1 << 62)
    if last is None:
        return final
    waiting = read_epoch(spark, f"{sink}/waiting", last, WAITING_SCHEMA)
    is_order = F.col("_side") == 0
    unmatched = waiting.select(
        "order_id",
        F.when(is_order, F.lit("payment_missing")).otherwise(F.lit("order_missing")).alias("status"),
        F.lit(None).cast("string").alias("first_side"),
        F.when(is_order, F.col("_seq")).alias("order_seq"), F.when(~is_order, F.col("_seq")).alias("pay_seq"),
        F.when(is_order, F.col("_ts")).alias("order_ts"), F.when(~is_order, F.col("_ts")).alias("pay_ts"))
    return final.unionByName(unmatched)


def order_payment_reconcile_one_to_one_stream(spark: SparkSession, data_dir: str,
                                              work: str | None = None) -> DataFrame:
    """One-to-one order/payment matching over two live streams, state kept as a table."""
    base = work or work_dir(spark, "order_payment_reconcile_one_to_one_stream")
    run_available(one_to_one_table_writer(spark, data_dir, f"{base}/sink"), f"{base}/checkpoint")
    return read_one_to_one_table(spark, f"{base}/sink")


# --- allowed lateness on a stream --------------------------------------------------------------

WINDOW_STATE_SCHEMA = "key string, window_start timestamp, window_end timestamp, cnt bigint, emits int"
EMISSION_SCHEMA = "key string, window_start timestamp, window_end timestamp, emit_no int, cnt bigint, is_first boolean"


def allowed_lateness_writer(spark: SparkSession, data_dir: str, sink: str, size: str = "5 seconds",
                            grace: str = "5 seconds", delay: str = "0 seconds", max_files_per_trigger: int | None = None):
    """Window counts with allowed lateness on the key-time stream.

    The watermark a micro-batch sees is the latest event time of the earlier
    micro-batches minus the delay minus 1 ms. On-time rows are counted quietly;
    a window whose end the watermark has passed fires once with its count; each
    row within the grace period then emits the revised count; later rows go to a
    side output. Window counts are kept in parts of an hour; a micro-batch only reads those
    with windows that were open or within grace when it began.
    """
    size_ms, g, d = duration_ms(size), duration_ms(grace), duration_ms(delay)
    windows = _lateness_windows(spark, sink)
    lines = read_stream_table(spark, data_dir, "keyed_lines", max_files_per_trigger)
    parsed, _ = decode_key_time_lines(lines, keep=["seq"])

    def write(batch: DataFrame, epoch_id: int) -> None:
        progress = read_epochs(spark, f"{sink}/progress", "max_ms bigint").where(F.col("epoch") < epoch_id)
        before, earlier = progress.agg(F.max("max_ms"), F.max(F.when(F.col("epoch") < epoch_id - 1, F.col("max_ms")))).first()
        wm = None if before is None else before - d - 1
        # Windows that end before this were final when the last micro-batch had run.
        final = None if earlier is None else min(earlier, before - g) - d - 1
        t = F.unix_millis("ts")
        rows = batch.withColumn("_ws", t - F.pmod(t, F.lit(size_ms)))
        close = F.col("_ws") + F.lit(size_ms - 1)
        wm_col = F.lit(wm).cast("bigint")
        rows = rows.withColumn("_class", F.when(wm_col.isNull() | (wm_col < close), F.lit(0))
                               .when(wm_col < close + F.lit(g), F.lit(1)).otherwise(F.lit(2))).persist()
        parts = None if final is None else [p for p in windows.parts() if (p + 1) * HOUR_MS + size_ms > final]
        state = _latest_windows(windows.read(parts, before=epoch_id)).withColumn("_ws", F.unix_millis("window_start"))
        counts = rows.where(F.col("_class") < 2).groupBy("key", "_ws").agg(
            F.sum((F.col("_class") == 0).cast("bigint")).alias("_new_on_time"))
        grace_rows = rows.where(F.col("_class") == 1).withColumn(
            "_r", F.row_number().over(Window.partitionBy("key", "_ws").orderBy("seq")))
        # Windows touched now or due to fire now (end passed, not yet emitted, rows counted).
        due = state.where((F.col("emits") == 0) & (F.col("cnt") > 0) & wm_col.isNotNull()
                          & (wm_col >= F.col("_ws") + F.lit(size_ms - 1)))
        keys = counts.select("key", "_ws").unionByName(due.select("key", "_ws")).distinct()
        cur = (keys.join(state.select("key", "_ws", "cnt", "emits"), ["key", "_ws"], "left")
               .join(counts, ["key", "_ws"], "left")
               .select("key", "_ws", (F.coalesce("cnt", F.lit(0)) + F.coalesce("_new_on_time", F.lit(0))).alias("_c0"),
                       F.coalesce("emits", F.lit(0)).alias("_e0")))
        closed = wm_col.isNotNull() & (wm_col >= F.col("_ws") + F.lit(size_ms - 1))
        firsts = cur.where(closed & (F.col("_e0") == 0) & (F.col("_c0") > 0)).select(
            "key", "_ws", F.lit(1).alias("emit_no"), F.col("_c0").alias("cnt"))
        fired = (F.col("_e0") > 0) | (closed & (F.col("_c0") > 0))
        revised = grace_rows.join(cur, ["key", "_ws"], "left").select(
            "key", "_ws",
            (F.col("_r") + F.when(F.col("_e0") > 0, F.col("_e0")).when(fired, 1).otherwise(0)).alias("emit_no"),
            (F.col("_c0") + F.col("_r")).alias("cnt"))
        emissions = firsts.unionByName(revised).select(
            "key", F.timestamp_millis("_ws").alias("window_start"),
            F.timestamp_millis(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
            F.col("emit_no").cast("int"), F.col("cnt").cast("bigint"), (F.col("emit_no") == 1).alias("is_first"))
        write_once(emissions, f"{sink}/emissions/epoch={epoch_id}")
        n_grace = grace_rows.groupBy("key", "_ws").agg(F.count(F.lit(1)).alias("_g"))
        new_state = cur.join(n_grace, ["key", "_ws"], "left").select(
            "key", F.timestamp_millis("_ws").alias("window_start"),
            F.timestamp_millis(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
            (F.col("_c0") + F.coalesce("_g", F.lit(0))).alias("cnt"),
            (F.when(F.col("_e0") > 0, F.col("_e0")).when(closed & (F.col("_c0") > 0), 1).otherwise(0)
             + F.coalesce("_g", F.lit(0))).cast("int").alias("emits"))
        windows.write(new_state, epoch_id)
        write_once(rows.where(F.col("_class") == 2).select("seq", "key", "ts"), f"{sink}/too_late/epoch={epoch_id}")
        write_once(batch.agg(F.max(F.unix_millis("ts")).alias("max_ms")), f"{sink}/progress/epoch={epoch_id}")
        rows.unpersist()

    return parsed.writeStream.outputMode("append").foreachBatch(write)


def _lateness_windows(spark: SparkSession, sink: str) -> PartedTable:
    """Every state that a window has had, in parts of an hour."""
    return PartedTable(spark, f"{sink}/windows", WINDOW_STATE_SCHEMA, F.floor(F.unix_millis("window_start") / HOUR_MS), appends=True)


def _latest_windows(states: DataFrame) -> DataFrame:
    """The latest state of each window; its numbers only grow."""
    return states.groupBy("key", "window_start", "window_end").agg(F.max("cnt").alias("cnt"), F.max("emits").alias("emits"))


def read_allowed_lateness(spark: SparkSession, sink: str, finished: bool = True) -> DataFrame:
    """Emissions so far; with ``finished``, windows the watermark never passed fire once
    with their count, as the end of input fires everything pending."""
    out = read_epochs(spark, f"{sink}/emissions", EMISSION_SCHEMA).drop("epoch")
    if not finished:
        return out
    state = _latest_windows(_lateness_windows(spark, sink).read())
    pending = state.where((F.col("emits") == 0) & (F.col("cnt") > 0)).select(
        "key", "window_start", "window_end", F.lit(1).alias("emit_no"), "cnt", F.lit(True).alias("is_first"))
    return out.unionByName(pending)


def allowed_lateness_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """First and revised window counts with 5 s of grace from the key-time stream, after all input."""
    sink, ck = _paths(spark, "allowed_lateness_stream", work)
    run_available(allowed_lateness_writer(spark, data_dir, sink), ck)
    return read_allowed_lateness(spark, sink)
