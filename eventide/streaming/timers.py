"""Stream jobs that act when time passes, not when a row comes in.

:func:`silent_key_alert` uses event-time timers, :func:`live_click_followups` timers on
the job's own clock. Both keep their timers in Spark's state, so a restart loses none.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import duration_ms
from eventide.operators.prefix import Running, running_aggregates
from eventide.session import work_dir
from eventide.sources.tables import read_stream_table
from eventide.streaming.keyed import keyed_process
from eventide.streaming.processors import FOLLOWUP_OUTPUT, SILENT_OUTPUT, FollowupProcessor, SilentKeyProcessor
from eventide.streaming.runner import epoch_writer, read_epochs, run_available, write_once

CLOCKED_SCHEMA = "key bigint, seq bigint, t bigint, watermark bigint, clock timestamp"


def clocked_readings_writer(spark: SparkSession, data_dir: str, out: str, delay="5 seconds", max_files_per_trigger: int | None = None):
    """Give each reading the watermark that was in force when it arrived, over all keys.

    ``clock`` is the latest event time up to the row, its own included. It never goes back,
    so a stream that takes it for its event time drops no row. Each micro-batch notes its
    latest time, from which the next one goes on, also after a restart.
    """
    behind = duration_ms(delay) + 1
    readings = read_stream_table(spark, data_dir, "int_readings", max_files_per_trigger)

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select("key", "seq", F.unix_millis("ts").alias("t")).persist()
        earlier = F.lit(latest_time(spark, out, epoch_id)).cast("bigint")
        clocked = running_aggregates(rows, [], ["seq"], [Running("_before", "max", "t")], include_current=False)
        before = F.greatest(F.col("_before"), earlier)
        write_once(clocked.select("key", "seq", "t", (before - behind).alias("watermark"),
                                  F.timestamp_millis(F.greatest("t", before)).alias("clock")), f"{out}/rows/epoch={epoch_id}")
        write_once(rows.agg(F.max("t").alias("latest")), f"{out}/latest/epoch={epoch_id}")
        rows.unpersist()

    return readings.writeStream.outputMode("append").foreachBatch(write)


def latest_time(spark: SparkSession, out: str, before: int = 1 << 31) -> int | None:
    """The latest event time of the micro-batches before ``before``: one number."""
    return read_epochs(spark, f"{out}/latest", "latest bigint").where(F.col("epoch") < before).agg(F.max("latest")).first()[0]


def end_of_readings(spark: SparkSession, out: str) -> None:
    """Note that no reading will follow: the clock moves on by a day, so every timer fires."""
    latest = latest_time(spark, out)
    if latest is not None:
        row = spark.range(1).select(*(F.lit(None).cast("bigint").alias(c) for c in ("key", "seq", "t", "watermark")),
                                    F.timestamp_millis(F.lit(latest + duration_ms("1 day"))).alias("clock"))
        write_once(row, f"{out}/rows/end")


def silent_keys_writer(spark: SparkSession, clocked: str, sink: str, silence="5 seconds", delay="5 seconds",
                       max_files_per_trigger: int | None = None):
    """Alerts from readings that :func:`clocked_readings_writer` writes to ``clocked``.

    ``delay`` must be the same there and here. Attempts that broke off may have left rows
    twice; the processor passes over repeated ones.
    """
    reader = spark.readStream.schema(CLOCKED_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(f"{clocked}/rows").withWatermark("clock", f"{duration_ms(delay) + 1} milliseconds")
    alerts = keyed_process(rows, "key", SilentKeyProcessor(duration_ms(silence)), SILENT_OUTPUT, time_mode="EventTime")
    return alerts.writeStream.outputMode("append").foreachBatch(epoch_writer(sink))


def read_silent_keys(spark: SparkSession, sink: str) -> DataFrame:
    """``key, last_ts, alert_ts`` of the alerts sent so far."""
    return read_epochs(spark, sink, SILENT_OUTPUT).select(
        "key", F.timestamp_millis("last_ms").alias("last_ts"), F.timestamp_millis("alert_ms").alias("alert_ts"))


def silent_key_alert(spark: SparkSession, data_dir: str, work: str | None = None, finished: bool = True) -> DataFrame:
    """An alert for each key five seconds after its latest reading, without waiting for another.

    With ``finished``, the readings end here and the timers that are left fire. Without it, a
    later call with the same ``work`` folder goes on with new readings.
    """
    base = work or work_dir(spark, "silent_key_alert")
    run_available(clocked_readings_writer(spark, data_dir, f"{base}/clocked"), f"{base}/checkpoint-clock")
    if finished:
        end_of_readings(spark, f"{base}/clocked")
    if latest_time(spark, f"{base}/clocked") is not None:
        run_available(silent_keys_writer(spark, f"{base}/clocked", f"{base}/sink"), f"{base}/checkpoint-alerts")
    return read_silent_keys(spark, f"{base}/sink")


def live_followups_writer(spark: SparkSession, data_dir: str, sink: str, delay="10 seconds", max_files_per_trigger: int | None = None):
    """A follow-up for each user ``delay`` after a click reaches the job."""
    visits = read_stream_table(spark, data_dir, "url_visits", max_files_per_trigger).select(F.col("user").alias("key"))
    sent = keyed_process(visits, "key", FollowupProcessor(duration_ms(delay)), FOLLOWUP_OUTPUT, time_mode="ProcessingTime")
    return sent.writeStream.outputMode("append").foreachBatch(epoch_writer(sink))


def read_live_followups(spark: SparkSession, sink: str) -> DataFrame:
    return read_epochs(spark, sink, FOLLOWUP_OUTPUT).select(
        F.col("key").alias("user"), F.timestamp_millis("due_ms").alias("due_ts"), F.timestamp_millis("sent_ms").alias("sent_ts"))


def _all_sent(query: StreamingQuery, started: float, delay_s: float) -> bool:
    """Whether a micro-batch without clicks began after the last follow-up was due."""
    progress = query.recentProgress
    begun = [datetime.fromisoformat(p["timestamp"]).timestamp() for p in progress]
    last_clicks = max((t for t, p in zip(begun, progress, strict=True) if p["numInputRows"]), default=started)
    return bool(begun) and begun[-1] > last_clicks + delay_s + 2


def live_click_followups(spark: SparkSession, data_dir: str, work: str | None = None, delay="10 seconds") -> DataFrame:
    """Follow-ups ``delay`` after each user's clicks reach the job, sent while no further row comes in.

    The stream takes in the clicks that are there and runs on until the last follow-up is sent.
    """
    base = work or work_dir(spark, "live_click_followups")
    writer = live_followups_writer(spark, data_dir, f"{base}/sink", delay)
    started = time.time()
    query = writer.option("checkpointLocation", f"{base}/checkpoint").trigger(processingTime="1 second").start()
    try:
        while not _all_sent(query, started, duration_ms(delay) / 1000):
            if query.awaitTermination(1):  # only a failure ends it, and is raised here
                break
    finally:
        query.stop()
    return read_live_followups(spark, f"{base}/sink")
