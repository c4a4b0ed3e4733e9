"""Keyed-state stream jobs over the readings: rising alerts and throttled means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventide.functions.time import duration_ms
from eventide.session import work_dir
from eventide.sources.tables import read_stream_table
from eventide.streaming.processors import (
    ONE_TO_ONE_OUTPUT,
    RISING_OUTPUT,
    RUNNING_COUNT_OUTPUT,
    RUNNING_STATS_OUTPUT,
    THROTTLED_OUTPUT,
    OneToOneMatchProcessor,
    RisingAlertProcessor,
    RunningCountProcessor,
    RunningStatsProcessor,
    ThrottledMeanProcessor,
)
from eventide.streaming.runner import (
    epoch_writer,
    latest_per_key,
    read_epochs,
    run_available,
    use_rocksdb_state,
    write_once,
)


def keyed_process(df: DataFrame, key: str, processor: StatefulProcessor, output_schema: str,
                  time_mode: str = "None", output_mode: str = "Append") -> DataFrame:
    """Run a user's stateful processor per key over a stream (state and timers per key).

    For two connected streams, tag each with a side column and union them first.
    ``time_mode`` is "None", "ProcessingTime" or "EventTime" (with a watermark).
    """
    use_rocksdb_state(df.sparkSession)
    return df.groupBy(key).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output_schema, outputMode=output_mode, timeMode=time_mode)


def _reading_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = read_stream_table(spark, data_dir, "int_readings", max_files_per_trigger)
    return r.where(F.col("value").isNotNull()).select("key", "seq", F.unix_millis("ts").alias("t"), "value")


def rising_alert_writer(spark: SparkSession, data_dir: str, sink: str, hold: str = "1 second",
                        max_files_per_trigger: int | None = None):
    events = keyed_process(_reading_stream(spark, data_dir, max_files_per_trigger), "key",
                           RisingAlertProcessor(duration_ms(hold)), RISING_OUTPUT)
    return events.writeStream.outputMode("append").foreachBatch(epoch_writer(sink))


def read_rising_alerts(spark: SparkSession, sink: str, finished: bool = True) -> DataFrame:
    """Fired alerts; with ``finished``, also the timers pending at the end of input."""
    events = read_epochs(spark, sink, RISING_OUTPUT)
    fired = events.where(F.col("kind") == "alert").select("key", "due_ms")
    if finished:
        pending = latest_per_key(events.where(F.col("kind") == "pending"), ["key"])
        fired = fired.unionByName(pending.where(F.col("due_ms").isNotNull()).select("key", "due_ms"))
    return fired.select("key", F.timestamp_millis("due_ms").alias("alert_ts"))


def rising_alert_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Rising-value alerts from a stream with keyed state, resumable from its checkpoint."""
    base = work or work_dir(spark, "rising_alert_stream")
    run_available(rising_alert_writer(spark, data_dir, f"{base}/sink"), f"{base}/checkpoint")
    return read_rising_alerts(spark, f"{base}/sink")


def throttled_mean_writer(spark: SparkSession, data_dir: str, sink: str, period: str = "1 second",
                          max_files_per_trigger: int | None = None):
    events = keyed_process(_reading_stream(spark, data_dir, max_files_per_trigger), "key",
                           ThrottledMeanProcessor(duration_ms(period)), THROTTLED_OUTPUT)
    return events.writeStream.outputMode("append").foreachBatch(epoch_writer(sink))


def read_throttled_means(spark: SparkSession, sink: str, finished: bool = True) -> DataFrame:
    events = read_epochs(spark, sink, THROTTLED_OUTPUT)
    reports = events.where(F.col("kind") == "report").drop("kind", "epoch")
    if finished:
        pending = latest_per_key(events.where(F.col("kind") == "pending"), ["key"])
        reports = reports.unionByName(pending.where(F.col("due_ms").isNotNull()).drop("kind"))
    return reports.select("key", "report_no", F.timestamp_millis("due_ms").alias("report_ts"), "mean_value")


def keyed_process_throttled_mean(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """A keyed processor with value state and timers: each key's mean, throttled to once a second."""
    base = work or work_dir(spark, "keyed_process")
    run_available(throttled_mean_writer(spark, data_dir, f"{base}/sink"), f"{base}/checkpoint")
    return read_throttled_means(spark, f"{base}/sink")


def one_to_one_writer(spark: SparkSession, data_dir: str, sink: str, timeout: str = "5 seconds",
                      max_files_per_trigger: int | None = None):
    """Two connected streams (orders, payments) tagged with a side and matched per order id."""
    o = read_stream_table(spark, data_dir, "order_events", max_files_per_trigger).select(
        "order_id", F.lit(0).alias("side"), "seq", F.unix_micros("ts").alias("t"))
    p = read_stream_table(spark, data_dir, "pay_events", max_files_per_trigger).select(
        "order_id", F.lit(1).alias("side"), "seq", F.unix_micros("ts").alias("t"))
    events = keyed_process(o.unionByName(p), "order_id", OneToOneMatchProcessor(duration_ms(timeout) * 1000),
                           ONE_TO_ONE_OUTPUT)
    return events.writeStream.outputMode("append").foreachBatch(epoch_writer(sink))


def read_one_to_one(spark: SparkSession, sink: str, finished: bool = True) -> DataFrame:
    """Matches and unmatched rows; with ``finished``, also the rows still waiting at the end."""
    events = read_epochs(spark, sink, ONE_TO_ONE_OUTPUT)
    rows = events.where(F.col("kind") == "final").drop("kind", "epoch")
    if finished:
        pending = latest_per_key(events.where(F.col("kind") == "pending"), ["order_id"])
        rows = rows.unionByName(pending.where(F.col("status").isNotNull()).drop("kind"))
    return rows.select("order_id", "status", "first_side", "order_seq", "pay_seq",
                       F.timestamp_micros("order_us").alias("order_ts"), F.timestamp_micros("pay_us").alias("pay_ts"))


def order_payment_reconcile_one_to_one_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """One-to-one order/payment matching over two live streams with keyed state."""
    base = work or work_dir(spark, "order_payment_reconcile_one_to_one_stream")
    run_available(one_to_one_writer(spark, data_dir, f"{base}/sink"), f"{base}/checkpoint")
    return read_one_to_one(spark, f"{base}/sink")


def running_word_count_writer(spark: SparkSession, data_dir: str, sink: str, max_files_per_trigger: int | None = None):
    """Tokens of the text-line stream with each word's running count, one row per token."""
    from eventide.operators.transforms import tokenize

    lines = read_stream_table(spark, data_dir, "text_lines", max_files_per_trigger)
    toks = tokenize(lines, "line", "line_id", token="word")
    events = keyed_process(toks, "word", RunningCountProcessor(), RUNNING_COUNT_OUTPUT)
    return events.writeStream.outputMode("append").foreachBatch(epoch_writer(sink))


def running_word_count_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """After every word of the line stream, how often it has occurred so far."""
    base = work or work_dir(spark, "running_word_count_stream")
    run_available(running_word_count_writer(spark, data_dir, f"{base}/sink"), f"{base}/checkpoint")
    out = read_epochs(spark, f"{base}/sink", RUNNING_COUNT_OUTPUT)
    return out.select("line_id", "pos", "word", "running_count")


def running_aggregates_writer(spark: SparkSession, data_dir: str, sink: str,
                              max_files_per_trigger: int | None = None):
    """Every reading of the stream with its key's running count, sum and maximum."""
    r = read_stream_table(spark, data_dir, "int_readings", max_files_per_trigger)
    rows = r.where(F.col("value").isNotNull()).select("key", "seq", "value")
    events = keyed_process(rows, "key", RunningStatsProcessor(), RUNNING_STATS_OUTPUT)
    return events.writeStream.outputMode("append").foreachBatch(epoch_writer(sink))


def running_aggregates_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per-reading running count, sum and maximum of each key, from the readings stream."""
    base = work or work_dir(spark, "running_aggregates_stream")
    run_available(running_aggregates_writer(spark, data_dir, f"{base}/sink"), f"{base}/checkpoint")
    return read_epochs(spark, f"{base}/sink", RUNNING_STATS_OUTPUT).drop("epoch")


def running_mean_writer(spark: SparkSession, data_dir: str, sink: str, max_files_per_trigger: int | None = None):
    """Each micro-batch adds its sum and count of values to the totals of the earlier batches
    and records the mean so far: a global value, reported once per micro-batch."""
    r = read_stream_table(spark, data_dir, "int_readings", max_files_per_trigger).where(F.col("value").isNotNull())

    def write(batch: DataFrame, epoch_id: int) -> None:
        earlier = read_epochs(spark, sink, "n bigint, total bigint, last_seq bigint, running_mean double")
        prev = earlier.where(F.col("epoch") < epoch_id).agg(F.max_by(F.struct("n", "total"), "epoch")).first()[0]
        n0, t0 = (prev["n"], prev["total"]) if prev is not None else (0, 0)
        totals = batch.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("bigint")).alias("total"),
                           F.max("seq").alias("last_seq"))
        out = totals.select((F.col("n") + F.lit(n0)).alias("n"),
                            (F.coalesce(F.col("total"), F.lit(0)) + F.lit(t0)).alias("total"), "last_seq")
        out = out.withColumn("running_mean", F.when(F.col("n") > 0, F.col("total") / F.col("n")))
        write_once(out, f"{sink}/epoch={epoch_id}")

    return r.writeStream.outputMode("append").foreachBatch(write)


def running_mean_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The mean of all readings so far, after each micro-batch of the readings stream."""
    base = work or work_dir(spark, "running_mean_stream")
    run_available(running_mean_writer(spark, data_dir, f"{base}/sink"), f"{base}/checkpoint")
    out = read_epochs(spark, f"{base}/sink", "n bigint, total bigint, last_seq bigint, running_mean double")
    return out.select("epoch", "last_seq", "n", "running_mean")
