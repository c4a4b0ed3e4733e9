"""Jobs that publish results: to a message topic, and to a caller's writer per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir
from eventide.sources.behavior import page_views, parse_behavior
from eventide.sources.tables import read_stream_table
from eventide.sources.topic import encode_lines
from eventide.streaming.runner import attempt_path, committed_attempts, is_committed, run_available


def publish_log_to_topic(spark: SparkSession, data_dir: str, topic: str = "behavior-log",
                         target: str | None = None, kafka_servers: str | None = None) -> DataFrame:
    """Publish every behaviour line as a keyless message, resuming after a stop.

    The lines are read as a stream with a checkpoint, so a restarted run sends
    only what was not committed (at least once to Kafka, exactly once to a
    folder). With ``kafka_servers`` the messages go to Kafka; otherwise to a
    folder that stands in for the topic. Returns the messages that reached the
    folder (or, for Kafka, the messages produced).
    """
    base = target or work_dir(spark, "topic_" + topic)
    lines = read_stream_table(spark, data_dir, "behavior_log")
    messages = encode_lines(lines, "line", topic)
    if kafka_servers:
        query_writer = (messages.select("topic", "key", "value").writeStream.format("kafka")
                        .option("kafka.bootstrap.servers", kafka_servers))
        run_available(query_writer, f"{base}/checkpoint")
        from eventide.sources.tables import read_table

        return encode_lines(read_table(spark, data_dir, "behavior_log"), "line", topic)
    run_available(messages.writeStream.format("parquet").option("path", f"{base}/messages"),
                  f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/messages").select("topic", "key", "value")


def deliver_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str):
    """Hand each micro-batch with its id to the caller's function (resumable, at least once)."""
    return run_available(df.writeStream.foreachBatch(handler), checkpoint)


def result_sink(spark: SparkSession, data_dir: str, label: str = "page-views", out: str | None = None) -> DataFrame:
    """Hand every micro-batch of parsed page views to a writer that files them under a label.

    The writer is an ordinary function of (batch, batch id); this one writes
    each batch as JSON lines to ``<out>/<label>/epoch=<id>``, once per batch
    id. Returns what the writer stored.
    """
    base = out or work_dir(spark, "result_sink")
    views = page_views(parse_behavior(read_stream_table(spark, data_dir, "behavior_log"), keep=["line_no"]))

    def labelled_writer(batch: DataFrame, epoch_id: int) -> None:
        path = f"{base}/{label}/epoch={epoch_id}"
        if not is_committed(spark, path):
            batch.write.json(attempt_path(path))

    deliver_batches(views, labelled_writer, f"{base}/checkpoint")
    stored = spark.read.schema(
        "line_no bigint, user_id string, item_id string, category_id string, behavior string, ts timestamp"
    ).json(committed_attempts(spark, f"{base}/{label}/epoch=*"))
    return stored.select(F.lit(label).alias("label"), "line_no", "user_id", "item_id", "category_id",
                         "behavior", "ts")
