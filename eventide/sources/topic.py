"""Message-topic rows: encoding lines as keyless messages and decoding them back.

Messages use the column layout of Spark's Kafka source and sink (``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``, ``key``,
``value``). With the Kafka connector on the classpath, ``write_topic`` and
``read_topic`` use it; otherwise a folder of Parquet files stands in for the
topic, with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_ID = ["topic", "partition", "offset"]


def encode_lines(df: DataFrame, line_col: str, topic: str) -> DataFrame:
    """One keyless message per line: topic, key (null), value (the line's UTF-8 bytes)."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col(line_col).cast("binary").alias("value"),
    )


def decode_utf8(value: Column) -> Column:
    """UTF-8 text of a binary value; invalid byte sequences become U+FFFD, null stays null.

    (``decode`` would fail the job on a malformed message instead.)
    """
    return F.make_valid_utf8(value.cast("string"))


def decode_messages(messages: DataFrame, line: str = "line") -> DataFrame:
    """One row per message id (topic, partition, offset) with the value as text.

    A broker can deliver a message again (for example after a consumer
    restart); repeats of an id give one row. On a stream this keeps the ids seen
    in the state store.
    """
    return messages.dropDuplicates(MESSAGE_ID).select(
        "topic", "partition", "offset", "timestamp", decode_utf8(F.col("value")).alias(line))


def kafka_available(spark: SparkSession) -> bool:
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def write_topic(messages: DataFrame, topic_path_or_servers: str, checkpoint: str | None = None,
                kafka: bool = False):
    """Publish messages, at least once.

    With ``kafka=True`` the argument is the bootstrap servers and each row goes to
    its ``topic`` column. Otherwise the argument is a folder that stands in for
    the topic. A stream needs ``checkpoint`` so a restart resumes where it
    stopped; it returns the running query.
    """
    cols = messages.select("topic", "key", "value")
    if messages.isStreaming:
        writer = cols.writeStream.option("checkpointLocation", checkpoint)
        if kafka:
            return writer.format("kafka").option("kafka.bootstrap.servers", topic_path_or_servers).start()
        return writer.format("parquet").option("path", topic_path_or_servers).start()
    if kafka:
        cols.write.format("kafka").option("kafka.bootstrap.servers", topic_path_or_servers).save()
    else:
        cols.write.mode("append").parquet(topic_path_or_servers)
    return None


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Stream a Kafka topic from its earliest offset (needs the Kafka connector)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
