"""Running streaming queries with saved progress and idempotent sinks.

A query's progress (source offsets and operator state) lives in its checkpoint
folder; starting the same query again with the same checkpoint resumes where it
stopped. Sinks written from ``foreachBatch`` put each micro-batch in its own
``epoch=<id>`` folder and skip a folder that is already committed, so a
micro-batch replayed after a failure is not added twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed stateful processors need the RocksDB state store; set it unless one is configured."""
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def committed_attempts(spark: SparkSession, path: str) -> list[str]:
    """One completed write for each micro-batch folder that matches ``path``.

    Every try to write a micro-batch has a folder of its own, ``attempt=<id>``. Files of a
    try that broke off, even while it committed, lie beside the completed one and are not
    read.
    """
    jvm = spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    done = sorted(status.getPath().getParent().toString() for status in found)
    return list({attempt.rpartition("/")[0]: attempt for attempt in reversed(done)}.values())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a completed write of the micro-batch folder ``path`` exists."""
    return bool(committed_attempts(spark, path))


def attempt_path(path: str) -> str:
    """A new folder for one try to write the micro-batch folder ``path``."""
    return f"{path}/attempt={uuid.uuid4().hex}"


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet below ``path`` unless a completed write is already there.

    A micro-batch replayed after a failure produces the same rows, so a committed one is
    skipped, and what a failed try left behind is never read; nothing is deleted.
    """
    if is_committed(df.sparkSession, path):
        return
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(attempt_path(path))


def epoch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch once to ``path/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch) if transform else batch
        write_once(out, f"{path}/epoch={epoch_id}", partition_by)

    return write


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch outputs under ``path`` with their ``epoch``; empty when none were written."""
    done = committed_attempts(spark, f"{path}/epoch=*")
    if not done:
        return spark.createDataFrame([], f"{schema}, epoch int")
    return spark.read.schema(f"{schema}, epoch int").option("basePath", path).parquet(*done).drop("attempt")


def read_epoch(spark: SparkSession, path: str, epoch: int, schema: str) -> DataFrame:
    """The rows of one committed micro-batch."""
    return spark.read.schema(schema).parquet(*committed_attempts(spark, f"{path}/epoch={epoch}"))


def latest_per_key(changes: DataFrame, keys: list[str], epoch: str = "epoch") -> DataFrame:
    """The row of each key from its latest micro-batch (a changelog read as current state).

    An aggregation (``max_by`` on the epoch), so it combines map-side.
    """
    values = [c for c in changes.columns if c not in keys and c != epoch]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(epoch)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_available(writer, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now, then stop; raises if the query failed.

    ``writer`` is a configured ``DataStreamWriter``; the checkpoint makes a
    later run resume after the last committed micro-batch. It runs as long as the backlog
    takes, unless ``timeout_s`` sets a limit.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
        if timeout_s and not finished:
            raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    finally:
        if query.isActive:
            query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query
