"""Result sinks: key-value upserts (a relational table, a hash), caller writers and
labelled outputs.

Writes are reduced to one winning write per key before anything is sent, so a
sink sees one statement or field per key instead of one per input row, and
replaying the same writes leaves it unchanged (the last write wins again).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_writes(writes: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """The write with the greatest ``order`` per key (the last write wins).

    A ``max_by`` aggregation: combined map-side, so a hot key is reduced early.
    """
    return writes.groupBy(key).agg(F.max_by(F.col(value), F.col(order)).alias(value))


def split_writes(writes: DataFrame, value: str, key: str, max_key_length: int | None) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) writes: rejected when the value is null or the key too long."""
    ok = F.col(value).isNotNull()
    if max_key_length is not None:
        ok = ok & (F.length(F.col(key)) <= F.lit(max_key_length))
    ok = F.coalesce(ok, F.lit(False))
    return writes.where(ok), writes.where(~ok)


def merge_into(target: DataFrame, winners: DataFrame, key: str, value: str) -> DataFrame:
    """Target rows after an upsert: rows with a winning key take its value (every
    duplicate of the key), keys without target rows gain one row, others stay."""
    w = winners.select(F.col(key), F.col(value).alias("_new"))
    joined = target.join(w, on=key, how="full_outer")
    return joined.select(key, F.coalesce(F.col("_new"), F.col(value)).alias(value))


def apply_versioned_upsert(spark: SparkSession, table: str, winners: DataFrame, key: str, value: str,
                           initial: DataFrame | None = None) -> str:
    """Upsert into a Parquet table kept as versions ``table/v=<n>``; returns the new version's path.

    The new version is written completely before it becomes the latest, so a
    failed apply leaves the previous version current. ``initial`` seeds an
    empty table.
    """
    versions = _versions(spark, table)
    if versions:
        current = spark.read.parquet(_version_path(table, versions[-1]))
    elif initial is not None:
        current = initial
    else:
        current = spark.createDataFrame([], winners.schema)
    nxt = (versions[-1] + 1) if versions else 1
    path = _version_path(table, nxt)
    merge_into(current.select(key, value), winners, key, value).write.parquet(path)
    return path


def read_latest_version(spark: SparkSession, table: str) -> DataFrame:
    versions = _versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no versions under {table}")
    return spark.read.parquet(_version_path(table, versions[-1]))


def _versions(spark: SparkSession, table: str) -> list[int]:
    """Complete versions of a table, read through Hadoop's file system (any shared store)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def _version_path(table: str, n: int) -> str:
    return f"{table.rstrip('/')}/v={n}"


def jdbc_upsert(winners: DataFrame, url: str, table: str, key: str, value: str, staging: str,
                properties: dict[str, str] | None = None, dialect: str = "merge") -> None:
    """Apply winning writes to a relational table through a staging table.

    The winners (one row per key) are bulk-written to ``staging`` with the JDBC
    writer, then one statement updates matching rows and inserts the rest:
    ``MERGE`` (``dialect="merge"``) or MySQL's ``INSERT ... ON DUPLICATE KEY
    UPDATE`` (``dialect="mysql"``, which needs a unique key on ``key``).
    Re-running with the same winners leaves the table unchanged.
    """
    props = dict(properties or {})
    winners.write.mode("overwrite").jdbc(url, staging, properties=props)
    if dialect == "mysql":
        sql = (f"INSERT INTO {table} ({key}, {value}) SELECT {key}, {value} FROM {staging} "
               f"ON DUPLICATE KEY UPDATE {value} = VALUES({value})")
    else:
        sql = (f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
               f"WHEN MATCHED THEN UPDATE SET {value} = s.{value} "
               f"WHEN NOT MATCHED THEN INSERT ({key}, {value}) VALUES (s.{key}, s.{value})")
    jvm = winners.sparkSession._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(sql)
        stmt.close()
    finally:
        conn.close()


class HashClient(Protocol):
    def hset(self, name: str, mapping: dict[str, str]) -> Any: ...

    def close(self) -> Any: ...


def hash_fields(winners: DataFrame, key: str, value: str) -> DataFrame:
    """Hash content from winning writes: field (the key) and value as decimal text."""
    return winners.select(F.col(key).alias("field"), F.col(value).cast("string").alias("value"))


def write_hash(fields: DataFrame, client_factory: Callable[[], HashClient], name: str, batch_size: int = 1000) -> None:
    """Write (field, value) rows into hash ``name``, one client per task, in batches of fields."""

    def per_partition(rows) -> None:
        client = client_factory()
        try:
            mapping: dict[str, str] = {}
            for r in rows:
                mapping[r["field"]] = r["value"]
                if len(mapping) >= batch_size:
                    client.hset(name, mapping)
                    mapping = {}
            if mapping:
                client.hset(name, mapping)
        finally:
            client.close()

    fields.foreachPartition(per_partition)


class RowWriter(Protocol):
    def open(self, partition_id: int, epoch_id: int) -> bool: ...

    def process(self, row) -> None: ...

    def close(self, error: Exception | None) -> None: ...


def deliver(df: DataFrame, writer: RowWriter, checkpoint: str | None = None):
    """Hand every row to a caller's writer (``open`` / ``process`` / ``close`` per partition).

    A stream uses ``writeStream.foreach`` and needs a checkpoint; it returns the
    started query. A batch calls the writer once per partition with epoch 0.
    """
    if df.isStreaming:
        return df.writeStream.foreach(writer).option("checkpointLocation", checkpoint).start()

    def per_partition(rows) -> None:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        error = None
        try:
            if writer.open(pid, 0):
                for r in rows:
                    writer.process(r)
        except Exception as e:
            error = e
            raise
        finally:
            writer.close(error)

    df.foreachPartition(per_partition)
    return None


def to_console(df: DataFrame, label: str, rows: int | None = None):
    """Print all rows, or the first ``rows``, under a label (the console sink on streams)."""
    if df.isStreaming:
        shown = rows or 2**31 - 1
        return df.writeStream.format("console").option("numRows", shown).option("truncate", False).queryName(label).start()
    print(f"--- {label}")
    print(*df.columns, sep="\t")
    for row in (df.limit(rows) if rows else df).toLocalIterator():  # a partition at a time
        print(*row, sep="\t")
    return None


#: Files that a task of :func:`write_split` fills at once, and the bytes each buffers before it writes them out.
OPEN_FILES = 16
BUFFER = 32 * 1024 * 1024


def write_split(df: DataFrame, column: str, out: str) -> None:
    """Write each value of ``column`` to its own new folder ``<out>/<column>=<value>``, for columns of few values.

    Spark sorts each task's rows by such a column first, which holds them in memory. Here a task
    keeps a file open for each of the first ``OPEN_FILES`` values and sorts only the rows of further ones.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, str(OPEN_FILES))
    try:
        df.write.partitionBy(column).option("parquet.block.size", BUFFER).parquet(out)
    finally:
        conf.set(name, before)
