"""Jobs applying key-value writes (``kv_updates``: seq, k, v, ts) to stores.

``jdbc_upsert`` keeps the store as a Parquet table in parts, seeded from
``kv_target``; ``eventide.sources.sinks.jdbc_upsert`` applies the same winners
to a relational database. ``hash_upsert`` gives a hash's final content;
``eventide.sources.sinks.write_hash`` writes it with a caller's client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir
from eventide.sources.parts import PartedTable, replace_changed
from eventide.sources.sinks import apply_versioned_upsert, latest_writes, merge_into, split_writes
from eventide.sources.tables import read_table
from eventide.streaming.runner import write_once

MAX_KEY_LENGTH = 10  # the store's key column is varchar(10)
KEY_PARTS = 64


def key_value_table(spark: SparkSession, path: str) -> PartedTable:
    """The stored table, in parts by the key's hash."""
    return PartedTable(spark, path, "k string, v int", F.pmod(F.xxhash64("k"), F.lit(KEY_PARTS)))


def jdbc_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Final rows of the key-value table after applying every accepted write.

    ``table`` is the folder of the table to change; a new one starts with the rows of
    ``kv_target``, and without it a new folder is used. Only parts with a key whose value
    changes are written, so the same writes again change nothing. Writes with a null value or
    a key over 10 characters are set aside in ``<table>/rejected``.
    """
    base = table or work_dir(spark, "kv_table")
    stored = key_value_table(spark, f"{base}/table")
    if stored.latest() < 0:
        stored.write(read_table(spark, data_dir, "kv_target"), 0)
    accepted, rejected = split_writes(read_table(spark, data_dir, "kv_updates"), "v", "k", MAX_KEY_LENGTH)
    winners = latest_writes(accepted, "k", "v", "seq")
    same = stored.read().groupBy("k").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count_if(F.col("v").isNull()).alias("nulls"))
    unchanged = same.where("low = high and nulls = 0").select("k", F.col("low").alias("v"))
    version = replace_changed(stored, winners.join(unchanged, ["k", "v"], "left_anti"),
                              lambda rows, changes: merge_into(rows, changes, "k", "v"))
    write_once(rejected, f"{base}/rejected/version={version}")
    return stored.read()


def hash_upsert(spark: SparkSession, data_dir: str, name: str = "kv", store: str | None = None) -> DataFrame:
    """The hash's final content: each key's last non-null value, as decimal text.

    The content is stored as the versioned table ``<store>/hash=<name>``: each
    apply merges the winning writes into the latest version, so applying the
    same writes again stores the same content.
    ``eventide.sources.sinks.write_hash`` sends the same rows to a key-value
    server with a caller's client.
    """
    updates = read_table(spark, data_dir, "kv_updates").where(F.col("v").isNotNull())
    winners = latest_writes(updates, "k", "v", "seq").select(F.col("k").alias("field"),
                                                             F.col("v").cast("string").alias("value"))
    table = f"{store or work_dir(spark, 'kv_hash')}/hash={name}"
    path = apply_versioned_upsert(spark, table, winners, "field", "value")
    return spark.read.parquet(path).select("field", "value")
