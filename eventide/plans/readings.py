"""Jobs over the integer readings ``int_readings`` (seq, key, ts, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import aggregates, running, timers
from eventide.operators.transforms import project_map
from eventide.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "int_readings")


def keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the non-null values per key (null when all are null)."""
    return aggregates.keyed_sum(readings(spark, data_dir), "key", "value", "value_sum")


def keyed_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest non-null value per key."""
    return aggregates.keyed_max(readings(spark, data_dir), "key", "value", "value_max")


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and true mean of all non-null values."""
    return aggregates.global_mean(readings(spark, data_dir), "value")


def running_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and maximum of each key's values so far, in seq order."""
    res = running.running_stats(readings(spark, data_dir), "key", "seq", "value")
    return res.select("seq", "key", F.col("running_count").cast("bigint"),
                      F.col("running_sum").cast("bigint"), F.col("running_max").cast("int"))


def running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of all values so far over every key, after each reading in seq order."""
    return running.running_mean(readings(spark, data_dir), "seq", "value").select("seq", "running_mean")


def throttled_mean(spark: SparkSession, data_dir: str, period: str = "1 second") -> DataFrame:
    """Each key's all-time mean, reported at most once per period and only after new readings."""
    return timers.throttled_mean(readings(spark, data_dir), "key", "seq", "ts", "value", period)


def rising_alert(spark: SparkSession, data_dir: str, hold: str = "1 second") -> DataFrame:
    """Alerts when a key's reading rises and then does not fall for ``hold``."""
    return timers.rising_alert(readings(spark, data_dir), "key", "seq", "ts", "value", hold)


def square_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its square, one row per row."""
    r = readings(spark, data_dir)
    v = F.col("value").cast("bigint")
    return project_map(r, value_squared=v * v).select("seq", "key", "value", "value_squared")


def reading_followups(spark: SparkSession, data_dir: str, delay: str = "5 seconds") -> DataFrame:
    """One follow-up per key and due time, ``delay`` after each reading."""
    return timers.delayed_followups(readings(spark, data_dir), "key", "ts", delay)
