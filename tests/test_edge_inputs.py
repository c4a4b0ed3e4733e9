"""Running values on empty and one-partition input, even and random spreading, and sinks after a crash."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide.operators.running import running_mean, running_stats
from eventide.operators.transforms import random_partition, redistribute
from eventide.operators.windows import sessions
from eventide.plans import functions, orders
from eventide.streaming.runner import read_epochs, write_once


@pytest.mark.parametrize("rows", [[], [(1, "a", None), (2, "b", None)], [(3, "a", 5), (1, "a", 2), (2, None, 9), (4, "a", None)]])
def test_running_values_with_one_partition(spark, rows):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        df = spark.createDataFrame(rows, "seq long, key string, value int")
        got = [(r.seq, r.running_count, r.running_sum, r.running_max) for r in running_stats(df, "key", "seq", "value").orderBy("seq").collect()]
        means = [r.running_mean for r in running_mean(df, "seq", "value").orderBy("seq").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == ([(1, 1, 2, 2), (2, 1, 9, 9), (3, 2, 7, 5)] if len(rows) == 4 else [])
    assert means == ([2.0, 5.5, 16 / 3] if len(rows) == 4 else [])


def test_even_spread_from_many_partitions(spark, tmp_path):
    source = str(tmp_path / "rows")
    spark.range(1003).repartition(16, "id").write.parquet(source)
    spread = redistribute(spark.read.parquet(source), 8)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1 and spread.distinct().count() == 1003


def test_random_partitions_spread_a_hot_key(spark):
    rows = random_partition(spark.range(8000).withColumn("user", F.lit("hot")), 8, "id")
    sizes = [r["count"] for r in rows.groupBy("partition_no").count().collect()]
    assert len(sizes) == 8 and all(abs(n - 1000) <= 6 * 1000**0.5 for n in sizes)


def test_half_written_micro_batch_is_not_read(spark, tmp_path):
    sink, rows = str(tmp_path / "sink"), spark.range(3)
    rows.write.parquet(f"{sink}/epoch=0/attempt=broken")
    os.rename(f"{sink}/epoch=0/attempt=broken/_SUCCESS", str(tmp_path / "marker"))
    assert read_epochs(spark, sink, "id long").count() == 0
    for _ in range(2):  # the replay, and one more after it
        write_once(rows, f"{sink}/epoch=0")
    assert sorted(r.id for r in read_epochs(spark, sink, "id long").collect()) == [0, 1, 2]


def test_punctuation_of_all_scripts_is_removed():
    table = functions._punctuation_table()
    assert "漢字。かな、x!".translate(table) == "漢字かなx"


def test_unmatched_payments_are_in_the_exceptions_table(spark, sf001, tmp_path):
    report = orders.payment_settlement_report(spark, sf001, exceptions=str(tmp_path / "exceptions"))
    want = {(r.outcome, r.n) for r in report.where("outcome != 'matched'").groupBy("outcome").agg(F.sum("order_ids").alias("n")).collect()}
    kept = spark.read.parquet(str(tmp_path / "exceptions"))
    assert {(r.outcome, r["count"]) for r in kept.groupBy("outcome").count().collect()} == want
    assert kept.columns == ["order_id", "order_ts", "pay_ts", "channel", "outcome"]


def test_a_session_goes_on_after_exactly_the_gap(spark):
    rows = spark.createDataFrame(
        [("a", 0, 1, "in"), ("a", 1800, 2, None), ("a", 3600, 3, "out"), ("a", 5401, 4, "new"), ("a", None, 5, "x"), (None, 7, 6, "y")],
        "user string, s long, seq long, url string").withColumn("ts", F.timestamp_seconds("s"))
    got = sessions(rows, "user", "ts", "seq", "30 minutes", "url").select(
        "user", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "row_count", "first_entry", "last_entry")
    assert {tuple(r) for r in got.collect()} == {
        ("a", 0, 3600, 3, "in", "out"), ("a", 5401, 5401, 1, "new", "new"), (None, 7, 7, 1, "y", "y")}
