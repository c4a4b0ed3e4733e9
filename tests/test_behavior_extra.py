"""Approximate counts within their error bound, redistribution layout, merged-feed watermarks."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from eventide.operators.transforms import redistribute
from eventide.plans import behavior, orders
from eventide.plans.behavior import behavior_rows
from eventide.sources.tables import read_table


def _within(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= max(2, 0.03 * exact)


def test_hourly_approx_within_error(spark, sf001):
    exact = {r.window_start: r.visitors for r in behavior.hourly_unique_visitors(spark, sf001).collect()}
    approx = {r.window_start: r.visitors_approx for r in behavior.hourly_unique_visitors_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_daily_from_sketches_within_error(spark, sf001):
    views = behavior_rows(spark, sf001).where(F.col("behavior") == "pv")
    exact = {r.d: r.n for r in views.groupBy(F.window("ts", "1 day").start.alias("d"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.day_start: r.visitors_approx for r in behavior.daily_visitors_from_hourly_sketches(spark, sf001).collect()}
    assert exact.keys() == got.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_redistribute_layout(spark, sf001):
    rows = behavior_rows(spark, sf001)
    by_key = os.path.join(tempfile.mkdtemp(prefix="eventide-redis-"), "by_key")
    redistribute(rows, 8, "user_id").write.parquet(by_key)
    files = spark.read.parquet(by_key).withColumn("f", F.input_file_name())
    assert files.groupBy("user_id").agg(F.countDistinct("f").alias("n")).where("n > 1").count() == 0
    assert len([f for f in os.listdir(by_key) if f.endswith(".parquet")]) <= 8
    even = os.path.join(tempfile.mkdtemp(prefix="eventide-redis-"), "even")
    redistribute(rows, 8).write.parquet(even)
    sizes = [r["count"] for r in spark.read.parquet(even).groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert spark.read.parquet(even).exceptAll(rows).count() == 0


def test_union_watermark_matches_model(spark, sf001):
    got = {(r.source, r.seq): r.wm for r in orders.order_payment_union_watermark(spark, sf001)
           .select("source", "seq", F.unix_millis("watermark").alias("wm")).collect()}
    feeds = []
    for name, table in [("order", "order_events"), ("payment", "pay_events")]:
        for r in read_table(spark, sf001, table).select("seq", F.unix_millis("ts").alias("t")).collect():
            feeds.append((r.seq, name, r.t))
    feeds.sort()
    best = {"order": None, "payment": None}
    for seq, name, t in feeds:
        lows = list(best.values())
        want = None if None in lows else min(lows) - 1
        assert got[(name, seq)] == want
        best[name] = t if best[name] is None else max(best[name], t)
