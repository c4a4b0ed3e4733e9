"""Jobs over orders (``order_events``), payments (``pay_events``) and user actions.

Order ids compare as exact strings. A payment row's ``event_type`` is its
channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import duration_ms
from eventide.operators import joins, lateness, timers
from eventide.operators.transforms import union_all
from eventide.session import checkpoint_root, work_dir
from eventide.sources.tables import read_table

TOLERANCE = "5 seconds"


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "order_events")


def _payments(spark, data_dir):
    return read_table(spark, data_dir, "pay_events")


def order_payment_reconcile(spark: SparkSession, data_dir: str, tolerance: str = TOLERANCE) -> DataFrame:
    """Matched when an order id's earliest order and payment are within the tolerance."""
    return joins.reconcile(_orders(spark, data_dir), _payments(spark, data_dir), tolerance=tolerance)


def order_payment_match_any_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched whenever an order id has both an order and a payment, however far apart."""
    return joins.reconcile(_orders(spark, data_dir), _payments(spark, data_dir), tolerance=None)


def order_payment_reconcile_one_to_one(spark: SparkSession, data_dir: str, timeout: str = TOLERANCE) -> DataFrame:
    """One-to-one matching when order ids repeat: each match consumes one row per side."""
    return joins.reconcile_one_to_one(_orders(spark, data_dir), _payments(spark, data_dir), timeout=timeout)


def order_payment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (order row, payment row) pair with the same order id."""
    o = _orders(spark, data_dir).select("order_id", F.col("seq").alias("order_seq"), F.col("ts").alias("order_ts"))
    p = _payments(spark, data_dir).select("order_id", F.col("seq").alias("pay_seq"), F.col("ts").alias("pay_ts"),
                                          F.col("event_type").alias("channel"))
    return joins.equi_join(o, p, "order_id").select("order_id", "order_seq", "pay_seq", "order_ts", "pay_ts",
                                                     "channel")


def order_payment_window_join(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Order and payment rows with the same id in the same tumbling window."""
    o = _orders(spark, data_dir).select("order_id", F.col("seq").alias("order_seq"), F.col("ts").alias("order_ts"))
    p = _payments(spark, data_dir).select("order_id", F.col("seq").alias("pay_seq"), F.col("ts").alias("pay_ts"))
    return joins.window_join(o, p, "order_id", "order_ts", "pay_ts", size).select(
        "order_id", "window_start", "window_end", "order_seq", "pay_seq", "order_ts", "pay_ts")


def order_view_interval_join(spark: SparkSession, data_dir: str, lo: str = "-10 minutes",
                             hi: str = "5 minutes") -> DataFrame:
    """For each order, the same user's page views from 10 min before to 5 min after it."""
    actions = read_table(spark, data_dir, "user_actions").where(F.col("ts").isNotNull())
    o = actions.where(F.col("event_type") == "order").select(
        "user_id", F.col("seq").alias("order_seq"), F.col("ts").alias("order_ts"))
    v = actions.where(F.col("event_type") == "pv").select(
        "user_id", F.col("seq").alias("view_seq"), F.col("ts").alias("view_ts"))
    return joins.interval_join(o, v, "user_id", "order_ts", "view_ts", lo, hi).select(
        "user_id", "order_seq", "view_seq", "order_ts", "view_ts")


def order_followups(spark: SparkSession, data_dir: str, delay: str = "5 seconds") -> DataFrame:
    """One follow-up per order id and due time, ``delay`` after each order."""
    return timers.delayed_followups(_orders(spark, data_dir), "order_id", "ts", delay)


def order_payment_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds as one, every row kept, tagged with its source."""
    o = _orders(spark, data_dir).withColumn("source", F.lit("order"))
    p = _payments(spark, data_dir).withColumn("source", F.lit("payment"))
    return union_all(o, p).select("source", "seq", "order_id", "event_type", "ts")


def order_payment_union_watermark(spark: SparkSession, data_dir: str, delay=0) -> DataFrame:
    """Merged feeds with the watermark of each row, held back by the slower feed.

    The feeds are read in step: rows arrive in seq order, the order feed's row
    before the payment feed's row with the same seq.
    """
    feeds = {"order": _orders(spark, data_dir), "payment": _payments(spark, data_dir)}
    res = lateness.with_union_watermark(feeds, ["seq"], "ts", delay)
    return res.select("source", "seq", "order_id", "event_type", "ts", "watermark")


def payment_settlement_report(spark: SparkSession, data_dir: str, tolerance: str = TOLERANCE,
                              exceptions: str | None = None) -> DataFrame:
    """Order ids per day, outcome and payment channel, with the mean delay of their payments.

    An order id counts by its earliest order and earliest payment. Those that are not
    matched within the tolerance are written with their times to ``exceptions``, a new
    folder (by default one under the checkpoint folder). Rows without a time are left out.
    """
    o = _orders(spark, data_dir).where("ts is not null").groupBy("order_id").agg(F.min("ts").alias("order_ts"))
    first = F.min(F.struct("ts", "seq", "event_type")).alias("first")
    p = _payments(spark, data_dir).where("ts is not null").groupBy("order_id").agg(first).select(
        "order_id", F.col("first.ts").alias("pay_ts"), F.col("first.event_type").alias("channel"))
    delay = F.unix_micros("pay_ts") - F.unix_micros("order_ts")
    outcome = (F.when(F.col("pay_ts").isNull(), "payment_missing").when(F.col("order_ts").isNull(), "order_missing")
               .when(F.abs(delay) <= duration_ms(tolerance) * 1000, "matched").otherwise("out_of_time"))
    checkpoint_root(spark)
    settled = o.join(p, "order_id", "full_outer").withColumn("outcome", outcome).checkpoint()
    settled.where("outcome != 'matched'").write.parquet(exceptions or work_dir(spark, "payment_exceptions"))
    at = F.unix_micros(F.coalesce("order_ts", "pay_ts"))
    day = F.timestamp_micros(at - F.pmod(at, F.lit(86_400_000_000))).alias("day_start")  # midnight UTC
    return settled.groupBy(day, "outcome", "channel").agg(
        F.count("*").alias("order_ids"), (F.avg(delay) / 1_000_000).alias("mean_delay_s"))
