"""Reminders to users who filled a cart and placed no order, from the live user actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import duration_ms
from eventide.session import work_dir
from eventide.sources.parts import PartedTable
from eventide.sources.tables import read_stream_table
from eventide.streaming.runner import read_epochs, run_available, write_once

OUTBOX_SCHEMA = "user_id string, cart_ts timestamp, due_ts timestamp, taken_back boolean"


def carts_table(spark: SparkSession, out: str, wait="1 hour") -> PartedTable:
    """Every cart so far with its state, ``waiting``, ``sent`` or ``cancelled``, in parts as long as the wait."""
    part = F.floor(F.unix_micros("cart_ts") / (duration_ms(wait) * 1000))
    return PartedTable(spark, f"{out}/carts", "user_id string, cart_ts timestamp, state string", part)


def cancelled_carts(actions: DataFrame, wait_us: int) -> DataFrame:
    """``user_id, cart_ts, cancelled`` of each cart in ``actions`` (distinct ``user_id, event_type, ts``).

    An order up to ``wait_us`` after the cart cancels its reminder, and so does a later cart.
    Both lie in the cart's own stretch of that length or in the next one, so a busy user's
    actions are compared a stretch at a time.
    """
    at = F.unix_micros("ts")
    own = F.floor(at / wait_us)
    rows = actions.select("user_id", "event_type", "ts", at.alias("_at"), own.alias("_own"), F.explode(F.array(own, own - 1)).alias("_stretch"))
    by_time = Window.partitionBy("user_id", "_stretch").orderBy("_at")
    orders = F.count_if(F.col("event_type") == "order").over(by_time.rangeBetween(0, wait_us))
    carts = F.count_if(F.col("event_type") == "cart").over(by_time.rangeBetween(1, wait_us))
    return rows.withColumn("cancelled", orders + carts > 0).where((F.col("event_type") == "cart") & (F.col("_own") == F.col("_stretch"))).select(
        "user_id", F.col("ts").alias("cart_ts"), "cancelled")


def cart_reminders_writer(spark: SparkSession, data_dir: str, out: str, wait="1 hour", max_files_per_trigger: int | None = None):
    """Send a reminder when any user's action shows that its time has passed.

    ``outbox`` gets each reminder once, and once more with ``taken_back`` if a late row cancels
    it. A micro-batch only reads the carts near its own carts and orders and those that have
    fallen due since the last one.
    """
    wait_us = duration_ms(wait) * 1000
    carts = carts_table(spark, out, wait)
    actions = PartedTable(spark, f"{out}/actions", "user_id string, event_type string, ts timestamp",
                          F.floor(F.unix_micros("ts") / wait_us), appends=True)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.where("ts is not null").select("user_id", "event_type", "ts").persist()
        write_once(batch.agg(F.max(F.unix_micros("ts")).alias("latest")), f"{out}/latest/epoch={epoch_id}")
        clocks = read_epochs(spark, f"{out}/latest", "latest bigint").where(F.col("epoch") <= epoch_id)
        before, now = clocks.agg(F.max(F.when(F.col("epoch") < epoch_id, F.col("latest"))), F.max("latest")).first()
        new = actions.add_new(batch.where(F.col("event_type").isin("cart", "order")), epoch_id)
        changed = {p - back for p in actions.parts_of(new) for back in (0, 1)}
        if before is not None:  # carts whose wait ended between the two clocks
            changed |= {p for p in carts.parts() if before // wait_us - 1 <= p <= now // wait_us - 1}
        if changed:
            near = actions.read({p + on for p in changed for on in (0, 1)}, before=epoch_id + 1)
            due = F.unix_micros("cart_ts") + wait_us < F.lit(now)
            state = F.when(F.col("cancelled"), "cancelled").when(due, "sent").otherwise("waiting")
            states = cancelled_carts(near, wait_us).where(carts.part.isin(sorted(changed))).select("user_id", "cart_ts", state.alias("state"))
            carts.write(states, epoch_id)
            _send(carts, changed, epoch_id, out, wait_us)
        batch.unpersist()

    stream = read_stream_table(spark, data_dir, "user_actions", max_files_per_trigger)
    return stream.writeStream.outputMode("append").foreachBatch(write)


def _send(carts: PartedTable, changed: set[int], epoch_id: int, out: str, wait_us: int) -> None:
    """Write the reminders that a micro-batch sends or takes back."""
    earlier = carts.read(changed, before=epoch_id).withColumnRenamed("state", "was")
    both = carts.added(epoch_id).join(earlier, ["user_id", "cart_ts"], "left")
    was_sent = F.coalesce(F.col("was") == "sent", F.lit(False))
    news = both.where(F.when(was_sent, F.col("state") == "cancelled").otherwise(F.col("state") == "sent"))
    write_once(news.select("user_id", "cart_ts", _due(wait_us).alias("due_ts"), was_sent.alias("taken_back")), f"{out}/outbox/epoch={epoch_id}")


def _due(wait_us: int):
    return F.timestamp_micros(F.unix_micros("cart_ts") + wait_us)


def read_outbox(spark: SparkSession, out: str) -> DataFrame:
    """What was sent and taken back so far, with the micro-batch that did it."""
    return read_epochs(spark, f"{out}/outbox", OUTBOX_SCHEMA)


def abandoned_cart_reminders(spark: SparkSession, data_dir: str, work: str | None = None, wait="1 hour") -> DataFrame:
    """``user_id, cart_ts, due_ts`` of carts that no order or later cart followed within ``wait``.

    Reminders that are still due when the input ends are included. Call it again with the same
    ``work`` folder to go on with new actions.
    """
    base = work or work_dir(spark, "abandoned_cart_reminders")
    run_available(cart_reminders_writer(spark, data_dir, f"{base}/out", wait), f"{base}/checkpoint")
    standing = carts_table(spark, f"{base}/out", wait).read().where("state <> 'cancelled'")
    return standing.select("user_id", "cart_ts", _due(duration_ms(wait) * 1000).alias("due_ts"))
