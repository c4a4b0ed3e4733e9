"""Stream jobs whose result tables are up to date after every micro-batch.

Each job keeps its result, and what it needs to go on, as tables cut into parts
(:mod:`eventide.sources.parts`): a micro-batch reads and replaces only the parts that its
rows belong to. A micro-batch that runs again after a failure starts from the same earlier
versions and changes nothing that is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import duration_ms
from eventide.operators.ranking import top_n_per_window
from eventide.operators.windows import pane_counts, windows_from_panes
from eventide.session import work_dir
from eventide.sources.behavior import decode_behavior_lines, page_views
from eventide.sources.parts import PartedTable, seen_table, unseen
from eventide.sources.tables import read_stream_table
from eventide.sources.topic import MESSAGE_ID, decode_utf8
from eventide.streaming.runner import committed_attempts, read_epoch, read_epochs, run_available, write_once

HOUR_MS = 3_600_000
BEHAVIORS = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}
MESSAGE_KEYS = {"topic": "string", "partition": "int"}


def _since_epoch(ts: str, unit_ms: int) -> Column:
    return F.floor(F.unix_millis(ts) / unit_ms)


# --- messages of the topic, each once ------------------------------------------------------

def topic_decode_writer(spark: SparkSession, data_dir: str, out: str, max_files_per_trigger: int | None = None):
    """Each message as text, once, though the broker may deliver it again."""
    seen = seen_table(spark, f"{out}/seen", MESSAGE_KEYS)

    def write(batch: DataFrame, epoch_id: int) -> None:
        new = unseen(batch, seen, "offset", epoch_id, tuple(MESSAGE_KEYS))
        write_once(new.select("topic", "partition", "offset", "timestamp", decode_utf8(F.col("value")).alias("line")),
                   f"{out}/lines/epoch={epoch_id}")

    messages = read_stream_table(spark, data_dir, "topic_messages", max_files_per_trigger)
    return messages.writeStream.outputMode("append").foreachBatch(write)


def read_topic_lines(spark: SparkSession, out: str) -> DataFrame:
    schema = "topic string, partition int, offset bigint, timestamp timestamp, line string"
    return read_epochs(spark, f"{out}/lines", schema).drop("epoch")


def topic_decode(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Messages of the behaviour topic as text, one row per (topic, partition, offset)."""
    base = work or work_dir(spark, "topic_decode")
    run_available(topic_decode_writer(spark, data_dir, f"{base}/out"), f"{base}/checkpoint")
    return read_topic_lines(spark, f"{base}/out")


# --- hot items --------------------------------------------------------------------------------

def hot_items_table(spark: SparkSession, out: str) -> PartedTable:
    """The ranking of every window so far, in parts of an hour of window starts."""
    schema = "window_start timestamp, window_end timestamp, rank int, item_id string, views bigint"
    return PartedTable(spark, f"{out}/ranking", schema, _since_epoch("window_start", HOUR_MS))


def hot_items_writer(spark: SparkSession, data_dir: str, out: str, n: int = 3, max_files_per_trigger: int | None = None):
    """Rank the items of the windows that new page views fall in.

    Page views are counted per item and five minutes. Only the windows near the micro-batch's
    counts are put together and ranked again. Lines that can't be decoded go to ``bad_lines``.
    """
    seen = seen_table(spark, f"{out}/seen", MESSAGE_KEYS)
    panes = PartedTable(spark, f"{out}/panes", "item_id string, _pane bigint, _n bigint", F.floor(F.col("_pane") / HOUR_MS))
    ranking = hot_items_table(spark, out)

    def write(batch: DataFrame, epoch_id: int) -> None:
        new = unseen(batch, seen, "offset", epoch_id, tuple(MESSAGE_KEYS)).select(*MESSAGE_ID, decode_utf8(F.col("value")).alias("line")).persist()
        parsed, bad = decode_behavior_lines(new, keep=MESSAGE_ID)
        write_once(bad, f"{out}/bad_lines/epoch={epoch_id}")
        hours = panes.add_up(pane_counts(page_views(parsed), ["item_id"], "ts", "5 minutes"), epoch_id, ["item_id", "_pane"])
        starts = {h - back for h in hours for back in (0, 1)}  # a window lasts into the hour after its start
        if starts:
            near = panes.read({s + on for s in starts for on in (0, 1)}, before=epoch_id + 1)
            counts = windows_from_panes(near, ["item_id"], "1 hour", "5 minutes", "views")
            whole = counts.where(_since_epoch("window_start", HOUR_MS).isin(sorted(starts)))
            ranking.write(top_n_per_window(whole, "item_id", "views", n), epoch_id)
        new.unpersist()

    messages = read_stream_table(spark, data_dir, "topic_messages", max_files_per_trigger)
    return messages.writeStream.outputMode("append").foreachBatch(write)


def hot_items_from_topic(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Top 3 items per 1 h window sliding by 5 min, from the topic as a stream."""
    base = work or work_dir(spark, "hot_items_from_topic")
    run_available(hot_items_writer(spark, data_dir, f"{base}/out"), f"{base}/checkpoint")
    return hot_items_table(spark, f"{base}/out").read()


# --- visitors and the items' scoreboard ---------------------------------------------------------

def visitors_table(spark: SparkSession, out: str) -> PartedTable:
    """Distinct visitors of every hour so far, in parts of a day."""
    return PartedTable(spark, f"{out}/hours", "window_start timestamp, visitors bigint", _since_epoch("window_start", 24 * HOUR_MS))


def unique_visitors_writer(spark: SparkSession, data_dir: str, out: str, max_files_per_trigger: int | None = None):
    """Add the users that an hour has not seen yet to its visitors.

    Who visited in which hour is stored in parts of an hour, so a micro-batch reads back only
    the hours of its own rows, and an old hour costs nothing but its place on disk.
    """
    visits = PartedTable(spark, f"{out}/visits", "window_start timestamp, user_id string", _since_epoch("window_start", HOUR_MS), appends=True)
    hours = visitors_table(spark, out)

    def write(batch: DataFrame, epoch_id: int) -> None:
        parsed, bad = decode_behavior_lines(batch, keep=["line_no"])
        write_once(bad, f"{out}/bad_lines/epoch={epoch_id}")
        new = visits.add_new(page_views(parsed).select(F.window("ts", "1 hour").start.alias("window_start"), "user_id"), epoch_id)
        hours.add_up(new.groupBy("window_start").agg(F.count("*").alias("visitors")), epoch_id, ["window_start"])

    lines = read_stream_table(spark, data_dir, "behavior_log", max_files_per_trigger)
    return lines.writeStream.outputMode("append").foreachBatch(write)


def hourly_unique_visitors_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Exact distinct page-viewing users per hour, maintained as a stream."""
    base = work or work_dir(spark, "hourly_unique_visitors_stream")
    run_available(unique_visitors_writer(spark, data_dir, f"{base}/out"), f"{base}/checkpoint")
    return visitors_table(spark, f"{base}/out").read().select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "visitors")


def scoreboard_table(spark: SparkSession, out: str) -> PartedTable:
    """Each item's figures per day, in parts of a day."""
    counts = ", ".join(f"{name} bigint" for name in (*BEHAVIORS, "visitors"))
    return PartedTable(spark, f"{out}/board", f"day_start timestamp, item_id string, {counts}", _since_epoch("day_start", 24 * HOUR_MS))


def scoreboard_writer(spark: SparkSession, data_dir: str, out: str, max_files_per_trigger: int | None = None):
    """Merge each delivery of the behaviour file into the scoreboard.

    A ledger holds a bit for every line number that was counted, so a delivery that arrives
    again, whole or cut otherwise, changes nothing. Late lines change earlier days.
    """
    ledger = seen_table(spark, f"{out}/ledger", {})
    users = PartedTable(spark, f"{out}/users", "day_start timestamp, item_id string, user_id string",
                        _since_epoch("day_start", 24 * HOUR_MS), appends=True)
    board = scoreboard_table(spark, out)
    ids = ["day_start", "item_id"]

    def write(batch: DataFrame, epoch_id: int) -> None:
        new = unseen(batch, ledger, "line_no", epoch_id).persist()
        parsed, bad = decode_behavior_lines(new, keep=["line_no"])
        write_once(bad, f"{out}/bad_lines/epoch={epoch_id}")
        day = F.timestamp_millis(_since_epoch("ts", 24 * HOUR_MS) * 24 * HOUR_MS)
        rows = parsed.where(F.col("behavior").isin(*BEHAVIORS.values())).select(day.alias("day_start"), "item_id", "user_id", "behavior")
        counts = rows.groupBy(*ids).agg(*(F.count_if(F.col("behavior") == value).alias(name) for name, value in BEHAVIORS.items()),
                                        F.lit(0).cast("bigint").alias("visitors"))
        visitors = users.add_new(rows.select(*ids, "user_id"), epoch_id).groupBy(*ids).agg(
            *(F.lit(0).cast("bigint").alias(name) for name in BEHAVIORS), F.count("*").alias("visitors"))
        board.add_up(counts.unionByName(visitors), epoch_id, ids)
        new.unpersist()

    lines = read_stream_table(spark, data_dir, "behavior_log", max_files_per_trigger)
    return lines.writeStream.outputMode("append").foreachBatch(write)


def item_day_scoreboard(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each item's daily views, carts, favourites, purchases and visitors.

    Call it again with the same ``work`` folder to merge what has arrived since.
    """
    base = work or work_dir(spark, "item_day_scoreboard")
    run_available(scoreboard_writer(spark, data_dir, f"{base}/out"), f"{base}/checkpoint")
    return scoreboard_table(spark, f"{base}/out").read()


# --- order / payment reconciliation ---------------------------------------------------------------

OPEN_SCHEMA = "order_id string, order_ts timestamp, pay_ts timestamp"
STATUS_SCHEMA = "order_id string, status string, order_ts timestamp, pay_ts timestamp"


def _with_status(rows: DataFrame, statuses: Column) -> DataFrame:
    """A row per status, without the time of the missing side."""
    return rows.withColumn("status", F.explode(statuses)).select(
        "order_id", "status", F.when(F.col("status") != "order_missing", F.col("order_ts")).alias("order_ts"),
        F.when(F.col("status") != "payment_missing", F.col("pay_ts")).alias("pay_ts"))


def _missing() -> Column:
    return F.array_compact(F.array(F.when(F.col("order_ts").isNotNull(), F.lit("payment_missing")),
                                   F.when(F.col("pay_ts").isNotNull(), F.lit("order_missing"))))


def reconcile_writer(spark: SparkSession, data_dir: str, out: str, tolerance="5 seconds", max_files_per_trigger: int | None = None):
    """Write each order id's status as soon as it is known.

    A match is written at once, an unmatched side when the slower feed's latest time has
    passed its deadline. Until then the order waits in a table that is as large as what is
    open, and that each micro-batch writes anew. A late row that changes an earlier status
    writes the order again; the latest micro-batch counts.
    """
    tol = duration_ms(tolerance)
    o = read_stream_table(spark, data_dir, "order_events", max_files_per_trigger).select("order_id", F.col("ts").alias("o"), F.lit(None).cast("timestamp").alias("p"))
    p = read_stream_table(spark, data_dir, "pay_events", max_files_per_trigger).select("order_id", F.lit(None).cast("timestamp").alias("o"), F.col("ts").alias("p"))
    state = o.unionByName(p).groupBy("order_id").agg(F.min("o").alias("order_ts"), F.min("p").alias("pay_ts"), F.max("o").alias("last_o"), F.max("p").alias("last_p"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        write_once(batch.agg(F.max(F.unix_millis("last_o")).alias("o"), F.max(F.unix_millis("last_p")).alias("p")), f"{out}/clock/epoch={epoch_id}")
        seen = read_epochs(spark, f"{out}/clock", "o bigint, p bigint").where(F.col("epoch") <= epoch_id).agg(F.max("o"), F.max("p")).first()
        clock = None if None in seen else min(seen)
        waiting = read_open_orders(spark, out, epoch_id)
        rows = batch.select("order_id", "order_ts", "pay_ts").unionByName(waiting.join(batch, "order_id", "left_anti"))
        o_ms, p_ms = F.unix_millis("order_ts"), F.unix_millis("pay_ts")
        matched = F.coalesce(F.abs(o_ms - p_ms) <= tol, F.lit(False))
        due = F.coalesce(F.least(o_ms, p_ms) + tol < F.lit(clock).cast("bigint"), F.lit(False))
        write_once(_with_status(rows.where(matched | due), F.when(matched, F.array(F.lit("matched"))).otherwise(_missing())), f"{out}/statuses/epoch={epoch_id}")
        write_once(rows.where(~matched & ~due), f"{out}/open/epoch={epoch_id}")
        batch.unpersist()

    return state.writeStream.outputMode("update").foreachBatch(write)


def read_open_orders(spark: SparkSession, out: str, before: int = 1 << 31) -> DataFrame:
    """The orders that wait for their other side after the last micro-batch before ``before``."""
    done = [int(a.rpartition("/epoch=")[2].partition("/")[0]) for a in committed_attempts(spark, f"{out}/open/epoch=*")]
    last = max((n for n in done if n < before), default=None)
    return spark.createDataFrame([], OPEN_SCHEMA) if last is None else read_epoch(spark, f"{out}/open", last, OPEN_SCHEMA)


def read_reconciliation(spark: SparkSession, out: str, finished: bool = True) -> DataFrame:
    """The current statuses; with ``finished``, the end of input has also passed all deadlines."""
    statuses, waiting = read_epochs(spark, f"{out}/statuses", STATUS_SCHEMA), read_open_orders(spark, out)
    latest = statuses.groupBy("order_id").agg(F.max("epoch").alias("epoch"))
    current = statuses.join(latest, ["order_id", "epoch"]).drop("epoch").join(waiting, "order_id", "left_anti")
    return current.unionByName(_with_status(waiting, _missing())) if finished else current


def order_payment_reconcile_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Orders and payments reconciled as two streams; the final statuses after all input."""
    base = work or work_dir(spark, "order_payment_reconcile_stream")
    run_available(reconcile_writer(spark, data_dir, f"{base}/out"), f"{base}/checkpoint")
    return read_reconciliation(spark, f"{base}/out")
