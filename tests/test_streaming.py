"""Streams give the batch results, also when stopped and restarted from their checkpoint.

Each restart test copies a table into a fresh folder as several part files split
by arrival number, runs the stream on the first part, adds the rest and runs it
again from the same checkpoint.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.operators.joins import reconcile
from eventide.plans import behavior, keyed_lines, readings, text
from eventide.sources.tables import read_table
from eventide.streaming import jobs, keyed, results
from eventide.streaming.runner import run_available


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _split_table(src_dir: str, dst_dir: str, table: str, order: str, parts: int) -> list[str]:
    """Write ``table`` as ``parts`` files by ``order`` ranges; return them (not yet in place)."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by(order)
    n = t.num_rows
    staged = []
    stage = tempfile.mkdtemp(prefix="eventide-stage-")
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(stage, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + i,) * 2)  # streams read older files first
        staged.append(path)
    os.makedirs(os.path.join(dst_dir, f"{table}.parquet"), exist_ok=True)
    return staged


def _land(staged: str, dst_dir: str, table: str) -> None:
    os.link(staged, os.path.join(dst_dir, f"{table}.parquet", os.path.basename(staged)))


@pytest.fixture()
def fresh_dirs():
    return tempfile.mkdtemp(prefix="eventide-data-"), tempfile.mkdtemp(prefix="eventide-work-")


def test_word_count_stream_restarts(spark, sf001, fresh_dirs):
    data, work = fresh_dirs
    staged = _split_table(sf001, data, "text_lines", "line_id", 3)
    _land(staged[0], data, "text_lines")
    run_available(jobs.word_count_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    for p in staged[1:]:
        _land(p, data, "text_lines")
    run_available(jobs.word_count_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    _same(jobs.read_word_counts(spark, f"{work}/sink"), text.word_count(spark, sf001))


def test_rising_alert_stream_restarts(spark, sf001, fresh_dirs):
    data, work = fresh_dirs
    staged = _split_table(sf001, data, "int_readings", "seq", 3)
    _land(staged[0], data, "int_readings")
    run_available(keyed.rising_alert_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    for p in staged[1:]:
        _land(p, data, "int_readings")
    run_available(keyed.rising_alert_writer(spark, data, f"{work}/sink", max_files_per_trigger=1), f"{work}/ck")
    _same(keyed.read_rising_alerts(spark, f"{work}/sink"), readings.rising_alert(spark, sf001))


def test_throttled_mean_stream_restarts(spark, sf001, fresh_dirs):
    data, work = fresh_dirs
    staged = _split_table(sf001, data, "int_readings", "seq", 2)
    _land(staged[0], data, "int_readings")
    run_available(keyed.throttled_mean_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    _land(staged[1], data, "int_readings")
    run_available(keyed.throttled_mean_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    got = keyed.read_throttled_means(spark, f"{work}/sink")
    want = readings.throttled_mean(spark, sf001)
    cols = ["key", "report_no", "report_ts", F.round("mean_value", 9).alias("m")]
    _same(got.select(*cols), want.select(*cols))


def test_unique_visitors_stream_restarts(spark, sf001, fresh_dirs):
    data, work = fresh_dirs
    staged = _split_table(sf001, data, "behavior_log", "line_no", 2)
    _land(staged[0], data, "behavior_log")
    run_available(results.unique_visitors_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    _land(staged[1], data, "behavior_log")
    run_available(results.unique_visitors_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    _same(results.visitors_table(spark, f"{work}/sink").read(), behavior.hourly_unique_visitors(spark, sf001).drop("window_end"))


def test_reconcile_stream_restarts(spark, sf001, fresh_dirs):
    data, work = fresh_dirs
    o_parts = _split_table(sf001, data, "order_events", "seq", 2)
    p_parts = _split_table(sf001, data, "pay_events", "seq", 2)
    _land(o_parts[0], data, "order_events")
    _land(p_parts[0], data, "pay_events")
    run_available(results.reconcile_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    partial = results.read_reconciliation(spark, f"{work}/sink", finished=False)
    # Before the end of input, only matches and passed deadlines are reported.
    assert partial.where(F.col("status") == "matched").count() > 0
    _land(o_parts[1], data, "order_events")
    _land(p_parts[1], data, "pay_events")
    run_available(results.reconcile_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    want = reconcile(read_table(spark, sf001, "order_events"), read_table(spark, sf001, "pay_events"),
                     tolerance="5 seconds")
    _same(results.read_reconciliation(spark, f"{work}/sink"), want)


def test_topic_decode_restarts_once_per_message(spark, sf001, fresh_dirs):
    data, work = fresh_dirs
    staged = _split_table(sf001, data, "topic_messages", "timestamp", 2)
    _land(staged[0], data, "topic_messages")
    run_available(results.topic_decode_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    _land(staged[1], data, "topic_messages")
    run_available(results.topic_decode_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    got = results.read_topic_lines(spark, f"{work}/sink")
    msgs = read_table(spark, sf001, "topic_messages")
    assert got.count() == msgs.select("topic", "partition", "offset").distinct().count()
    assert got.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0


def test_hot_items_from_topic_restarts(spark, sf001, fresh_dirs):
    data, work = fresh_dirs
    staged = _split_table(sf001, data, "topic_messages", "timestamp", 2)
    _land(staged[0], data, "topic_messages")
    run_available(results.hot_items_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    _land(staged[1], data, "topic_messages")
    run_available(results.hot_items_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    got = results.hot_items_table(spark, f"{work}/sink").read()
    # The same ranking computed in batch from the distinct messages.
    from eventide.operators.ranking import top_n_per_window
    from eventide.operators.windows import sliding_counts
    from eventide.sources.behavior import page_views, parse_behavior
    from eventide.sources.topic import decode_messages

    lines = decode_messages(read_table(spark, sf001, "topic_messages"))
    views = page_views(parse_behavior(lines, keep=["offset"]))
    want = top_n_per_window(sliding_counts(views, ["item_id"], "ts", "1 hour", "5 minutes", "views"),
                            "item_id", "views", 3)
    _same(got, want)


def test_parse_key_time_lines_stream_equals_batch(spark, sf001):
    got = jobs.parse_key_time_lines(spark, sf001)
    _same(got, keyed_lines.key_time_rows(spark, sf001))


def test_keyed_window_count_stream_counts_are_bounded_by_batch(spark, sf001):
    got = jobs.keyed_window_count_stream(spark, sf001)
    full = keyed_lines.keyed_tumbling_count(spark, sf001)
    joined = got.alias("g").join(full.alias("f"), ["key", "window_start"])
    assert joined.count() == got.count()
    assert joined.where(F.col("g.cnt") > F.col("f.cnt")).count() == 0


def test_one_to_one_stream_equals_batch(spark, sf001):
    from eventide.plans import orders

    _same(keyed.order_payment_reconcile_one_to_one_stream(spark, sf001),
          orders.order_payment_reconcile_one_to_one(spark, sf001))


def test_one_to_one_stream_restarts_on_time_ordered_parts(spark, sf001, fresh_dirs):
    from eventide.plans import orders

    data, work = fresh_dirs
    o_parts = _split_table(sf001, data, "order_events", "ts", 2)
    p_parts = _split_table(sf001, data, "pay_events", "ts", 2)
    # Split both feeds at the same instant so each run sees a time range of both.
    import pyarrow.parquet as pq

    cut = pq.read_table(o_parts[1]).column("ts")[0]
    o_all = pq.read_table(os.path.join(sf001, "order_events.parquet"))
    p_all = pq.read_table(os.path.join(sf001, "pay_events.parquet"))
    import pyarrow.compute as pc

    stage = tempfile.mkdtemp(prefix="eventide-stage-")
    for name, t in [("order_events", o_all), ("pay_events", p_all)]:
        early = t.filter(pc.less(t.column("ts"), cut))
        late = t.filter(pc.greater_equal(t.column("ts"), cut))
        pq.write_table(early, os.path.join(stage, f"{name}-0.parquet"))
        pq.write_table(late, os.path.join(stage, f"{name}-1.parquet"))
    for name in ["order_events", "pay_events"]:
        _land(os.path.join(stage, f"{name}-0.parquet"), data, name)
    run_available(keyed.one_to_one_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    for name in ["order_events", "pay_events"]:
        _land(os.path.join(stage, f"{name}-1.parquet"), data, name)
    run_available(keyed.one_to_one_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    _same(keyed.read_one_to_one(spark, f"{work}/sink"), orders.order_payment_reconcile_one_to_one(spark, sf001))


def test_running_word_count_stream_restarts(spark, sf001, fresh_dirs):
    data, work = fresh_dirs
    staged = _split_table(sf001, data, "text_lines", "line_id", 3)
    _land(staged[0], data, "text_lines")
    run_available(keyed.running_word_count_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    for p in staged[1:]:
        _land(p, data, "text_lines")
    run_available(keyed.running_word_count_writer(spark, data, f"{work}/sink", max_files_per_trigger=1),
                  f"{work}/ck")
    got = spark.read.parquet(f"{work}/sink").drop("attempt").select("line_id", "pos", "word", "running_count")
    _same(got, text.running_word_count(spark, sf001))


def test_late_rows_stream_uses_the_watermark_of_earlier_batches(spark, sf001, fresh_dirs):
    data, work = fresh_dirs
    staged = _split_table(sf001, data, "keyed_lines", "seq", 3)
    _land(staged[0], data, "keyed_lines")
    run_available(jobs.late_rows_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    for p in staged[1:]:
        _land(p, data, "keyed_lines")
    run_available(jobs.late_rows_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    schema = "seq bigint, key string, ts timestamp, watermark timestamp, is_late boolean"
    main = spark.read.schema(schema + ", epoch int").parquet(f"{work}/sink/main").drop("attempt")
    late = spark.read.schema(schema + ", epoch int").parquet(f"{work}/sink/late").drop("attempt")
    rows = main.unionByName(late)
    assert rows.count() == keyed_lines.key_time_rows(spark, sf001).count()
    # Every epoch's watermark is the latest time of the earlier epochs minus 1 ms.
    per_epoch = {r.epoch: r.mx for r in rows.groupBy("epoch").agg(F.max(F.unix_millis("ts")).alias("mx")).collect()}
    for r in rows.groupBy("epoch").agg(F.max(F.unix_millis("watermark")).alias("wm")).collect():
        earlier = [m for e, m in per_epoch.items() if e < r.epoch]
        assert r.wm == (max(earlier) - 1 if earlier else None)
    assert late.where(~F.col("is_late")).count() == 0
    assert main.where(F.col("is_late")).count() == 0


def test_order_followups_stream_equals_batch(spark, sf001):
    from eventide.plans import orders

    _same(jobs.order_followups_stream(spark, sf001), orders.order_followups(spark, sf001))


def test_running_aggregates_stream_restarts(spark, sf001, fresh_dirs):
    data, work = fresh_dirs
    staged = _split_table(sf001, data, "int_readings", "seq", 3)
    _land(staged[0], data, "int_readings")
    run_available(keyed.running_aggregates_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    for p in staged[1:]:
        _land(p, data, "int_readings")
    run_available(keyed.running_aggregates_writer(spark, data, f"{work}/sink", max_files_per_trigger=1),
                  f"{work}/ck")
    got = spark.read.parquet(f"{work}/sink").drop("attempt").drop("epoch")
    _same(got, readings.running_aggregates(spark, sf001))


def test_running_mean_stream_per_batch(spark, sf001, fresh_dirs):
    data, work = fresh_dirs
    staged = _split_table(sf001, data, "int_readings", "seq", 3)
    for p in staged:
        _land(p, data, "int_readings")
    run_available(keyed.running_mean_writer(spark, data, f"{work}/sink", max_files_per_trigger=1), f"{work}/ck")
    got = spark.read.parquet(f"{work}/sink").drop("attempt").orderBy("epoch").collect()
    assert len(got) == 3
    per_row = {r.seq: r.running_mean for r in readings.running_mean(spark, sf001).collect()}
    for r in got:
        assert abs(r.running_mean - per_row[r.last_seq]) < 1e-9


def test_one_to_one_table_stream_restarts_in_many_batches(spark, sf001, fresh_dirs):
    from eventide.plans import orders

    data, work = fresh_dirs
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    # Cut both feeds at the same instants, so every micro-batch covers one time range of both.
    o_all = pq.read_table(os.path.join(sf001, "order_events.parquet"))
    p_all = pq.read_table(os.path.join(sf001, "pay_events.parquet"))
    ts = sorted(o_all.column("ts").to_pylist())
    cuts = [ts[len(ts) // 3], ts[2 * len(ts) // 3]]
    stage = tempfile.mkdtemp(prefix="eventide-stage-")
    for name, t in [("order_events", o_all), ("pay_events", p_all)]:
        os.makedirs(os.path.join(data, f"{name}.parquet"))
        bounds = [None, *cuts, None]
        for i in range(3):
            part = t
            if bounds[i] is not None:
                part = part.filter(pc.greater_equal(part.column("ts"), bounds[i]))
            if bounds[i + 1] is not None:
                part = part.filter(pc.less(part.column("ts"), bounds[i + 1]))
            pq.write_table(part, os.path.join(stage, f"{name}-{i}.parquet"))
    for i in range(3):
        for name in ["order_events", "pay_events"]:
            _land(os.path.join(stage, f"{name}-{i}.parquet"), data, name)
        run_available(jobs.one_to_one_table_writer(spark, data, f"{work}/sink"), f"{work}/ck")
    _same(jobs.read_one_to_one_table(spark, f"{work}/sink"), orders.order_payment_reconcile_one_to_one(spark, sf001))


@pytest.mark.parametrize("secs", [
    [1, 2, 10, 1, 15, 1, 3, 21],
    [3599, 3601, 3607, 3598, 7300, 7302, 7299, 20000, 19996, 3],  # over several hours
])
def test_allowed_lateness_stream_one_row_per_batch_equals_batch(spark, fresh_dirs, secs):
    import datetime as dt

    import pyarrow as pa

    from eventide.operators import lateness

    data, work = fresh_dirs
    table_dir = os.path.join(data, "keyed_lines.parquet")
    os.makedirs(table_dir)
    for i, s in enumerate(secs):
        pq.write_table(pa.table({"seq": pa.array([i], pa.int64()), "line": [f"k {s}"]}),
                       os.path.join(table_dir, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(table_dir, f"part-{i:03d}.parquet"), (1_700_000_000 + i,) * 2)  # streams read older files first
    run_available(jobs.allowed_lateness_writer(spark, data, f"{work}/sink", grace="5 seconds", delay="5 seconds",
                                               max_files_per_trigger=1), f"{work}/ck")
    got = spark.read.parquet(f"{work}/sink/emissions").drop("attempt").drop("epoch")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(i, "k", epoch + dt.timedelta(seconds=s)) for i, s in enumerate(secs)],
                                 "seq bigint, key string, ts timestamp")
    wm = lateness.with_watermark_column(rows, "seq", "ts", delay="5 seconds")
    classified = lateness.classify_lateness(lateness.with_window(wm, "ts", "5 seconds"), grace="5 seconds")
    want = lateness.allowed_lateness_emissions(classified, "key", "seq")
    # With one row per micro-batch the stream's watermark is the batch form's per-row watermark,
    # so every emission of a window the watermark has passed, or of a row in grace, agrees.
    assert got.exceptAll(want).count() == 0
    closed = want.join(got.select("key", "window_start").distinct(), ["key", "window_start"])
    assert closed.exceptAll(got).count() == 0


def test_allowed_lateness_stream_single_batch_fires_at_end(spark, sf001):
    from pyspark.sql import functions as F

    got = jobs.allowed_lateness_stream(spark, sf001)
    # One micro-batch: no watermark yet, every row on time, each window fires once at the end.
    assert got.where(F.col("emit_no") != 1).count() == 0
    _same(got.drop("emit_no", "is_first"), keyed_lines.keyed_tumbling_count(spark, sf001))
