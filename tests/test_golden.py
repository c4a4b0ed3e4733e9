"""Small hand-made cases with known answers, including empty input, nulls and ties."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.text import split_fields
from eventide.operators import joins, lateness, running
from eventide.operators.aggregates import global_mean, mean_rows_per_distinct, word_count
from eventide.operators.ranking import top_n_per_window
from eventide.operators.timers import delayed_followups
from eventide.operators.transforms import conditional_fanout, redistribute, tokenize, union_all
from eventide.operators.windows import sliding_counts, tumbling_counts, tumbling_distinct

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def ms(n: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=n)


def test_split_fields_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), (None,)], "s string")
    got = [r[0] for r in df.select(split_fields("s", " ")).collect()]
    assert got == [["", "a", "", "b"], [""], [], None]


def test_word_count_and_running_count(spark):
    lines = spark.createDataFrame([(1, "hello world"), (2, "hello world")], "line_id bigint, line string")
    assert sorted(word_count(lines).collect()) == [("hello", 2), ("world", 2)]
    toks = tokenize(lines, "line", "line_id", token="word")
    got = running.running_token_count(toks, "word", ["line_id", "pos"]).orderBy("line_id", "pos")
    assert [r["running_count"] for r in got.collect()] == [1, 1, 2, 2]


def test_fanout_by_value(spark):
    df = spark.createDataFrame([("white",), ("black",), ("gray",)], "color string")
    got = conditional_fanout(df, "color", {"white": 1, "black": 3}).groupBy("color").count()
    assert sorted(got.collect()) == [("black", 3), ("white", 1)]
    got2 = conditional_fanout(df, "color", {"white": 1, "black": 2})
    assert got2.count() == 3


def test_redistribute_keeps_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 5)], "x int")
    out = redistribute(df, 2)
    assert out.rdd.getNumPartitions() == 2
    assert sorted(r.x for r in out.collect()) == [1, 2, 3, 4]
    by_key = redistribute(df, 2, "x")
    assert sorted(r.x for r in by_key.collect()) == [1, 2, 3, 4]


def test_running_sum_and_max(spark):
    df = spark.createDataFrame([(0, 1, 2), (1, 1, 3), (2, 2, 6)], "seq bigint, key int, value int")
    got = running.running_stats(df, "key", "seq", "value").orderBy("seq").collect()
    assert [(r.running_sum, r.running_max) for r in got] == [(2, 2), (5, 3), (6, 6)]


def test_union_keeps_duplicates(spark):
    feeds = [spark.createDataFrame([(a,), (b,)], "x int") for a, b in [(1, 2), (3, 4), (5, 6)]]
    assert sorted(r.x for r in union_all(*feeds, feeds[0]).collect()) == [1, 1, 2, 2, 3, 4, 5, 6]


def _timed(spark, pairs):
    return spark.createDataFrame([(i, "k", ms(t)) for i, t in enumerate(pairs)], "seq bigint, key string, ts timestamp")


def test_watermark_and_late_rows(spark):
    got = lateness.flag_late(lateness.with_watermark_column(_timed(spark, [1000, 2000, 1000]), "seq", "ts"))
    rows = got.orderBy("seq").select(F.unix_millis("watermark").alias("wm"), "is_late").collect()
    assert [(r.wm, r.is_late) for r in rows] == [(None, False), (999, False), (1999, True)]
    got = lateness.flag_late(lateness.with_watermark_column(_timed(spark, [2000, 1999, 1998]), "seq", "ts"))
    assert [r.is_late for r in got.orderBy("seq").collect()] == [False, False, True]


def test_window_closed_by_scripted_watermark(spark):
    rows = [(0, 1000, None), (1, 2000, 999), (2, 4000, 1999), (3, 3000, 4999)]
    df = spark.createDataFrame([(s, "k", ms(t), None if w is None else ms(w)) for s, t, w in rows],
                               "seq bigint, key string, ts timestamp, watermark timestamp")
    classified = lateness.classify_lateness(lateness.with_window(df, "ts", "5 seconds"))
    counts = lateness.window_counts_after_close(classified, "key").collect()
    assert [(r.cnt) for r in counts] == [3]
    assert [r.seq for r in classified.where(F.col("lateness") != "on_time").collect()] == [3]


def test_allowed_lateness_first_and_revised(spark):
    df = _timed(spark, [1000, 2000, 10000, 1000, 15000, 1000])
    rows = lateness.with_watermark_column(df, "seq", "ts", delay="5 seconds")
    classified = lateness.classify_lateness(lateness.with_window(rows, "ts", "5 seconds"), grace="5 seconds")
    got = lateness.allowed_lateness_emissions(classified, "key", "seq").select(
        F.unix_millis("window_start").alias("s"), "emit_no", "cnt", "is_first").orderBy("s", "emit_no")
    assert [tuple(r) for r in got.collect()] == [
        (0, 1, 2, True), (0, 2, 3, False), (10000, 1, 1, True), (15000, 1, 1, True)]
    assert [r.seq for r in classified.where(F.col("lateness") == "too_late").collect()] == [5]


def test_tumbling_window_edges(spark):
    got = tumbling_counts(_timed(spark, [4999, 5000]), ["key"], "ts", "5 seconds", "cnt")
    assert sorted((int(r.window_start.timestamp() * 1000), r.cnt) for r in got.collect()) == [(0, 1), (5000, 1)]


def test_sliding_counts_place_a_row_in_every_window(spark):
    got = sliding_counts(_timed(spark, [3_600_000]), ["key"], "ts", "1 hour", "5 minutes", "n")
    assert got.count() == 12 and got.agg(F.sum("n")).first()[0] == 12


def test_top_n_ties_and_short_windows(spark):
    rows = [(0, "a", 2), (0, "b", 2), (0, "c", 5), (0, "d", 1), (1, "a", 7)]
    df = spark.createDataFrame([(ms(w), ms(w + 1), k, n) for w, k, n in rows],
                               "window_start timestamp, window_end timestamp, item string, n bigint")
    got = top_n_per_window(df, "item", "n", 3).orderBy("window_start", "rank")
    assert [(r.rank, r.item) for r in got.collect()] == [(1, "c"), (2, "a"), (3, "b"), (1, "a")]


def test_unique_visitors_ignores_repeats(spark):
    df = spark.createDataFrame([("u1", "pv"), ("u1", "pv"), ("u2", "pv"), ("u3", "buy")], "u string, b string")
    df = df.withColumn("ts", F.lit(ms(0)))
    got = tumbling_distinct(df.where("b = 'pv'"), "ts", "1 hour", "u", "visitors").collect()
    assert [r.visitors for r in got] == [2]


def test_global_and_running_means(spark):
    df = spark.createDataFrame([(0, 2), (1, 4), (2, 6), (3, None)], "seq bigint, value int")
    assert [tuple(r) for r in global_mean(df, "value").collect()] == [(3, 12, 4.0)]
    got = running.running_mean(df, "seq", "value").orderBy("seq")
    assert [r.running_mean for r in got.collect()] == [2.0, 3.0, 4.0]
    assert global_mean(df.where("false"), "value").collect()[0].mean_value is None


def test_mean_per_user(spark):
    df = spark.createDataFrame([(0, "a"), (1, "a"), (2, "b")], "seq bigint, user string")
    assert [tuple(r) for r in mean_rows_per_distinct(df, "user").collect()] == [(3, 2, 1.5)]
    got = running.running_rows_per_distinct(df, "user", "seq").orderBy("seq")
    assert [r.running_mean for r in got.collect()] == [1.0, 2.0, 1.5]
    empty = mean_rows_per_distinct(df.where("false"), "user").collect()[0]
    assert (empty.clicks, empty.users, empty.mean_per_user) == (0, 0, None)


def test_equi_join_pairs(spark):
    a = spark.createDataFrame([("a", 1), ("b", 2), ("a", 2)], "k string, x int")
    b = spark.createDataFrame([("a", "a"), ("b", "b"), ("a", "aaa")], "k string, y string")
    got = joins.equi_join(a, b, "k").groupBy("k").count()
    assert sorted(got.collect()) == [("a", 4), ("b", 1)]


def test_interval_join_bounds_and_symmetry(spark):
    orders = spark.createDataFrame([("u", ms(20 * 60_000))], "user string, order_ts timestamp")
    views = spark.createDataFrame([("u", ms(m * 60_000)) for m in (5, 10, 12, 22)], "user string, view_ts timestamp")
    fwd = joins.interval_join(orders, views, "user", "order_ts", "view_ts", "-10 minutes", "5 minutes")
    assert sorted(int(r.view_ts.timestamp() // 60) for r in fwd.collect()) == [10, 12, 22]
    back = joins.interval_join(views, orders, "user", "view_ts", "order_ts", "-5 minutes", "10 minutes")
    assert sorted(int(r.view_ts.timestamp() // 60) for r in back.collect()) == [10, 12, 22]


def test_window_join_pairs(spark):
    a = spark.createDataFrame([("a", ms(1)), ("b", ms(1))], "k string, ta timestamp")
    b = spark.createDataFrame([("a", ms(2)), ("b", ms(2)), ("b", ms(3)), ("b", ms(5000))], "k string, tb timestamp")
    got = joins.window_join(a, b, "k", "ta", "tb", "5 seconds")
    assert sorted((r.k, int(r.tb.timestamp() * 1000)) for r in got.collect()) == [("a", 2), ("b", 2), ("b", 3)]


def _events(spark, rows):
    return spark.createDataFrame([(i, k, ms(t)) for i, (k, t) in enumerate(rows)], "seq bigint, order_id string, ts timestamp")


def test_reconcile_with_and_without_tolerance(spark):
    orders = _events(spark, [("1", 1000), ("2", 2000)])
    pays = _events(spark, [("1", 30000), ("3", 4000)])
    loose = sorted((r.order_id, r.status) for r in joins.reconcile(orders, pays).collect())
    assert loose == [("1", "matched"), ("2", "payment_missing"), ("3", "order_missing")]
    strict = sorted((r.order_id, r.status) for r in joins.reconcile(orders, pays, tolerance="5 seconds").collect())
    assert strict == [("1", "order_missing"), ("1", "payment_missing"), ("2", "payment_missing"),
                      ("3", "order_missing")]


def test_reconcile_one_to_one(spark):
    orders = _events(spark, [("1", 1000), ("2", 3000)])
    pays = _events(spark, [("1", 4000), ("2", 9000)])
    got = sorted((r.order_id, r.status, r.first_side) for r in joins.reconcile_one_to_one(orders, pays).collect())
    assert got == [("1", "matched", "order"), ("2", "order_missing", None), ("2", "payment_missing", None)]


def test_reconcile_one_to_one_repeats_and_replacement(spark):
    # Orders at 0, 1 and 10 s and payments at 2 and 11 s: the 1 s order replaces the
    # 0 s one, which stays unmatched; each later order meets the next payment.
    orders = _events(spark, [("x", 0), ("x", 1000), ("x", 10000)])
    pays = _events(spark, [("x", 2000), ("x", 11000)])
    got = joins.reconcile_one_to_one(orders, pays).orderBy("order_seq").collect()
    assert [(r.status, r.order_seq, r.pay_seq) for r in got] == [
        ("payment_missing", 0, None), ("matched", 1, 0), ("matched", 2, 1)]


def test_reconcile_one_to_one_keeps_ids_without_value_and_rows_that_come_twice(spark):
    orders = _events(spark, [(None, 0), (None, 3000), ("", 0), ("x", 1000)])
    pays = _events(spark, [(None, 1000), (None, 4000), ("x", 2000), ("x", 3000)])
    pairs = joins.reconcile_one_to_one(orders.union(orders.where("order_id = 'x'")), pays)
    got = [(r.order_id, r.status, r.first_side, r.order_seq, r.pay_seq) for r in pairs.collect()]
    assert sorted(got, key=repr) == sorted([
        (None, "matched", "order", 0, 0), (None, "matched", "order", 1, 1), ("", "payment_missing", None, 2, None),
        ("x", "payment_missing", None, 3, None), ("x", "matched", "order", 3, 2), ("x", "order_missing", None, None, 3)], key=repr)
    # Only the running values join, once for the pairs and twice for what the runs are found from.
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 3


def test_followups_one_per_key_and_due_time(spark):
    df = spark.createDataFrame([("a", ms(0)), ("a", ms(0)), ("a", ms(1)), ("b", ms(0))], "k string, ts timestamp")
    got = sorted((r.k, int(r.due_ts.timestamp() * 1000)) for r in delayed_followups(df, "k", "ts", "5 seconds").collect())
    assert got == [("a", 5000), ("a", 5001), ("b", 5000)]


def test_text_lines_round_trip(spark, sf001):
    import os
    import tempfile

    from eventide.plans.behavior import behavior_rows
    from eventide.sources.behavior import parse_behavior
    from eventide.sources.tables import read_table
    from eventide.sources.text_files import read_lines, write_lines

    lines = read_table(spark, sf001, "behavior_log").where(~F.col("line").contains("\n") & ~F.col("line").contains("\r"))
    path = os.path.join(tempfile.mkdtemp(prefix="eventide-text-"), "lines")
    write_lines(lines, "line", path)
    back = parse_behavior(read_lines(spark, path), keep=[])
    want = behavior_rows(spark, sf001).join(lines.select("line_no"), "line_no").drop("line_no")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_event_time_sets_a_watermark(spark):
    df = spark.createDataFrame([(dt.datetime(1970, 1, 1, 0, 0, 5),)], "ts timestamp_ntz")
    out = lateness.event_time(df, "ts", "5 seconds")
    assert dict(out.dtypes)["ts"] == "timestamp"
    assert out.select(F.unix_millis("ts")).first()[0] == 5000


def test_topic_values_decode_with_replacement(spark):
    from eventide.sources.topic import decode_messages

    # Made-up messages for the test, two of them with deliberately corrupted bytes.
    rows = [("t", 0, 1, ms(0), b"ab\xffcd\xc3"), ("t", 0, 1, ms(0), b"ab\xffcd\xc3"),
            ("t", 0, 2, ms(1), "é,€".encode()), ("t", 1, 2, ms(1), None)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    got = sorted((r.partition, r.offset, r.line) for r in decode_messages(df).collect())
    assert got == [(0, 1, "ab�cd�"), (0, 2, "é,€"), (1, 2, None)]


def test_null_keys_keep_their_rows(spark):
    orders = spark.createDataFrame([(0, None, ms(0)), (1, None, ms(100)), (2, "a", ms(0))],
                                   "seq bigint, order_id string, ts timestamp")
    pays = spark.createDataFrame([(0, None, ms(50))], "seq bigint, order_id string, ts timestamp")
    got = joins.reconcile_one_to_one(orders, pays).collect()
    assert sorted((r.order_id or "", r.status) for r in got) == [
        ("", "matched"), ("", "payment_missing"), ("a", "payment_missing")]
    rows = spark.createDataFrame([(0, None, ms(1000), None), (1, None, ms(2000), ms(6000))],
                                 "seq bigint, key string, ts timestamp, watermark timestamp")
    classified = lateness.classify_lateness(lateness.with_window(rows, "ts", "5 seconds"), grace="5 seconds")
    got = lateness.allowed_lateness_emissions(classified, "key", "seq").orderBy("emit_no").collect()
    assert [(r.emit_no, r.cnt) for r in got] == [(1, 1), (2, 2)]
