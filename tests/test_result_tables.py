"""Result tables of streams equal one pass over all input, however it arrives."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventide.plans import behavior
from eventide.sources.behavior import parse_behavior
from eventide.sources.parts import PartedTable, seen_table, unseen
from eventide.sources.tables import read_table
from eventide.streaming import results


def land(table: pa.Table, folder, name: str, number: int) -> None:
    os.makedirs(folder / f"{name}.parquet", exist_ok=True)
    path = folder / f"{name}.parquet" / f"part-{number}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + number,) * 2)  # streams read older files first


def same(a, b) -> None:
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_scoreboard_equals_one_pass_with_deliveries_cut_anew_and_repeated(spark, sf0001, tmp_path):
    log = pq.read_table(os.path.join(sf0001, "behavior_log.parquet"))
    n = log.num_rows
    for number, (a, b) in enumerate([(0, n // 3), (0, n // 3), (n // 4, n // 2), (n // 2, n), (n // 5, n)]):
        land(log.slice(a, b - a), tmp_path, "behavior_log", number)
        got = results.item_day_scoreboard(spark, str(tmp_path), work=str(tmp_path / "work"))
    rows = parse_behavior(read_table(spark, sf0001, "behavior_log")).where("behavior in ('pv', 'cart', 'fav', 'buy')")
    same(got, rows.groupBy(F.date_trunc("day", "ts"), "item_id").agg(
        *(F.count_if(F.col("behavior") == b) for b in ("pv", "cart", "fav", "buy")), F.count_distinct("user_id")))
    assert results.item_day_scoreboard(spark, sf0001).count() == got.count()


def test_rankings_and_visitors_are_current_after_each_delivery(spark, sf0001, tmp_path):
    log = pq.read_table(os.path.join(sf0001, "behavior_log.parquet"))
    lines = log.column("line").cast(pa.binary())
    for number in range(2):  # every second line, so both deliveries touch the same hours
        rows = pa.array(range(number, log.num_rows, 2))
        land(log.take(rows), tmp_path, "behavior_log", number)
        size = len(rows)
        land(pa.table({"topic": ["behavior-log"] * size, "partition": pa.array([0] * size, pa.int32()), "offset": rows,
                       "timestamp": pa.array([0] * size, pa.timestamp("us", "UTC")), "timestampType": pa.array([0] * size, pa.int32()),
                       "key": pa.array([None] * size, pa.binary()), "value": lines.take(rows)}), tmp_path, "topic_messages", number)
        folder = str(tmp_path)
        same(results.hot_items_from_topic(spark, folder, work=f"{folder}/hot"), behavior.hot_items_from_log(spark, folder))
        same(results.hourly_unique_visitors_stream(spark, folder, work=f"{folder}/visitors"), behavior.hourly_unique_visitors(spark, folder))


def test_unmatched_orders_are_written_after_the_slower_feed_passed_them(spark, tmp_path):
    def feed(name: str, number: int, rows: list[tuple[str, int]]) -> None:
        land(pa.table({"seq": pa.array(range(len(rows)), pa.int64()), "order_id": [i for i, _ in rows], "event_type": ["x"] * len(rows),
                       "ts": pa.array([t * 1_000_000 for _, t in rows], pa.timestamp("us", "UTC"))}), tmp_path, name, number)

    def statuses(finished: bool) -> dict[str, set[str]]:
        results.order_payment_reconcile_stream(spark, str(tmp_path), work=str(tmp_path / "work"))
        found: dict[str, set[str]] = {}
        for r in results.read_reconciliation(spark, str(tmp_path / "work" / "out"), finished=finished).collect():
            found.setdefault(r.order_id, set()).add(r.status)
        return found

    feed("order_events", 0, [("a", 10), ("b", 11), ("c", 100)])
    feed("pay_events", 0, [("a", 12)])
    assert statuses(False) == {"a": {"matched"}}  # payments have only come to 12 s
    feed("order_events", 1, [("d", 101)])
    feed("pay_events", 1, [("e", 50)])
    assert statuses(False) == {"a": {"matched"}, "b": {"payment_missing"}}
    feed("order_events", 2, [("f", 102)])
    feed("pay_events", 2, [("b", 13), ("c", 120)])  # b is paid in time after all
    assert statuses(False) == {"a": {"matched"}, "b": {"matched"}, "e": {"order_missing"}}  # orders have only come to 102 s
    assert statuses(True) == {"a": {"matched"}, "b": {"matched"}, "c": {"payment_missing", "order_missing"},
                              "d": {"payment_missing"}, "e": {"order_missing"}, "f": {"payment_missing"}}


def test_numbers_count_once_and_parts_are_replaced_alone(spark, tmp_path):
    numbers = [0, 1, 2, 7, 8, 32767, 32768, 32769, 40_000_000, -1, -5]
    seen = seen_table(spark, str(tmp_path / "seen"), {"topic": "string"})
    rows = spark.createDataFrame([(t, n) for t in "ab" for n in numbers] * 2, "topic string, n long")
    assert unseen(rows.where("n % 2 = 0"), seen, "n", 0, ("topic",)).count() == 2 * 5
    assert unseen(rows, seen, "n", 0, ("topic",)).count() == 2 * len(numbers)  # the same version starts from nothing
    same(unseen(rows, seen, "n", 1, ("topic",)), rows.where("n % 2 != 0").distinct())
    table = PartedTable(spark, str(tmp_path / "t"), "k long, n long", F.col("k") % 3)
    assert table.read().count() == 0
    table.add_up(spark.createDataFrame([(1, 1), (2, 1), (4, 1)], "k long, n long"), 0, ["k"])
    table.add_up(spark.createDataFrame([(4, 5)], "k long, n long"), 1, ["k"])
    table.add_up(spark.createDataFrame([(4, 5)], "k long, n long"), 1, ["k"])  # stored already
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 1), (4, 6)]
    assert [r.k for r in table.added(1).orderBy("k").collect()] == [1, 4]
