"""Cart reminders: equal to one pass over all actions, sent once, taken back when a late row cancels them."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from eventide.plans.shopping_sql import ABANDONED_CART_REMINDERS_SQL
from eventide.streaming import reminders
from tests.compare import assert_same_rows, duckdb_result
from tests.test_result_tables import land

MINUTE = 60_000_000


def test_reminders_do_not_depend_on_the_order_of_arrival(spark, sf0001, tmp_path):
    actions = pq.read_table(os.path.join(sf0001, "user_actions.parquet"))
    for number in range(3):  # every third row, some of them twice
        rows = range(2 - number, actions.num_rows, 3)
        land(actions.take(pa.array([*rows, *rows[:50]])), tmp_path, "user_actions", number)
        got = reminders.abandoned_cart_reminders(spark, str(tmp_path), work=str(tmp_path / "work"))
    assert_same_rows(got, duckdb_result(ABANDONED_CART_REMINDERS_SQL, sf0001, ["user_actions"]))


def test_a_reminder_is_sent_once_and_taken_back_by_a_late_order(spark, tmp_path):
    """The users and their actions are made up for the test."""

    def after(number: int, rows: list[tuple[str, str, int]]) -> list[tuple]:
        land(pa.table({"seq": pa.array(range(len(rows)), pa.int64()), "user_id": [u for u, _, _ in rows], "event_type": [e for _, e, _ in rows],
                       "ts": pa.array([m * MINUTE for _, _, m in rows], pa.timestamp("us", "UTC"))}), tmp_path, "user_actions", number)
        reminders.abandoned_cart_reminders(spark, str(tmp_path), work=str(tmp_path / "work"))
        sent = reminders.read_outbox(spark, str(tmp_path / "work" / "out")).where(f"epoch = {number}").collect()
        return sorted((r.user_id, int(r.due_ts.timestamp()) // 60, r.taken_back) for r in sent)

    assert after(0, [("a", "cart", 10), ("b", "cart", 20), ("c", "cart", 30), ("c", "order", 90)]) == [("a", 70, False), ("b", 80, False)]
    assert after(1, [("d", "cart", 95), ("d", "Order", 96), ("z", "pv", 155)]) == []  # due at 155, which has not passed
    assert after(2, [("z", "pv", 400), ("a", "order", 70)]) == [("a", 70, True), ("d", 155, False)]
    assert after(3, [("a", "order", 70), ("b", "cart", 20), ("z", "pv", 900)]) == []
