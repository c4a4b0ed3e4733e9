"""Every job with reference SQL returns the same rows as DuckDB, on the sf0.01 and odd data."""

from __future__ import annotations

import pytest

from eventide.plans import (
    behavior,
    behavior_sql,
    clicks,
    delivery,
    functions,
    keyed_lines,
    kv,
    orders,
    other_sql,
    readings,
    shopping,
    shopping_sql,
    text,
)
from eventide.streaming import reminders, results
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    (behavior.parse_behavior_log, behavior_sql.PARSE_BEHAVIOR_LOG_SQL, ["behavior_log"], ()),
    (behavior.behavior_log_quarantine, behavior_sql.BEHAVIOR_LOG_QUARANTINE_SQL, ["behavior_log"], ()),
    (behavior.item_view_sliding_counts, behavior_sql.ITEM_VIEW_SLIDING_COUNTS_SQL, ["behavior_log"], ()),
    (behavior.hot_items_from_log, behavior_sql.HOT_ITEMS_FROM_LOG_SQL, ["behavior_log"], ()),
    (behavior.hot_users_from_log, behavior_sql.HOT_USERS_FROM_LOG_SQL, ["behavior_log"], ()),
    (behavior.hourly_unique_visitors, behavior_sql.HOURLY_UNIQUE_VISITORS_SQL, ["behavior_log"], ()),
    (behavior.hot_items_report, behavior_sql.HOT_ITEMS_REPORT_SQL, ["behavior_log"], ()),
    (behavior.behavior_fanout, behavior_sql.BEHAVIOR_FANOUT_SQL, ["behavior_log"], ()),
    (behavior.route_behavior_outputs, behavior_sql.ROUTE_BEHAVIOR_OUTPUTS_SQL, ["behavior_log"], ()),
    (behavior.redistribute_by_key, behavior_sql.REDISTRIBUTE_BY_KEY_SQL, ["behavior_log"], ()),
    (clicks.mean_events_per_user, other_sql.MEAN_EVENTS_PER_USER_SQL, ["url_visits"], ("mean_per_user",)),
    (clicks.running_events_per_user, other_sql.RUNNING_EVENTS_PER_USER_SQL, ["url_visits"], ("running_mean",)),
    (clicks.arrival_time_click_count, other_sql.ARRIVAL_TIME_CLICK_COUNT_SQL, ["url_visits"], ()),
    (clicks.user_click_filter, other_sql.USER_CLICK_FILTER_SQL, ["url_visits"], ()),
    (clicks.click_sessions, other_sql.CLICK_SESSIONS_SQL, ["url_visits"], ()),
    (clicks.click_arrival_followups, other_sql.CLICK_ARRIVAL_FOLLOWUPS_SQL, ["url_visits"], ()),
    (orders.payment_settlement_report, other_sql.PAYMENT_SETTLEMENT_REPORT_SQL, ["order_events", "pay_events"],
     ("mean_delay_s",)),
    (text.tokenize_lines, other_sql.TOKENIZE_LINES_SQL, ["text_lines"], ()),
    (text.word_count, other_sql.WORD_COUNT_SQL, ["text_lines"], ()),
    (text.running_word_count, other_sql.RUNNING_WORD_COUNT_SQL, ["text_lines"], ()),
    (readings.keyed_sum, other_sql.KEYED_SUM_SQL, ["int_readings"], ()),
    (readings.keyed_max, other_sql.KEYED_MAX_SQL, ["int_readings"], ()),
    (readings.global_mean, other_sql.GLOBAL_MEAN_SQL, ["int_readings"], ("mean_value",)),
    (readings.running_aggregates, other_sql.RUNNING_AGGREGATES_SQL, ["int_readings"], ()),
    (readings.running_mean, other_sql.RUNNING_MEAN_SQL, ["int_readings"], ("running_mean",)),
    (readings.square_readings, other_sql.SQUARE_READINGS_SQL, ["int_readings"], ()),
    (readings.reading_followups, other_sql.READING_FOLLOWUPS_SQL, ["int_readings"], ()),
    (keyed_lines.keyed_tumbling_count, other_sql.KEYED_TUMBLING_COUNT_SQL, ["keyed_lines"], ()),
    (keyed_lines.watermark_audit, other_sql.WATERMARK_AUDIT_SQL, ["keyed_lines"], ()),
    (keyed_lines.late_rows, other_sql.LATE_ROWS_SQL, ["keyed_lines"], ()),
    (keyed_lines.window_late_split, other_sql.WINDOW_LATE_SPLIT_SQL, ["keyed_lines"], ()),
    (keyed_lines.allowed_lateness, other_sql.ALLOWED_LATENESS_SQL, ["keyed_lines"], ()),
    (orders.order_payment_reconcile, other_sql.ORDER_PAYMENT_RECONCILE_SQL, ["order_events", "pay_events"], ()),
    (orders.order_payment_match_any_delay, other_sql.ORDER_PAYMENT_MATCH_ANY_DELAY_SQL,
     ["order_events", "pay_events"], ()),
    (orders.order_payment_reconcile_one_to_one, other_sql.ORDER_PAYMENT_RECONCILE_ONE_TO_ONE_SQL,
     ["order_events", "pay_events"], ()),
    (orders.order_payment_pairs, other_sql.ORDER_PAYMENT_PAIRS_SQL, ["order_events", "pay_events"], ()),
    (orders.order_payment_window_join, other_sql.ORDER_PAYMENT_WINDOW_JOIN_SQL, ["order_events", "pay_events"], ()),
    (orders.order_view_interval_join, other_sql.ORDER_VIEW_INTERVAL_JOIN_SQL, ["user_actions"], ()),
    (orders.order_followups, other_sql.ORDER_FOLLOWUPS_SQL, ["order_events"], ()),
    (orders.order_payment_union, other_sql.ORDER_PAYMENT_UNION_SQL, ["order_events", "pay_events"], ()),
    (orders.order_payment_union_watermark, other_sql.ORDER_PAYMENT_UNION_WATERMARK_SQL,
     ["order_events", "pay_events"], ()),
    (kv.jdbc_upsert, other_sql.JDBC_UPSERT_SQL, ["kv_updates", "kv_target"], ()),
    (kv.hash_upsert, other_sql.HASH_UPSERT_SQL, ["kv_updates"], ()),
    (functions.scalar_udf, other_sql.SCALAR_UDF_SQL, ["url_visits"], ()),
    (functions.custom_aggregate, other_sql.CUSTOM_AGGREGATE_SQL, ["int_readings"], ("mean_value",)),
    (functions.window_apply, other_sql.WINDOW_APPLY_SQL, ["url_visits"], ()),
    (delivery.publish_log_to_topic, behavior_sql.PUBLISH_LOG_TO_TOPIC_SQL, ["behavior_log"], ()),
    (delivery.result_sink, behavior_sql.RESULT_SINK_SQL, ["behavior_log"], ()),
    (shopping.bought_together, shopping_sql.BOUGHT_TOGETHER_SQL, ["behavior_log"], ()),
    (shopping.purchase_funnel, shopping_sql.PURCHASE_FUNNEL_SQL, ["behavior_log"], ()),
    (shopping.visitor_retention, shopping_sql.VISITOR_RETENTION_SQL, ["behavior_log"], ("share",)),
    (reminders.abandoned_cart_reminders, shopping_sql.ABANDONED_CART_REMINDERS_SQL, ["user_actions"], ()),
    (results.item_day_scoreboard, shopping_sql.ITEM_DAY_SCOREBOARD_SQL, ["behavior_log"], ()),
    (results.topic_decode, behavior_sql.TOPIC_DECODE_SQL, ["topic_messages"], ()),
    (results.hot_items_from_topic, behavior_sql.HOT_ITEMS_FROM_TOPIC_SQL, ["topic_messages"], ()),
]


@pytest.mark.parametrize("job,sql,tables,floats", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, job, sql, tables, floats):
    assert_same_rows(job(spark, sf001), duckdb_result(sql, sf001, tables), floats)


@pytest.mark.parametrize("job,sql,tables,floats", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql, tables, floats):
    assert_same_rows(job(spark, odd_dir), duckdb_result(sql, odd_dir, tables), floats)
