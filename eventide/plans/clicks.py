"""Jobs over the click log ``url_visits`` (seq, user, url, ts, arrival_ts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import timers
from eventide.operators.aggregates import mean_rows_per_distinct
from eventide.operators.running import running_rows_per_distinct
from eventide.operators.transforms import filter_equals
from eventide.operators.windows import sessions, tumbling_counts
from eventide.sources.tables import read_table


def mean_events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, distinct users and clicks per user over the whole log."""
    return mean_rows_per_distinct(read_table(spark, data_dir, "url_visits"), "user")


def running_events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks so far per distinct user so far, after every click in seq order."""
    visits = read_table(spark, data_dir, "url_visits").select("seq", "user")
    return running_rows_per_distinct(visits, "user", "seq").select("seq", "running_mean")


def arrival_time_click_count(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Clicks per user in tumbling windows of arrival (processing) time."""
    visits = read_table(spark, data_dir, "url_visits")
    return tumbling_counts(visits, ["user"], "arrival_ts", size, "clicks")


def user_click_filter(spark: SparkSession, data_dir: str, user: str = "guest") -> DataFrame:
    """One user's clicks, compared exactly, with every column unchanged."""
    return filter_equals(read_table(spark, data_dir, "url_visits"), "user", user)


def click_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Each user's visits, which end after ``gap`` without a click, with entry and exit page."""
    found = sessions(read_table(spark, data_dir, "url_visits"), "user", "ts", "seq", gap, "url")
    return found.withColumnsRenamed({"row_count": "clicks", "first_entry": "first_url", "last_entry": "last_url"})


def click_arrival_followups(spark: SparkSession, data_dir: str, delay: str = "10 seconds") -> DataFrame:
    """One follow-up per user and due time, ``delay`` after each click's arrival."""
    return timers.delayed_followups(read_table(spark, data_dir, "url_visits"), "user", "arrival_ts", delay)
