"""Jobs over the user-behaviour log: ingest, hot items and users, unique visitors,
fan-out, routing, redistribution and publishing.

Each job reads ``behavior_log`` (``line_no``, ``line``) from ``data_dir`` with a
fixed schema, decodes lines in place (invalid lines are set aside, never fatal)
and returns a DataFrame. Jobs that must leave tables behind write them under the
session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.report import ranked_report
from eventide.operators.ranking import top_n_per_window
from eventide.operators.transforms import conditional_fanout, random_partition, redistribute, route_outputs
from eventide.operators.windows import leading_sliding_counts, sliding_counts, tumbling_distinct
from eventide.session import session_time_zone, work_dir
from eventide.sources.behavior import behavior_outcomes, decode_behavior_lines, page_views, parse_behavior
from eventide.sources.sinks import write_split
from eventide.sources.tables import read_table

HOUR = "1 hour"
FIVE_MINUTES = "5 minutes"
DEFAULT_FANOUT = {"pv": 1, "buy": 3}
SIDE_OUTPUTS = ("cart", "fav", "buy")

PARSED_SCHEMA = "line_no bigint, user_id string, item_id string, category_id string, behavior string, ts timestamp"
PARSED_COLUMNS = ["line_no", "user_id", "item_id", "category_id", "behavior", "ts"]


def behavior_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid behaviour rows: line_no, user_id, item_id, category_id, behavior, ts."""
    return parse_behavior(read_table(spark, data_dir, "behavior_log"), keep=["line_no"])


def parse_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the behaviour file into a clean table and a quarantine table.

    One decode pass writes both outcomes into one table partitioned by
    ``outcome``; the clean rows are then read back from their partition.
    """
    out = ingest_behavior_log(spark, data_dir)
    table = spark.read.schema(f"{PARSED_SCHEMA}, line string, reason string, outcome string").parquet(out)
    return table.where(F.col("outcome") == "parsed").select(*PARSED_COLUMNS)


def ingest_behavior_log(spark: SparkSession, data_dir: str, out: str | None = None) -> str:
    """Write decoded and quarantined behaviour lines as one table; returns its path."""
    out = out or work_dir(spark, "behavior_ingest")
    rows = behavior_outcomes(read_table(spark, data_dir, "behavior_log"), keep=["line_no"])
    write_split(rows, "outcome", out)
    return out


def behavior_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be decoded: line_no, the line unchanged and the reason."""
    _, quarantined = decode_behavior_lines(read_table(spark, data_dir, "behavior_log"), keep=["line_no"])
    return quarantined.select("line_no", "line", "reason")


def item_view_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per item in every 1 h window sliding by 5 min."""
    views = page_views(behavior_rows(spark, data_dir))
    return sliding_counts(views, ["item_id"], "ts", HOUR, FIVE_MINUTES, "views").select(
        "window_start", "window_end", "item_id", "views")


def hot_items_from_log(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most-viewed items in every 1 h window sliding by 5 min (ties by item id)."""
    views = page_views(behavior_rows(spark, data_dir))
    counts = leading_sliding_counts(views, "item_id", "ts", HOUR, FIVE_MINUTES, n, "views")
    return top_n_per_window(counts, "item_id", "views", n)


def hot_users_from_log(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n users with most page views in every 1 h window sliding by 5 min."""
    views = page_views(behavior_rows(spark, data_dir))
    counts = leading_sliding_counts(views, "user_id", "ts", HOUR, FIVE_MINUTES, n, "views")
    return top_n_per_window(counts, "user_id", "views", n)


def hot_items_report(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each sliding window's top items rendered as one text report."""
    ranked = hot_items_from_log(spark, data_dir, n)
    return ranked_report(ranked, session_time_zone(spark), "item_id", "views")


def hourly_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct page-viewing users per 1 h tumbling window."""
    views = page_views(behavior_rows(spark, data_dir))
    return tumbling_distinct(views, "ts", HOUR, "user_id", "visitors").select(
        "window_start", "window_end", F.col("visitors").cast("bigint"))


def hourly_unique_visitors_approx(spark: SparkSession, data_dir: str,
                                  relative_sd: float = 0.01) -> DataFrame:
    """Distinct page-viewing users per hour from a fixed-size HyperLogLog++ per window."""
    views = page_views(behavior_rows(spark, data_dir))
    w = F.window("ts", HOUR)
    return views.groupBy(w.alias("_w")).agg(
        F.approx_count_distinct("user_id", relative_sd).alias("visitors_approx")
    ).select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
             F.col("visitors_approx").cast("bigint"))


def hourly_visitor_sketches(views: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of user ids per hour: window_start, window_end, sketch."""
    w = F.window("ts", HOUR)
    return views.groupBy(w.alias("_w")).agg(
        F.hll_sketch_agg(F.col("user_id"), lg_config_k).alias("sketch")
    ).select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "sketch")


def daily_visitors_from_sketches(sketches: DataFrame) -> DataFrame:
    """Approximate distinct visitors per UTC day by merging stored hourly sketches."""
    day = F.window("window_start", "1 day")
    return sketches.groupBy(day.alias("_d")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors_approx")
    ).select(F.col("_d.start").alias("day_start"), F.col("visitors_approx").cast("bigint"))


def daily_visitors_from_hourly_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly sketches as a table, then answer per day from that table alone."""
    out = work_dir(spark, "hourly_visitor_sketches")
    hourly_visitor_sketches(page_views(behavior_rows(spark, data_dir))).write.parquet(out)
    return daily_visitors_from_sketches(spark.read.parquet(out))


def behavior_fanout(spark: SparkSession, data_dir: str,
                    copies: dict[str, int] | None = None) -> DataFrame:
    """0..n copies of each behaviour row by its behaviour (default pv: 1, buy: 3)."""
    copies = DEFAULT_FANOUT if copies is None else copies
    rows = behavior_rows(spark, data_dir)
    return conditional_fanout(rows, "behavior", copies).select("line_no", "copy_no", "behavior", "item_id")


def route_behavior_outputs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Tag each row 'main' (pv) or its side output, write each to its own folder ``<out>/output=<name>``."""
    rows = behavior_rows(spark, data_dir)
    routed = route_outputs(rows, "behavior", main_value="pv", side_values=SIDE_OUTPUTS)
    out = out or work_dir(spark, "behavior_outputs")
    write_split(routed.select("line_no", "behavior", "output"), "output", out)
    return spark.read.schema("line_no bigint, behavior string, output string").parquet(out)


def redistribute_by_key(spark: SparkSession, data_dir: str, n: int = 8,
                        key: str | None = "user_id") -> DataFrame:
    """Write the parsed rows as n partitions, one file each, by key or evenly."""
    rows = behavior_rows(spark, data_dir).select(*PARSED_COLUMNS)
    out = work_dir(spark, "behavior_redistributed")
    redistribute(rows, n, key).write.parquet(out)
    return spark.read.parquet(out).select(*PARSED_COLUMNS)


def redistribute_at_random(spark: SparkSession, data_dir: str, n: int = 8, out: str | None = None) -> DataFrame:
    """Write the parsed rows to n partitions drawn at random, ``<out>/partition_no=<i>``: hot users are spread too."""
    rows = random_partition(behavior_rows(spark, data_dir).select(*PARSED_COLUMNS), n, "line_no")
    out = out or work_dir(spark, "behavior_at_random")
    write_split(rows, "partition_no", out)
    return spark.read.schema(f"{PARSED_SCHEMA}, partition_no int").parquet(out)
