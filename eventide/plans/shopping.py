"""What users do after they looked: purchases together, the conversion funnel and return visits.

Each job reads ``behavior_log`` from ``data_dir``; lines that can't be decoded take no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.pairs import most_shared
from eventide.plans.behavior import behavior_rows
from eventide.sources.behavior import page_views

DAY = 86_400


def bought_together(spark: SparkSession, data_dir: str, min_buyers: int = 2, n: int = 5) -> DataFrame:
    """For every bought item, the ``n`` other items that most of its buyers bought too.

    Pairs with under ``min_buyers`` shared buyers are left out; ties go by item id.
    """
    buys = behavior_rows(spark, data_dir).where(F.col("behavior") == "buy")
    ranked = most_shared(buys, "user_id", "item_id", n, min_buyers, "buyers").withColumnRenamed("other", "other_item_id")
    return ranked.select("item_id", "rank", "other_item_id", "buyers")


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: users who looked, of them who filled a cart later, of those who then bought.

    Steps count in order of event time; equal times count as in order.
    """
    ids = ["category_id", "user_id"]
    rows = behavior_rows(spark, data_dir).select(*ids, "behavior", "ts")

    def first_after(behavior: str, earlier: DataFrame, since: str, out: str) -> DataFrame:
        later = rows.where(F.col("behavior") == behavior).distinct().join(earlier, ids)
        return later.where(F.col("ts") >= F.col(since)).groupBy(*ids).agg(F.min("ts").alias(out))

    viewed = page_views(rows).groupBy(*ids).agg(F.min("ts").alias("viewed"))
    carted = first_after("cart", viewed, "viewed", "carted")
    bought = first_after("buy", carted, "carted", "bought")
    return viewed.join(carted, ids, "left").join(bought, ids, "left").groupBy("category_id").agg(
        F.count("viewed").alias("viewers"), F.count("carted").alias("carters"), F.count("bought").alias("buyers"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many come back on each later day."""
    day = F.floor(F.unix_seconds("ts") / DAY)
    days = page_views(behavior_rows(spark, data_dir)).select("user_id", day.alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))  # a row per user and day
    seen = days.withColumn("first", first).groupBy("first", (F.col("day") - F.col("first")).cast("int").alias("days_later")).agg(
        F.count("*").alias("visitors"))
    new_users = F.max_by("visitors", -F.col("days_later")).over(Window.partitionBy("first"))  # a row per later day
    return seen.select(F.timestamp_seconds(F.col("first") * DAY).alias("first_day"), "days_later", "visitors", (F.col("visitors") / new_users).alias("share"))
