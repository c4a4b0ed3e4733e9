"""Rows moved to numbered partitions: how much travels, and that all column types arrive."""

from __future__ import annotations

import json
import os
import subprocess
import sys

from pyspark.sql import functions as F

from eventide.operators.transforms import redistribute

JOB = """
import sys
from pyspark.sql import SparkSession
from eventide.plans import behavior
log, data, work = sys.argv[1:]
conf = {"spark.ui.enabled": "false", "spark.checkpoint.dir": work, "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{log}",
        "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false"}
spark = SparkSession.builder.master("local[2]").config(map=conf).getOrCreate()
user, item = "(id * 7919) % 900001 + 100000", "(id * 104729) % 4000037 + 1000000"
lines = spark.range(200000).selectExpr("id line_no", f"concat_ws(',', {user}, {item}, id % 9000 + 100000, 'pv', 1511658000 + id div 50) line")
lines.write.parquet(data + "/behavior_log.parquet")
assert behavior.redistribute_by_key(spark, data).count() == 200000
spark.stop()
"""


def test_moved_rows_are_small(tmp_path):
    (tmp_path / "log").mkdir()
    path = os.pathsep.join(filter(None, [os.path.dirname(os.path.dirname(__file__)), os.environ.get("PYTHONPATH")]))
    subprocess.run([sys.executable, "-c", JOB, *(str(tmp_path / f) for f in ("log", "data", "work"))], check=True, env=os.environ | {"PYTHONPATH": path})
    events = [json.loads(line) for file in (tmp_path / "log").iterdir() if not file.name.startswith(".") for line in file.read_text().splitlines()]
    sent = sum(e["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"] for e in events if e["Event"] == "SparkListenerTaskEnd")
    assert 0 < sent < 20 * 200_000


def test_moved_rows_keep_types_and_partitions(spark):
    rows = spark.range(30_000).selectExpr(
        "if(id % 7 = 0, null, id % 90) k", "id", "cast(id as string) s", "timestamp_seconds(id) t", "array(id, null) a",
        "named_struct('q', id, 'd', date'2020-01-01') w", "cast(id as decimal(20, 3)) d", "cast(null as string) e", "cast('b' as binary) b")
    moved = redistribute(rows, 5, "k")
    assert moved.dtypes == rows.dtypes and moved.exceptAll(rows).count() == 0 and moved.count() == 30_000
    assert moved.select("k", F.spark_partition_id().alias("part")).groupBy("k").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0
