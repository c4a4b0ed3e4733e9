"""Tables written to a folder per value: their rows, and that no task sorts its rows for it."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest

from eventide.sources import sinks

JOB = """
import sys
from pyspark.sql import SparkSession
from eventide.plans import behavior
log, data, job, work = sys.argv[1:]
conf = {"spark.ui.enabled": "false", "spark.checkpoint.dir": work, "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{log}",
        "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false"}
spark = SparkSession.builder.master("local[1]").config(map=conf).getOrCreate()
getattr(behavior, job)(spark, data)
spark.stop()
"""


@pytest.mark.parametrize("job", ["redistribute_at_random", "parse_behavior_log", "route_behavior_outputs"])
def test_tasks_write_folders_without_sorting(sf0001, tmp_path, job):
    (tmp_path / "log").mkdir()
    path = os.pathsep.join(filter(None, [os.path.dirname(os.path.dirname(__file__)), os.environ.get("PYTHONPATH")]))
    subprocess.run([sys.executable, "-c", JOB, str(tmp_path / "log"), sf0001, job, str(tmp_path / "work")], check=True, env=os.environ | {"PYTHONPATH": path})
    events = [json.loads(line) for file in (tmp_path / "log").iterdir() if not file.name.startswith(".") for line in file.read_text().splitlines()]
    plans = [e["physicalPlanDescription"] for e in events if "WriteFiles" in e.get("physicalPlanDescription", "")]
    assert plans
    assert not [plan for plan in plans if "Sort" in plan]


def test_split_writes_keep_all_rows_and_the_setting(spark, tmp_path):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    rows = spark.range(10_000).selectExpr("id", "if(id % 50 = 49, null, id % 50) part")  # more values than open files
    sinks.write_split(rows, "part", str(tmp_path / "t"))
    assert spark.conf.get(name) == before
    back = spark.read.schema("id bigint, part bigint").parquet(str(tmp_path / "t"))
    assert back.exceptAll(rows).count() == 0 and back.count() == 10_000
    with pytest.raises(Exception, match="exists"):
        sinks.write_split(rows, "part", str(tmp_path / "t"))
    assert spark.conf.get(name) == before
