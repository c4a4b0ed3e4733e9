"""Sliding window counts, and ranking them without counting keys that can't rank."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n_per_window
from eventide.operators.windows import leading_panes, leading_sliding_counts, pane_counts, sliding_counts, windows_from_panes


@pytest.mark.parametrize("n", [1, 3])
def test_top_of_sliding_windows_needs_few_of_the_keys(spark, n):
    draw = random.Random(n)
    # Six busy keys with breaks, many rare ones, and a time when only rare keys are there.
    rows = [(f"busy{draw.randrange(6)}", draw.choice([0, 5000, 20_000]) + draw.randrange(4000)) for _ in range(6000)]
    rows += [(f"rare{draw.randrange(900)}", draw.randrange(40_000)) for _ in range(2000)]
    views = spark.createDataFrame(rows, "k string, s long").selectExpr("k", "timestamp_seconds(s) ts").cache()
    want = top_n_per_window(sliding_counts(views, ["k"], "ts", "1 hour", "5 minutes"), "k", "cnt", n).collect()
    got = top_n_per_window(leading_sliding_counts(views, "k", "ts", "1 hour", "5 minutes", n), "k", "cnt", n).collect()
    assert sorted(got) == sorted(want)
    panes = pane_counts(views, ["k"], "ts", "5 minutes")
    assert leading_panes(panes, "k", "1 hour", "5 minutes", n).count() < panes.count() * 0.8


def test_sliding_counts_equal_a_row_by_row_count_and_need_no_second_aggregation(spark):
    start = 1_600_000_000
    rows = [(k, start + s) for k, times in {"a": [0, 0, 1, 299, 300, 3599, 3600, 7300, 40_000], "": [-start, 100], None: [5, 3900]}.items() for s in times]
    df = spark.createDataFrame(rows, "k string, s long").select("k", F.timestamp_seconds("s").alias("ts"))
    want = Counter((k, t - t % 300 - back) for k, t in rows for back in range(0, 3600, 300))
    got = sliding_counts(df, ["k"], "ts", "1 hour", "5 minutes")
    found = got.select("k", F.unix_seconds("window_start"), F.unix_seconds("window_end"), "cnt").collect()
    assert {(k, a): n for k, a, _, n in found} == want and len(found) == len(want)
    assert all(b - a == 3600 for _, a, b, _ in found)
    panes = spark.createDataFrame([], "k string, _pane long, _n long")
    assert "Aggregate" not in windows_from_panes(panes, ["k"], "1 hour", "5 minutes")._jdf.queryExecution().executedPlan().toString()
