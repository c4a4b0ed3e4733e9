"""Throttled mean and rising alert against sequential models, on hand-made and real rows."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from eventide.operators.timers import rising_alert, throttled_mean
from eventide.plans import readings
from tests.models import rising_alert_model, throttled_mean_model

SCHEMA = "key bigint, seq bigint, ts timestamp, value int"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _df(spark, rows):
    return spark.createDataFrame(
        [(k, s, EPOCH + dt.timedelta(milliseconds=t), v) for k, s, t, v in rows], SCHEMA)


def _alerts(df):
    return sorted((r["key"], int(r["ms"])) for r in
                  df.select("key", F.unix_millis("alert_ts").alias("ms")).collect())


def _reports(df):
    return sorted((r["key"], r["report_no"], int(r["ms"]), round(r["mean_value"], 9)) for r in
                  df.select("key", "report_no", F.unix_millis("report_ts").alias("ms"), "mean_value").collect())


def test_throttled_mean_example(spark):
    rows = [(1, 0, 0, 2), (1, 1, 300, 4), (1, 2, 1500, 9)]
    got = _reports(throttled_mean(_df(spark, rows), "key", "seq", "ts", "value", "1 second"))
    assert got == [(1, 1, 1000, 3.0), (1, 2, 2500, 5.0)]


def test_rising_alert_examples(spark):
    cases = [
        ([(0, 1), (300, 2), (600, 2), (900, 3), (1200, 4), (1500, 5), (1800, 1)], [1300]),
        ([(0, 1), (300, 2)], [1300]),
        ([(0, 1), (300, 2), (600, 1)], []),
    ]
    for pts, expected in cases:
        rows = [(7, i, t, v) for i, (t, v) in enumerate(pts)]
        got = _alerts(rising_alert(_df(spark, rows), "key", "seq", "ts", "value", "1 second"))
        assert got == [(7, e) for e in expected]


def _random_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows, t = [], {k: 0 for k in range(4)}
    for seq in range(n):
        k = rnd.choice([0, 0, 0, 1, 2, 3])  # key 0 is hot
        t[k] += rnd.choice([0, 100, 250, 400, 900, 1000, 1001, 3000])
        ts = t[k] - (rnd.choice([0, 0, 0, 700, 2500]))  # some rows arrive late
        v = None if rnd.random() < 0.03 else rnd.randint(0, 6)
        rows.append((k, seq * 3 + rnd.randint(0, 2), ts, v))
    return rows


def test_timers_match_models_on_random_rows(spark):
    for seed in range(3):
        rows = _random_rows(seed)
        df = _df(spark, rows)
        assert _alerts(rising_alert(df, "key", "seq", "ts", "value", "1 second")) == \
            sorted(rising_alert_model(rows, 1000))
        expected = sorted((k, n, d, round(m, 9)) for k, n, d, m in throttled_mean_model(rows, 1000))
        assert _reports(throttled_mean(df, "key", "seq", "ts", "value", "1 second")) == expected


def _table_rows(spark, data_dir):
    r = readings.readings(spark, data_dir).select("key", "seq", F.unix_millis("ts").alias("t"), "value")
    return [(x["key"], x["seq"], int(x["t"]), x["value"]) for x in r.collect()]


def test_timers_match_models_on_table(spark, sf001):
    rows = _table_rows(spark, sf001)
    assert _alerts(readings.rising_alert(spark, sf001)) == sorted(rising_alert_model(rows, 1000))
    expected = sorted((k, n, d, round(m, 9)) for k, n, d, m in throttled_mean_model(rows, 1000))
    assert _reports(readings.throttled_mean(spark, sf001)) == expected


def test_timers_match_models_on_odd_rows(spark, odd_dir):
    rows = _table_rows(spark, odd_dir)
    assert _alerts(readings.rising_alert(spark, odd_dir)) == sorted(rising_alert_model(rows, 1000))
    expected = sorted((k, n, d, round(m, 9)) for k, n, d, m in throttled_mean_model(rows, 1000))
    assert _reports(readings.throttled_mean(spark, odd_dir)) == expected


def _without_a_pause(spark):
    """200,000 readings of one key, a tenth of a second apart, some late, with few falls."""
    rnd = random.Random(6)
    rows = [(1, i, i * 100 - rnd.choice([0, 0, 0, 500, 1500]), i // 7 % 5000) for i in range(200_000)]
    return rows, spark.createDataFrame(pd.DataFrame(rows, columns=["key", "seq", "ms", "value"])).select(
        "key", "seq", F.timestamp_millis("ms").alias("ts"), F.col("value").cast("int"))


def test_rising_alert_of_a_key_without_a_pause(spark):
    rows, data = _without_a_pause(spark)
    got = _alerts(rising_alert(data, "key", "seq", "ts", "value", "1 second"))
    assert got == sorted(rising_alert_model(rows, 1000))


def test_throttled_mean_of_a_key_without_a_pause(spark):
    rows, data = _without_a_pause(spark)
    expected = sorted((k, n, d, round(m, 9)) for k, n, d, m in throttled_mean_model(rows, 1000))
    assert _reports(throttled_mean(data, "key", "seq", "ts", "value", "1 second")) == expected


def test_throttled_mean_across_stretches(spark):
    """A period of 3 ms makes stretches of 3 s; keys skip some of them, one key is null, one has no time."""
    rnd = random.Random(8)
    rows, t = [], {None: 0, 1: -9000, 2: 2999}
    for seq in range(6000):
        k = rnd.choice([None, 1, 1, 2])
        t[k] += rnd.choice([0, 1, 2, 3, 4, 5, 7, 3000 if rnd.random() < 0.02 else 1])
        rows.append((k, seq, t[k], rnd.randint(-5, 5)))
    data = _df(spark, rows).unionByName(spark.createDataFrame([(3, 1, None, 4)], SCHEMA))
    got = throttled_mean(data, "key", "seq", "ts", "value", "3 milliseconds").select(
        "key", "report_no", F.unix_millis("report_ts"), "mean_value").collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=key) == sorted(throttled_mean_model(rows, 3), key=key)


def test_throttled_mean_of_no_rows(spark):
    assert throttled_mean(_df(spark, []), "key", "seq", "ts", "value").collect() == []
