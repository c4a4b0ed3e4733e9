"""Key-value sinks, caller writers and the user-function jobs."""

from __future__ import annotations

import glob
import json
import os
import tempfile
import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from eventide.plans import delivery, functions, kv
from eventide.sources.sinks import (
    apply_versioned_upsert,
    deliver,
    hash_fields,
    latest_writes,
    read_latest_version,
    write_hash,
)
from eventide.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_result


def test_last_write_wins_and_replay_is_stable(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="eventide-kv-"), "t")
    target = spark.createDataFrame([("dup", 1), ("dup", 2), ("keep", 3)], "k string, v int")
    writes = spark.createDataFrame([(0, "key", 1), (1, "key", 2), (2, "dup", 9)], "seq bigint, k string, v int")
    winners = latest_writes(writes, "k", "v", "seq")
    apply_versioned_upsert(spark, table, winners, "k", "v", initial=target)
    first = sorted(read_latest_version(spark, table).collect())
    assert first == [("dup", 9), ("dup", 9), ("keep", 3), ("key", 2)]
    apply_versioned_upsert(spark, table, winners, "k", "v")
    assert sorted(read_latest_version(spark, table).collect()) == first


def test_jdbc_upsert_job_matches_sql(spark, sf001):
    sql = """
    WITH w AS (SELECT k, arg_max(v, seq) AS v FROM kv_updates
               WHERE v IS NOT NULL AND length(k) <= 10 GROUP BY k)
    SELECT t.k, coalesce(w.v, t.v) AS v FROM kv_target t LEFT JOIN w USING (k)
    UNION ALL SELECT k, v FROM w WHERE k NOT IN (SELECT k FROM kv_target WHERE k IS NOT NULL)
    """
    assert_same_rows(kv.jdbc_upsert(spark, sf001), duckdb_result(sql, sf001, ["kv_updates", "kv_target"]))


def test_hash_upsert_job_matches_sql(spark, sf001):
    sql = """SELECT k AS field, CAST(arg_max(v, seq) AS VARCHAR) AS value
             FROM kv_updates WHERE v IS NOT NULL GROUP BY k"""
    assert_same_rows(kv.hash_upsert(spark, sf001), duckdb_result(sql, sf001, ["kv_updates"]))


class FileHashClient:
    """A made-up client for the test: appends each HSET call to a JSON-lines file."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, f"calls-{os.getpid()}-{id(self)}.jsonl")

    def hset(self, name, mapping):
        with open(self.path, "a") as f:
            f.write(json.dumps({"name": name, "mapping": mapping}) + "\n")

    def close(self):
        pass


def test_write_hash_sends_each_field(spark):
    folder = tempfile.mkdtemp(prefix="eventide-hash-")
    writes = spark.createDataFrame([(0, "a", 1), (1, "a", -2), (2, "b", 3)], "seq bigint, k string, v int")
    fields = hash_fields(latest_writes(writes, "k", "v", "seq"), "k", "v")
    write_hash(fields, lambda: FileHashClient(folder), "kv", batch_size=1)
    content = {}
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        for line in open(path):
            call = json.loads(line)
            assert call["name"] == "kv"
            content.update(call["mapping"])
    assert content == {"a": "-2", "b": "3"}


class FolderWriter:
    """A made-up caller writer for the test: one file per partition."""

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, partition_id, epoch_id):
        self.f = open(os.path.join(self.folder, f"p{partition_id}-e{epoch_id}.txt"), "w")
        return True

    def process(self, row):
        self.f.write(f"{row.x}\n")

    def close(self, error):
        self.f.close()


def test_deliver_hands_every_row_to_the_writer(spark):
    folder = tempfile.mkdtemp(prefix="eventide-deliver-")
    deliver(spark.range(100).withColumnRenamed("id", "x").repartition(4), FolderWriter(folder))
    seen = sorted(int(x) for p in glob.glob(os.path.join(folder, "*.txt")) for x in open(p).read().split())
    assert seen == list(range(100))


def test_result_sink_stores_every_page_view(spark, sf001):
    stored = delivery.result_sink(spark, sf001)
    from eventide.plans.behavior import behavior_rows

    views = behavior_rows(spark, sf001).where(F.col("behavior") == "pv")
    assert stored.drop("label").exceptAll(views).count() == 0
    assert views.exceptAll(stored.drop("label")).count() == 0


def test_publish_log_round_trip(spark, sf001):
    msgs = delivery.publish_log_to_topic(spark, sf001)
    lines = read_table(spark, sf001, "behavior_log").select("line")
    decoded = msgs.select(F.decode("value", "UTF-8").alias("line"))
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    assert decoded.exceptAll(lines).count() == 0 and lines.exceptAll(decoded).count() == 0


def test_scalar_udf_matches_pandas(spark, sf001):
    got = functions.scalar_udf(spark, sf001).toPandas().sort_values("seq").reset_index(drop=True)
    v = read_table(spark, sf001, "url_visits").toPandas()
    v = v[v["url"].notna()].sort_values("seq").reset_index(drop=True)
    want = v["url"].map(lambda u: u.lower().split("?", 1)[0].split("#", 1)[0].rstrip("/"))
    assert list(got["page"]) == list(want)


def test_table_udf_matches_python(spark, sf001):
    got = functions.table_udf(spark, sf001).toPandas()
    table = {cp: None for cp in range(0x110000) if unicodedata.category(chr(cp)).startswith("P")}
    rows = []
    for line_id, line in read_table(spark, sf001, "text_lines").toPandas().itertuples(index=False):
        counts = {}
        for tok in line.split(" "):
            if tok:
                w = unicodedata.normalize("NFKC", tok).translate(table).casefold()
                counts[w] = counts.get(w, 0) + 1
        rows += [(line_id, w, n) for w, n in counts.items()]
    want = pd.DataFrame(rows, columns=["line_id", "word", "n"])
    key = ["line_id", "word"]
    assert got.sort_values(key).reset_index(drop=True).equals(want.sort_values(key).reset_index(drop=True))


def test_custom_aggregate_matches_sql(spark, sf001):
    sql = """SELECT key, count(value) AS n, avg(value) AS mean_value,
                    (max(value) - min(value))::BIGINT AS value_range FROM int_readings GROUP BY key"""
    got = functions.custom_aggregate(spark, sf001)
    assert_same_rows(got, duckdb_result(sql, sf001, ["int_readings"]), ("mean_value",))


def test_window_apply_matches_sql(spark, sf001):
    sql = """
    SELECT "user", to_timestamp(0) + to_microseconds(b * 1000) AS window_start,
           to_timestamp(0) + to_microseconds((b + 60000) * 1000) AS window_end,
           count(*) AS clicks, count(DISTINCT url) AS distinct_urls, arg_min(url, seq) AS first_url
    FROM (SELECT *, epoch_ms(ts) - epoch_ms(ts) % 60000 AS b FROM url_visits) GROUP BY 1, 2, 3"""
    assert_same_rows(functions.window_apply(spark, sf001), duckdb_result(sql, sf001, ["url_visits"]))


def test_window_functions_get_bounds_and_all_rows_as_tuples(spark):
    from eventide.operators.udf import window_apply

    def joined(key, start, end, rows):
        assert isinstance(rows, list) and all(isinstance(r, tuple) for r in rows)
        text = ",".join(f"{r.v}" for r in rows)
        return [] if key == "none" else [(key, int((end - start).total_seconds()), text)] * (2 if key == "twice" else 1)

    rows = spark.createDataFrame([("a", 5, "y"), ("a", 3, None), ("a", 65, "z"), (None, 1, "n"), (None, 2, "m"), ("none", 1, "q"), ("twice", 1, "t")],
                                 "k string, s long, v string").selectExpr("k", "timestamp_seconds(s) ts", "v")
    got = window_apply(rows, "k", "ts", "1 minute", joined, "k string, seconds long, text string").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        ("a", 60, "None,y"), ("a", 60, "z"), (None, 60, "n,m"), ("twice", 60, "t"), ("twice", 60, "t")]))


def test_sorted_groups_cross_batches_and_null_keys(spark):
    from eventide.operators.udf import apply_sorted_groups

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(None if i % 11 == 0 else i % 5, i) for i in range(200)]
        df = spark.createDataFrame(rows, "k int, x int")

        def summary(g: pd.DataFrame) -> pd.DataFrame:
            k = g["k"].iloc[0]
            return pd.DataFrame({"k": [None if pd.isna(k) else int(k)], "n": [len(g)], "first": [int(g["x"].iloc[0])]})

        got = sorted(apply_sorted_groups(df, ["k"], ["x"], summary, "k int, n bigint, first int", 3).collect(),
                     key=lambda r: (r.k is not None, r.k or 0))
        want = {}
        for k, x in rows:
            n, first = want.get(k, (0, x))
            want[k] = (n + 1, min(first, x))
        assert [(r.k, r.n, r.first) for r in got] == sorted(
            [(k, n, f) for k, (n, f) in want.items()], key=lambda t: (t[0] is not None, t[0] or 0))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_write_topic_to_a_folder_batch_and_stream(spark, sf001):
    from eventide.sources.tables import read_stream_table
    from eventide.sources.topic import encode_lines, write_topic
    from eventide.streaming.runner import run_available

    folder = tempfile.mkdtemp(prefix="eventide-topic-")
    lines = read_table(spark, sf001, "behavior_log")
    write_topic(encode_lines(lines, "line", "t"), os.path.join(folder, "batch"))
    assert spark.read.parquet(os.path.join(folder, "batch")).count() == lines.count()
    stream = encode_lines(read_stream_table(spark, sf001, "behavior_log"), "line", "t")
    query = write_topic(stream, os.path.join(folder, "stream"), os.path.join(folder, "ck"))
    query.processAllAvailable()
    query.stop()
    got = spark.read.parquet(os.path.join(folder, "stream"))
    assert got.count() == lines.count() and got.where(F.col("topic") != "t").count() == 0


def test_console_output_is_labelled(spark, capsys):
    from eventide.sources.sinks import to_console

    to_console(spark.range(3), "three rows")
    assert "--- three rows" in capsys.readouterr().out


def test_fold_merges_a_busy_key_in_levels(spark, monkeypatch):
    """Many batches in many tasks: no merge gets more of a key's states than the levels allow."""
    from eventide.operators import udf

    monkeypatch.setattr(udf, "STATES_PER_MERGE", 4)
    rows = spark.range(0, 6000, 1, 16).selectExpr("if(id % 3 = 0, id % 7, null) k", "id v")

    def total(part):
        return pd.DataFrame({"k": part["k"].iloc[:1], "n": [part["n"].sum()], "s": [part["s"].sum()], "most": [max(part["most"].max(), len(part))]})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = udf.mergeable_fold(
            rows, "k", "k long, n long, s long, most long", "k long, n long, s long, most long",
            lambda g: pd.DataFrame({"k": g["k"].iloc[:1].array, "n": [len(g)], "s": [g["v"].sum()], "most": [1]}), total, lambda s: s).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = rows.groupBy("k").agg({"v": "sum", "*": "count"}).selectExpr("k", "`count(1)`", "`sum(v)`").collect()
    assert sorted((r.k is None, r.k or 0, r.n, r.s) for r in got) == sorted((r[0] is None, r[0] or 0, r[1], r[2]) for r in want)
    assert max(r.most for r in got) <= 8  # two merged states from each of four tasks
