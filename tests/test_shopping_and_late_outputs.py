"""Pairs of items of heavy buyers, in-place upserts, side outputs of late rows and changing scans."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventide.operators.pairs import most_shared, shared_pairs
from eventide.operators.transforms import redistribute
from eventide.plans import keyed_lines, kv


@pytest.mark.parametrize("block", [1, 3, 500])
def test_pairs_equal_all_combinations(spark, block):
    draw = random.Random(1)
    baskets = {f"u{u}": {f"i{draw.randrange(30)}" for _ in range(draw.choice([1, 2, 5, 25]))} for u in range(40)} | {"": {"", "i1", "i2"}}
    rows = [(u, i) for u, items in baskets.items() for i in items] * 2 + [(None, "i1"), ("u1", None)]
    got = shared_pairs(spark.createDataFrame(rows, "u string, i string"), "u", "i", 2, "n", block).collect()
    want = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    assert {(r.a, r.b): r.n for r in got} == {pair: n for pair, n in want.items() if n >= 2}
    assert len(got) == len({(r.a, r.b) for r in got})


def test_pairs_of_a_buyer_of_twenty_thousand_items(spark):
    rows = spark.range(20_000).selectExpr("'all' u", "id i").unionByName(spark.range(3000).selectExpr("'some' u", "id * 7 % 20011 i"))
    shared = {i * 7 % 20011 for i in range(3000)} & set(range(20_000))
    assert shared_pairs(rows, "u", "i").count() == len(shared) * (len(shared) - 1) // 2


@pytest.mark.parametrize("largest", [0, 2, 12])
@pytest.mark.parametrize("least", [1, 2, 3])
def test_most_shared_values_equal_ranked_combinations(spark, largest, least):
    draw = random.Random(5)
    baskets = {f"u{u}": {f"i{draw.randrange(40)}" for _ in range(draw.choice([1, 2, 5, 30]))} for u in range(25)} | {"": {"", "i1", "i2"}}
    rows = [(u, i) for u, items in baskets.items() for i in items] * 2 + [(None, "i1"), ("u1", None)]
    got = most_shared(spark.createDataFrame(rows, "u string, i string"), "u", "i", 5, least, "n", largest).collect()
    shared = Counter((a, b) for items in baskets.values() for a in items for b in items if a != b)
    want = set()
    for item in {a for a, _ in shared}:
        others = sorted((-n, b) for (a, b), n in shared.items() if a == item and n >= least)
        want |= {(item, rank, b, -n) for rank, (n, b) in enumerate(others[:5], 1)}
    assert sorted((r.i, r.rank, r.other, r.n) for r in got) == sorted(want)


def test_most_shared_values_of_buyers_of_a_hundred_thousand_items(spark):
    # Paired with each other, these items would make five billion pairs.
    rows = spark.range(100_000).selectExpr("explode(array('x', 'y')) u", "id i")
    got = most_shared(rows, "u", "i", 2)
    assert got.count() == 200_000
    assert {(r.other, r.groups) for r in got.where("i = 77777").collect()} == {(0, 2), (1, 2)}


def write(folder, name: str, columns: dict) -> None:
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def updates(folder, rows: list[tuple[str, int | None]]) -> None:
    write(folder, "kv_updates", {"seq": pa.array(range(len(rows)), pa.int64()), "k": pa.array([k for k, _ in rows], pa.string()),
                                 "v": pa.array([v for _, v in rows], pa.int32()), "ts": pa.array([0] * len(rows), pa.timestamp("us", "UTC"))})


def test_upserts_change_the_same_table_in_place(spark, tmp_path):
    write(tmp_path, "kv_target", {"k": ["a", "a", "b", "c"], "v": pa.array([1, 2, 3, None], pa.int32())})
    table = str(tmp_path / "table")

    def apply() -> list[tuple]:
        return sorted(((r.k, r.v) for r in kv.jdbc_upsert(spark, str(tmp_path), table).collect()), key=str)

    updates(tmp_path, [("a", 5), ("b", 3), ("d", 1), ("d", 9), ("b", None), ("far_too_long_key", 1)])
    assert apply() == [("a", 5), ("a", 5), ("b", 3), ("c", None), ("d", 9)]
    versions = sorted(os.listdir(f"{table}/table"))
    assert apply() == [("a", 5), ("a", 5), ("b", 3), ("c", None), ("d", 9)]
    assert sorted(os.listdir(f"{table}/table")) == versions  # nothing was written
    updates(tmp_path, [("c", 7), ("e", 8)])
    assert apply() == [("a", 5), ("a", 5), ("b", 3), ("c", 7), ("d", 9), ("e", 8)]


def test_late_rows_are_in_the_side_outputs_and_no_rows_give_none(spark, tmp_path):
    lines = [f"k {s}" for s in (1, 2, 30, 1, 28, 31, 40, 2)]
    write(tmp_path, "keyed_lines", {"seq": pa.array(range(8), pa.int64()), "line": lines})
    folder = str(tmp_path)
    assert keyed_lines.late_rows(spark, folder, f"{folder}/a").count() == 8
    assert sorted(r.seq for r in spark.read.parquet(f"{folder}/a/is_late=true").collect()) == [3, 4, 7]
    keyed_lines.window_late_split(spark, folder, f"{folder}/b")
    assert sorted(r.seq for r in spark.read.parquet(f"{folder}/b/lateness=too_late").collect()) == [3, 4, 7]
    keyed_lines.allowed_lateness(spark, folder, out=f"{folder}/c")
    assert sorted(r.seq for r in spark.read.parquet(f"{folder}/c/lateness=too_late").collect()) == [3, 7]
    write(tmp_path, "keyed_lines", {"seq": pa.array([], pa.int64()), "line": pa.array([], pa.string())})
    for job in (keyed_lines.late_rows, keyed_lines.window_late_split, keyed_lines.allowed_lateness):
        assert job(spark, folder).count() == 0


def test_redistribute_keeps_rows_when_files_are_cut_differently(spark, tmp_path):
    path, setting = str(tmp_path / "t"), "spark.sql.files.minPartitionNum"
    spark.range(100_000).coalesce(3).write.parquet(path)
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "2")
    spread = redistribute(spark.read.parquet(path), 7)
    spark.conf.set(setting, "31")
    try:
        assert spread.distinct().count() == 100_000
    finally:
        spark.conf.set(setting, before) if before else spark.conf.unset(setting)
