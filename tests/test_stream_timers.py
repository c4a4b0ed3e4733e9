"""Timers on streams fire without a further row of their key, however the rows are cut."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventide.sources.tables import read_table
from eventide.streaming import timers
from eventide.streaming.runner import run_available

START = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)


def silent_keys(rows: list[tuple[int, int]], silence: int = 5000, delay: int = 5000) -> list[tuple[int, int, int]]:
    """Alerts (key, last time, alert time in ms) row by row, from (key, time) in arrival order."""
    alerts, latest, waiting, newest = [], {}, {}, None
    for key, t in rows:
        if newest is not None:
            for k in [k for k, last in waiting.items() if last + silence <= newest - delay - 1]:
                alerts.append((k, waiting.pop(k)))
        if key not in latest or t > latest[key]:
            latest[key] = waiting[key] = t
        newest = t if newest is None else max(newest, t)
    return sorted((k, last, last + silence) for k, last in [*alerts, *waiting.items()])


def ms(ts: dt.datetime) -> int:
    return round(ts.timestamp() * 1000)


def alerts_of(df) -> list[tuple[int, int, int]]:
    return sorted((r.key, ms(r.last_ts), ms(r.alert_ts)) for r in df.collect())


@pytest.mark.parametrize("cuts", [[], [20, 21, 150], [100]])
def test_silent_keys_do_not_depend_on_micro_batches_or_restarts(spark, tmp_path, cuts):
    draw = random.Random(4)
    clock, rows = 0, []
    for _ in range(300):
        clock += draw.choice([100, 800, 3000])
        rows.append((draw.choice([1, 1, 1, 2, 3, 4, 5]), clock - draw.choice([0, 0, 0, 2000, 9000])))
    rows[0] = (9, 0)  # a key that never reports again
    table = tmp_path / "int_readings.parquet"
    table.mkdir()
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
        part = rows[a:b]
        pq.write_table(pa.table({
            "seq": pa.array(range(a, b), pa.int64()), "key": pa.array([k for k, _ in part], pa.int64()),
            "ts": pa.array([START + dt.timedelta(milliseconds=t) for _, t in part], pa.timestamp("us", "UTC")),
            "value": pa.array([None] * len(part), pa.int32())}), table / f"part-{i}.parquet")
        got = timers.silent_key_alert(spark, str(tmp_path), work=str(tmp_path / "work"), finished=b == len(rows))
        if a > 50 or b == 150:
            assert (9, ms(START), ms(START) + 5000) in alerts_of(got)  # sent before the input ends
    base = ms(START)
    assert alerts_of(got) == [(k, base + last, base + due) for k, last, due in silent_keys(rows)]


def test_silent_keys_of_the_table_in_small_micro_batches(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "int_readings").orderBy("seq").collect()
    clocked = str(tmp_path / "clocked")
    run_available(timers.clocked_readings_writer(spark, sf0001, clocked), str(tmp_path / "a"))
    timers.end_of_readings(spark, clocked)
    run_available(timers.silent_keys_writer(spark, clocked, str(tmp_path / "sink"), max_files_per_trigger=1), str(tmp_path / "b"))
    assert alerts_of(timers.read_silent_keys(spark, str(tmp_path / "sink"))) == silent_keys([(r.key, ms(r.ts)) for r in rows])


def test_no_readings_no_alerts(spark, tmp_path):
    os.makedirs(tmp_path / "int_readings.parquet")
    assert timers.silent_key_alert(spark, str(tmp_path)).count() == 0


def test_followups_are_sent_while_no_row_comes_in(spark, sf0001):
    got = timers.live_click_followups(spark, sf0001, delay="3 seconds").collect()
    assert {r.user for r in got} == {r.user for r in read_table(spark, sf0001, "url_visits").select("user").distinct().collect()}
    assert len(got) == len({(r.user, r.due_ts) for r in got})
    assert all(r.sent_ts >= r.due_ts for r in got)
