"""Property tests: random inputs, including hot keys, null keys and sparse arrival
numbers, against straightforward sequential computations."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators.joins import reconcile_one_to_one
from eventide.operators.prefix import Running, running_aggregates

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),   # a hot key and a null key
        st.one_of(st.none(), st.integers(-5, 50)),                 # values, some null
    ),
    min_size=1, max_size=80,
)


@SETTINGS
@given(rows=rows_strategy, spread=st.sampled_from([1, 7, 10**12]), rows_per_bucket=st.sampled_from([1, 3, 1000]))
def test_bucketed_prefix_matches_cumulative(spark, rows, spread, rows_per_bucket):
    # Arrival numbers are unique and increasing; a huge spread puts most rows in a few buckets.
    data = [(k, i * spread + (i % 3), v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, seq bigint, v int")
    out = running_aggregates(df, ["k"], ["seq"], [
        Running("c", "count", None), Running("s", "sum", "v"), Running("m", "max", "v"),
        Running("l", "last", "v"),
    ], rows_per_bucket=rows_per_bucket, min_buckets=4).toPandas().sort_values("seq")
    prev = running_aggregates(df, ["k"], ["seq"], [Running("p", "last", "v"), Running("n", "count", None)],
                              include_current=False, rows_per_bucket=rows_per_bucket,
                              min_buckets=4).toPandas().sort_values("seq")
    pdf = pd.DataFrame(data, columns=["k", "seq", "v"]).sort_values("seq")
    state: dict = {}
    for (_, r), (_, o), (_, q) in zip(pdf.iterrows(), out.iterrows(), prev.iterrows()):
        st_ = state.setdefault(r.k, {"c": 0, "s": None, "m": None, "l": None, "seen": False})
        assert (q.n, None if pd.isna(q.p) else int(q.p)) == (st_["c"], st_["l"] if st_["seen"] else None)
        v = None if pd.isna(r.v) else int(r.v)
        st_["c"] += 1
        if v is not None:
            st_["s"] = v if st_["s"] is None else st_["s"] + v
            st_["m"] = v if st_["m"] is None else max(st_["m"], v)
        st_["l"], st_["seen"] = v, True
        got = (o.c, None if pd.isna(o.s) else int(o.s), None if pd.isna(o.m) else int(o.m),
               None if pd.isna(o.l) else int(o.l))
        assert got == (st_["c"], st_["s"], st_["m"], st_["l"])


def _one_to_one_model(rows, timeout_ms):
    """rows: (key, side, seq, t_ms). Sequential matching with one waiting row per key."""
    out = []
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[3], r[1], r[2]))
        waiting = None
        for _, side, seq, t in rs:
            if waiting is not None and waiting[0] != side and t - waiting[2] <= timeout_ms:
                o, p = (waiting, (side, seq, t)) if waiting[0] == 0 else ((side, seq, t), waiting)
                out.append((k, "matched", "order" if waiting[0] == 0 else "payment", o[1], p[1]))
                waiting = None
            else:
                if waiting is not None:
                    out.append((k, "payment_missing" if waiting[0] == 0 else "order_missing", None,
                                waiting[1] if waiting[0] == 0 else None, waiting[1] if waiting[0] == 1 else None))
                waiting = (side, seq, t)
        if waiting is not None:
            out.append((k, "payment_missing" if waiting[0] == 0 else "order_missing", None,
                        waiting[1] if waiting[0] == 0 else None, waiting[1] if waiting[0] == 1 else None))
    return sorted(out, key=repr)


events_strategy = st.lists(
    st.tuples(st.sampled_from(["x", "x", "y", "z"]), st.integers(0, 1), st.integers(0, 20_000)),
    min_size=1, max_size=40,
)


@SETTINGS
@given(events=events_strategy)
def test_one_to_one_matches_sequential_model(spark, events):
    rows = [(k, side, i, t) for i, (k, side, t) in enumerate(events)]
    schema = "seq bigint, order_id string, ts timestamp"
    orders = spark.createDataFrame([(s, k, EPOCH + dt.timedelta(milliseconds=t)) for k, side, s, t in rows
                                    if side == 0], schema)
    pays = spark.createDataFrame([(s, k, EPOCH + dt.timedelta(milliseconds=t)) for k, side, s, t in rows
                                  if side == 1], schema)
    got = sorted(((r.order_id, r.status, r.first_side, r.order_seq, r.pay_seq)
                  for r in reconcile_one_to_one(orders, pays).collect()), key=repr)
    assert got == _one_to_one_model(rows, 5000)
