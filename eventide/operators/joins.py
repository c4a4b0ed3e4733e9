"""Joins of two event feeds: equi, interval, tumbling-window and reconciliation.

* ``equi_join``: every pair with equal keys (a many-to-many inner join).
* ``interval_join``: pairs with equal keys and ``a.ts + lo <= b.ts <= a.ts + hi``.
  Both sides also join on a time bucket, so a hot key is only paired with rows
  near in time instead of with all of its rows; AQE splits what is left skewed.
* ``window_join``: pairs with equal keys in the same tumbling window.
* ``reconcile``: per key, the earliest row of each side, matched when both exist
  within a tolerance, else one row per missing side.
* ``reconcile_one_to_one``: runs of alternating sides where each match consumes
  one row of each side, computed with skew-safe running aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import duration_ms
from eventide.operators.prefix import Running, default_splits, running_aggregates


def equi_join(a: DataFrame, b: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Every pair of rows with equal keys."""
    return a.join(b, on=key, how=how)


def interval_join(a: DataFrame, b: DataFrame, key: str, a_ts: str, b_ts: str, lo, hi) -> DataFrame:
    """Pairs with equal ``key`` and ``a_ts + lo <= b_ts <= a_ts + hi`` (both bounds inclusive).

    ``lo`` and ``hi`` are durations (ms or strings such as '-10 minutes').
    Columns of ``a`` and ``b`` must not clash except for ``key``.
    """
    lo_ms, hi_ms = _signed_ms(lo), _signed_ms(hi)
    if hi_ms < lo_ms:
        raise ValueError("interval upper bound is below the lower bound")
    width = max(hi_ms - lo_ms, 1)
    a_ms, b_ms = F.unix_millis(F.col(a_ts)), F.unix_millis(F.col(b_ts))
    # Each b row sits in one bucket; each a row lists the buckets its interval touches.
    b_side = b.withColumn("_bucket", F.floor(b_ms / F.lit(width)))
    first = F.floor((a_ms + F.lit(lo_ms)) / F.lit(width))
    last = F.floor((a_ms + F.lit(hi_ms)) / F.lit(width))
    a_side = a.withColumn("_bucket", F.explode(F.sequence(first, last)))
    cond = (b_ms >= a_ms + F.lit(lo_ms)) & (b_ms <= a_ms + F.lit(hi_ms))
    return a_side.join(b_side, on=[key, "_bucket"], how="inner").where(cond).drop("_bucket")


def window_join(a: DataFrame, b: DataFrame, key: str, a_ts: str, b_ts: str, size) -> DataFrame:
    """Pairs with equal ``key`` whose times fall in the same tumbling window of ``size``.

    Adds window_start and window_end.
    """
    ms = duration_ms(size)
    a_ms, b_ms = F.unix_millis(F.col(a_ts)), F.unix_millis(F.col(b_ts))
    a_side = a.withColumn("_ws", a_ms - F.pmod(a_ms, F.lit(ms)))
    b_side = b.withColumn("_ws", b_ms - F.pmod(b_ms, F.lit(ms)))
    joined = a_side.join(b_side, on=[key, "_ws"], how="inner")
    return joined.withColumns({
        "window_start": F.timestamp_millis(F.col("_ws")),
        "window_end": F.timestamp_millis(F.col("_ws") + F.lit(ms)),
    }).drop("_ws")


def reconcile(orders: DataFrame, payments: DataFrame, key: str = "order_id", ts: str = "ts",
              tolerance=None, matched: str = "matched", missing_payment: str = "payment_missing",
              missing_order: str = "order_missing") -> DataFrame:
    """Per key: earliest order time O and payment time P, then a status.

    Matched when both exist and ``|P - O| <= tolerance`` (any distance when the
    tolerance is None); otherwise one row per side present, naming the missing
    side. Output: key, status, order_ts, pay_ts. Each side is reduced to one row
    per key before the full outer join, so the join has no duplicate keys.
    """
    o = orders.groupBy(key).agg(F.min(ts).alias("order_ts"))
    p = payments.groupBy(key).agg(F.min(ts).alias("pay_ts"))
    both = o.join(p, on=key, how="full_outer")
    has_o, has_p = F.col("order_ts").isNotNull(), F.col("pay_ts").isNotNull()
    close = F.lit(True)
    if tolerance is not None:
        tol = duration_ms(tolerance)
        close = F.abs(F.unix_millis("pay_ts") - F.unix_millis("order_ts")) <= F.lit(tol)
    is_match = has_o & has_p & close
    outcomes = F.when(is_match, F.array(F.lit(matched))).otherwise(F.array_compact(F.array(
        F.when(has_o, F.lit(missing_payment)), F.when(has_p, F.lit(missing_order)))))
    rows = both.withColumn("status", F.explode(outcomes))
    return rows.select(
        key, "status",
        F.when(F.col("status") != F.lit(missing_order), F.col("order_ts")).alias("order_ts"),
        F.when(F.col("status") != F.lit(missing_payment), F.col("pay_ts")).alias("pay_ts"),
    )


def reconcile_one_to_one(orders: DataFrame, payments: DataFrame, key: str = "order_id", ts: str = "ts",
                         seq: str = "seq", timeout="5 seconds") -> DataFrame:
    """Match orders and payments one to one when keys repeat.

    Rows of both sides per key are ordered by (ts, orders first, seq). A row
    continues its predecessor's run when it is on the other side and at most
    ``timeout`` later; otherwise it starts a run. Positions 1-2, 3-4, ... of a
    run are matched pairs and a last odd row is unmatched. Output: key, status,
    first_side, order_seq, pay_seq, order_ts, pay_ts.
    """
    both = (orders.select(key, F.col(seq).alias("_seq"), F.col(ts).alias("_ts"), F.lit(0).alias("_side"))
            .unionByName(payments.select(key, F.col(seq).alias("_seq"), F.col(ts).alias("_ts"),
                                         F.lit(1).alias("_side"))))
    return one_to_one_pairs(both, key, timeout)


def one_to_one_pairs(both: DataFrame, key: str, timeout="5 seconds", waiting_first: bool = False,
                     mark_last: bool = False) -> DataFrame:
    """Pairs of the one-to-one matching over tagged rows (key, _seq, _ts, _side: 0 order, 1 payment).

    With ``waiting_first``, rows carry ``_pri`` (0 for rows already waiting, 1 for
    new rows) and waiting rows come first in their key whatever their time, as
    when a stream resumes with the rows it kept. With ``mark_last``, ``_last``
    marks an unmatched row that is its key's last row: it may still be matched by
    rows yet to come.
    """
    t_ms = duration_ms(timeout)
    both = both.withColumn("_t", F.unix_micros("_ts")).drop("_ts")
    if waiting_first:
        # One numeric column that grows with (_pri, _t) carries the bucketing.
        both = both.withColumn("_o", F.col("_pri").cast("double") * F.lit(1e18) + F.col("_t").cast("double"))
        order = ["_o", "_pri", "_t", "_side", "_seq"]
    else:
        order = ["_t", "_side", "_seq"]
    splits = default_splits(both, order[0])
    both = running_aggregates(both, [key], order, [
        Running("_prev_side", "last", "_side"), Running("_prev_t", "last", "_t"), Running("_n_before", "count", None),
    ], include_current=False, splits=splits)
    starts = ((F.col("_n_before") == 0) | (F.col("_prev_side") == F.col("_side"))
              | (F.col("_t") - F.col("_prev_t") > F.lit(t_ms * 1000)))
    both = both.withColumn("_start", F.when(starts, F.col("_n_before"))).drop("_prev_side", "_prev_t")
    # A row's run is the latest start up to it, and its pair has the number of the pair's first row.
    both = running_aggregates(both, [key], [order[0], "_n_before"], [Running("_run", "max", "_start")], splits=splits)
    both = both.withColumn("_pair", F.col("_n_before") - (F.col("_n_before") - F.col("_run")) % 2)
    is_order = F.col("_side") == 0
    pairs = both.groupBy(key, "_pair").agg(
        F.max(F.when(F.col("_n_before") == F.col("_pair"), F.col("_side"))).alias("_first_side"),
        F.count(F.lit(1)).alias("_n"),
        F.max("_n_before").alias("_pair_last"),
        F.max(F.when(is_order, F.col("_seq"))).alias("order_seq"),
        F.max(F.when(~is_order, F.col("_seq"))).alias("pay_seq"),
        F.timestamp_micros(F.max(F.when(is_order, F.col("_t")))).alias("order_ts"),
        F.timestamp_micros(F.max(F.when(~is_order, F.col("_t")))).alias("pay_ts"),
    )
    status = (F.when(F.col("_n") == 2, F.lit("matched"))
              .when(F.col("order_seq").isNotNull(), F.lit("payment_missing"))
              .otherwise(F.lit("order_missing")))
    first_side = F.when(F.col("_n") == 2, F.when(F.col("_first_side") == 0, F.lit("order")).otherwise(F.lit("payment")))
    cols = [key, status.alias("status"), first_side.alias("first_side"), "order_seq", "pay_seq", "order_ts", "pay_ts"]
    if not mark_last:
        return pairs.select(*cols)
    key_last = both.groupBy(key).agg(F.max("_n_before").alias("_key_last")).select(F.col(key).alias("_k"), "_key_last")
    pairs = pairs.join(key_last, on=pairs[key].eqNullSafe(key_last["_k"])).drop("_k")
    last = (F.col("_n") == 1) & (F.col("_pair_last") == F.col("_key_last"))
    return pairs.select(*cols, last.alias("_last"))


def _signed_ms(d) -> int:
    if isinstance(d, (int, float)):
        return int(d)
    s = str(d).strip()
    if s.startswith("-"):
        return -duration_ms(s[1:].strip())
    return duration_ms(s.lstrip("+").strip())

