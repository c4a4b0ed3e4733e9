"""Timer-driven operators in batch form: follow-ups, throttled means, rising alerts.

The streaming versions keep a pending timer per key and fire it when event time
passes it. In batch, rows of a key are handled in arrival order and the same
rule applies: before a row with time ``t`` is handled, a pending timer due
strictly before ``t`` fires; timers still pending at the end fire too.

Both are sequential per key, but neither holds a whole key in one task.

The throttled mean cuts a key's time into stretches. Each stretch works out, for every
timer that can be pending when it begins, which one is pending when it ends. Following a
key through that small table tells which timer each stretch really begins with, and all
stretches then report side by side.

The rising alert cuts a key at rows after which the past no longer matters: a row later
than every earlier row of its key by more than the timer period fires whatever timer is
pending, and a fall leaves no timer pending. These rows are found by running aggregates
with the skew-safe bucketed prefix. A segment between them is reduced to one row per rise
and folded on the JVM with ``aggregate``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import duration_ms
from eventide.operators.prefix import Running, default_splits, running_aggregates
from eventide.operators.udf import apply_sorted_frames


def delayed_followups(df: DataFrame, key: str, ts: str, delay, due: str = "due_ts") -> DataFrame:
    """One follow-up per distinct (key, ts + delay)."""
    d = duration_ms(delay)
    return df.select(F.col(key), (F.col(ts) + F.make_dt_interval(secs=F.lit(d / 1000.0))).alias(due)).distinct()


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialize to the session's checkpoint folder to cut lineage between passes."""
    from eventide.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: Periods that one stretch of a key's time spans when its timers are followed.
STRETCH_PERIODS = 1000
#: A time after all others, in milliseconds, at which the last pending timers have fired.
END_OF_TIME = 2**60


class _Stretches:
    """The rows of a frame, sorted by key, stretch and time, with the row that follows each as the setter of a timer.

    A timer set at ``t`` is due at ``t + period`` and fires at the first row later than
    that, which sets the next one.
    """

    def __init__(self, frame: pd.DataFrame, key: str, period: int):
        keys, start, t = frame[key], frame["_stretch"].to_numpy(), frame["_t"].to_numpy()
        same_key = (keys == keys.shift()) | (keys.isna() & keys.shift().isna())
        new = ~same_key.to_numpy(bool, na_value=False) | (np.diff(start, prepend=start[:1]) != 0)
        new[:1] = True
        self.new, self.group, self.start = new, np.cumsum(new) - 1, start
        self.span = (STRETCH_PERIODS + 1) * period + 2  # no timer reaches from one stretch's places into the next one's
        self.place = self.group * self.span + (t - start)
        self.following = self.after(self.group, t - start + period)

    def after(self, group: np.ndarray, due: np.ndarray) -> np.ndarray:
        """The group's first row later than ``due``, counted from the stretch's start; -1 if there is none."""
        at = np.searchsorted(self.place, group * self.span + np.clip(due, -1, self.span - 1), side="right")
        inside = at < len(self.group)
        inside[inside] = self.group[at[inside]] == group[inside]
        return np.where(inside, at, -1)


def _ways_through(records: DataFrame, key: str, key_type: str, period: int) -> DataFrame:
    """For each stretch and each timer that can be pending when it begins, the timer that is pending when it ends.

    A row says: a timer due before ``before`` (and in no earlier row of the stretch) leaves
    as the timer set at ``last``. At most one row per millisecond of the period.
    """

    def ways(frame: pd.DataFrame) -> pd.DataFrame:
        s = _Stretches(frame, key, period)
        rows = np.arange(len(frame))
        last = np.where(s.following < 0, rows, s.following)
        while not np.array_equal(further := last[last], last):
            last = further
        offset = frame["_t"].to_numpy() - s.start
        enters = s.new | (np.roll(offset, 1) < period)
        kept = rows[enters]
        ends = np.append((np.diff(last[kept]) != 0) | (np.diff(s.group[kept]) != 0), True)[: len(kept)]
        kept = kept[ends]
        return pd.DataFrame({key: frame[key].iloc[kept], "_stretch": s.start[kept],
                             "before": frame["_t"].iloc[kept], "last": frame["_t"].to_numpy()[last[kept]]})

    return apply_sorted_frames(records.select(key, "_stretch", "_t"), [key, "_stretch"], ["_t"], ways,
                               f"`{key}` {key_type}, _stretch long, before long, last long")


def _pending_at_start(ways: DataFrame, key: str, key_type: str, period: int) -> DataFrame:
    """The due time of the timer that is pending when each stretch begins; null for a key's first.

    Follows each key from stretch to stretch, holding only its latest timer.
    """

    def follow(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, stretch, due, left = object(), None, None, False
        for batch in batches:
            keys, starts, dues = [], [], []
            for k, start, before, last in zip(batch[key], batch["_stretch"], batch["before"], batch["last"], strict=True):
                k = None if pd.isna(k) else k
                if k != now:
                    now, stretch, due = k, None, None
                if start != stretch:
                    stretch, left = start, False
                    keys.append(k)
                    starts.append(start)
                    dues.append(due)
                if not left and (due is None or due < before):
                    due, left = last + period, True
            yield pd.DataFrame({key: pd.Series(keys, dtype=batch[key].dtype), "_stretch": pd.Series(starts, dtype="int64"),
                                "_due": pd.array(dues, "Int64")})

    partitions = int(ways.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (ways.repartition(partitions, key).sortWithinPartitions(key, "_stretch", "before")
            .mapInPandas(follow, f"`{key}` {key_type}, _stretch long, _due long"))


def throttled_mean(df: DataFrame, key: str, order: str, ts: str, value: str, period="1 second") -> DataFrame:
    """Each key's all-time mean, reported when its timer fires: key, report_no, report_ts, mean_value.

    The first row of a key sets a timer at ``t + period``; a firing timer reports
    the mean of the rows handled so far and the row that fired it sets the next.

    Only rows later than all earlier ones of their key can fire a timer, so only these
    are followed. A key's time is cut into stretches, which are worked through side by side.
    """
    p = duration_ms(period)
    key_type = df.schema[key].dataType.simpleString()
    rows = (df.where(F.col(value).isNotNull())
            .select(F.col(key), F.col(order), F.unix_millis(F.col(ts)).alias("_t"),
                    F.col(value).cast("bigint").alias("_v")))
    before = running_aggregates(rows, [key], [order], [
        Running("_sum", "sum", "_v"), Running("_cnt", "count", "_v"), Running("_latest", "max", "_t"),
    ], include_current=False, splits=default_splits(rows, order))
    later = before.where(F.col("_t").isNotNull() & (F.col("_latest").isNull() | (F.col("_t") > F.col("_latest"))))
    end = rows.groupBy(key).agg(F.lit(END_OF_TIME).cast("bigint").alias("_t"), F.sum("_v").alias("_sum"), F.count("_v").alias("_cnt"))
    records = _checkpointed(later.select(key, "_t", "_sum", "_cnt").unionByName(end).withColumn(
        "_stretch", F.col("_t") - F.pmod("_t", F.lit(STRETCH_PERIODS * p))))

    def fire(frame: pd.DataFrame) -> pd.DataFrame:
        """Follow the timers of all stretches at once, a step at a time."""
        is_start = frame["_sum"].isna() & frame["_cnt"].isna()
        starts, frame = frame[is_start], frame[~is_start].reset_index(drop=True)
        s = _Stretches(frame, key, p)
        due = starts["_due"].to_numpy("float64", na_value=np.nan)
        first, known = np.flatnonzero(s.new), ~np.isnan(due)
        due = np.where(known, starts["_due"].fillna(0).to_numpy("int64"), 0)
        at = np.where(known, s.after(np.arange(len(first)), due - s.start[first]), first)
        fired, dues = [at[known & (at >= 0)]], [due[known & (at >= 0)]]
        at = at[at >= 0]
        while len(at):
            following = s.following[at]
            goes_on = following >= 0
            fired.append(following[goes_on])
            dues.append(frame["_t"].to_numpy()[at[goes_on]] + p)
            at = following[goes_on]
        row = frame.iloc[np.concatenate(fired)]
        return pd.DataFrame({key: row[key].array, "_due": np.concatenate(dues),
                             "mean_value": row["_sum"].to_numpy("float64") / row["_cnt"].to_numpy("float64")})

    pending = _pending_at_start(_ways_through(records, key, key_type, p), key, key_type, p)
    both = records.unionByName(pending, allowMissingColumns=True)
    reports = apply_sorted_frames(both, [key, "_stretch"], ["_t"], fire, f"`{key}` {key_type}, _due long, mean_value double")
    numbered = running_aggregates(_checkpointed(reports), [key], ["_due"], [Running("report_no", "count", None)])
    return numbered.select(key, F.col("report_no").cast("bigint"),
                           F.timestamp_millis("_due").alias("report_ts"), "mean_value")


def rising_alert(df: DataFrame, key: str, order: str, ts: str, value: str, hold="1 second") -> DataFrame:
    """Alerts when a key's value rises and does not fall for ``hold``: key, alert_ts.

    A strict rise sets a timer at ``t + hold`` when none is pending; a strict
    fall cancels it; a firing timer emits an alert at its due time.
    """
    h = duration_ms(hold)
    rows = (df.where(F.col(value).isNotNull())
            .select(F.col(key), F.col(order), F.unix_millis(F.col(ts)).alias("_t"), F.col(value).alias("_v")))
    splits = default_splits(rows, order)
    rows = running_aggregates(rows, [key], [order], [
        Running("_prev_v", "last", "_v"), Running("_max_before", "max", "_t"), Running("_n_before", "count", None),
    ], include_current=False, splits=splits)
    has_prev = F.col("_n_before") > 0
    rows = rows.select(
        key, order, "_t",
        (has_prev & (F.col("_v") > F.col("_prev_v"))).alias("_rise"),
        (has_prev & (F.col("_v") < F.col("_prev_v"))).alias("_fall"),
        (F.col("_max_before").isNull() | (F.col("_t") > F.col("_max_before") + h)).alias("_gap"),
    )
    rows = running_aggregates(_checkpointed(rows.select(
        key, order, "_t", "_rise", F.when(F.col("_gap") | F.col("_fall"), F.col(order)).alias("_start_seq"),
        F.when(F.col("_rise"), 1).alias("_is_rise"))), [key], [order],
        [Running("_seg", "max", "_start_seq"), Running("_rises", "count", "_is_rise")], splits=splits)

    # Between two rises only the latest time matters: it tells whether a timer fired. So a
    # stretch of any length is one row here, and a segment, which has no fall, holds no more
    # rows than there are different values.
    stretch = F.col("_rises") - F.col("_rise").cast("int")
    stretches = rows.groupBy(key, "_seg", stretch.alias("_nth")).agg(
        F.max("_t").alias("latest"), F.max(F.when(F.col("_rise"), F.col("_t"))).alias("rise_t"),
        F.min(F.struct(F.col(order).alias("o"), F.col("_t").alias("t"))).alias("_first"))
    # A segment's pending timer fires at its end unless the next segment opens with
    # a fall at or before the due time (that fall cancels it first).
    segs = stretches.groupBy(key, "_seg").agg(
        F.array_sort(F.collect_list(F.struct("_nth", "latest", "rise_t"))).alias("_rows"),
        F.min("_first").getField("t").alias("_first_t"), F.count("rise_t").alias("_any_rise"))
    segs = segs.withColumn("_neg_seg", -F.col("_seg"))
    segs = running_aggregates(_checkpointed(segs), [key], ["_neg_seg"], [Running("_next_t", "last", "_first_t"),
                                                                         Running("_n_after", "count", None)],
                              include_current=False)
    segs = segs.where(F.col("_any_rise") > 0).withColumn(
        "_next_t", F.when(F.col("_n_after") > 0, F.col("_next_t")))
    zero = F.struct(F.lit(None).cast("bigint").alias("pending"), F.array().cast("array<bigint>").alias("out"))

    def step(acc, x):
        fire = acc["pending"].isNotNull() & (acc["pending"] < x["latest"])
        out = F.when(fire, F.concat(acc["out"], F.array(acc["pending"]))).otherwise(acc["out"])
        pending = F.when(fire, F.lit(None).cast("bigint")).otherwise(acc["pending"])
        pending = F.when(x["rise_t"].isNotNull() & pending.isNull(), x["rise_t"] + F.lit(h)).otherwise(pending)
        return F.struct(pending.alias("pending"), out.alias("out"))

    next_t = F.col("_next_t")

    def finish(acc):
        fires = acc["pending"].isNotNull() & (next_t.isNull() | (acc["pending"] < next_t))
        return F.when(fires, F.concat(acc["out"], F.array(acc["pending"]))).otherwise(acc["out"])

    alerts = segs.select(key, F.explode(F.aggregate("_rows", zero, step, finish)).alias("_due"))
    return alerts.select(key, F.timestamp_millis("_due").alias("alert_ts"))
