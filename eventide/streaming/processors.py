"""Keyed stateful processors for ``transformWithStateInPandas``.

Rows of a key reach a processor in micro-batches, unsorted within a batch; each
processor sorts its rows by arrival number and applies the same rule as the
batch operators in ``eventide.operators.timers``: a pending timer due strictly
before the next row's time fires before that row is handled.

Most run without Spark timers (time mode "None") because their rule only looks at
the key's own rows. A timer then fires when a later row of its key arrives; each
micro-batch also emits the key's pending timer (kind "pending"), so a reader of the
sink sees the timers that would fire at the end of input.

:class:`SilentKeyProcessor` and :class:`FollowupProcessor` register Spark timers, on
event time and on the job's clock: they act on a key that sends nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

RISING_OUTPUT = "key bigint, kind string, due_ms bigint"
THROTTLED_OUTPUT = "key bigint, kind string, report_no bigint, due_ms bigint, mean_value double"


def _sorted_rows(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [f for f in rows if len(f)]
    if not frames:
        return pd.DataFrame(columns=["seq", "t", "value"])
    df = pd.concat(frames, ignore_index=True)
    df = df[df["value"].notna()]
    return df.sort_values("seq", kind="stable")


class RisingAlertProcessor(StatefulProcessor):
    """Alert when a key's value rises and does not fall for ``hold_ms``.

    Input columns: key, seq, t (ms), value. State: previous value, pending due time.
    """

    def __init__(self, hold_ms: int = 1000):
        self.hold_ms = int(hold_ms)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("rising", "prev int, pending bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        prev, pending = self.state.get() if self.state.exists() else (None, None)
        alerts = []
        batch = _sorted_rows(rows)
        for t, v in zip(batch["t"].tolist(), batch["value"].tolist()):
            t, v = int(t), int(v)
            if pending is not None and pending < t:
                alerts.append(pending)
                pending = None
            if prev is not None:
                if v < prev:
                    pending = None
                elif v > prev and pending is None:
                    pending = t + self.hold_ms
            prev = v
        self.state.update((prev, pending))
        k = key[0]
        yield pd.DataFrame({
            "key": [k] * (len(alerts) + 1),
            "kind": ["alert"] * len(alerts) + ["pending"],
            "due_ms": pd.array(alerts + [pending], dtype="Int64"),
        })

    def close(self) -> None:
        pass


class ThrottledMeanProcessor(StatefulProcessor):
    """Report a key's all-time mean at most once per ``period_ms``, only after new rows.

    Input columns: key, seq, t (ms), value. State: sum, count, pending due time and
    the number of reports so far.
    """

    def __init__(self, period_ms: int = 1000):
        self.period_ms = int(period_ms)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("throttled", "total bigint, n bigint, pending bigint, reports bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        total, n, pending, reports = self.state.get() if self.state.exists() else (0, 0, None, 0)
        out_no, out_due, out_mean = [], [], []
        batch = _sorted_rows(rows)
        for t, v in zip(batch["t"].tolist(), batch["value"].tolist()):
            t, v = int(t), int(v)
            if pending is not None and pending < t:
                reports += 1
                out_no.append(reports)
                out_due.append(pending)
                out_mean.append(total / n)
                pending = None
            total += v
            n += 1
            if pending is None:
                pending = t + self.period_ms
        self.state.update((total, n, pending, reports))
        k = key[0]
        yield pd.DataFrame({
            "key": [k] * (len(out_no) + 1),
            "kind": ["report"] * len(out_no) + ["pending"],
            "report_no": pd.array(out_no + [reports + 1 if pending is not None else None], dtype="Int64"),
            "due_ms": pd.array(out_due + [pending], dtype="Int64"),
            "mean_value": out_mean + [total / n if n else None],
        })

    def close(self) -> None:
        pass


ONE_TO_ONE_OUTPUT = ("order_id string, kind string, status string, first_side string, order_seq bigint, "
                     "pay_seq bigint, order_us bigint, pay_us bigint")


class OneToOneMatchProcessor(StatefulProcessor):
    """Match orders and payments of one order id one to one, over two connected streams.

    Input columns: order_id, side (0 order, 1 payment), seq, t (µs); rows are
    handled in (t, side, seq) order. At most one row waits per key: a row on the
    other side at most ``timeout_us`` after it matches it; any other row sends the
    waiting row out unmatched and waits itself. Each micro-batch also emits the
    row still waiting (kind "pending"), which is unmatched if the input ends.
    """

    def __init__(self, timeout_us: int = 5_000_000):
        self.timeout_us = int(timeout_us)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("waiting", "side int, seq bigint, t bigint")

    @staticmethod
    def _unmatched(key, side, seq, t):
        if side == 0:
            return (key, "final", "payment_missing", None, seq, None, t, None)
        return (key, "final", "order_missing", None, None, seq, None, t)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frames = [f for f in rows if len(f)]
        k = key[0]
        waiting = self.state.get() if self.state.exists() else None
        out = []
        if frames:
            batch = pd.concat(frames, ignore_index=True).sort_values(["t", "side", "seq"], kind="stable")
            for side, seq, t in zip(batch["side"].tolist(), batch["seq"].tolist(), batch["t"].tolist()):
                side, seq, t = int(side), int(seq), int(t)
                if waiting is not None and waiting[0] != side and t - waiting[2] <= self.timeout_us:
                    o, p = (waiting, (side, seq, t)) if waiting[0] == 0 else ((side, seq, t), waiting)
                    out.append((k, "final", "matched", "order" if waiting[0] == 0 else "payment",
                                o[1], p[1], o[2], p[2]))
                    waiting = None
                else:
                    if waiting is not None:
                        out.append(self._unmatched(k, *waiting))
                    waiting = (side, seq, t)
        if waiting is None:
            self.state.clear()
            out.append((k, "pending", None, None, None, None, None, None))
        else:
            self.state.update(waiting)
            pending = self._unmatched(k, *waiting)
            out.append((k, "pending", *pending[2:]))
        cols = ["order_id", "kind", "status", "first_side", "order_seq", "pay_seq", "order_us", "pay_us"]
        df = pd.DataFrame(out, columns=cols)
        for c in ["order_seq", "pay_seq", "order_us", "pay_us"]:
            df[c] = df[c].astype("Int64")
        yield df

    def close(self) -> None:
        pass


RUNNING_COUNT_OUTPUT = "word string, line_id bigint, pos int, running_count bigint"


class RunningCountProcessor(StatefulProcessor):
    """Per-row running count of a key (a word) in arrival order (line_id, pos).

    State: the key's count so far. Every input row is emitted with the count up
    to and including it, which update-mode aggregation cannot give (it emits
    once per key and micro-batch).
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("count", "n bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frames = [f for f in rows if len(f)]
        if not frames:
            return
        batch = pd.concat(frames, ignore_index=True).sort_values(["line_id", "pos"], kind="stable")
        start = self.state.get()[0] if self.state.exists() else 0
        counts = pd.Series(range(start + 1, start + 1 + len(batch)), dtype="int64")
        self.state.update((int(start + len(batch)),))
        yield pd.DataFrame({"word": [key[0]] * len(batch), "line_id": batch["line_id"].to_numpy(),
                            "pos": batch["pos"].to_numpy(), "running_count": counts.to_numpy()})

    def close(self) -> None:
        pass


RUNNING_STATS_OUTPUT = "seq bigint, key bigint, running_count bigint, running_sum bigint, running_max int"


class RunningStatsProcessor(StatefulProcessor):
    """Per-row running count, sum and maximum of a key's values in arrival order (seq).

    Input columns: key, seq, value (rows without a value are skipped upstream).
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("stats", "n bigint, total bigint, hi int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frames = [f for f in rows if len(f)]
        if not frames:
            return
        batch = pd.concat(frames, ignore_index=True).sort_values("seq", kind="stable")
        n, total, hi = self.state.get() if self.state.exists() else (0, 0, None)
        values = batch["value"].astype("int64")
        counts = n + pd.Series(range(1, len(batch) + 1), dtype="int64")
        sums = total + values.cumsum().to_numpy()
        maxes = values.cummax().to_numpy() if hi is None else pd.Series(values).clip(lower=hi).cummax().to_numpy()
        self.state.update((int(counts.iloc[-1]), int(sums[-1]), int(maxes[-1])))
        yield pd.DataFrame({"seq": batch["seq"].to_numpy(), "key": [key[0]] * len(batch),
                            "running_count": counts.to_numpy(), "running_sum": sums,
                            "running_max": maxes.astype("int32")})

    def close(self) -> None:
        pass


SILENT_OUTPUT = "key bigint, last_ms bigint, alert_ms bigint"


class SilentKeyProcessor(StatefulProcessor):
    """Alert ``silence_ms`` after a key's latest event time, by an event-time timer.

    Input columns: key, seq, t (ms) and watermark (ms, null at first), the watermark in force
    when the row arrived. A timer that this watermark has passed fires before the row counts,
    so the alerts don't depend on how the rows are cut into micro-batches. A row that comes
    again, or has no seq, is passed over. State: latest time, whether its alert is still due,
    and the last seq.
    """

    def __init__(self, silence_ms: int = 5000):
        self.silence_ms = int(silence_ms)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("latest", "last_ms bigint, waiting boolean, seq bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        last, waiting, seen = self.state.get() if self.state.exists() else (None, False, None)
        registered = last if waiting else None
        alerts = []
        batch = pd.concat(list(rows), ignore_index=True).dropna(subset=["seq"]).sort_values("seq")
        for seq, t, watermark in zip(batch["seq"].tolist(), batch["t"].tolist(), batch["watermark"].tolist(), strict=True):
            if seen is not None and seq <= seen:
                continue
            seen = int(seq)
            if waiting and last + self.silence_ms <= watermark:  # never for the first row, whose watermark is NaN
                alerts.append(last)
                waiting = False
            if last is None or t > last:
                last, waiting = int(t), True
        if seen is None:
            return
        self.state.update((last, waiting, seen))
        due = last if waiting else None
        if registered != due:
            if registered is not None:
                self.handle.deleteTimer(registered + self.silence_ms)
            if due is not None:
                self.handle.registerTimer(due + self.silence_ms)
        yield self._alerts(key[0], alerts)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, waiting, seen = self.state.get()
        if waiting and expiredTimerInfo.getExpiryTimeInMs() == last + self.silence_ms:
            self.state.update((last, False, seen))
            yield self._alerts(key[0], [last])

    def _alerts(self, key: int, lasts: list[int]) -> pd.DataFrame:
        return pd.DataFrame({"key": [key] * len(lasts), "last_ms": lasts, "alert_ms": [t + self.silence_ms for t in lasts]}).astype("int64")

    def close(self) -> None:
        pass


FOLLOWUP_OUTPUT = "key string, due_ms bigint, sent_ms bigint"


class FollowupProcessor(StatefulProcessor):
    """Send a follow-up ``delay_ms`` after a key's rows reach the job, by a timer on the job's clock.

    Rows of a key that arrive together share one follow-up. Later rows neither cancel nor
    move an earlier one. The timers are all the state there is.
    """

    def __init__(self, delay_ms: int = 10_000):
        self.delay_ms = int(delay_ms)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for _ in rows:
            pass
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.delay_ms)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"key": [key[0]], "due_ms": [expiredTimerInfo.getExpiryTimeInMs()],
                            "sent_ms": [timerValues.getCurrentProcessingTimeInMs()]})

    def close(self) -> None:
        pass
