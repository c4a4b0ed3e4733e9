"""Small sequential models of the timer operators, written row by row as a stream
processor would handle them. Tests compare the Spark operators with these."""

from __future__ import annotations

from collections import defaultdict


def throttled_mean_model(rows, period_ms: int):
    """rows: (key, seq, t_ms, value). Returns [(key, report_no, due_ms, mean)]."""
    by_key = defaultdict(list)
    for k, s, t, v in rows:
        if v is not None:
            by_key[k].append((s, t, v))
    out = []
    for k, rs in by_key.items():
        rs.sort()
        total = count = 0
        pending = None
        n = 0
        for _, t, v in rs:
            if pending is not None and pending < t:
                n += 1
                out.append((k, n, pending, total / count))
                pending = None
            total += v
            count += 1
            if pending is None:
                pending = t + period_ms
        if pending is not None:
            n += 1
            out.append((k, n, pending, total / count))
    return out


def rising_alert_model(rows, hold_ms: int):
    """rows: (key, seq, t_ms, value). Returns [(key, due_ms)]."""
    by_key = defaultdict(list)
    for k, s, t, v in rows:
        if v is not None:
            by_key[k].append((s, t, v))
    out = []
    for k, rs in by_key.items():
        rs.sort()
        prev = None
        pending = None
        for _, t, v in rs:
            if pending is not None and pending < t:
                out.append((k, pending))
                pending = None
            if prev is not None:
                if v < prev:
                    pending = None
                elif v > prev and pending is None:
                    pending = t + hold_ms
            prev = v
        if pending is not None:
            out.append((k, pending))
    return out
