"""Parsing epoch times from text and time-bucket arithmetic.

Times are Spark ``timestamp`` values; windows are aligned to the epoch, so none
of these expressions depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest accepted epoch second: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253402300799

_UNIT_PER_SECOND = {"seconds": 1, "milliseconds": 1000}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_epoch_text(text) -> Column:
    """True when the text is an optional sign followed by ASCII digits, nothing else."""
    return _col(text).rlike("^[+-]?[0-9]+\\z")


def parse_epoch(text, unit: str = "seconds") -> Column:
    """Parse signed ASCII digits as a time since the epoch in ``unit``.

    Gives null unless the text is an optional ``+``/``-`` and digits whose value
    lies within [0, 9999-12-31 23:59:59] seconds. No trimming: a space makes the
    text invalid. Leading zeros are allowed; digit strings too long for a long
    are out of range.
    """
    if unit not in _UNIT_PER_SECOND:
        raise ValueError(f"unit must be one of {sorted(_UNIT_PER_SECOND)}, got {unit!r}")
    per_second = _UNIT_PER_SECOND[unit]
    text = _col(text)
    # The regex rejects spaces and other text that the lenient cast would accept.
    value = F.when(is_epoch_text(text), text.try_cast("bigint"))
    ok = value.between(0, MAX_EPOCH_SECONDS * per_second)
    ts = F.timestamp_seconds(value) if per_second == 1 else F.timestamp_millis(value)
    return F.when(ok, ts)


def epoch_millis(ts) -> Column:
    return F.unix_millis(_col(ts))


def millis_to_ts(ms) -> Column:
    return F.timestamp_millis(_col(ms))


def window_start(ts, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` holding ``ts``."""
    ms = epoch_millis(ts)
    return millis_to_ts(ms - F.pmod(ms, F.lit(size_ms)))


def duration_ms(d) -> int:
    """Milliseconds of a duration given as a number of ms or a string like '5 seconds'."""
    if isinstance(d, (int, float)):
        return int(d)
    amount, unit = str(d).split()
    unit = unit.lower().rstrip("s")
    factor = {"millisecond": 1, "ms": 1, "second": 1000, "minute": 60_000,
              "hour": 3_600_000, "day": 86_400_000}[unit]
    return int(float(amount) * factor)
