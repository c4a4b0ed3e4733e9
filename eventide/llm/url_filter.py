"""URL rules as one bit-parallel wildcard automaton.

Each rule is a glob over the canonical URL ``.host/path``: ``?`` is any character but
``/``, ``*`` any run without ``/``, ``**`` any run. The rules' states lie side by side in
64-bit words; one shift and two masks per character move all rules of all URLs of a
batch forward (Shift-And with loops for the wildcards and a carry between words).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import free_name, text_or_empty

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for ``host``, its subdomains and every path that starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


class GlobAutomaton:
    """All globs at once over UTF-8 bytes."""

    def __init__(self, globs: Sequence[str]):
        steps: list[tuple[int, int]] = []  # (state, byte or -1 for "?")
        loops: list[tuple[int, bool]] = []  # (state, also over "/")
        self.first, self.last, state = [], [], -1
        for glob in globs:
            state += 1
            self.first.append(state)
            data, i = glob.encode(), 0
            while i < len(data):
                if data[i : i + 1] == b"*":
                    deep = data[i : i + 2] == b"**"
                    loops.append((state, deep))
                    i += 2 if deep else 1
                    continue
                state += 1
                steps.append((state, -1 if data[i : i + 1] == b"?" else data[i]))
                i += 1
            self.last.append(state)
        self.words = state // 64 + 1
        self.enter = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        slash = ord("/")
        for s, byte in steps:
            at = [byte] if byte >= 0 else [b for b in range(256) if b != slash]
            self.enter[at, s // 64] |= np.uint64(1 << (s % 64))
        for s, deep in loops:
            at = [b for b in range(256) if deep or b != slash]
            self.stay[at, s // 64] |= np.uint64(1 << (s % 64))
        self.start = np.zeros(self.words, np.uint64)
        for s in self.first:
            self.start[s // 64] |= np.uint64(1 << (s % 64))

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """A row per text, a column per glob: whether the whole text fits."""
        data = [t.encode("utf-8", "replace") for t in texts]
        sizes = np.array([len(d) for d in data], np.int64)
        order = np.argsort(-sizes, kind="stable")
        flat = np.frombuffer(b"".join(data), np.uint8)
        starts = (np.cumsum(sizes) - sizes)[order]
        falling = -sizes[order]
        live = np.repeat(self.start[None, :], len(data), axis=0)
        one, top = np.uint64(1), np.uint64(63)
        for pos in range(int(sizes.max(initial=0))):
            n = int(np.searchsorted(falling, -pos, side="left"))  # texts longer than pos
            byte, now = flat[starts[:n] + pos], live[:n]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            live[:n] = (moved & self.enter[byte]) | (now & self.stay[byte])
        out = np.zeros((len(data), len(self.last)), bool)
        for k, s in enumerate(self.last):
            out[order, k] = (live[:, s // 64] >> np.uint64(s % 64)) & one > 0
        return out


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    Of the rules that fit, the longest decides (the first of equally long ones). A URL
    that no rule fits gets ``default`` and a null rule; a null URL or one without
    ``://`` has an empty host and path. Columns of the same names are replaced.
    """
    ranked = sorted(rules, key=lambda r: -len(r.text))
    automaton = GlobAutomaton([r.glob for r in ranked])

    @F.pandas_udf("int")
    def longest(canonical: pd.Series) -> pd.Series:
        fits = automaton.matches(canonical.tolist())
        return pd.Series(np.where(fits.any(axis=1), fits.argmax(axis=1), -1))

    address = text_or_empty(url)
    host, path, best = (free_name(pages, name) for name in ("__host", "__path", "__rule"))
    parts = pages.select("*", F.translate(F.regexp_extract(address, URL_PARTS, 1), UPPER, LOWER).alias(host),
                         F.regexp_extract(address, URL_PARTS, 2).alias(path))
    at = longest(F.concat(F.lit("."), host, path)) if ranked else F.lit(-1)
    judged = parts.withColumn(best, at)
    texts, verdicts = F.array(*[F.lit(r.text) for r in ranked]), F.array(*[F.lit(r.verdict) for r in ranked])
    known = F.col(best) >= 0
    rule, verdict = ((F.when(known, F.get(a, F.col(best))) for a in (texts, verdicts)) if ranked
                     else (F.lit(None).cast("string"),) * 2)
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return judged.select(*kept, F.col(host).alias("host"), F.col(path).alias("path"), rule.alias("rule"),
                         F.coalesce(verdict, F.lit(default)).alias("verdict"))
