"""Best-fit packing of documents into training sequences of several permitted lengths.

Only how many pieces there are of each length matters for a packing, so the plan is
made from that histogram: at most one entry per token count up to the longest
sequence, whatever the size of the corpus. Pieces are placed from long to short, each
into the open bin that it fills best. Where none has room, the bin size is opened that
costs least per token it can still be filled with. At the end each bin shrinks to the
smallest permitted length that holds its contents. Executors then number the pieces of
each length and look their places up in the plan.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import stored, text_or_empty

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Pieces of one length that are numbered in one task.
PIECES_PER_BUCKET = 200_000


def sequence_cost(length: int) -> float:
    """Cost of training on one sequence: linear work, attention and a fixed overhead."""
    return 64 + length * (1 + length / 65_536)


@dataclass(frozen=True)
class PackingPlan:
    """``runs``: a row (piece length, first rank, first bin, pieces per bin, offset) for pieces
    that lie alike in consecutive bins. ``bins``: rows (first bin, tokens, sequence length)."""

    runs: np.ndarray
    bins: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bin, offset in it and its sequence length, for the ``rank``-th piece of each ``length``."""
        span = np.int64(1 << 48)
        run = self.runs[np.searchsorted(self.runs[:, 0] * span + self.runs[:, 1], length * span + rank, "right") - 1]
        nth = rank - run[:, 1]
        at = run[:, 2] + nth // run[:, 3]
        capacity = self.bins[np.searchsorted(self.bins[:, 0], at, "right") - 1, 2]
        return at, run[:, 4] + nth % run[:, 3] * length, capacity


def plan_packing(histogram: Mapping[int, int], capacities: Sequence[int] = SEQUENCE_LENGTHS,
                 cost: Callable[[int], float] = sequence_cost) -> PackingPlan:
    """Pack ``histogram`` (pieces by token count) best-fit decreasing over all ``capacities``.

    Bins with equal contents are handled as one run, so the work depends on the number
    of different lengths and not on the number of pieces.
    """
    sizes = sorted(capacities)
    room: dict[int, list[tuple[int, int, int]]] = {}  # free tokens: (first bin, bins, tokens used)
    frees: list[int] = []
    runs, bins, next_bin = [], [], 0
    left = sum(n * c for n, c in histogram.items())

    def keep(free: int, first: int, count: int, used: int) -> None:
        if free not in room:
            bisect.insort(frees, free)
            room[free] = []
        room[free].append((first, count, used))

    for length in sorted(histogram, reverse=True):
        rank, count = 0, histogram[length]
        while rank < count:
            at = bisect.bisect_left(frees, length)
            if at == len(frees):
                todo = (count - rank) * length
                size = min((s for s in sizes if s >= length), key=lambda s: (cost(s) / min(s, max(length, left)), s))
                opened = -(-todo // (size // length * length))
                keep(size, next_bin, opened, 0)
                next_bin += opened
                continue
            free = frees[at]
            first, open_bins, used = room[free].pop()
            if not room[free]:
                del room[free], frees[at]
            each = free // length
            full = min(open_bins, (count - rank) // each)
            for some, per_bin in ((full, each), (int(full < open_bins), (count - rank) % each if full < open_bins else 0)):
                if some and per_bin:
                    runs.append((length, rank, first, per_bin, used))
                    keep(free - per_bin * length, first, some, used + per_bin * length)
                    rank, first, open_bins = rank + some * per_bin, first + some, open_bins - some
            if open_bins:
                keep(free, first, open_bins, used)
        left -= count * length
    for free, groups in room.items():
        bins += [(first, used, next(s for s in sizes if s >= used)) for first, _, used in groups if used]
    table = lambda rows, width: np.array(sorted(rows), np.int64).reshape(-1, width)
    return PackingPlan(table(runs, 5), table(bins, 3))


def word_tokens(text: str = "text") -> Column:
    """Words between white space and one end mark."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^ \t-\r]+")) + F.lit(1)


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", length: Column | None = None,
                   capacities: Sequence[int] = SEQUENCE_LENGTHS,
                   cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """Give every document its place: ``doc_id, piece, start, n_tokens, bin_id, bin_offset, bin_length``.

    ``length`` is the document's token count (:func:`word_tokens` of ``text`` unless
    given); null or less than one counts as one token. Documents longer than the longest
    sequence are cut into full sequences and a rest. Repeated rows and null ids are
    packed like any other; an empty table gives no rows.
    """
    longest = max(capacities)
    tokens = F.greatest(F.coalesce((length if length is not None else word_tokens()).cast("long"), F.lit(1)), F.lit(1))
    sized = docs.select(F.col(doc_id).alias("doc_id"), tokens.alias("total"))
    pieces = sized.select("doc_id", "total", F.explode(F.sequence(F.lit(0), F.expr(f"int((total - 1) div {longest})"))).alias("piece"))
    start = F.col("piece").cast("long") * longest
    pieces = stored(pieces.select("doc_id", "piece", start.alias("start"),
                                  F.least(F.lit(longest), F.col("total") - start).alias("n_tokens")), "packing")
    histogram = {r.n_tokens: r.n for r in pieces.groupBy("n_tokens").agg(F.count("*").alias("n")).collect()}
    plan = plan_packing(histogram, capacities, cost)

    spread = max(1, -(-max(histogram.values(), default=1) // PIECES_PER_BUCKET))
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(spread)))
    before = Window.partitionBy("n_tokens").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = bucketed.groupBy("n_tokens", "bucket").agg(F.count("*").alias("n")).select(
        "n_tokens", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("n_tokens", "bucket").orderBy("doc_id", "piece")
    ranked = bucketed.withColumn("nth", F.row_number().over(within)).join(counts, ["n_tokens", "bucket"]).select(
        "doc_id", "piece", "start", "n_tokens", (F.col("earlier") + F.col("nth") - 1).alias("rank"))

    @F.pandas_udf("bin_id long, bin_offset long, bin_length long")
    def place(n_tokens: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at, offset, capacity = plan.place(n_tokens.to_numpy(np.int64), rank.to_numpy(np.int64))
        return pd.DataFrame({"bin_id": at, "bin_offset": offset, "bin_length": capacity})

    return ranked.withColumn("at", place("n_tokens", "rank")).select("doc_id", "piece", "start", "n_tokens", "at.*")
