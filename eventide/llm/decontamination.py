"""Benchmark decontamination by embedded edit distance.

A benchmark item is searched as a passage with a few words changed, added or missing.
Windows as long as an item are taken at every word of every document. A walk that reads
a window and stays or moves on by a hash of the word it stands on (the CGK embedding)
turns edits into a few differing places, so windows close in edit distance agree in most
places of their walks. Sampled places are the keys of several hash tables. Windows that
share a key with an item are verified by their exact edit distance.

Before the walk, windows with too few words of the benchmark's vocabulary are left out:
they can't be within the edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import lower_words, slices
from eventide.llm.words import flat_words, ranges

#: Changed, added or missing words per word of an item up to which a passage is a leak.
MAX_EDITS = 0.2
#: Walks, sampled key sets per walk and places per key: together they find over 99 % of
#: the windows with a fifth of their words changed.
WALKS, TABLES, PLACES = 6, 6, 3
#: Items searched in one pass over the documents; larger benchmarks take more passes.
ITEMS_PER_PASS = 50_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def edits_within(item: Sequence[int], region: Sequence[int]) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``region``, and where that part ends.

    A column of the edit table is two bit masks, one for where it rises by one from a
    word of the item to the next and one for where it falls.
    """
    at: dict[int, int] = {}
    for i, word in enumerate(item):
        at[word] = at.get(word, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rise, fall, cost = full, 0, len(item)
    best = cost, 0
    for end, word in enumerate(region, 1):
        same = at.get(word, 0)
        free = (((same & rise) + rise) ^ rise) | same
        more, less = fall | ~(free | rise) & full, rise & free
        cost += bool(more & last) - bool(less & last)
        more, less, same = more << 1 & full, less << 1 & full, same | fall
        rise, fall = less | ~(same | more) & full, more & same
        best = min(best, (cost, end))
    return best


@dataclass
class Walks:
    """The embedding's random choices for windows of ``size`` words."""

    size: int

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.size)
        steps = self.size + PLACES  # half the window: edits further on don't disturb these places
        self.turns = rng.integers(1, 1 << 63, (WALKS, steps), dtype=np.uint64) | np.uint64(1)
        self.places = np.sort(np.stack([[rng.choice(steps, PLACES, replace=False) for _ in range(TABLES)] for _ in range(WALKS)]), axis=2)

    def keys(self, words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """A key per window for each table; ``words`` must go on for ``size`` words after the last start."""
        for turns, tables in zip(self.turns, self.places, strict=True):
            at, end = starts.copy(), starts + self.size - 1
            keys = [np.full(len(starts), i + 1, np.uint64) for i in range(len(tables))]
            for step in range(int(tables.max()) + 1):
                word = words[at]
                for key, places in zip(keys, tables, strict=True):
                    if step in places:
                        key[:] = (key ^ word) * MIX
                        key ^= key >> np.uint64(29)
                at = np.minimum(at + ((word + np.uint64(1)) * turns[step] >> np.uint64(63)).astype(np.int64), end)
            yield from keys


@dataclass
class ItemClass:
    """Items of about one size: their walks, vocabulary, hash tables and the fewest known words of a window."""

    walks: Walks
    known: np.ndarray
    tables: list[tuple[np.ndarray, np.ndarray]]
    least: int


class LeakSearch:
    """Finds passages of ``items`` in texts; an item is named by its place in the list."""

    def __init__(self, items: Sequence[str | None], max_edits: float = MAX_EDITS):
        self.max_edits = max_edits
        self.vocabulary: dict[bytes, int] = {}
        code = self.vocabulary.setdefault
        self.items = [[code(w, len(self.vocabulary) + 1) for w in lower_words(t)] for t in items]
        self.classes: list[ItemClass] = []
        sizes = sorted({len(i) for i in self.items if i})
        while sizes:  # items of up to an eighth more words share the shortest one's windows
            size = sizes[0]
            most = size + size // 8
            group = np.array([k for k, i in enumerate(self.items) if size <= len(i) <= most])
            sizes = [s for s in sizes if s > most]
            walks, words = Walks(size), np.array([w for k in group for w in self.items[k][:size]], np.uint64)
            known = np.zeros(len(self.vocabulary) + 1, bool)
            known[[w for k in group for w in self.items[k]]] = True
            keys = walks.keys(words, np.arange(len(group)) * size)
            self.classes.append(ItemClass(walks, known, [(np.sort(k), group[np.argsort(k)]) for k in keys],
                                          size - int(max_edits * most)))

    def search(self, texts: Sequence[str | None]) -> list[dict[int, tuple[int, int]]]:
        """For each text the items found: fewest edits and the number of the passage's last word."""
        words, counts = flat_words(texts)
        get = self.vocabulary.get
        codes = np.fromiter((get(w, 0) for w in words), np.uint64, len(words))
        ends = np.cumsum(counts)
        found: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
        for item, first, last in self._near(codes):
            want = self.items[item]
            most = self.max_edits * len(want)
            slack = int(most) + 1
            for doc in range(int(np.searchsorted(ends, first, "right")), int(np.searchsorted(ends, last, "right")) + 1):
                begin, end = int(ends[doc] - counts[doc]), int(ends[doc])
                lo, hi = max(begin, first - slack), min(end, last + len(want) + slack)
                edits, stop = edits_within(want, codes[lo:hi].tolist())
                if edits <= most:
                    found[doc][item] = min(found[doc].get(item, (edits, lo + stop - begin)), (edits, lo + stop - begin))
        return found

    def _near(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items with the first and last start of neighbouring windows that share a key with them."""
        for c in self.classes:
            size = c.walks.size
            padded = np.concatenate([codes, np.zeros(size, np.uint64)])
            known = np.concatenate([[0], np.cumsum(c.known[padded.astype(np.int64)], dtype=np.int64)])
            starts = np.flatnonzero(known[size:-1] - known[: -size - 1] >= c.least)
            pairs = []
            for keys, (table, items) in zip(c.walks.keys(padded, starts), c.tables, strict=True):
                lo = np.searchsorted(table, keys)
                some = np.flatnonzero(table[np.minimum(lo, len(table) - 1)] == keys)
                n = np.searchsorted(table, keys[some], "right") - lo[some]
                pairs.append(np.stack([items[ranges(lo[some], n)], np.repeat(starts[some], n)], axis=1))
            hits = np.unique(np.concatenate(pairs), axis=0)
            cuts = np.flatnonzero((np.diff(hits[:, 0]) != 0) | (np.diff(hits[:, 1]) > size)) + 1
            for run in np.split(hits, cuts) if len(hits) else []:
                yield int(run[0, 0]), int(run[0, 1]), int(run[-1, 1])


def leaks(text: Column, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text",
          max_edits: float = MAX_EDITS, per_pass: int = ITEMS_PER_PASS) -> Column:
    """The benchmark items found in ``text``: an array of (item_id, edits, item_words, last_word).

    Null and empty texts hold no item, and items without words are found nowhere. The
    array is empty where nothing is found.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).distinct()
    passes = max(1, -(-items.count() // per_pass))
    kind = "array<struct<item_id:long,edits:int,item_words:int,last_word:int>>"

    def one_pass(rows: list) -> Column:
        names, search = [r.item_id for r in rows], LeakSearch([r.text for r in rows], max_edits)

        @F.pandas_udf(kind)
        def find(texts: pd.Series) -> pd.Series:
            values = texts.tolist()
            found = [f for a, b in slices(values) for f in search.search(values[a:b])]
            return pd.Series([[{"item_id": names[k], "edits": e, "item_words": len(search.items[k]), "last_word": at}
                               for k, (e, at) in sorted(f.items())] for f in found], dtype=object)

        return find(text)

    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return F.concat(*[one_pass(items.where(part == i).collect()) for i in range(passes)])  # `per_pass` items or so each


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per document and item found in it: ``doc_id, item_id, edits, item_words, last_word``."""
    found = docs.select(F.col(doc_id).alias("doc_id"), leaks(F.col(text), benchmark).alias("leaks"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.where(F.size(leaks(F.col(text), benchmark)) == 0)
