"""SimHash near-duplicates with a table of distances to pivots.

Every text has a 64-bit fingerprint: the majority vote of its shingles' hashes. Two
texts are near copies when their fingerprints differ in a few bits. Equal fingerprints
are folded first. For the rest, fingerprints that agree in enough blocks of bits share a
cell; any linked pair must share one. Within a cell each fingerprint has a row of
distances to fixed reference fingerprints (pivots). The distance of two fingerprints is
never less than the largest difference of their rows, which discards most pairs; the
survivors' distance is then counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import free_name, lower_words, numbered, stored
from eventide.llm.components import connected_components
from eventide.llm.words import ranges, run_starts

#: Reference fingerprints; any fixed values that differ in about half their bits will do.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, dtype=np.uint64)
#: Larger cells are searched from member to member, so that a dense one gives few links.
SMALL_CELL = 16
BLOCK = 100_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the text's word shingles, repeats included; zero without words."""
    words = lower_words(text)
    if not words:
        return 0
    line, take, hashed = b" ".join(words), min(shingle, len(words)), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    votes, n = np.zeros(64, np.int64), len(words) - take + 1
    spans = list(zip(starts[:n].tolist(), ends[take - 1 :].tolist(), strict=True))
    for i in range(0, n, BLOCK):
        h = np.array([hashed(line[s:e], 42) for s, e in spans[i : i + BLOCK]], "<u8")
        votes += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n, bitorder="little").tobytes(), "little")


def cell_masks(max_bits: int, extra: int = 3) -> list[int]:
    """Masks of ``extra`` of ``max_bits + extra`` blocks: two fingerprints that differ in at most
    ``max_bits`` bits agree under one mask at least."""
    cuts = np.linspace(0, 64, max_bits + extra + 1).round().astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [sum(c) for c in combinations(blocks, extra)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _near(codes: np.ndarray, far: np.ndarray, i: np.ndarray, j: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs (i, j) are linked: first by their rows of pivot distances, then by counting bits."""
    left = np.flatnonzero(np.abs(far[i] - far[j]).max(axis=1, initial=0) <= max_bits)
    i, j = np.broadcast_to(i, (len(j),)), j
    return left[np.bitwise_count(codes[i[left]] ^ codes[j[left]]) <= max_bits]


def cell_links(cells: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``cells``: enough to connect what is connected there."""
    far = np.bitwise_count(codes[:, None] ^ PIVOTS).astype(np.int8)
    starts = run_starts(cells)
    sizes = np.diff(np.append(starts, len(cells)))
    a, b = [], []
    small = (sizes > 1) & (sizes <= SMALL_CELL)
    members = ranges(starts[small], sizes[small])
    ends = np.repeat((starts + sizes)[small], sizes[small])
    for step in range(1, SMALL_CELL):
        fits = members + step < ends
        members, ends = members[fits], ends[fits]
        if not len(members):
            break
        hit = _near(codes, far, members, members + step, max_bits)
        a.append(members[hit])
        b.append(members[hit] + step)
    for s, n in zip(starts[sizes > SMALL_CELL].tolist(), sizes[sizes > SMALL_CELL].tolist(), strict=True):
        rest = np.arange(s, s + n)
        while len(rest):
            reached, rest = [int(rest[0])], rest[1:]
            while reached and len(rest):
                at = reached.pop()
                hit = _near(codes, far, np.array([at]), rest, max_bits)
                a.append(np.full(len(hit), at))
                b.append(rest[hit])
                reached += rest[hit].tolist()
                rest = np.delete(rest, hit)
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return codes[join(a)], codes[join(b)]


def fingerprint_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a, b`` of the distinct values of ``code`` that connect all values within ``max_bits`` bits."""
    masks = cell_masks(max_bits)
    cells = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(_signed(m))).alias("cell"))
                      for i, m in enumerate(masks)])
    spread = codes.select("code", F.explode(cells).alias("at")).select("code", F.xxhash64("at.mask", "at.cell").alias("cell"))

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            cell, code = batch["cell"].to_numpy(), batch["code"].to_numpy().view(np.uint64)
            if held and (cell[-1] == held[-1][0][-1]):
                held.append((cell, code))
                continue  # the last cell goes on
            cut = int(np.searchsorted(cell, cell[-1]))
            yield found([*held, (cell[:cut], code[:cut])])
            held = [(cell[cut:], code[cut:])]
        if held:
            yield found(held)

    def found(parts: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        a, b = cell_links(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = spread.repartition("cell").sortWithinPartitions("cell", "code")
    return dealt.mapInPandas(search, "a long, b long")


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4,
                extra: Sequence[Column] = ()) -> DataFrame:
    """A row per row of ``docs``: ``row_id, doc_id, fingerprint, component_id, kept`` and ``extra``.

    Fingerprints of ``shingle``-word shingles within ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that links reach and ``kept`` marks one row of
    each component, with that id. Null and empty texts have the fingerprint zero and are
    linked like others. Null ids come last; a component without any other has a null id.
    """

    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle)) for t in texts], dtype="int64")

    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(doc_id).alias("doc_id"),
                              code(F.col(text)).alias("code"), *extra), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id")).alias("first")
    codes = stored(rows.groupBy("code").agg(first), "fingerprint-codes")
    roots = connected_components(fingerprint_links(codes.select("code"), max_bits)).withColumnRenamed("node", "code")
    rooted = stored(codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code")), "fingerprint-roots")
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"))
    named = rooted.select("code", "root").join(heads, "root").select("code", "head")
    return rows.join(named, "code").select(
        "row_id", "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"), (F.col("head.row_id") == F.col("row_id")).alias("kept"),
        *rows.columns[3:])


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns as they were."""
    row = free_name(docs, "row_no")
    rows = numbered(docs, row)
    groups = near_groups(rows, doc_id, text, shingle, max_bits, [F.col(row)])
    dropped = stored(groups.where(~F.col("kept")).select(row), "near-copies")
    return rows.join(dropped, row, "left_anti").drop(row)
