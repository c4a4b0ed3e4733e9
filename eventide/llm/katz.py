"""Katz backoff language model over a whole corpus.

The corpus becomes blocks of a few million characters. Level by level, from words to the
longest n-grams, every block asks for the counts of its distinct n-grams: the questions
are dealt by n-gram, counted, and answered to the block. N-grams whose context no other
block has are counted where they are. Blocks, questions and answers are packed arrays in
the order of the n-grams' numbers, so that the gaps between numbers are small, an n-gram
costs a few bytes where it travels and the tables are spread over all partitions.

An n-gram seen ``r`` times has the probability ``d(r) r / c(context)`` with the
Good-Turing discount ``d``. What the discounts free is spread over the words not seen
after the context, in proportion to the shorter context's probabilities. The backoff
weight is worked out from exactly those words, so each context's probabilities add up to
one. All words never seen in the learning texts count as one word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import lower_words, slices, stored
from eventide.llm.words import run_starts

#: Counts above this are not discounted.
LARGE = 5
#: Characters of the corpus whose n-grams one bucket counts, which bounds a task's memory.
BUCKET_CHARS = 16_000_000
ASKED_SCHEMA = "bucket int, block long, context binary, word binary, times binary, lower binary, hot binary, sums array<double>, texts array<binary>"
ANSWER_SCHEMA = "level int, bucket int, block long, context long, counts binary, ids binary, flags binary, unseen binary, sums array<double>, texts array<binary>"
START = 0
#: Bits of an answer: no small count follows the context; no other block has the n-gram.
BARE, ALONE = 1, 2


def pack(values: np.ndarray) -> bytes:
    """An array as compressed byte planes, which suits numbers with few high bytes."""
    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return values.dtype.char.encode() + zstandard.ZstdCompressor(level=1).compress(planes)


def unpack(data: bytes) -> np.ndarray:
    kind = np.dtype(data[:1].decode())
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[1:]), np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, -1).T).view(kind).reshape(-1)


def pack_repeated(values: np.ndarray) -> bytes:
    """An array of few different values: the values, then their numbers."""
    different, codes = np.unique(values, return_inverse=True)
    known = pack(different)
    return len(known).to_bytes(4, "little") + known + pack(codes.astype(np.uint16 if len(different) <= 65_536 else np.uint32))


def unpack_repeated(data: bytes) -> np.ndarray:
    end = 4 + int.from_bytes(data[:4], "little")
    return unpack(data[4:end])[unpack(data[end:])]


def discounts(seen: Sequence[float]) -> np.ndarray:
    """Good-Turing factors for the counts 0 to ``LARGE``, from how many n-grams have the counts 1, 2, ...

    Where the numbers are too few or uneven for Good-Turing, a constant is taken off instead.
    """
    n = [0.0, *map(float, seen)]
    off = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    out = np.zeros(LARGE + 1)
    rest = (LARGE + 1) * n[LARGE + 1] / n[1] if n[1] else 1.0
    for r in range(1, LARGE + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest != 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - off) / r
    return out


def _blocks(batches: Iterable[pd.DataFrame], buckets: int) -> Iterator[tuple[int, np.ndarray, list[bytes]]]:
    """Blocks: a number, the distinct words in the order of the buckets that count them, and the packed texts.

    Only the first level needs the words, so they are never stored.
    """
    part, seq = TaskContext.get().partitionId(), 0
    for batch in batches:
        texts = batch["text"].tolist()
        for a, b in slices(texts):
            split = [lower_words(t) for t in texts[a:b]]
            known: dict[bytes, int] = {b"": 0}  # the end of a text, which no word equals
            code = known.setdefault
            tokens = np.array([c for ws in split for c in (*[code(w, len(known)) for w in ws], 0)], np.uint32)
            words = np.array([xxhash.xxh64_intdigest(w) for w in known], np.uint64)
            order = np.lexsort((words, words % np.uint64(buckets)))
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order))
            ids = batch["doc_id"].iloc[a:b]
            learn = batch["learn"].iloc[a:b].to_numpy(np.uint8)
            yield (part << 32) + seq, words[order], [
                pack(place[tokens]), pack(np.array([len(ws) + 1 for ws in split], np.uint32)), pack(learn),
                pack(ids.fillna(0).to_numpy(np.int64)), pack(ids.isna().to_numpy(np.uint8))]
            seq += 1


class _Level:
    """A block's distinct n-grams of one length: first the ``asked`` ones, in the order in which they are asked for.

    The block counts the others itself: no other block has their context, or no learning text has it.
    ``place`` leads from each token to the n-gram that ends there.
    """

    def __init__(self, texts: Sequence[bytes], words: np.ndarray | None, buckets: int, below: _Level | None, documents: int, hot_from: float):
        if below is None:
            self.words, tokens = self, unpack(texts[0])
            self.sizes, self.learn = unpack(texts[1]).astype(np.int64), unpack(texts[2]).astype(np.int64)
            self.word = np.zeros(int(tokens.max()) + 1, np.int64) if words is None else words.view(np.int64)
            self.context, self.follow, self.before = (np.zeros(len(self.word), np.int64) for _ in range(3))
            self.lower, self.hot, own = np.zeros(len(self.word)), np.zeros(len(self.word), bool), np.zeros(len(self.word), bool)
            where = self.word.view(np.uint64)
        else:
            self.words, self.sizes, self.learn = below.words, below.sizes, below.learn
            before = np.roll(below.place, 1)
            before[np.cumsum(self.sizes) - self.sizes] = len(below.ids)
            kinds = len(self.words.ids)
            pairs, ends, tokens = np.unique(before * kinds + self.words.place, return_index=True, return_inverse=True)
            self.before = pairs // kinds
            self.context, self.word = np.append(below.ids, START)[self.before], self.words.ids[pairs % kinds]
            self.follow = np.append(below.counts, documents)[self.before]  # how often the context was seen
            self.lower = below.p[below.place[ends]]
            own = np.append(below.alone, False)[self.before] | (self.follow == 0)
            self.hot = (self.follow > hot_from) & ~own  # such a context's n-grams are dealt by their words too
            where = _mix(self.context) + np.where(self.hot, _mix(self.word), np.uint64(0))
        bucket = np.where(own, np.uint64(buckets), where % np.uint64(buckets)).astype(np.uint16 if buckets < 65_536 else np.uint32)
        order = np.argsort(bucket, kind="stable")
        self.asked = len(order) - int(own.sum())
        self.bucket = bucket[order].astype(np.int64)
        for name in ("before", "context", "word", "follow", "lower", "hot"):
            setattr(self, name, getattr(self, name)[order])
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        self.place = back[tokens]

    def times(self) -> np.ndarray:
        """How often the block's learning texts have each n-gram."""
        return np.bincount(self.place, np.repeat(self.learn, self.sizes), len(self.word)).astype(np.int32)

    def questions(self, block: int, texts: list[bytes] | None = None) -> Iterator[dict]:
        """The n-grams to ask for by bucket, with how often the block has them; the first row tells of the others.

        The shorter context's probability is only needed from blocks that learn the n-gram.
        One of the rows takes the packed ``texts`` along.
        """
        times = self.times()
        lower = np.where(times > 0, self.lower, 0).astype(np.float32)
        own = [*by_count(times[self.asked :]), float(self.learn.sum())]
        cuts = run_starts(self.bucket[: self.asked])
        carrier = cuts[_mix(np.array([block]))[0] % np.uint64(len(cuts))] if texts else -1
        for a, b in zip(cuts, np.append(cuts, self.asked)[1:], strict=True):
            yield {"bucket": int(self.bucket[a]), "block": block, "context": pack(np.diff(self.context[a:b], prepend=0)),
                   "word": pack(self.word[a:b]), "times": pack(times[a:b]), "lower": pack_repeated(lower[a:b]),
                   "hot": pack(self.hot[a:b].astype(np.uint8)), "sums": None if a else own, "texts": texts if a == carrier else None}

    def answer(self, answers: pd.DataFrame, numbers: dict) -> _Level:
        """Take in the counts, add the block's own, and work out the n-grams' probabilities."""
        rows, n = answers.sort_values("bucket"), self.asked
        join = lambda name, kind: np.concatenate([np.zeros(0, kind), *(unpack(x) for x in rows[name])])
        own = self.times()[n:]
        self.counts = np.append(join("counts", np.int32), own).astype(np.int64)
        flags = np.append(join("flags", np.uint8), np.full(len(own), ALONE, np.uint8))
        self.alone, bare = flags & ALONE > 0, flags & BARE > 0
        kept = np.where(self.counts > LARGE, 1.0, numbers["discounts"][np.minimum(self.counts, LARGE)]) * self.counts
        if self.words is self:
            self.p = np.where(self.counts > 0, kept / numbers["total"], numbers["unknown"])
        else:
            weight, unseen = np.ones(len(kept)), np.flatnonzero(self.counts[:n] == 0)
            if len(unseen):
                told = np.concatenate([unpack(x).reshape(LARGE + 2, -1) for x in rows["unseen"]], axis=1)
                sums = told.T.astype(np.float64)
                sums[:, LARGE + 1] = 1 - told[LARGE + 1].view(np.float32).astype(np.float64)
                weight[unseen] = backoff_weight(sums, numbers["discounts"])[_runs(self.bucket[unseen], self.context[unseen])]
            if len(own):
                of = _runs(self.before[n:])
                sums = context_sums(own, np.where(own > 0, self.lower[n:], 0), run_starts(self.before[n:]))
                weight[n:], bare[n:] = backoff_weight(sums, numbers["discounts"])[of], ~sums[:, :LARGE].any(axis=1)[of]
            for context in np.unique(self.context[self.hot]):
                sums, its = numbers["hot"][int(context)], self.hot & (self.context == context)
                weight[its], bare[its] = backoff_weight(sums[None], numbers["discounts"])[0], not sums[:LARGE].any()
            weight[self.follow == 0] = 1.0
            self.p = np.where(self.counts == 0, weight * self.lower, kept / np.maximum(self.follow + bare, 1))
        if rows["ids"].notna().all():
            self._number(np.append(join_ids(rows, numbers["buckets"]), np.zeros(len(own), np.int64)))
        return self

    def _number(self, ids: np.ndarray) -> None:
        """Put what is known of the n-grams in the order of their numbers, in which longer ones are asked for."""
        order = np.argsort(ids, kind="stable")
        self.ids, self.counts, self.alone, self.p = ids[order], self.counts[order], self.alone[order], self.p[order]
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        self.place = back[self.place]


def join_ids(rows: pd.DataFrame, buckets: int) -> np.ndarray:
    """The numbers of a block's n-grams: their places in each bucket, made different from other buckets' places."""
    return np.concatenate([np.zeros(0, np.int64), *(np.cumsum(unpack(x), dtype=np.int64) * buckets + b + 1 for x, b in zip(rows["ids"], rows["bucket"], strict=True))])


def _runs(*keys: np.ndarray) -> np.ndarray:
    """The number of the run of equal keys that each place belongs to."""
    new = np.zeros(len(keys[0]), bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.cumsum(new)


def by_count(totals: np.ndarray) -> list[float]:
    """How many n-grams were seen once, twice, ... ``LARGE + 1`` times, how many at all, and the sum of their counts."""
    return [*(float((totals == r).sum()) for r in range(1, LARGE + 2)), float((totals > 0).sum()), float(totals.sum())]


def context_sums(totals: np.ndarray, lower: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """What ``backoff_weight`` needs of each context, whose n-grams start at ``groups``.

    ``lower`` is zero for n-grams that were never seen.
    """
    classes = np.zeros((len(totals), LARGE + 2))
    small = np.flatnonzero((totals > 0) & (totals <= LARGE))
    classes[small, totals[small] - 1] = 1
    classes[:, LARGE] = np.where(totals > LARGE, totals, 0)
    classes[:, LARGE + 1] = lower
    return np.add.reduceat(classes, groups, axis=0)


def backoff_weight(sums: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The weight of the shorter context's probabilities for words not seen after a context.

    ``sums`` has for each context how many words follow it once, twice, ... ``LARGE`` times,
    the sum of larger counts, and the shorter context's probability of all words that follow it.
    """
    r = np.arange(1, LARGE + 1)
    total = sums[:, :LARGE] @ r + sums[:, LARGE]
    kept = sums[:, :LARGE] @ (r * factors[1:]) + sums[:, LARGE]
    total = np.maximum(total + (kept >= total), 1)
    return (1 - kept / total) / np.maximum(1 - sums[:, LARGE + 1], 1e-9)


def _mix(values: np.ndarray) -> np.ndarray:
    x = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)


def _count(level: int, last: bool, buckets: int):
    """Counts a bucket's n-grams over all blocks and answers each block."""

    def count(asked: pd.DataFrame) -> pd.DataFrame:
        bucket = int(asked["bucket"].iloc[0])
        context = np.concatenate([np.cumsum(unpack(x)) for x in asked["context"]])
        word, times, hot = (np.concatenate([unpack(x) for x in asked[c]]) for c in ("word", "times", "hot"))
        lower = np.concatenate([unpack_repeated(x) for x in asked["lower"]])
        order = np.lexsort((word, context))
        new = np.concatenate([[True], (np.diff(context[order]) != 0) | (np.diff(word[order]) != 0)])
        starts = np.flatnonzero(new)
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        totals = np.add.reduceat(times[order].astype(np.int64), starts)
        head = order[starts]
        groups = run_starts(context[head])
        sums = context_sums(totals, np.maximum.reduceat(lower[order], starts), groups)
        of = _runs(context[head])
        alone = np.diff(np.append(starts, len(order))) == 1
        flags = (~sums[:, :LARGE].any(axis=1))[of] * np.uint8(BARE) + alone * np.uint8(0 if last else ALONE)
        told = sums.astype(np.int32)
        told[:, LARGE + 1] = (1 - sums[:, LARGE + 1]).astype(np.float32).view(np.int32)
        rows, at = [], 0
        for block, n, texts in zip(asked["block"], [len(unpack(x)) for x in asked["hot"]], asked["texts"], strict=True):
            mine = place[at : at + n]
            at += n
            unseen = of[mine[totals[mine] == 0]] if level > 1 else mine[:0]
            rows.append({"block": block, "counts": pack(totals[mine].astype(np.int32)), "ids": None if last else pack(np.diff(mine, prepend=0).astype(np.int32)),
                         "flags": pack(flags[mine]), "unseen": pack(told[unseen[run_starts(unseen)]].T.reshape(-1)), "texts": texts})
        rows.append({"sums": np.sum([[*by_count(totals), 0.0], *(x for x in asked["sums"] if x is not None)], axis=0).tolist()})
        rows += [{"context": int(context[head[g]]), "sums": s.tolist()} for g, s in zip(groups, sums, strict=True) if hot[head[g]]]
        named = {c: [r.get(c) for r in rows] for c in ("block", "context", "counts", "ids", "flags", "unseen", "sums", "texts")}
        numbers = {c: pd.array(named.pop(c), "Int64") for c in ("block", "context")}
        return pd.DataFrame({"level": level, "bucket": bucket, **numbers, **{c: pd.Series(v, dtype=object) for c, v in named.items()}})

    return count


def katz_scores(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", order: int = 2) -> DataFrame:
    """Score every text by a model of the texts where ``learn`` holds.

    Words are lower-cased (A-Z) runs without ASCII white space; the end of a text is a
    token too. Returns ``doc_id, learned, n_tokens, n_known, train_tokens, base_score,
    score``: ``score`` is the text's log10 probability and ``base_score`` that of single
    words with half a count added. Null texts are empty, a null ``learn`` is false and
    repeated rows count each time. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-chars // BUCKET_CHARS))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    numbers: list[dict] = []
    answers: list[DataFrame] = []

    def climb(texts: Sequence[bytes], answered: pd.DataFrame, upto: int) -> _Level:
        below = None
        for level in range(1, upto + 1):
            below = _Level(texts, None, buckets, below, numbers[0]["documents"], hot_from)
            if level <= len(numbers):
                below.answer(answered[answered["level"] == level], numbers[level - 1])
        return below

    def ask(level: int):
        def questions(block: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
            asked = climb(block["texts"].iloc[0], answered, level).questions(int(block["block"].iloc[0]))
            return pd.DataFrame(list(asked), columns=[c.split()[0] for c in ASKED_SCHEMA.split(", ")])

        return questions

    def first(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, words, texts in _blocks(batches, buckets):
            yield pd.DataFrame(list(_Level(texts, words, buckets, None, 0, 0).questions(block, texts)))

    for level in range(1, order + 1):
        asked = _with_answers(blocks, answers).applyInPandas(ask(level), ASKED_SCHEMA) if answers else rows.mapInPandas(first, ASKED_SCHEMA)
        counted = stored(asked.groupBy("bucket").applyInPandas(_count(level, level == order, buckets), ANSWER_SCHEMA), "katz-counts")
        if level == 1:
            blocks = counted.where("texts is not null").select("block", "texts")
        answers.append(counted.where("block is not null").drop("context", "sums", "texts"))
        numbers.append(_numbers(counted) | {"buckets": buckets})
        hot_from = numbers[0]["total"] / (4 * buckets)

    def score(block: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        texts = block["texts"].iloc[0]
        top = climb(texts, answered, order)
        words = top.words
        firsts, total, types = np.cumsum(top.sizes) - top.sizes, numbers[0]["tokens"], numbers[0]["types"]
        base = np.log10((words.counts + 0.5) / (total + 0.5 * (types + 1)))[words.place]
        names = pd.Series(unpack(texts[3])).astype("Int64").mask(unpack(texts[4]).astype(bool))
        return pd.DataFrame({"doc_id": names, "learned": top.learn.astype(bool), "n_tokens": top.sizes, "n_known": np.add.reduceat((words.counts > 0).astype(np.int64)[words.place], firsts),
                             "train_tokens": int(total), "base_score": np.add.reduceat(base, firsts), "score": np.add.reduceat(np.log10(top.p)[top.place], firsts)})

    return _with_answers(blocks, answers).applyInPandas(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _with_answers(blocks: DataFrame, answers: Sequence[DataFrame]):
    """Blocks beside the answers of all levels so far."""
    return blocks.groupBy("block").cogroup(reduce(DataFrame.unionByName, answers).groupBy("block"))


def _numbers(counted: DataFrame) -> dict:
    """The level's discounts and, for contexts whose n-grams lie in several buckets, their sums."""
    sums = lambda n: F.array(*[F.sum(F.col("sums")[i]) for i in range(n)]).alias("sums")
    by_count = counted.where("block is null and context is null").agg(sums(LARGE + 4)).first()[0]
    *seen, types, tokens, documents = [x or 0.0 for x in by_count]
    factors = discounts(seen)
    single = np.array([[*seen[:LARGE], tokens - sum(r * n for r, n in enumerate(seen[:LARGE], 1)), 0.0]])
    kept = single[0, :LARGE] @ (np.arange(1, LARGE + 1) * factors[1:]) + single[0, LARGE]
    total = tokens + (kept >= tokens)
    hot = counted.where("context is not null").groupBy("context").agg(sums(LARGE + 2)).collect()  # at most 4 a bucket
    return {"discounts": factors, "types": types, "tokens": tokens, "total": total, "documents": int(documents),
            "unknown": 1 - kept / total, "hot": {r.context: np.array(r.sums) for r in hot}}
