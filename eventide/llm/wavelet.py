"""Token ids as wavelet matrices: one compressed file per shard of documents.

A shard holds the ids of consecutive documents, one bit plane per bit of the largest id.
Each plane is stably sorted by the bits before it, and a count of ones per block makes
rank and select short look-ups. So a single token, how often an id occurs before a
position, and where it occurs can be read without unpacking the ids.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import SLICE_CHARS, slices
from eventide.llm.words import ranges

#: Token ids that one shard holds at most, beyond its last document.
SHARD_TOKENS = 4_000_000
#: Bits between two stored counts of ones.
RANK_BITS = 512
SHARD_SCHEMA = "part int, seq int, doc_ids binary, null_ids int, n_tokens binary, tokens long, matrix binary"


class WaveletMatrix:
    """Sequence of unsigned integers with access, rank and select over packed bit planes."""

    def __init__(self, size: int, planes: np.ndarray, ones: np.ndarray):
        self.size, self.planes, self.ones = size, planes, ones
        self.zeros = [size - int(o[-1]) for o in ones]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        values = np.ascontiguousarray(values, np.uint32)
        depth = max(1, int(values.max(initial=0)).bit_length())
        if depth <= 16:
            values = values.astype(np.uint16)
        blocks = -(-max(1, len(values)) // RANK_BITS)
        planes = np.zeros((depth, blocks * RANK_BITS // 8), np.uint8)
        for row, bit in enumerate(reversed(range(depth))):
            on = (values >> bit & 1).astype(bool)
            packed = np.packbits(on, bitorder="little")
            planes[row, : len(packed)] = packed
            values = np.concatenate([values[~on], values[on]])
        return cls(len(values), planes, cls._counts(planes))

    @staticmethod
    def _counts(planes: np.ndarray) -> np.ndarray:
        per_block = np.bitwise_count(planes.view(np.uint64)).reshape(len(planes), -1, RANK_BITS // 64).sum(axis=2, dtype=np.uint32)
        return np.concatenate([np.zeros((len(planes), 1), np.uint32), np.cumsum(per_block, axis=1, dtype=np.uint32)], axis=1)

    def to_bytes(self) -> bytes:
        head = struct.pack("<QII", self.size, len(self.planes), self.planes.shape[1])
        return head + self.ones.astype("<u4").tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        size, depth, width = struct.unpack_from("<QII", data)
        blocks = width * 8 // RANK_BITS + 1
        ones = np.frombuffer(data, "<u4", depth * blocks, 16).reshape(depth, blocks)
        return cls(size, np.frombuffer(data, np.uint8, depth * width, 16 + ones.nbytes).reshape(depth, width), ones)

    def _rank(self, row: int, pos: int) -> int:
        """Ones of a plane before ``pos``."""
        block, rest = divmod(pos, RANK_BITS)
        bits = int.from_bytes(self.planes[row, block * RANK_BITS // 8 : (block + 1) * RANK_BITS // 8].tobytes(), "little")
        return int(self.ones[row, block]) + (bits & ((1 << rest) - 1)).bit_count()

    def access(self, pos: int) -> int:
        """The value at ``pos``."""
        value = 0
        for row, zeros in enumerate(self.zeros):
            bit = int(self.planes[row, pos >> 3]) >> (pos & 7) & 1
            ones = self._rank(row, pos)
            value, pos = value << 1 | bit, zeros + ones if bit else pos - ones
        return value

    def _narrow(self, value: int, end: int) -> tuple[int, int]:
        """The range of the last order in which ``value`` before ``end`` lies."""
        lo = 0
        for row, zeros in enumerate(self.zeros):
            a, b = self._rank(row, lo), self._rank(row, end)
            lo, end = (zeros + a, zeros + b) if value >> (len(self.zeros) - 1 - row) & 1 else (lo - a, end - b)
        return lo, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before ``end``."""
        if value >> len(self.zeros):
            return 0
        lo, hi = self._narrow(value, self.size if end is None else end)
        return hi - lo

    def find(self, value: int, nth: int) -> int:
        """Position of the ``nth`` occurrence (from 0) of ``value``."""
        if not 0 <= nth < self.count(value):
            raise IndexError(f"no occurrence {nth} of {value}")
        pos = self._narrow(value, self.size)[0] + nth
        for row in reversed(range(len(self.zeros))):
            zeros = self.zeros[row]
            bit = pos >= zeros
            pos = self._select(row, pos - zeros if bit else pos, bit)
        return pos

    def _select(self, row: int, nth: int, bit: bool) -> int:
        """Position of the ``nth`` one (or zero) of a plane."""
        lo, hi = 0, self.size
        while lo < hi:
            mid = (lo + hi) // 2
            before = self._rank(row, mid + 1)
            if (before if bit else mid + 1 - before) > nth:
                hi = mid
            else:
                lo = mid + 1
        return lo

    def values(self) -> np.ndarray:
        """The whole sequence, from the last plane back to the first."""
        out = np.zeros(self.size, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for row in reversed(range(len(self.zeros))):
            on = np.unpackbits(self.planes[row], count=self.size, bitorder="little").astype(bool)
            before = np.empty_like(out)
            before[~on] = out[: self.zeros[row]]
            before[on] = out[self.zeros[row] :] | out.dtype.type(1 << (len(self.zeros) - 1 - row))
            out = before
        return out.astype(np.uint32)


def _lines(words: Sequence[str], step: int = 256) -> list[Sequence[str]]:
    return [words[i : i + step] for i in range(0, len(words), step)]


class WordEncoder:
    """Token ids of many texts; each different word of a batch is encoded once.

    For tokenizers that never join characters across white space and drop it. Words are
    encoded many at a time, with a mark between them whose id tells where one ends. Plain
    words go to the tokenizer's model directly, which takes a third of the time.
    """

    MARK = "\x01"
    TAIL = ".,;:!?#$%&*"
    LETTER = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        ids = self._encode([self.MARK])[0]
        if len(ids) != 1 or len(self._encode([f"a {self.MARK} a"])[0]) != 3:
            raise ValueError("this tokenizer keeps white space; encode whole texts with it instead")
        self.mark = ids[0]
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        probe = self._encode(["Prob\u00cang", ","])
        if self._encode(["Prob\u00cang,"])[0] != probe[0] + probe[1]:
            raise ValueError("this tokenizer joins words and punctuation; encode whole texts with it instead")
        self.simple = self._plain(["Prob\u00cang"])[0].tolist() == probe[0]

    def _encode(self, lines: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]

    def _marked(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their numbers by the whole tokenizer."""
        if any(self.MARK in w for w in words):
            each = self._encode(list(words))
            return np.array([i for ids in each for i in ids], np.uint32), np.array([len(ids) for ids in each], np.int64)
        gap = f" {self.MARK} "
        ids = np.array([i for line in self._encode([gap.join(ws) + gap for ws in _lines(words)]) for i in line], np.uint32)
        ends = np.flatnonzero(ids == self.mark)
        return ids[ids != self.mark], np.diff(np.concatenate([[-1], ends])) - 1

    def _plain(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their numbers for words that need nothing but lower case before the model."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        lines = [" ".join(ws).lower() for ws in _lines(words)]
        for line, ws in zip(self.model.encode_batch(lines, add_special_tokens=False), _lines(words), strict=True):
            ids.append(np.array(line.ids, np.uint32))
            sizes.append(np.bincount(np.array(line.word_ids, np.int64), minlength=len(ws)))
        return np.concatenate(ids), np.concatenate(sizes)

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words one after another, and how many each has.

        Punctuation after a letter is a token of its own, so it is encoded apart from the word before.
        """
        core = pc.utf8_rtrim(words, self.TAIL)
        core = pc.if_else(pc.match_substring_regex(core, self.LETTER + "$"), core, words)
        cut = pc.not_equal(core, words)
        tails = pc.replace_substring_regex(words.filter(cut), f"^.*[^{self.TAIL}]", "")
        pieces = pa.chunked_array([core, tails]).combine_chunks().dictionary_encode()
        plain = pc.match_substring_regex(pieces.dictionary, f"^{self.LETTER}+$").to_numpy(zero_copy_only=False) & self.simple
        texts = pieces.dictionary.to_numpy(zero_copy_only=False)
        sizes = np.zeros(len(texts), np.int64)
        plain_ids, sizes[plain] = self._plain(texts[plain].tolist())
        other_ids, sizes[~plain] = self._marked(texts[~plain].tolist())
        ids, of_plain = np.empty(sizes.sum(), np.uint32), np.repeat(plain, sizes)
        ids[of_plain], ids[~of_plain] = plain_ids, other_ids
        starts, codes = np.cumsum(sizes) - sizes, pieces.indices.to_numpy()
        halves = np.full((len(words), 2), len(sizes))  # the word and its punctuation, if any
        halves[:, 0], halves[cut.to_numpy(zero_copy_only=False), 1] = codes[: len(words)], codes[len(words) :]
        starts, sizes = np.append(starts, 0), np.append(sizes, 0)
        return ids[ranges(starts[halves.ravel()], sizes[halves.ravel()])], sizes[halves].sum(axis=1)

    def texts(self, texts: Sequence[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and how many each text has with it."""
        split = pc.ascii_split_whitespace(pa.array([t or "" for t in texts], pa.large_string()))
        n_words = pc.list_value_length(split).to_numpy().astype(np.int64)
        coded = split.flatten().dictionary_encode()
        codes, known = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        ids, sizes = self.words(known)
        ids, sizes = np.append(ids, np.uint32(end_id)), np.append(sizes, 1)
        codes = np.insert(codes, np.cumsum(n_words), len(known))
        starts = np.cumsum(sizes) - sizes
        per_word = sizes[codes]
        firsts = np.cumsum(n_words + 1) - n_words - 1
        return ids[ranges(starts[codes], per_word)], np.add.reduceat(per_word, firsts)


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` and write them to ``path`` in ascending ``doc_id`` order, a file per shard.

    ``tokenizer`` is a tokenizer file that every executor can read. Null texts are
    empty: they hold ``end_id`` alone. Null ids come first; repeated rows are all kept.
    """

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, seq, held = _encoder(tokenizer), TaskContext.get().partitionId(), 0, []
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts, 3 * SLICE_CHARS):
                ids, sizes = encoder.texts(texts[a:b], end_id)
                held.append((batch["doc_id"].iloc[a:b], sizes, ids))
                if sum(len(h[2]) for h in held) >= shard_tokens:
                    yield shard(part, seq, held)
                    seq, held = seq + 1, []
        if held:
            yield shard(part, seq, held)

    def shard(part: int, seq: int, held: list) -> pd.DataFrame:
        names, sizes, ids = (pd.concat([h[0] for h in held]), *(np.concatenate([h[i] for h in held]) for i in (1, 2)))
        return pd.DataFrame([{
            "part": part, "seq": seq, "doc_ids": names.fillna(0).to_numpy(np.int64).tobytes(), "null_ids": int(names.isna().sum()),
            "n_tokens": sizes.astype(np.int64).tobytes(), "tokens": len(ids), "matrix": WaveletMatrix.build(ids).to_bytes()}])

    dealt = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).repartitionByRange("doc_id")
    dealt.sortWithinPartitions("doc_id").mapInPandas(pack, SHARD_SCHEMA).write.option("maxRecordsPerFile", 1).parquet(path)


def read_documents(shards: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the shards' files.

    ``start`` counts the ids of all documents before; the checksum covers the document's
    ids as little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                sizes = np.frombuffer(s.n_tokens, np.int64)
                data, ends = memoryview(WaveletMatrix.from_bytes(s.matrix).values().astype("<u4").tobytes()), np.cumsum(sizes)
                names = pd.Series(np.frombuffer(s.doc_ids, np.int64)).astype("Int64")
                names[: s.null_ids] = pd.NA
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                yield pd.DataFrame({"part": s.part, "seq": s.seq, "doc_id": names, "first": ends - sizes, "n_tokens": sizes, "ids_crc32": sums})

    rows = shards.mapInPandas(unpack, "part int, seq int, doc_id long, first long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    offsets = shards.select("part", "seq", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return rows.join(offsets, ["part", "seq"]).select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
