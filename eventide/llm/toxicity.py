"""Toxicity by compression distance.

Two zstandard dictionaries are made. Both share content trained on ordinary text; the toxic one also holds the word forms that start with
segments found in many toxic documents and in few ordinary ones. Ordinary words that look like
those are in both. A window of words that
gets shorter with the toxic dictionary than with the ordinary one is evidence. How many
bytes of evidence make a document toxic is calibrated on labelled documents that the
dictionaries have not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import lower_words, text_or_empty

#: Labelled documents of each class that a model learns from at most, and the longest one used.
TRAINING_DOCUMENTS, TRAINING_CHARS = 3_000, 20_000
WINDOW_WORDS = 16
ORDINARY_BYTES = 16_384
SEGMENT_BYTES = (5, 6, 7, 8)


def _windows(words: Sequence[bytes], size: int = WINDOW_WORDS) -> Iterator[bytes]:
    for i in range(0, len(words), size):
        yield b" %b " % b" ".join(words[i : i + size])


def _segments(words: Sequence[bytes]) -> set[tuple[bytes, bool]]:
    """Beginnings of the words, each once as such and once more if several words begin so."""
    often = Counter(s for w in words for s in {(b" %b " % w)[:k] for k in SEGMENT_BYTES})
    return {(s, False) for s in often} | {(s, True) for s, n in often.items() if n > 1}


def _distinct_documents(texts: Iterable[str]) -> list[list[bytes]]:
    """The texts' words without near copies, which would make one document's words look common."""
    seen: set[tuple[int, bytes]] = set()
    out = []
    for text in texts:
        words = lower_words(text)
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        marks = {(0, min(shingles)), (1, max(shingles)), (2, min(shingles, key=lambda s: s[::-1]))}
        if words and not marks & seen:
            out.append(words)
        seen |= marks
    return out


def telling_segments(toxic: Sequence[Sequence[bytes]], ordinary: Sequence[Sequence[bytes]], cover: int = 3,
                     ratio: float = 8.0, share: float = 0.02, enough: int = 12) -> list[bytes]:
    """Word beginnings that together cover every toxic document ``cover`` times as far as possible.

    Beginning several of a document's words tells more than beginning one. A segment must be ``ratio`` times as common in toxic documents as in ordinary ones
    and add at least ``share`` of the toxic documents (three at least). ``enough`` documents
    always do, so that words of a rare language or topic are learned from large samples too.
    """
    sets = [_segments(d) for d in toxic]
    least = min(enough, max(3.0, share * len(toxic)))
    often = {s for s, n in Counter(s for d in sets for s in d).items() if n >= least}
    usual = Counter(s for d in ordinary for s in _segments(d) & often)
    count = Counter(s for d in sets for s in d & often)
    scale = len(toxic) / max(1, len(ordinary))
    open_ = {s for s in often if count[s] > ratio * scale * usual[s]}
    need, found = [cover] * len(sets), []
    while open_:
        gain = Counter(s for n, d in zip(need, sets, strict=True) if n > 0 for s in d & open_)
        if not gain:
            break
        best = max(gain, key=lambda s: (gain[s] - 3 * scale * usual[s], len(s[0]), s))
        if gain[best] < least:
            break
        found.append(best[0])
        need = [n - (best in d) for n, d in zip(need, sets, strict=True)]
        open_ = {s for s in open_ if not s[0].startswith(best[0]) and not best[0].startswith(s[0])}
    return found


@dataclass
class CompressionModel:
    """The two dictionaries' content and the calibrated weights of a document's evidence."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = (0.0,) * 5
    _pair: tuple = field(default=(), repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_pair": ()}

    def gains(self, words: Sequence[bytes]) -> np.ndarray:
        """Bytes by which each window is shorter with the toxic dictionary."""
        if not self._pair:
            self._pair = _compressor(self.ordinary).compress, _compressor(self.toxic).compress
        plain, harsh = self._pair
        return np.array([len(plain(w)) - len(harsh(w)) for w in _windows(words)] or [0])

    def evidence(self, words: Sequence[bytes]) -> np.ndarray:
        gains = np.sort(np.maximum(self.gains(words), 0))[::-1]
        strong = gains[gains >= 3]
        return np.array([1.0, min(gains[0], 12), min(gains[:3].mean(), 10), np.log1p(len(strong)), np.log1p(strong.sum())])

    def score(self, words: Sequence[bytes]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.evidence(words) @ np.array(self.weights), -30, 30))))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Fast matching of six bytes or more and literals as they are, so that lengths tell matches alone."""
    how = zstandard.ZstdCompressionParameters(
        compression_level=1, strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=6, window_log=16,
        hash_log=15, chain_log=6, search_log=1, write_content_size=False, write_dict_id=False)
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=how)


def _dictionary(documents: Sequence[Sequence[bytes]], size: int) -> bytes:
    """A trained dictionary's content; the text itself where there is too little to train on."""
    texts = [b" %b " % b" ".join(d) for d in documents]
    if sum(map(len, texts)) > 20 * size and len(texts) >= 20:
        try:
            return zstandard.train_dictionary(size, texts, k=64, d=6).as_bytes()[-size:]
        except zstandard.ZstdError:  # too uniform for the trainer
            pass
    return b"".join(texts)[:size]


def fit_compression(toxic: Sequence[str], ordinary: Sequence[str]) -> CompressionModel:
    """Train dictionaries on two thirds of the texts and calibrate on the rest (on all when few).

    Without toxic texts the score of any text is the classes' smoothed share.
    """
    harsh, plain = _distinct_documents(toxic), _distinct_documents(ordinary)
    base = _dictionary([d for i, d in enumerate(plain) if i % 3], ORDINARY_BYTES)
    learn = [d for i, d in enumerate(harsh) if i % 3] if len(harsh) >= 30 else harsh
    segments = telling_segments(learn, [d for i, d in enumerate(plain) if i % 3])
    forms = Counter(w for d in learn for w in set(d) if (b" %b " % w).startswith(tuple(segments))) if segments else {}
    told = b" %b " % b" ".join(w for w, _ in sorted(forms.items(), key=lambda x: (x[1], x[0]))[-1000:])
    inner = re.compile(b"|".join(re.escape(x.strip()) for x in segments) or b"(?!)")
    alike = Counter(w for i, d in enumerate(plain) if i % 3 for w in set(d) if inner.search(w))
    base += b" %b " % b" ".join(w for w, _ in sorted(alike.items(), key=lambda x: (x[1], x[0]))[-1000:])
    model = CompressionModel(base + bytes(len(told)), base + told)  # zero bytes: equal distances in both
    prior = np.log((len(harsh) + 1) / (len(plain) + 1))
    if not harsh or not plain:
        model.weights = (float(prior), 0.0, 0.0, 0.0, 0.0)
        return model
    held = ([d for i, d in enumerate(harsh) if not i % 3] if len(harsh) >= 30 else harsh), [d for i, d in enumerate(plain) if not i % 3]
    x = np.array([model.evidence(d) for part in held for d in part])
    y = np.repeat([1.0, 0.0], [len(held[0]), len(held[1])])
    model.weights = tuple(map(float, _logistic(x, y)))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 40) -> np.ndarray:
    """Newton's method for a logistic regression with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "label", doc_id: str = "doc_id",
                 sample: int = TRAINING_DOCUMENTS, longest: int = TRAINING_CHARS) -> CompressionModel:
    """Learn from at most ``sample`` documents of each class of ``labels``, picked by a hash of their id.

    Only texts of up to ``longest`` characters are learned from, so the sample is
    bounded. Ids without a label or a document and texts without words are left out.
    """
    texts = []
    for kind in (1, 0):
        ids = labels.where(F.col(label) == kind).select(F.xxhash64(doc_id).alias("h"), F.col(doc_id).alias("picked")).distinct()
        picked = ids.orderBy("h", "picked").limit(sample)
        rows = docs.where(F.length(text_or_empty(text)).between(1, longest)).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
        joined = rows.join(F.broadcast(picked), F.col("id") == F.col("picked"))  # `sample` ids at most
        texts.append([r[2] for r in sorted((r.h, r.id, r.text) for r in joined.collect())])
    return fit_compression(*texts)


def toxicity_scores(docs: DataFrame, model: CompressionModel, text: str = "text",
                    keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``score`` (0 to 1, higher: more toxic) for every row; null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(lower_words(t)) for t in texts], dtype="float64")

    return docs.select(*[F.col(f"`{c}`") for c in keep], score(F.col(text)).alias("score"))
