"""Words of many texts as flat arrays, for work on whole batches."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np

from eventide.llm.common import lower_words


def flat_words(texts: Sequence[str | None]) -> tuple[list[bytes], np.ndarray]:
    """All words one after another and the number of words of each text."""
    split = [lower_words(t) for t in texts]
    return list(chain.from_iterable(split)), np.fromiter(map(len, split), np.int64, len(split))


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin in a sorted array."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i]+1, ...`` (``sizes[i]`` numbers) for every i, one after another."""
    total = np.cumsum(sizes)
    return np.repeat(starts - total + sizes, sizes) + np.arange(total[-1] if len(total) else 0)
