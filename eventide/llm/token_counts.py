"""How many tokens each text has, without keeping the tokens.

Texts go to Python in Arrow batches and only numbers come back. A batch is encoded in
groups of about equal size in bytes; long texts are split where no token can lie across
the cut. Words that a Python process has met before are looked up, not encoded again.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import text_or_empty

#: Bytes of text that are encoded at a time.
BATCH_BYTES = 4_000_000
#: Characters after which a text is split at the next safe boundary.
PART_CHARS = 1_000_000
#: Words whose numbers of tokens a Python process remembers at most.
KNOWN_WORDS = 1_000_000
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: White space with the word after it. A byte-level tokenizer ends a token before white space
#: that follows a word, and where punctuation follows letters.
WORD = re.compile(f"[{SPACE}]*[A-Za-zÀ-ÖØ-öø-ÿ]+(?![^{SPACE}.,;:!?])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORD_END = re.compile(f"[^{SPACE}](?=[{SPACE}])")


class TokenCounter:
    """Numbers of token ids of texts, by a tokenizer file of the tokenizers or sentencepiece library."""

    def __init__(self, path: str):
        self.known: dict[str, int] = {}
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: map(len, pieces.encode(texts, num_threads=1))
            self.by_word = False
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = lambda texts: map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        self.by_word = self._splits_at_words(json.loads(tokenizer.to_str()))

    @staticmethod
    def _splits_at_words(config: dict) -> bool:
        """Whether the tokens of a text are those of its words one after another."""
        split = config["pre_tokenizer"] or {}
        whole = all(len(WORD.findall(t["content"])) == 1 and not (t["lstrip"] or t["rstrip"] or t["single_word"])
                    for t in config["added_tokens"])
        return (split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
                and config["normalizer"] is None and whole)

    def _parts(self, text: str) -> Iterator[str]:
        start = 0
        while self.by_word and len(text) - start > PART_CHARS:
            end = WORD_END.search(text, start + PART_CHARS)
            if not end:
                break
            yield text[start : end.end()]
            start = end.end()
        yield text[start:]

    def _sizes(self, parts: list[str]) -> Iterator[int]:
        if not self.by_word:
            return self._encode(parts)
        words = [WORD.findall(p) for p in parts]
        new = list(set().union(*words).difference(self.known))
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, list(set().union(*words))
        self.known.update(zip(new, self._encode(new), strict=True))
        return (sum(map(self.known.__getitem__, ws)) for ws in words)

    def count(self, texts: pa.Array) -> list[int]:
        """The number of tokens of each text; null texts have none."""
        counts, rows, parts, held = [0] * len(texts), [], [], 0
        for row, text in enumerate(texts):
            for part in self._parts(text.as_py() or ""):
                rows.append(row)
                parts.append(part)
                held += len(part.encode("utf-8", "replace"))
                if held >= BATCH_BYTES:
                    self._add(counts, rows, parts)
                    rows, parts, held = [], [], 0
        self._add(counts, rows, parts)
        return counts

    def _add(self, counts: list[int], rows: list[int], parts: list[str]) -> None:
        for row, size in zip(rows, self._sizes(parts), strict=True):
            counts[row] += size


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``, repeated rows and null ids included.

    ``tokenizer`` is a file that every executor can read: ``.json`` for the tokenizers
    library, ``.model`` for sentencepiece. No tokens are added at the start or end; a special
    token's string inside a text counts as the library takes it by default. Null texts are
    empty and have no tokens.
    """

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(tokenizer).count(texts), pa.int64())

    return docs.select(F.col(doc_id).alias("doc_id"), F.octet_length(text_or_empty(text)).cast("long").alias("n_bytes"),
                       n_tokens(F.col(text)).alias("n_tokens"))
