"""Shared helpers: stored intermediate tables, row identities, bounded slices of texts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir

#: Characters of text that a Python task turns into words or windows at a time.
SLICE_CHARS = 4_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``; only Spark opens the path."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str = "none") -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps reuse the rows instead of computing them again, lost executors cost
    no more than a re-read, and Spark knows the table's size when it plans a join. Most
    such tables hold hashes and numbers, which don't get smaller by ``compression``, and
    its buffers outside the heap add up over many small tasks.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` stored once with a number per row in ``row`` (unique, not consecutive).

    Spark cuts files by the cores that are there, so numbers that are worked out again after
    an executor was lost or added may belong to other rows.
    """
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows", "zstd")


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    return stem if stem.lower() not in taken else f"{stem}_{uuid.uuid4().hex[:8]}"


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def fold(doc_id: Column | str, folds: int) -> Column:
    """The remainder of the id's CRC-32 by which labelled rows are split for learning and testing."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def lower_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def slices(texts: Sequence[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``limit`` characters each, one text at least."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= limit:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
