"""Exact deduplication by recipes of content-defined chunks.

A text is cut where its own characters say so, so equal passages give equal chunks in
any document. Each chunk's content moves once, when the corpus's chunks are
deduplicated and their identifiers are verified: no identifier may stand for two
different chunks. From then on a document is the ordered list of its chunks'
identifiers, and documents are equal when their lists are; long texts do not move again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import free_name, numbered, stored, text_or_empty

#: A chunk ends after white space that follows certain letters, once in a few hundred
#: characters of prose. It has 256 characters at least, unless the text ends, and 8,192 at most.
CHUNK = r"(?s).{256,8191}?(?:(?<=[cfglmpuwy][a-m][ \t\n\r])|\z)|.{1,8192}"
#: Identifiers of a chunk; the first kind that no two chunks of the corpus share is used.
DIGESTS: tuple[Callable[[Column], Column], ...] = (
    lambda c: F.unhex(F.md5(c)),
    lambda c: F.unhex(F.sha2(c, 256)),
    lambda c: F.unhex(F.sha2(c, 512)),
)


def chunks(text: Column) -> Column:
    """The text's content-defined chunks in order; they add up to the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def verified_digest(docs: DataFrame, text: str = "text",
                    digests: Sequence[Callable[[Column], Column]] = DIGESTS) -> Callable[[Column], Column]:
    """The first of ``digests`` that tells all different chunks of ``docs`` apart."""
    pieces = docs.select(F.explode(chunks(text_or_empty(text))).alias("chunk"))
    for digest in digests:
        distinct = pieces.select(digest(F.col("chunk").cast("binary")).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return digest
    raise ValueError("every chunk digest maps two different chunks to one identifier")


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", extra: Sequence[Column] = (),
                 digests: Sequence[Callable[[Column], Column]] = DIGESTS) -> DataFrame:
    """A row per row of ``docs``: ``row_id, doc_id, keep_id, keep_row, group_size, kept`` and ``extra``.

    Of rows with equal texts the one with the largest ``doc_id`` stays (any one of them
    if that id is repeated); null texts are empty, null ids lose to others. ``row_id`` tells
    repeated rows apart; name a column of ``docs`` in ``extra`` to find its rows again.
    """
    digest = verified_digest(docs, text, digests)
    recipe = F.transform(chunks(text_or_empty(text)), lambda c: digest(c.cast("binary")))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(doc_id).alias("doc_id"),
                              recipe.alias("recipe"), *extra), "exact-recipes")
    first = F.max(F.struct(F.col("doc_id"), F.col("row_id")))
    groups = rows.groupBy("recipe").agg(first.alias("keep"), F.count("*").alias("group_size"))
    return rows.join(groups, "recipe").select(
        *[c for c in rows.columns if c != "recipe"], F.col("keep.doc_id").alias("keep_id"),
        F.col("keep.row_id").alias("keep_row"), "group_size", (F.col("keep.row_id") == F.col("row_id")).alias("kept"))


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    row = free_name(docs, "row_no")
    rows = numbered(docs, row)
    dropped = stored(exact_groups(rows, doc_id, text, [F.col(row)]).where(~F.col("kept")).select(row), "exact-copies")
    return rows.join(dropped, row, "left_anti").drop(row)
