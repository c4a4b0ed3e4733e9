"""What each filter removes, depending on which filters run before it.

Documents that fail the same set of filters are counted together, per part of the corpus.
From these cells alone a recursive query tries every order of the filters: each level
appends an unused filter to the orders so far and works out what this step removes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import stored, text_or_empty

#: Orders grow with the factorial of the number of filters.
MAX_FILTERS = 7
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on a text: A short, B repetitive, C capitals, D symbols."""
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, part: str = "source", doc_id: str = "doc_id", text: str = "text", copies: str = "E") -> DataFrame:
    """``doc_id, part, failed`` for every row: the letters of the filters that it fails.

    Those of :func:`text_filters`, and ``copies`` for texts that a row with a smaller id has
    too. Null texts and parts are empty; rows without an id are no copies.
    """
    body = text_or_empty(text)
    letters = F.concat(*(F.when(fails, F.lit(f)).otherwise("") for f, fails in text_filters(F.col("_text")).items()))
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), body.alias("_text"))
                  .select("doc_id", "part", letters.alias("failed"), F.unhex(F.sha2(F.col("_text").cast("binary"), 256)).alias("digest")),
                  "filter-audit-rows")
    # The first row of each text is found again by its own id, so that a text with many copies stays spread out.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    is_copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.concat("failed", F.when(is_copy, F.lit(copies)).otherwise("")).alias("failed"))


def filter_orders(failed: DataFrame, filters: Sequence[str], lost: Mapping[str, Column]) -> DataFrame:
    """Counts per part, order of ``filters`` and step, from rows of ``part, failed``.

    ``failed`` holds the letters of the filters that a row fails. Per step: ``kept`` after it,
    ``removed`` by it, ``redundant`` (failing it, but removed before), ``unique_fails`` (failing
    it alone), a count of removed rows per condition of ``lost``, and ``shapley``: the removed
    rows of the step's filter over all orders. Every part in the rows gets every order.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or any(len(f) != 1 for f in filters) or len(set(filters)) < len(filters):
        raise ValueError(f"1 to {MAX_FILTERS} different letters are needed")
    bits = {f: 1 << i for i, f in enumerate(filters)}
    mask = sum((F.when(F.contains("failed", F.lit(f)), bit).otherwise(0) for f, bit in bits.items()), F.lit(0))
    counts = {"n": F.count("*"), **{name: F.count_if(condition) for name, condition in lost.items()}}
    cells = failed.groupBy("part", mask.alias("mask")).agg(*(n.alias(name) for name, n in counts.items()))
    cells = stored(cells.groupBy("part").agg(F.collect_list(F.struct("mask", *counts)).alias("cells")), "filter-audit-cells")

    def total(condition: str, count: str = "n") -> str:
        return f"aggregate(filter(c.cells, x -> {condition}), 0L, (sum, x) -> sum + x.{count})"

    removed = "(x.mask & f.bit) <> 0 AND (x.mask & o.applied) = 0"
    step = {
        "kept": total("(x.mask & (o.applied | f.bit)) = 0"),
        "removed": total(removed),
        "redundant": total("(x.mask & f.bit) <> 0 AND (x.mask & o.applied) <> 0"),
        "unique_fails": total("x.mask = f.bit"),
        **{name: total(removed, name) for name in lost},
    }
    orders = failed.sparkSession.sql(f"""
        WITH RECURSIVE filters AS (
            SELECT * FROM VALUES {", ".join(f"('{f}', {bit})" for f, bit in bits.items())} AS v(letter, bit)
        ), orders(part, filter_order, applied, steps) AS (
            SELECT part, '', 0, CAST(array() AS array<struct<{", ".join(f"{name}: bigint" for name in step)}>>) FROM {{cells}}
            UNION ALL
            SELECT o.part, o.filter_order || f.letter, o.applied | f.bit,
                   o.steps || array(named_struct({", ".join(f"'{name}', {n}" for name, n in step.items())}))
            FROM orders o JOIN filters f ON (o.applied & f.bit) = 0 JOIN {{cells}} c ON c.part = o.part
        )
        SELECT part, filter_order, steps FROM orders WHERE length(filter_order) = {len(filters)} LIMIT ALL""", cells=cells)
    steps = orders.select("part", "filter_order", F.posexplode("steps").alias("pos", "s")).select(
        "part", "filter_order", (F.col("pos") + 1).alias("step"), "s.*")
    of_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))  # a row per order
    return steps.withColumn("shapley", F.sum("removed").over(of_filter))
