"""Counting which values occur together in many groups, such as items bought by the same users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n

#: Values of one group that are paired in one place.
BLOCK = 500
#: Groups whose values are compared by bits instead of being paired; there are up to 2 ** LARGEST kinds of values.
LARGEST = 12


def shared_pairs(df: DataFrame, group: str, value: str, least: int = 2, out: str = "groups", block: int = BLOCK) -> DataFrame:
    """Pairs ``a < b`` of values and how many groups hold both, from ``least`` groups on.

    Repeats in a group add nothing. Values that fewer than ``least`` groups hold are put aside
    first. The values of a large group are dealt into blocks by their hash, and each two
    blocks meet in a place of their own, so no task pairs a whole group. Null groups and values
    belong to no pair.
    """
    rows = df.select(F.col(group).alias("g"), F.col(value).alias("v")).dropna().distinct()
    if least > 1:
        rows = _held_by(rows, least)
    sizes = rows.groupBy("g").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = rows.join(sizes, "g").withColumn("mine", F.pmod(F.xxhash64("v"), F.col("blocks")).cast("int"))
    lists = dealt.groupBy("g", "blocks", "mine").agg(F.collect_list("v").alias("vs"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    place = ["g", "low", "high"]
    meeting = lists.select("g", "mine", "vs", other.alias("other")).withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")})
    # Short lists make many pairs, so they are spread by number of tasks, not by their size.
    met = meeting.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *place).groupBy(*place).agg(
        F.min_by("vs", "mine").alias("one"), F.max_by("vs", "mine").alias("two"), F.count("*").alias("n"))
    met = met.where((F.col("low") == F.col("high")) | (F.col("n") == 2))  # a block may be empty
    pairs = met.select("low", "high", F.explode("one").alias("x"), "two").select("low", "high", "x", F.explode("two").alias("y"))
    # Within a block each pair comes both ways.
    pairs = pairs.where((F.col("x") < F.col("y")) | ((F.col("low") < F.col("high")) & (F.col("x") > F.col("y"))))
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias(out)).where(F.col(out) >= least)


def most_shared(df: DataFrame, group: str, value: str, n: int, least: int = 2, out: str = "groups", largest: int = LARGEST) -> DataFrame:
    """For each ``value``, the ``n`` ``other`` values that most groups hold with it, with their ``rank``.

    Pairs count as in :func:`shared_pairs`; ties go by the other value. The pairs of a group grow
    with the square of its size, so the ``largest`` groups aren't paired: each value carries a bit
    per such group, and two values share as many of them as they have bits in common. Values
    that meet only there are ranked by kind, a kind being the values with the same bits.
    """
    rows = _held_by(df.select(F.col(group).alias("g"), F.col(value).alias("v")).dropna().distinct(), least)
    top = rows.groupBy("g").count().orderBy(F.col("count").desc(), "g").limit(largest).agg(F.array_sort(F.collect_list("g")).alias("top"))
    rows = rows.crossJoin(F.broadcast(top)).select("g", "v", F.array_position("top", F.col("g")).alias("at"))
    bits = rows.where("at > 0").groupBy("v").agg(F.expr("bit_or(shiftleft(1L, int(at - 1)))").alias("bits"))

    def common(a: str, b: str) -> Column:
        return F.bit_count(F.col(a).bitwiseAND(F.col(b))).cast("bigint")

    rest = rows.where("at = 0").join(bits, "v", "left").select("g", F.struct("v", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits")).alias("v"))
    pairs = shared_pairs(rest, "g", "v", 1, "n").select("a", "b", (F.col("n") + common("a.bits", "b.bits")).alias(out)).where(F.col(out) >= least)
    both_ways = pairs.select(F.explode(F.array(F.struct(F.col("a.v").alias("v"), F.col("b.v").alias("other")),
                                               F.struct(F.col("b.v").alias("v"), F.col("a.v").alias("other")))).alias("p"), out).select("p.*", out)
    order = [F.col(out).desc(), F.col("other")]
    # One more than asked for, as a value is in its own kind.
    firsts = top_n(bits, ["bits"], [F.col("v")], n + 1).select(F.col("v").alias("other"), F.col("bits").alias("theirs"))
    kinds = bits.select("bits").distinct().crossJoin(F.broadcast(firsts)).select("bits", "other", common("bits", "theirs").alias(out))
    by_kind = top_n(kinds.where(F.col(out) >= least), ["bits"], order, n + 1).drop("rank")
    alike = bits.join(F.broadcast(by_kind), "bits").where(F.col("v") != F.col("other")).select("v", "other", out)
    # A pair found both ways has its full count among the pairs.
    found = top_n(both_ways, ["v"], order, n).drop("rank").unionByName(alike).groupBy("v", "other").agg(F.max(out).alias(out))
    return top_n(found, ["v"], order, n).withColumnRenamed("v", value)


def _held_by(rows: DataFrame, least: int) -> DataFrame:
    """Rows whose value at least ``least`` groups hold."""
    return rows.join(rows.groupBy("v").count().where(F.col("count") >= least).select("v"), "v", "left_semi")
