"""Which beginnings conversations share, as the nodes of a prefix trie.

The trie is peeled from its deepest level: conversations that end there join the nodes
that are left from below, equal sequences of turns become one node, and each node loses
its last turn and moves up a level. So every node is found and summed up in one pass, and
a beginning that many conversations share is added up before it is shuffled. The last
turns of a long conversation, which no other has, need no merging.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stored, text_or_empty
from eventide.session import work_dir

PATH = "array<struct<key: binary, bytes: int>>"
#: Parents of more than one node in so many are looked up by a broadcast; there are fewer than so many.
HEAVY_PARENTS = 1000
NO_IDS = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path``: for each turn in order the key of all turns up to it, and its text's bytes.

    ``turns`` has ``conv_id, turn, role, text``. Null turns come first, equal turns go by their
    digest; null roles and texts are empty. ``conversations`` adds ids that have no turns.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    both = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select("conv_id", F.struct("turn", _digest(both.cast("binary")).alias("digest"), F.octet_length(text).alias("bytes")).alias("t"))
    path = F.aggregate(F.sort_array(F.collect_list("t")), F.array().cast(PATH), lambda path, t: F.concat(path, F.array(
        F.struct(_digest(F.concat(_last_key(path), t["digest"])).alias("key"), t["bytes"].alias("bytes")))))
    paths = rows.groupBy("conv_id").agg(path.alias("path"))
    if conversations is not None:
        paths = conversations.select("conv_id").distinct().join(paths, "conv_id", "left")
    return paths.select("conv_id", F.coalesce("path", F.array().cast(PATH)).alias("path"))


def _digest(data: Column) -> Column:
    return F.substring(F.unhex(F.sha2(data, 256)), 1, 16)


def _last_key(path: Column) -> Column:
    """The node that a sequence of turns leads to; the root's key is empty."""
    return F.coalesce(F.try_element_at(path, F.lit(-1))["key"], F.lit(b""))


def shared_depth(sequences: DataFrame, longest: int) -> int:
    """How many first turns two different sequences share at most.

    Sequences that share some turns share fewer too, so the depth is found by halving.
    """
    low = 0
    while low < longest:
        depth = (low + longest + 1) // 2
        shared = sequences.where(F.size("path") >= depth).groupBy(F.col("path")[depth - 1]["key"]).count().where("count > 1")
        low, longest = (low, depth - 1) if shared.isEmpty() else (depth, longest)
    return low


def peel(paths: DataFrame) -> DataFrame:
    """All nodes: ``depth, node, parent, conv_id, n_convs, n_children, n_leaves, saved_tokens``.

    Equal conversations are merged first. Below the depth that different ones share, each is
    a chain of nodes, which is written out at once. The levels above take one shuffle each,
    of the conversations that are at least as long; each level is a table, so lost executors
    cost no more than the level they work on.
    """
    spark, out = paths.sparkSession, work_dir(paths.sparkSession, "trie-levels")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    sequences = stored(paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "trie-sequences")
    longest = sequences.agg(F.max(F.size("path"))).first()[0]  # one number
    top = shared_depth(sequences, longest or 0)

    def saved_from(depth: Column) -> Column:
        rest = F.slice("path", depth, F.size("path") - depth + 1)
        return (F.col("n_convs") - 1) * F.aggregate(rest, zero, lambda total, t: total + t["bytes"])

    long = sequences.where(F.size("path") > top)
    depth = F.col("depth")
    chains = long.withColumn("depth", F.explode(F.sequence(F.lit(top + 1), F.size("path")))).select(
        F.col("path")[depth - 1]["key"].alias("node"), F.when(depth > 1, F.get("path", depth - 2)["key"]).otherwise(F.lit(b"")).alias("parent"),
        "conv_id", "n_convs", (depth < F.size("path")).cast("long").alias("n_children"), one.alias("n_leaves"),
        saved_from(depth).alias("saved_tokens"), "depth")

    left = long.select(F.slice("path", 1, top).alias("path"), "conv_id", "n_convs", one.alias("n_children"), one.alias("n_leaves"),
                       saved_from(F.lit(top + 1)).alias("saved_tokens"))
    ended = sequences.select("path", "conv_id", "n_convs", *(zero.alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    last_bytes = F.coalesce(F.try_element_at("path", F.lit(-1))["bytes"], F.lit(0))
    for level in range(top, -1, -1):
        nodes = ended.where(F.size("path") == level).unionByName(left).groupBy("path").agg(
            F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ended.columns[2:])).select(
            "path", "conv_id", "n_convs", "n_children", F.when(F.col("n_children") == 0, one).otherwise(F.col("n_leaves")).alias("n_leaves"),
            (F.col("saved_tokens") + (F.col("n_convs") - 1) * last_bytes).alias("saved_tokens"))
        nodes.write.parquet(f"{out}/depth={level}")
        left = spark.read.schema(nodes.schema).parquet(f"{out}/depth={level}").select(
            F.slice("path", 1, max(level - 1, 0)).alias("path"), "conv_id", "n_convs", one.alias("n_children"), "n_leaves", "saved_tokens")
    levels = spark.read.schema(f"{_ddl(nodes)}, depth int").parquet(out)
    parent = F.when(depth > 1, F.try_element_at("path", F.lit(-2))["key"]).when(depth == 1, F.lit(b""))
    return levels.select(_last_key(F.col("path")).alias("node"), parent.alias("parent"), *chains.columns[2:]).unionByName(chains)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def _joined_ids(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted ids of each node as pieces of text."""
    for batch in batches:
        runs = [(node, [i for _, i in rows]) for node, rows in groupby(zip(batch["node"], batch["conv_id"], strict=True), itemgetter(0))]
        yield pd.DataFrame({"node": [n for n, _ in runs], "first": [ids[0] for _, ids in runs], "ids": [",".join(map(str, ids)) for _, ids in runs]})


def _hashed_ids(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each node's ids, fed piece by piece; a node's pieces come one after another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["node"], batch["ids"], strict=True):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def end_digests(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the comma-joined ids, ascending, of the conversations that end at a node.

    A digest is taken in order, so its ids meet in one task. They come as long pieces of text,
    joined elsewhere, and none is held there.
    """
    ends = paths.select(_last_key(F.col("path")).alias("node"), F.col("conv_id").cast("long"))
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInPandas(
        _joined_ids, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInPandas(_hashed_ids, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per distinct sequence of first turns, from the root without turns on.

    ``conv_id`` is the smallest conversation that starts so, ``depth`` the number of turns,
    ``parent_conv_id`` the parent's ``conv_id``, ``n_convs`` the conversations, ``n_children``
    and ``n_leaves`` the nodes one turn longer and the childless ones below or at the node.
    ``saved_tokens`` adds up, below and at the node, the bytes of the last text times the
    conversations that could reuse it. ``ends_sha256`` identifies the conversations that end
    here. See :func:`conversation_paths` for the input; without conversations there is no row.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    nodes = stored(peel(paths), "trie-nodes")
    heavy = F.broadcast(nodes.where(F.col("n_children") > nodes.count() / HEAVY_PARENTS).select(
        F.col("node").alias("parent"), F.col("conv_id").alias("heavy_id")))
    light = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(heavy, "parent", "left")
    is_known = F.col("heavy_id").isNotNull() | (F.col("depth") == 0)
    nodes = nodes.where(is_known).withColumnRenamed("heavy_id", "parent_conv_id").unionByName(
        nodes.where(~is_known).drop("heavy_id").join(light, "parent"))
    return nodes.join(end_digests(paths), "node", "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
