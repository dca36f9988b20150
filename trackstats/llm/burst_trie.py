"""The prefix trie of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns. Copies of one conversation are
counted first, so that a trie path stands for all of them. A prefix then holds a
container of suffixes; a container with more rows than fit in a task is burst:
its conversations go on to containers by their next turn, and the prefix stays
behind as a head. How many rows lie under a prefix doesn't depend on other
bursts, so one count over all prefixes decides them all, however deep.

The containers that remain are dealt to shards. A shard sorts its suffixes and
sweeps over them once, which closes each node when the next suffix leaves it.
Heads, whose conversations lie in many shards, are then summed along paths.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstats.sources.workspace import materialize

ROOT = "0.0"
#: Conversation ids joined into one row before their digest is taken.
IDS_A_ROW = 256


def in_order(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, name, size) for each turn: its number from 1, digest and length in characters.

    Turns are ordered by ``turn``, null first, then by digest. A null role or
    text is empty. Rows without a ``conv_id`` belong to no conversation and are
    left out. Only digests move between tasks, not texts.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    named = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").alias("given"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("name"),
        F.length(text).cast("long").alias("size"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("given").asc_nulls_first(), "name")
    return named.select("conv_id", F.row_number().over(order).cast("long").alias("turn"), "name", "size")


def _with_prefixes(turns: DataFrame) -> DataFrame:
    """Turns with ``depth``, the ``prefix`` that they end and, on a conversation's last turn, ``last``.

    A prefix is named by the exclusive or of digests of its turns and their
    depths, which a running aggregate finds without holding a conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "name")
    numbered = turns.select("conv_id", "turn", "name", "size", F.row_number().over(order).cast("long").alias("depth"))
    halves = [F.hex(F.expr(f"bit_xor(xxhash64({seed}, depth, name))").over(order.rowsBetween(Window.unboundedPreceding, 0))) for seed in (1, 2)]
    last = F.lead("depth").over(order).isNull()
    return numbered.select("conv_id", "depth", "size", F.concat_ws(".", *halves).alias("prefix"), last.alias("last"))


def _digest_of_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(prefix, first, copies, ends_sha256) for each run of rows with one prefix, in constant memory."""
    current = None
    for batch in batches:
        done = []
        for prefix, first, copies, ids in zip(batch["prefix"], batch["first"], batch["copies"], batch["ids"], strict=True):
            if current is None or prefix != current[0]:
                if current is not None:
                    done.append((*current[:3], current[3].hexdigest()))
                current = [prefix, first, 0, sha256()]
            else:
                current[3].update(b",")
            current[2] += copies
            current[3].update(ids.encode())
        yield pd.DataFrame(done, columns=["prefix", "first", "copies", "ends_sha256"])
    if current is not None:
        yield pd.DataFrame([(*current[:3], current[3].hexdigest())], columns=["prefix", "first", "copies", "ends_sha256"])


def _distinct(conversations: DataFrame) -> DataFrame:
    """(last_prefix, first, copies, ends_sha256, length) for each distinct conversation, named by its smallest id."""
    lengths = conversations.groupBy("prefix").agg(F.max("depth").alias("length"))
    chunk = F.floor(F.col("conv_id") / IDS_A_ROW)
    packed = conversations.groupBy("prefix", chunk.alias("chunk")).agg(
        F.min("conv_id").alias("first"),
        F.count("*").alias("copies"),
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"),
    )
    runs = packed.repartition("prefix").sortWithinPartitions("prefix", "chunk")
    found = runs.mapInPandas(_digest_of_ids, "prefix string, first long, copies long, ends_sha256 string")
    return found.join(lengths, "prefix").withColumnRenamed("prefix", "last_prefix")


def swept(suffixes: list[tuple[list[tuple[str, int]], dict]]) -> list[dict]:
    """The nodes of a shard's containers, from suffixes as (prefix, size) lists, each with its conversation's row."""
    nodes: list[dict] = []
    open_nodes: list[dict] = []

    def close(depth: int) -> None:
        while len(open_nodes) > depth:
            node = open_nodes.pop()
            node["leaves"] = node["leaves"] or 1
            node["saved"] += (node["convs"] - 1) * node["size"]
            if open_nodes:
                parent = open_nodes[-1]
                parent["children"] += 1
                parent["first"] = min(parent["first"], node["first"])
                for total in ("convs", "leaves", "saved"):
                    parent[total] += node[total]

    for path, row in sorted(suffixes, key=lambda s: s[0]):
        shared = 0
        while shared < min(len(path), len(open_nodes)) and open_nodes[shared]["prefix"] == path[shared][0]:
            shared += 1
        close(shared)
        for prefix, size in path[shared:]:
            parent = open_nodes[-1] if open_nodes else None
            depth = parent["depth"] + 1 if parent else row["depth"]
            node = {"prefix": prefix, "size": size, "depth": depth, "parent": parent, "above": row["above"], "first": row["first"]}
            node |= {"convs": 0, "children": 0, "leaves": 0, "saved": 0, "ends_sha256": None}
            nodes.append(node)
            open_nodes.append(node)
        end = open_nodes[-1]
        end["convs"] += row["copies"]
        end["first"] = min(end["first"], row["first"])
        end["ends_sha256"] = row["ends_sha256"]
    close(0)
    return nodes


def _sweep(shard: pd.DataFrame) -> pd.DataFrame:
    suffixes = []
    for _, rows in shard.sort_values(["first", "depth"]).groupby("first", sort=False):
        top, end = rows.iloc[0], rows.iloc[-1]
        row = {"depth": int(top["depth"]), "first": int(top["first"]), "copies": int(top["copies"])}
        row |= {"above": top["above"], "ends_sha256": end["ends_sha256"]}
        suffixes.append((list(zip(rows["prefix"], rows["size"].astype(int), strict=True)), row))
    found = [
        (
            n["first"], n["depth"], n["parent"]["first"] if n["parent"] else n["above"], n["convs"], n["children"],
            n["leaves"], n["saved"], n["ends_sha256"], n["parent"] is None,
        )
        for n in swept(suffixes)
    ]
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "top"]
    return pd.DataFrame(found, columns=names).astype({"parent_conv_id": "Int64"})


_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, top boolean"
)


def prefix_nodes(turns: DataFrame, ids: DataFrame | None = None, capacity: int = 20_000) -> DataFrame:
    """One row for each node of the prefix trie of conversations.

    ``turns`` (conv_id, turn, name, size) is what :func:`in_order` returns;
    ``turn`` may have gaps. ``ids`` (conv_id) lists all conversations if some
    have no turns; these end at the root, which has depth 0. A container with
    more than ``capacity`` rows is burst.

    Returns, for each node: ``conv_id``, the smallest of the conversations that
    begin with it; ``depth``; ``parent_conv_id``, null for the root; ``n_convs``
    and ``n_children``; and over its subtree, itself included, ``n_leaves`` and
    ``saved_tokens``, the sizes of turns that need no second copy.
    ``ends_sha256`` is the digest of the ids of conversations that end at the
    node, ascending and joined by commas. Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    rows = materialize(spark, _with_prefixes(turns), "turns")
    ends = rows.where("last").select("conv_id", "prefix", "depth")
    if ids is not None:
        all_ids = ids.select("conv_id").where("conv_id IS NOT NULL").distinct()
        ends = all_ids.join(ends, "conv_id", "left").na.fill({"prefix": ROOT, "depth": 0})
    distinct = materialize(spark, _distinct(ends), "distinct_conversations")

    own = ["first", "copies", "length", "ends_sha256"]
    paths = rows.join(distinct, F.col("conv_id") == F.col("first")).select(*own, "depth", "size", "prefix")
    roots = distinct.select(*own, F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"), F.lit(ROOT).alias("prefix"))
    ends_here = F.when(F.col("depth") == F.col("length"), F.col("ends_sha256"))
    paths = materialize(spark, paths.unionByName(roots).withColumn("ends_sha256", ends_here), "paths")

    held = paths.groupBy(F.col("prefix").alias("head")).agg(
        F.sum(F.col("length") - F.col("depth") + 1).alias("held"), F.sum("copies").alias("convs"), F.min("first").alias("owner")
    )
    heads = materialize(spark, held.where(F.col("held") > capacity), "heads")
    marked = paths.join(heads, F.col("prefix") == F.col("head"), "left")
    path = Window.partitionBy("first")
    marked = marked.select(
        *paths.columns, "owner", "convs",
        F.min(F.when(F.col("owner").isNull(), F.struct("depth", "prefix"))).over(path)["prefix"].alias("container"),
        F.max(F.when(F.col("owner").isNotNull(), F.struct("depth", "owner"))).over(path)["owner"].alias("above"),
    )
    marked = materialize(spark, marked, "containers")

    suffixes = marked.where("owner IS NULL").drop("owner", "convs", "length")
    shards = marked.count() // capacity + 1
    shard = F.pmod(F.xxhash64("container"), F.lit(shards)).alias("shard")
    nodes = suffixes.groupBy(shard).applyInPandas(_sweep, _NODES)
    if heads.isEmpty():
        return _with_all_ends(nodes.drop("top"))
    nodes = materialize(spark, nodes, "nodes")
    return _with_all_ends(nodes.drop("top").unionByName(_summed_heads(marked.where("owner IS NOT NULL"), nodes.where("top"))))


def _with_all_ends(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))


def _summed_heads(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes of burst prefixes, from their rows on all paths and the top nodes of the containers below.

    Each node counts on the path of its smallest conversation, which passes
    through all nodes above it. Sums from the end of that path upwards, added up
    for each prefix, are the totals of its subtree.
    """
    below = tops.select(
        F.col("conv_id").alias("of"), (F.col("depth") - 1).alias("at"), F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved")
    )
    path = Window.partitionBy("first").orderBy("depth")
    upwards = Window.partitionBy("first").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    own: Column = F.col("owner") == F.col("first")
    joined = heads.join(below, (F.col("first") == F.col("of")) & (F.col("depth") == F.col("at")), "left").na.fill(0, ["leaves", "saved"])
    counted = joined.select(
        "prefix", "depth", "owner", "convs", "ends_sha256",
        F.when(own, F.lag("owner").over(path)).alias("parent"),
        (F.col("of").isNotNull() | F.coalesce(F.lead("owner").over(path) == F.col("first"), F.lit(False))).cast("long").alias("child"),
        F.sum("leaves").over(upwards).alias("leaves"),
        F.sum(F.col("saved") + F.when(own, (F.col("convs") - 1) * F.col("size")).otherwise(0)).over(upwards).alias("saved"),
    )
    return counted.groupBy("prefix", F.col("owner").alias("conv_id"), "depth").agg(
        F.max("parent").alias("parent_conv_id"), F.max("convs").alias("n_convs"), F.sum("child").alias("n_children"),
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"), F.max("ends_sha256").alias("ends_sha256"),
    ).drop("prefix")
