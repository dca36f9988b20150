"""A Merkle manifest of a dataset: every row's proof up to one root hash.

Rows are leaves, ordered within their source. Every ``fanout`` consecutive
nodes hash to the node above them until one is left, the source's subroot;
the subroots, ordered by source, form the top of the tree in the same way.

No task sees a whole source. A source is cut into superblocks of
``fanout ** height`` leaves. Each is first reduced to its top node; those far
fewer nodes get their paths to the root by the same steps. A superblock's
leaves are then grouped together with the outer nodes on the way from its top
to the root, and one function reduces them again, joins each leaf's proof and
folds the leaf up to the root.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstats.sources.workspace import materialize

def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each as ``<UTF-8 bytes>:<value>`` or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def reduced(nodes: list[str], size: int, fanout: int, height: int) -> list[list[str]]:
    """The levels of a superblock, from its leaves to its top node.

    A superblock of a larger tree (``size`` leaves) has ``height`` levels above
    its leaves, even where a short last run leaves one node earlier.
    """
    levels, whole = [nodes], size <= fanout**height
    while len(levels[-1]) > 1 if whole else len(levels) <= height:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + fanout])) for i in range(0, len(below), fanout)])
    return levels


def path_of(levels: list[list[str]], place: int, fanout: int) -> list[str]:
    """For each level below the top node, the siblings before and those after a leaf's ancestor."""
    path = []
    for level in levels[:-1]:
        start = place - place % fanout
        path += ["".join(level[start:place]), "".join(level[place + 1 : start + fanout])]
        place //= fanout
    return path


def fold(node: str, path: list[str]) -> str:
    """The root that a leaf and the siblings on its path give."""
    for before, after in zip(path[::2], path[1::2], strict=True):
        node = digest(before + node + after)
    return node


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``place`` (from 0, by ``order``) and ``size`` within their ``tree``.

    Rows are dealt to ranges of the whole order, so that a large tree spreads
    over many, and numbered within each range; counts per range do the rest.
    """
    spark = rows.sparkSession
    ranges = rows.repartitionByRange("tree", *[F.col(c).asc_nulls_first() for c in order])
    stored = materialize(spark, ranges.withColumn("range", F.spark_partition_id()), name)
    whole = Window.partitionBy("in_tree")
    before = whole.orderBy("in_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy(F.col("tree").alias("in_tree"), F.col("range").alias("in_range")).agg(F.count("*").alias("n"))
    offsets = counts.select(
        "in_tree", "in_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"), F.sum("n").over(whole).alias("size")
    )
    within = Window.partitionBy("tree", "range").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    joined = stored.withColumn("turn", F.row_number().over(within)).join(
        offsets, (F.col("tree") == F.col("in_tree")) & (F.col("range") == F.col("in_range"))
    )
    numbered = joined.withColumn("place", F.col("offset") + F.col("turn") - 1)
    return materialize(spark, numbered.drop("range", "in_tree", "in_range", "turn", "offset"), name)


def _with_block(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / fanout**height))


def _outer_paths(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """(tree, block, path, top) for each superblock: the way from its top node to that of its tree."""

    def top_node(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        first, size = block.iloc[0], -(-int(block["size"].iloc[0]) // fanout**height)
        top = reduced(block["node"].tolist(), int(first["size"]), fanout, height)[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["block"]], "size": [size], "node": [top]})

    blocks = _with_block(nodes.select("tree", "place", "size", "node"), fanout, height).groupBy("tree", "block")
    tops = blocks.applyInPandas(top_node, "tree string, place long, size long, node string")
    tops = materialize(nodes.sparkSession, tops, "superblocks")
    if tops.where("size > 1").isEmpty():
        return tops.select("tree", F.col("place").alias("block"), F.array().cast("array<string>").alias("path"), F.col("node").alias("top"))
    return _paths(tops, fanout, height).withColumnRenamed("place", "block")


def _paths(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """(tree, place, path, top) for each node: its way to the top node of its tree."""

    def ways(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels = reduced(block["node"].tolist(), int(block["size"].iloc[0]), fanout, height)
        paths = [path_of(levels, i, fanout) + list(outer["path"].iloc[0]) for i in range(len(block))]
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "path": paths, "top": outer["top"].iloc[0]})

    outer = _outer_paths(nodes, fanout, height)
    blocks = _with_block(nodes.select("tree", "place", "size", "node"), fanout, height).groupBy("tree", "block")
    paths = blocks.cogroup(outer.groupBy("tree", "block")).applyInPandas(ways, "tree string, place long, path array<string>, top string")
    return materialize(nodes.sparkSession, paths, "outer_paths")


def manifest(
    docs: DataFrame,
    leaf: Column,
    claim: Column | None = None,
    source: str = "source",
    key: str = "doc_id",
    fanout: int = 3,
    height: int = 7,
) -> DataFrame:
    """Each row's place in the Merkle tree of ``docs``, and whether a claimed digest folds to the root.

    ``leaf`` is a row's digest (see :func:`leaf_digest`); ``claim``, by default
    the same, is the digest of what is to be checked, such as a later copy of
    the row. Returns ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (digest of all siblings on the way up, left to right), ``folded_root`` (the
    claim folded with those siblings) and ``verified`` (whether it equals the
    root). Leaves ascend by ``key``, null first, rows of equal keys by digest;
    a null source is the first source. Other columns have no influence. A null
    claim is not verified. An empty table gives an empty result.
    """
    kind = docs.schema[key].dataType
    # A null source comes first, and no source's text is empty.
    tree = F.coalesce(F.concat(F.lit("s"), F.col(source).cast("string")), F.lit(""))
    made = docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("node"), (leaf if claim is None else claim).alias("claim"))
    rows = _numbered(made, ["key", "node"], "leaves")
    inner = _outer_paths(rows, fanout, height)

    subroots = inner.groupBy("tree").agg(F.first("top").alias("node")).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node")
    subroots = _numbered(subroots, ["of"], "subroots")
    upper = _paths(subroots, fanout, height).select("place", F.col("path").alias("rest"), F.col("top").alias("root"))
    sources = subroots.select("of", "place").join(upper, "place")
    outer = inner.join(sources, F.col("tree") == F.col("of")).select(
        "tree", "block", F.concat("path", "rest").alias("path"), F.col("top").alias("subroot"), "root"
    )

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels = reduced(block["node"].tolist(), int(block["size"].iloc[0]), fanout, height)
        paths = [path_of(levels, i, fanout) + list(outer["path"].iloc[0]) for i in range(len(block))]
        folded = [None if claimed is None else fold(claimed, path) for claimed, path in zip(block["claim"], paths, strict=True)]
        return pd.DataFrame(
            {
                "key": block["key"], "leaf": block["node"], "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0],
                "proof_sha256": [digest("".join(path)) for path in paths], "folded_root": folded,
            }
        )

    # As text, since pandas turns whole numbers next to nulls into fractions.
    leaves = rows.select("tree", "place", "size", F.col("key").cast("string").alias("key"), "node", "claim")
    proven = _with_block(leaves, fanout, height).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
        finish, "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    return proven.withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key).withColumn("verified", verified)
