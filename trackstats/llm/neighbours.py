"""Approximate nearest neighbours by largest inner product, on neighbour graphs.

Vectors are dealt to shards that each fit in a task, and each shard gets a graph
built by NN-descent: a vector starts with neighbours from random-projection
trees; then, round by round, the neighbours of each vector are introduced to one
another, unless they have met before, and a vector keeps the nearest it has met,
until few lists change. Vectors are lengthened by one component to equal norms,
so that nearness in the graph and inner product agree for vectors of any length.

A query visits every shard. There it starts at the nearest of some vectors and
moves on to neighbours of the nearest found so far, until it finds none nearer.
How many it keeps on the way is settled on a sample of queries, compared with
all vectors of the shard: larger shards need more.

Equal vectors are one node, standing for its smallest ids: no more of them
can be in a result, since ties go to smaller ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstats.llm.shipping import ship_package
from trackstats.sources.workspace import materialize

#: Vectors in a shard at most, about; and queries that visit it in one task.
SHARD, VISITORS = 200_000, 250_000

def valid_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v) of the vectors that take part: not null, not zero, of finite components only."""
    v = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col(key).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _smallest_ids(members: DataFrame, count: int) -> DataFrame:
    """The ``count`` smallest ids of each node; large nodes are first cut down in parts."""
    part = F.pmod(F.xxhash64("id"), F.lit(64))
    in_part = Window.partitionBy("node", "part").orderBy("id")
    in_node = Window.partitionBy("node").orderBy("id")
    few = members.withColumn("part", part).withColumn("turn", F.row_number().over(in_part)).where(F.col("turn") <= count)
    return few.withColumn("turn", F.row_number().over(in_node)).where(F.col("turn") <= count).select("node", "id")


def _matrix(column: pa.ChunkedArray, kind: type = np.float32) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    flat = column.combine_chunks()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1).astype(kind)


class _Graph:
    """The ``size`` nearest found for each row of ``w``, as places of rows; the place after the last row stands for none."""

    def __init__(self, w: np.ndarray, size: int):
        self.none, self.size = len(w), size
        self.w = np.concatenate((w, np.zeros((1, w.shape[1]), w.dtype)))
        self.near = np.full((len(w), size), len(w), np.int32)
        self.score = np.full((len(w) + 1, size), -np.inf, np.float32)
        self.score[-1] = np.inf
        self.new = np.zeros((len(w), size), bool)

    def offer(self, own: np.ndarray, other: np.ndarray, score: np.ndarray) -> int:
        """Put pairs on the lists of ``own`` where they are among the nearest; return how many were new."""
        _, first = np.unique(own.astype(np.int64) * (self.none + 1) + other, return_index=True)
        own, other, score = own[first], other[first], score[first]
        unknown = ~(self.near[own] == other[:, None]).any(1)
        own, other, score = own[unknown], other[unknown], score[unknown]
        if not len(own):
            return 0
        order = np.lexsort((-score, own))
        own, other, score = own[order], other[order], score[order]
        begins = np.flatnonzero(np.diff(own, prepend=-1))
        row = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(own))))
        turn = np.arange(len(own)) - begins[row]
        few = turn < self.size
        at, row, turn = own[begins], row[few], turn[few]
        near, scores = np.full((len(at), self.size), self.none, np.int32), np.full((len(at), self.size), -np.inf, np.float32)
        near[row, turn], scores[row, turn] = other[few], score[few]
        scores = np.concatenate((self.score[at], scores), 1)
        best = np.argsort(-scores, axis=1, kind="stable")[:, : self.size]
        self.score[at] = np.take_along_axis(scores, best, 1)
        self.near[at] = np.take_along_axis(np.concatenate((self.near[at], near), 1), best, 1)
        added = (best >= self.size) & (self.score[at] > -np.inf)
        self.new[at] = np.take_along_axis(np.concatenate((self.new[at], np.ones_like(near, bool)), 1), best, 1) & (self.near[at] < self.none)
        return int(added.sum())

    def plant(self, random: np.random.Generator, leaf: int = 100) -> None:
        """Introduce the rows that share a leaf of a random-projection tree."""
        parts, found, waiting = [np.arange(self.none)], [], 0
        while parts:
            at = parts.pop()
            if len(at) > leaf:
                a, b = self.w[random.choice(at, 2, replace=False)]
                order = at[np.argsort(self.w[at] @ (a - b), kind="stable")]
                parts += [order[: len(at) // 2], order[len(at) // 2 :]]
            elif len(at) > 1:
                scores = self.w[at] @ self.w[at].T
                np.fill_diagonal(scores, -np.inf)
                best = np.argsort(-scores, axis=1)[:, : min(self.size, len(at) - 1)]
                found.append((np.repeat(at, best.shape[1]), at[best].ravel(), np.take_along_axis(scores, best, 1).ravel()))
                waiting += len(at)
            if found and (waiting > 20_000 or not parts):
                self.offer(*map(np.concatenate, zip(*found, strict=True)))
                found, waiting = [], 0

    def round(self, hosts: int = 2048) -> int:
        """Let the neighbours of each row, and the row, meet where one is new to it; return how many entries are new."""
        links, fresh = self.links()
        self.new[:] = False
        eager = np.flatnonzero(fresh.any(1))
        return sum(self._introduce(at, links[at], fresh[at]) for at in np.split(eager, range(hosts, len(eager), hosts)) if len(at))

    def _introduce(self, hosts: np.ndarray, links: np.ndarray, fresh: np.ndarray) -> int:
        members = np.concatenate((hosts[:, None].astype(np.int32), links), 1)
        new = np.concatenate((np.zeros((len(hosts), 1), bool), fresh), 1)
        vectors = self.w[members]
        scores = vectors @ vectors.transpose(0, 2, 1)
        wanted = scores > self.score[members, -1][:, :, None]
        wanted &= new[:, :, None] | new[:, None, :]
        wanted &= (members < self.none)[:, None, :]
        at = np.flatnonzero(wanted)
        width = members.shape[1]
        host, pair = np.divmod(at, width * width)
        own, other = members[host, pair // width], members[host, pair % width]
        apart = own != other
        return self.offer(own[apart], other[apart], scores.ravel()[at[apart]])

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each row's neighbours and as many of the rows that have it as theirs, and which of these are new."""
        other, turn = np.nonzero(self.near < self.none)
        own, score, new = self.near[other, turn], self.score[other, turn], self.new[other, turn]
        order = np.lexsort((-score, own))
        own, other, new = own[order], other[order], new[order]
        begins = np.flatnonzero(np.diff(own, prepend=-1))
        turn = np.arange(len(own)) - np.repeat(begins, np.diff(np.append(begins, len(own))))
        few = turn < self.size
        back, fresh = np.full_like(self.near, self.none), np.zeros_like(self.new)
        back[own[few], turn[few]], fresh[own[few], turn[few]] = other[few], new[few]
        return np.concatenate((self.near, back), 1), np.concatenate((self.new, fresh), 1)


def neighbour_graph(w: np.ndarray, size: int = 20, trees: int = 2, change: float = 0.02) -> np.ndarray:
    """Links from each row of ``w`` to rows near to it, as places of rows; ``len(w)`` stands for none.

    Rounds end when at most ``change`` of the entries are new. Lists only get
    nearer, so they do end.
    """
    graph, random = _Graph(w, size), np.random.default_rng(len(w))
    for _ in range(trees):
        graph.plant(random)
    while graph.round() > change * len(w) * size:
        pass
    return graph.links()[0]


def _walk(v: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int, step: int = 4) -> np.ndarray:
    """Places of the ``beam`` nearest rows of ``v`` that each query reaches, in any order; ``len(v)`` stands for none."""
    none, found = len(v), []
    entries = np.unique(np.linspace(0, none - 1, min(none, max(1000, beam))).astype(np.int32))
    some = v[entries].T
    width = max(16, min(256, 50_000_000 // none))
    for begin in range(0, len(queries), width):
        part = queries[begin : begin + width]
        rows = np.arange(len(part))[:, None]
        first = part @ some
        best = np.argpartition(-first, beam - 1, axis=1)[:, :beam] if first.shape[1] > beam else np.tile(np.arange(first.shape[1]), (len(part), 1))
        at, score = entries[best], np.take_along_axis(first, best, 1)
        # Which column of a move met a row first: each is scored once.
        seen = np.zeros((len(part), none + 1), np.int16)
        seen[:, none] = -1
        seen[rows, at] = -1
        left = score.copy()
        while (left > -np.inf).any():
            take = np.argpartition(-left, step - 1, axis=1)[:, :step] if left.shape[1] > step else np.tile(np.arange(left.shape[1]), (len(part), 1))
            ahead = np.where((np.take_along_axis(left, take, 1) > -np.inf)[:, :, None], links[np.minimum(np.take_along_axis(at, take, 1), none - 1)], none).reshape(len(part), -1)
            np.put_along_axis(left, take, -np.inf, 1)
            row, column = np.nonzero(seen[rows, ahead] == 0)
            place = ahead[row, column]
            seen[row, place] = column + 1
            once = seen[row, place] == column + 1
            row, column, place = row[once], column[once], place[once]
            far = np.full(ahead.shape, -np.inf, np.float32)
            far[row, column] = np.einsum("ij,ij->i", part[row], v[place])
            at, score, left = np.concatenate((at, ahead), 1), np.concatenate((score, far), 1), np.concatenate((left, far), 1)
            if score.shape[1] > beam:
                best = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
                at, score, left = (np.take_along_axis(x, best, 1) for x in (at, score, left))
        at = np.where(score > -np.inf, at, none)
        found.append(np.pad(at, ((0, 0), (0, beam - at.shape[1])), constant_values=none))
    return np.concatenate(found)


def _wide_enough(v: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int, count: int, recall: float, sample: int = 100) -> int:
    """``beam``, doubled until a sample of queries finds ``recall`` of its ``count`` nearest."""
    picked = queries[np.unique(np.linspace(0, len(queries) - 1, min(sample, len(queries))).astype(int))]
    count = min(count, len(v))
    least = np.concatenate([np.partition(q @ v.T, len(v) - count)[len(v) - count, None] for q in picked])
    while beam < len(v):
        at = _walk(v, links, picked, beam)
        scores = np.where(at < len(v), np.einsum("qbd,qd->qb", v[np.minimum(at, len(v) - 1)], picked), -np.inf)
        # Sums in another order differ in their last digits.
        hits = np.minimum((scores >= least[:, None] - 1e-6 * np.abs(least[:, None])).sum(1), count).sum()
        if hits >= recall * count * len(picked):
            break
        beam *= 2
    return min(beam, len(v))


def search(table: DataFrame, queries: Column, count: int = 20, key: str = "vec_id", vector: str = "embedding", size: int = 20, beam: int = 60, recall: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest found for each row that ``queries`` picks.

    Nearness is the inner product in double precision; ties go to the smaller
    id, and a row is not its own neighbour. Vectors that are null, zero or
    hold null or non-finite components take no part. All vectors have one
    length. In each shard, searches keep the ``beam`` nearest found, or as many
    more as a sample of queries needs to find ``recall`` of its true neighbours:
    as many of them as a shard's share of a query's nearest rarely exceeds.
    """
    spark = table.sparkSession
    ship_package(spark)
    asked = valid_vectors(table.where(queries), key, vector).select("id")
    rows = valid_vectors(table, key, vector).select("id", "v", F.struct(F.xxhash64("v").alias("h"), F.xxhash64(F.lit(1), "v").alias("g")).alias("content"))
    if table.schema[vector].dataType.simpleString() == "array<float>":
        rows = rows.withColumn("v", F.col("v").cast("array<float>"))
    first = rows.groupBy("content").agg(F.min("id").alias("node"), F.any_value("v").alias("v"))
    vectors = materialize(spark, first.select("content", "node", "v"), "vectors")
    members = materialize(spark, rows.select("id", "content").join(vectors.select("content", "node"), "content").select("id", "node"), "members")
    longest, total = vectors.agg(F.max(dot(F.col("v"), F.col("v"))), F.count("*")).first()
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Small tables are dealt to several tasks too.
    shards = max(-(-total // SHARD), min(8, -(-total // 4000)))
    share = min(count + 1, int(np.ceil(count / shards + 3 * np.sqrt(count / shards))))
    kind = vectors.schema["v"].dataType.simpleString()

    def build(shard: pa.Table) -> pa.Table:
        v = _matrix(shard["v"], np.float64)
        more = np.sqrt(np.maximum(longest - (v**2).sum(1), 0))
        links = neighbour_graph((np.concatenate((v, more[:, None]), 1) / np.sqrt(longest)).astype(np.float32), size)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(links.ravel()), links.shape[1]).cast(pa.list_(pa.int32()))
        return shard.append_column("place", pa.array(np.arange(len(v)))).append_column("links", lists)

    dealt = vectors.select(F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"), "node", "v")
    graphs = materialize(spark, dealt.groupBy("shard").applyInArrow(build, f"shard int, node long, v {kind}, place long, links array<int>"), "graphs")

    asked = materialize(spark, asked.distinct().join(members, "id").select(F.col("id").alias("query_id"), F.col("node").alias("query")), "asked")
    starts = asked.select("query").distinct().join(vectors.select(F.col("node").alias("query"), F.col("v").alias("q")), "query")
    parts = -(-asked.count() // VISITORS) or 1
    visits = starts.select("query", "q", F.pmod(F.xxhash64(F.lit(2), "query"), F.lit(parts)).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    hosts = graphs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def visit(guests: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(guests) or not len(shard):
            return pa.table({"query": pa.array([], pa.int64()), "node": pa.array([], pa.int64()), "far": pa.array([], pa.float64())})
        order = np.argsort(shard["place"].to_numpy())
        v, links, nodes = _matrix(shard["v"], np.float64)[order], _matrix(shard["links"], np.int32)[order], shard["node"].to_numpy()[order]
        q, names = _matrix(guests["q"], np.float64), guests["query"].to_numpy()
        scale = np.sqrt(longest)
        v32, q32 = (v / scale).astype(np.float32), (q / scale).astype(np.float32)
        at = _walk(v32, links, q32, _wide_enough(v32, links, q32, max(beam, count + 1), share, recall))
        found = []
        for a in range(0, len(at), 1000):
            some = at[a : a + 1000]
            far = np.zeros(some.shape)
            for k in range(v.shape[1]):
                far -= q[a : a + 1000, k, None] * v[np.minimum(some, len(v) - 1), k]
            far[some == len(v)] = np.inf
            best = np.lexsort((nodes[np.minimum(some, len(v) - 1)], far), axis=1)[:, : count + 1]
            row, turn = np.nonzero(np.take_along_axis(far, best, 1) < np.inf)
            found.append((names[a + row], nodes[some[row, best[row, turn]]], far[row, best[row, turn]]))
        return pa.table(dict(zip(("query", "node", "far"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    met = visits.groupBy("shard", "part").cogroup(hosts.groupBy("shard", "part")).applyInArrow(visit, "query long, node long, far double")
    nearest = F.slice(F.array_sort(F.collect_list(F.struct("far", "node"))), 1, count + 1)
    hits = met.groupBy("query").agg(nearest.alias("best")).select("query", F.explode("best").alias("b")).select("query", "b.node", "b.far")
    rows = hits.join(_smallest_ids(members, count + 1), "node")
    ordered = F.slice(F.array_sort(F.collect_list(F.struct("far", "id"))), 1, count + 1)
    answers = asked.join(rows.groupBy("query").agg(ordered.alias("all")), "query")
    others = F.slice(F.filter("all", lambda r: r["id"] != F.col("query_id")), 1, count)
    return answers.select("query_id", F.posexplode(others).alias("rank", "r")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("r.id").alias("vec_id"), (-F.col("r.far")).alias("score")
    )
