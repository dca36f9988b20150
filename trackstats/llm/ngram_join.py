"""Documents linked by the Jaccard similarity of their word n-grams.

Overlaps are products of rows of the sparse matrix of documents by n-grams,
worked on in blocks. Most of the matrix never takes part: an n-gram that only
one document has adds to no overlap, and a document needs at least
``percent`` of its n-grams shared to reach any link. Blocks of documents learn
which n-grams are shared by exchanging packed hashes. What remains is
joined on few n-grams: with the rarest first, by the number of blocks that
have them, two documents similar enough share one among their first ``n - ceil(percent * n) + 1``.

Only components are wanted, so a group of copies is not expanded into pairs:
documents with the same n-grams count once, and those that share an n-gram
are first compared with one of them. Where an n-gram then still lies in
different components, all its documents are compared: tiles of the matrix are
multiplied and overlap counts too small for the sizes discarded, so no link is
lost and no pair leaves its task but those that connect something.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstats.llm.shipping import ship_package
from trackstats.llm.text import spare_name
from trackstats.llm.windows import (
    ANCHORS,
    ddl,
    run_hashes,
    send_by_share,
    sent_hashes,
    share_number,
    short,
    text_of,
    word_hashes,
    words_of,
)
from trackstats.operators.components import components
from trackstats.sources.workspace import materialize

SHARED = ANCHORS.append(pa.field("bits", pa.binary()))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def ngram_sets(table: pa.Table, text: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each document, sorted, and where each document's begin, with the end.

    A document of fewer than ``n`` words has one, all its words.
    """
    data, borders = text_of(table, text)
    data = _LOWER[data]
    starts, ends, borders = words_of(data, borders)
    words = word_hashes(data, starts, ends)
    count = np.diff(borders)
    hashes = [np.zeros(0, np.uint64)]
    document = [np.zeros(0, np.int64)]
    if len(words) >= n:
        left = np.repeat(borders[1:], count) - np.arange(len(words))
        at = np.flatnonzero(left >= n)
        hashes.append(run_hashes(words, n)[0][at])
        document.append(np.repeat(np.arange(len(count)), count)[at])
    for k in range(1, n):
        few = np.flatnonzero(count == k)
        if len(few):
            hashes.append(run_hashes(words, k)[0][borders[few]] + np.uint64(k))
            document.append(few)
    hashes, document = np.concatenate(hashes), np.concatenate(document)
    order = np.lexsort((hashes, document))
    hashes, document = hashes[order], document[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    return hashes[new], np.searchsorted(document[new], np.arange(len(count) + 1))


def find_shared(table: pa.Table) -> pa.Table:
    """For each block, those of its hashes that other blocks sent too, with the bits that their number of blocks takes."""
    hashes, blocks, begins, ends = sent_hashes(table)
    bits = np.ceil(np.log2(blocks + 1)).astype(np.uint8)
    share, rows = table.column("share")[0].as_py(), []
    for own, a, b in zip(table.column("block").to_pylist(), begins, ends, strict=True):
        shared = blocks[a:b] > 1
        if shared.any():
            rows.append({"share": share, "block": own, "anchors": hashes[a:b][shared].tobytes(), "bits": bits[a:b][shared].tobytes()})
    return pa.Table.from_pylist(rows, SHARED)


def commonness(hashes: np.ndarray, found: pa.Table, shares: int) -> np.ndarray:
    """How common each hash of a block is: 0 if no other document has it, 1 if only this block's have, else more."""
    keys = short(hashes, shares)
    _, place, number = np.unique(keys, return_inverse=True, return_counts=True)
    common = (number[place] > 1).astype(np.int64)
    columns = [found.column(c).to_pylist() for c in ("share", "anchors", "bits")]
    parts = [(np.frombuffer(a, np.uint32).astype(np.uint64) | (np.uint64(s) << np.uint64(32)), np.frombuffer(b, np.uint8)) for s, a, b in zip(*columns, strict=True) if a]
    if parts:
        known, bits = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(known)
        at = np.minimum(np.searchsorted(known, keys, sorter=order), len(known) - 1)
        common = np.where(known[order[at]] == keys, bits[order[at]], common)
    return common


def shared_ngrams(docs: DataFrame, n: int, percent: int, text: str, key: str, block_bytes: int = 2_000_000) -> DataFrame:
    """(key, n_shingles, shared): the size of each document's set, and those of its n-grams that others have too.

    ``shared`` is null if they are too few for any link. N-grams come in one
    order everywhere, those in few blocks of documents first, then by hash.
    """
    ship_package(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    shares = share_number(blocks)
    dealt = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.pmod(F.xxhash64(key, text), F.lit(blocks)).cast("int").alias("block"))

    def send(table: pa.Table) -> pa.Table:
        return send_by_share(ngram_sets(table, "text", n)[0], table.column("block")[0].as_py(), shares)

    def keep(table: pa.Table, repeated: pa.Table) -> pa.Table:
        hashes, begins = ngram_sets(table, "text", n)
        rank = commonness(hashes, repeated, shares)
        both = rank > 0
        size = np.diff(begins)
        common = np.diff(np.concatenate(([0], np.cumsum(both)))[begins])
        enough = (100 * common >= percent * size) & (size > 0)
        document = np.repeat(np.arange(len(size)), size)
        order = np.lexsort((hashes, rank, document))
        values, both = hashes[order].view(np.int64), both[order]
        sets = [values[a:b][both[a:b]] if ok else None for a, b, ok in zip(begins[:-1], begins[1:], enough, strict=True)]
        return pa.table({"id": table.column("id").cast(pa.int64()), "n_shingles": pa.array(size), "shared": pa.array(sets, pa.list_(pa.int64()))})

    repeated = dealt.groupBy("block").applyInArrow(send, ddl(ANCHORS)).groupBy("share").applyInArrow(find_shared, ddl(SHARED))
    return dealt.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(keep, "id long, n_shingles long, shared array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose overlap is at least ``percent`` of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("shared").alias("s_a"))
    right = sets.select(F.col("id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("shared").alias("s_b"))
    common = F.size(F.array_intersect("s_a", "s_b"))
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _may_link(n_a: Column, n_b: Column, percent: int) -> Column:
    """The smaller set is the most that two can share, the larger the least they can have together."""
    return 100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)


def _spanning(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Those of the links between a[i] and b[i] that suffice to connect what all of them connect."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        p, q = find(x), find(y)
        if p != q:
            root[p] = q
            kept.append((x, y))
    return kept


def overlaps(one: list[np.ndarray], two: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each set of ``one`` shares with each of ``two``: a product of incidence matrices, by blocks of columns."""
    hashes = [np.concatenate(sets) for sets in (one, two)]
    rows = [np.repeat(np.arange(len(sets)), list(map(len, sets))) for sets in (one, two)]
    both = np.intersect1d(np.unique(hashes[0]), np.unique(hashes[1]), assume_unique=True)
    total = np.zeros((len(one), len(two)), np.float32)
    for begin in range(0, len(both), columns):
        block, parts = both[begin : begin + columns], []
        for values, row, sets in zip(hashes, rows, (one, two), strict=True):
            place = np.minimum(np.searchsorted(block, values), len(block) - 1)
            hit = block[place] == values
            part = np.zeros((len(sets), len(block)), np.float32)
            part[row[hit], place[hit]] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total


def _compare_tiles(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        second = table.column("second").to_numpy()
        ids, size, component = (table.column(c).to_numpy() for c in ("id", "n_shingles", "component"))
        sets = table.column("shared").combine_chunks()
        offsets, values = sets.offsets.to_numpy(), sets.values.to_numpy()
        lists = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        one = np.flatnonzero(~second)
        two = np.flatnonzero(second) if second.any() else one
        common = overlaps([lists[i] for i in one], [lists[i] for i in two])
        union = size[one][:, None] + size[two][None, :] - common
        i, j = np.nonzero((100 * common >= percent * union) & (component[one][:, None] != component[two][None, :]))
        kept = np.array(_spanning(ids[one][i], ids[two][j]), np.int64).reshape(-1, 2)
        return pa.table({"a": kept[:, 0], "b": kept[:, 1]})

    return compare


def _remaining_links(open_: DataFrame, sets: DataFrame, percent: int, tile_rows: int = 512) -> DataFrame:
    """Links between different components of those that share a gram in ``open_`` (id, gram, component).

    Documents that share grams with the same document are dealt to tiles of
    about ``tile_rows``; tiles with a gram in common are multiplied.
    """
    spark = sets.sparkSession
    hubs = open_.groupBy("gram").agg(F.min(F.struct(F.xxhash64("id").alias("h"), "id")).alias("hub"))
    homes = open_.join(hubs, "gram").groupBy("id", "component").agg(F.min("hub").alias("hub"))
    parts = homes.groupBy("hub").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    bins = F.lit(int(open_.agg(F.count_distinct("id")).first()[0] // tile_rows) + 1)
    # Small groups share a tile.
    tile = F.when(F.col("parts") > 1, F.xxhash64("hub.id", F.pmod(F.xxhash64("id"), F.col("parts")))).otherwise(F.pmod(F.xxhash64("hub.id"), bins))
    tiles = materialize(spark, homes.join(parts, "hub").select("id", "component", tile.alias("tile")), "tiles")
    meeting = open_.select("id", "gram").join(tiles.select("id", "tile"), "id").select("gram", "tile").distinct()
    pairs = meeting.join(meeting.withColumnRenamed("tile", "other"), "gram").where("tile <= other").select("tile", "other").distinct()
    pairs = materialize(spark, pairs, "tile_pairs")
    rows = tiles.join(sets, "id")
    first = pairs.join(rows, "tile").withColumn("second", F.lit(False))
    second = pairs.where("tile < other").join(rows.withColumnRenamed("tile", "other"), "other").withColumn("second", F.lit(True))
    columns = ("tile", "other", "second", "id", "component", "n_shingles", "shared")
    return first.select(*columns).unionByName(second.select(*columns)).groupBy("tile", "other").applyInArrow(_compare_tiles(percent), "a long, b long")


def link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """All links that components need among ``sets`` (id, n_shingles, shared), as (a, b)."""
    spark = sets.sparkSession
    least = F.ceil(F.col("n_shingles") * percent / 100)
    # N-grams that no other document has come first of all, and match nothing.
    first = F.size("shared") - least + 1
    postings = materialize(spark, sets.select("id", "n_shingles", F.explode(F.slice("shared", 1, first.cast("int"))).alias("gram")), "postings")
    # One document for each n-gram, of small hash everywhere: a group mostly agrees on it.
    hubs = postings.groupBy("gram").agg(F.min(F.struct(F.xxhash64("id").alias("h"), F.col("id").alias("b"), F.col("n_shingles").alias("n_b"))).alias("hub"))
    pairs = postings.join(hubs, "gram").where((F.col("id") != F.col("hub.b")) & _may_link(F.col("n_shingles"), F.col("hub.n_b"), percent))
    links = materialize(spark, _linked(pairs.select(F.col("id").alias("a"), F.col("hub.b").alias("b")).distinct(), sets, percent), "found_links")
    own = components(links).withColumnRenamed("node", "id")
    state = materialize(spark, postings.join(own, "id", "left").withColumn("component", F.coalesce("component", "id")), "labelled")
    split = state.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("gram")
    open_ = materialize(spark, state.join(split, "gram").select("id", "gram", "component"), "open_postings")
    # Of a document that can still link, enough n-grams lie in other components too.
    owner = open_.select("id", "component").distinct()
    all_grams = materialize(spark, owner.join(sets, "id").select("id", "component", "n_shingles", F.explode("shared").alias("gram")), "open_ngrams")
    split = all_grams.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("gram")
    able = all_grams.join(split, "gram").groupBy("id").agg((100 * F.count("*") >= percent * F.max("n_shingles")).alias("able"))
    open_ = materialize(spark, open_.join(able.where("able").select("id"), "id"), "open_postings")
    return links.unionByName(_remaining_links(open_, sets, percent))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id) for each row of ``docs``.

    Words are what white space separates, A-Z as a-z. Two documents link when
    the n-grams they share are at least ``percent`` of those either has;
    ``component_id`` is the smallest key that links lead to, the document's
    own included. A document without words links with nothing. Rows with
    equal keys are taken for one document's parts: what one links to, all do.
    Null keys keep a null component.
    """
    spark = docs.sparkSession
    sets = materialize(spark, shared_ngrams(docs, n, percent, text, key), "ngram_sets")
    known = sets.where(F.col("shared").isNotNull() & F.col("id").isNotNull())
    # Documents with the same n-grams: the smallest stands for all.
    content = F.struct("n_shingles", F.xxhash64("shared").alias("h"), F.xxhash64(F.lit(1), "shared").alias("g"))
    signed = known.where(F.size("shared") == F.col("n_shingles")).select("id", content.alias("content"))
    same = signed.join(signed.groupBy("content").agg(F.min("id").alias("one")), "content").select(F.col("id").alias("a"), F.col("one").alias("b"))
    same = materialize(spark, same.where("a != b"), "same_ngrams")
    distinct = known.join(same.select(F.col("a").alias("id")).distinct(), "id", "left_anti").dropDuplicates(["id", "n_shingles", "shared"])
    distinct = materialize(spark, distinct, "distinct_sets")
    found = components(same.unionByName(link_sets(distinct, percent))).select(F.col("node").alias("id"), "component")
    return sets.join(found, "id", "left").select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def keep_first(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that have a near duplicate with a smaller key in their component; null keys stay."""
    own, component = spare_name(docs, "linked_id"), spare_name(docs, "component_id")
    found = near_duplicates(docs, text=text, key=key, **options)
    later = found.where(F.col(key) != F.col("component_id")).select(F.col(key).alias(own), F.col("component_id").alias(component)).distinct()
    return docs.join(later, F.col(key) == F.col(own), "left_anti")
