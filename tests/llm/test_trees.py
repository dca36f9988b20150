"""Merkle manifest and prefix trie against brute force. All rows here are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trackstats.llm import burst_trie, merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top node, and for each leaf the siblings before and after it on each level."""
    ways, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, above, strict=True):
            start = i - i % 3
            way.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 3])))
        above = [i // 3 for i in above]
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def made_documents() -> list[tuple]:
    rows = [(i, random.Random(i).choice(["a", "a", "a", "é", "", None]), "x\ny" * (i % 4), 7) for i in range(150)]
    return rows + [(None, "a", None, 7), (10**17 + 1, "lone", "text", 7), (3, "a", "same id", 7)]


@pytest.mark.parametrize("height", [1, 2, 7])
def test_proofs_lead_to_the_root(spark, height):
    rows = made_documents()
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root int").repartition(5)
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("text"))
    claim = F.when(F.col("doc_id") % 5 != 0, leaf).when(F.col("doc_id") % 10 == 0, F.lit("other"))
    found = merkle.manifest(docs, leaf, claim, height=height).collect()

    def field(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {}
    for source in sources:
        mine = [(-1 if r[0] is None else r[0], digest(field(r[0]) + field(r[2]))) for r in rows if r[1] == source]
        leaves[source] = [d for _, d in sorted(mine)]
    tops = {s: tree(nodes) for s, nodes in leaves.items()}
    root, upper = tree([tops[s][0] for s in sources])
    want = {}
    for source, rest in zip(sources, upper, strict=True):
        for node, way in zip(leaves[source], tops[source][1], strict=True):
            want[node] = (tops[source][0], root, digest("".join(a + b for a, b in way + rest)))
    assert len(found) == len(rows) and {r.leaf: (r.subroot, r.root, r.proof_sha256) for r in found} == want
    for r in found:
        assert r.verified == (r.doc_id is not None and r.doc_id % 5 != 0) == (r.folded_root == root)
    assert {r.doc_id for r in found} == {r[0] for r in rows}


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, None, "a")], "doc_id long, source string, text string")
    row = merkle.manifest(one, merkle.leaf_digest(F.col("text"))).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest("1:a") and row.proof_sha256 == digest("")
    assert merkle.manifest(one.limit(0), merkle.leaf_digest(F.col("text"))).count() == 0


def made_conversations() -> dict[int, list[tuple[str, str]]]:
    """Made-up chat turns, many of them shared, with one long conversation and copies of others."""
    r, talks = random.Random(7), {}
    for i in range(120):
        talks[i] = [(r.choice(["user", "bot"]), r.choice(["", "hi", "é" * 3])) for _ in range(r.randint(1, 4))]
    long = [("user", "again")] * 60
    talks |= {i: long[: i - 100] + [("bot", str(i))] for i in range(130, 150)}
    talks |= {i: talks[5] for i in range(1000, 1600)} | {2000: long, 2001: long}
    return talks


def brute_force(talks: dict[int, list]) -> set[tuple]:
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    result = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        result.add((min(convs), len(node), parent, len(convs), len(children), leaves, saved, digest(ends)))
    return result


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@pytest.mark.parametrize("capacity", [1, 12, 20_000])
def test_trie_nodes(spark, capacity):
    talks = made_conversations()
    rows = [(c, n if n else None, role, text or None, 0) for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    df = spark.createDataFrame([*rows, (None, 1, "user", "no id", 0)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in [*talks, 9000, 9001]], "conv_id long")
    found = burst_trie.prefix_nodes(burst_trie.in_order(df.repartition(4)), ids, capacity).select(*COLUMNS).collect()
    want = brute_force(talks | {9000: [], 9001: []})
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_trie_of_nothing(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert burst_trie.prefix_nodes(burst_trie.in_order(df)).count() == 0
