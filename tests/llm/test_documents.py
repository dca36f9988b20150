"""Document operators against brute force. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trackstats.llm import (
    bpe,
    licences,
    mixing,
    neighbours,
    ngram_join,
    quality_classifier,
    quality_rules,
    relative_lz,
    suffix_dedup,
    token_counts,
    windows,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string, block int"


def made_texts() -> list[str | None]:
    """Odd texts, then texts put together from parts of a few others."""
    r = random.Random(3)
    base = ["".join(r.choice("abcde \n") for _ in range(400)) for _ in range(4)]
    texts = [None, "", "  \n", "a" * 300, "a" * 49, "b " * 200, "é" * 90, "one Two", "ONE two", "\x00 |#| \x1c x", "b " * 200]
    for _ in range(90):
        pieces = ((r.choice(base), r.randint(0, 300), r.randint(5, 200)) for _ in range(r.randint(1, 5)))
        texts.append(r.choice(["!", " q ", ""]).join(b[o : o + n] for b, o, n in pieces))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "b", "a", "a"][i % 4], "clash", 1) for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(length: int, starts, size: int) -> bytearray:
    marks = bytearray(length)
    for p in starts:
        marks[p : p + size] = b"\1" * size
    return marks


def test_earlier_byte_strings_go(docs):
    texts = [(t or "").encode() for t in made_texts()]
    first = {}
    for i, b in enumerate(texts):
        for p in range(len(b) - 49):
            first.setdefault(b[p : p + 50], i)
    for row in suffix_dedup.remove_copies(docs).collect():
        b = texts[row.doc_id]
        gone = covered(len(b), [p for p in range(len(b) - 49) if first[b[p : p + 50]] < row.doc_id], 50)
        assert bytes(row.kept) == bytes(x for x, g in zip(b, gone, strict=True) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(b), sum(gone), len(re.findall(b"\1+", gone)))
        assert row.block == 1


def test_repeated_passages_go(docs):
    words = [WORD.findall(t or "") for t in made_texts()]
    number = Counter(tuple(w[p : p + 12]) for w in words for p in range(len(w) - 11))
    for row in relative_lz.remove_repeats(docs, size=12).collect():
        w = words[row.doc_id]
        gone = covered(len(w), [p for p in range(len(w) - 11) if number[tuple(w[p : p + 12])] > 1], 12)
        assert row.kept == " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        assert (row.n_words, row.n_removed) == (len(w), sum(gone))


@pytest.mark.parametrize("texts", [["one", "two three", "x" * 90], ["", None, " "]], ids=["unrelated", "empty"])
def test_nothing_repeats(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: bytes(r.kept).decode() for r in suffix_dedup.remove_copies(df).collect()}
    assert left == {i: t or "" for i, t in enumerate(texts)}
    kept = {r.doc_id: r.kept for r in relative_lz.remove_repeats(df, size=12).collect()}
    assert kept == {i: " ".join(WORD.findall(t or "")) for i, t in enumerate(texts)}


@pytest.mark.parametrize("find", [windows.find_repeated, ngram_join.find_shared])
def test_hashes_of_many_blocks_are_compared_at_once(find):
    # 4,000 blocks with 50 hashes of their own and 50 that the next block or the one before has.
    blocks, own = 4000, np.arange(50, dtype=np.uint32)
    sent = [np.concatenate((own + np.uint32(50 * (b // 2)), own + np.uint32(1_000_000 + 50 * b))) for b in range(blocks)]
    rows = [{"share": 3, "block": b, "anchors": x.tobytes()} for b, x in enumerate(sent)]
    table, began = pa.Table.from_pylist(rows, windows.ANCHORS), time.process_time()
    found = find(table).to_pylist()
    assert time.process_time() - began < 1.5
    assert {r["block"]: r["anchors"] for r in found} == {b: x[:50].tobytes() for b, x in enumerate(sent)}


def test_windows_are_compared_in_stretches():
    r = np.random.default_rng(5)
    anchor = r.integers(0, 1 << 63, 100_000, dtype=np.uint64) | np.uint64(1)
    anchor = np.concatenate((anchor, anchor))
    tagged = np.sort(windows._tagged(r.integers(0, 1 << 63, len(anchor), dtype=np.uint64), anchor))
    parts = list(windows._parts(tagged, np.full(len(anchor), 16)))
    assert [a for a, _ in parts] == [0, *(b for _, b in parts[:-1])] and parts[-1][1] == len(anchor)
    assert max(b - a for a, b in parts) * 16 < 2 * windows.COMPARED
    first = tagged >> np.uint64(56)
    assert all(first[b - 1] != first[b] for _, b in parts[:-1])


def test_similar_documents_are_linked(spark):
    r, texts = random.Random(4), ["one Two", "ONE two", None, "", "a b c d e"]
    for _ in range(6):
        base = [r.choice("abcdefghijklmnop") * r.randint(1, 3) for _ in range(r.randint(20, 90))]
        for _ in range(12):
            copy = list(base)
            for _ in range(r.randint(0, 5)):
                copy[r.randrange(len(copy))] = f"x{r.randint(0, 99)}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: (x.n_shingles, x.component_id) for x in ngram_join.near_duplicates(df).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_overlaps_are_set_sizes():
    r = np.random.default_rng(1)
    sets = [np.unique(r.integers(0, 50, n)) for n in (0, 5, 30, 60)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert ngram_join.overlaps(sets, sets, columns=7).tolist() == want


def test_quality_measures_and_verdict(spark, docs):
    for row in quality_rules.assess(docs).collect():
        w, text = WORD.findall(row.text or ""), row.text or ""
        lines = [x for x in text.split("\n") if WORD.search(x)]
        number = Counter(tuple(w[p : p + 8]) for p in range(len(w) - 7))
        repeats = sum(covered(len(w), [p for p in range(len(w) - 7) if number[tuple(w[p : p + 8])] > 1], 8))
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeats)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(w) < 20 or 100 * repeats > 30 * len(w))
        assert not (row.base_failed and row.kept)


def test_rule_order_does_not_change_verdicts(docs):
    rules = quality_rules.DEFAULT_RULES
    verdicts = [
        {(r.doc_id, r.out is None) for r in quality_rules.cascade(docs, order, out="out").collect()} for order in (rules, rules[::-1])
    ]
    assert verdicts[0] == verdicts[1] and len(verdicts[0]) == docs.count()


def test_mix_meets_targets(spark):
    rows = [(i, " ".join("w" * 10), "abc"[i % 7 % 3]) for i in range(6000)] + [(None, None, None), (7, "x", None)]
    taken = mixing.with_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    totals = taken.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.first("target").alias("t"), F.first("source_size").alias("s"))
    found = {r.source: r for r in totals.collect()}
    assert sum(r.t for r in found.values()) == pytest.approx(sum(r.s for r in found.values()))
    assert all(r.t <= 3 * r.s for r in found.values())
    assert all(found[s].n == pytest.approx(found[s].t, rel=0.05) for s in "abc")


def test_licence_wordings_are_found(spark):
    texts = [t.wording.title() for t in licences.TEMPLATES] + [None, "", "...all rights   Reserved!", "cc by cc by", "by cc"]
    found = {r.doc_id: r for r in licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    n = len(licences.TEMPLATES)
    assert all(t.label in found[i].labels.split(",") and found[i].score > 0.9 for i, t in enumerate(licences.TEMPLATES))
    assert [(found[i].n_base, found[i].first_word, found[i].last_word, found[i].labels) for i in range(n, n + 5)] == [
        (0, None, None, ""), (0, None, None, ""), (1, 0, 0, "reserved"), (2, 0, 2, "cc-by"), (0, None, None, ""),
    ]


def test_words_alone_tell_good_from_poor(spark):
    # Made-up words of one length and shape; both classes share the common ones.
    r = random.Random(7)
    words = ["".join(r.choices("bcdfgaeiou", k=6)) for _ in range(160)]
    text = {good: [" ".join(r.choices(words[:100] + words[100 + 30 * good : 130 + 30 * good], k=r.randint(20, 200))) for _ in range(150)] for good in (0, 1)}
    rows = [(2 * i + good, t, good) for good, texts in text.items() for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.train(table.where("doc_id < 200"), table.select("doc_id", "quality"))
    scored = quality_classifier.classify(table.where("doc_id >= 200"), model).collect()
    assert sum((s.score >= 0.5) == s.quality for s in scored) >= 0.95 * len(scored)


def test_other_versions_and_mere_mentions_are_not_notices(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 1.1.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "subject to the Mozilla Public License Version 1.1", "We like the GNU General Public License.",
    ]
    rows = licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["apache-2.0", "", "mpl-2.0", "", "gpl"]


def test_all_licences_of_one_text_are_found(spark):
    wordings = [t.wording for t in licences.TEMPLATES]
    scattered = " license software copy public permission " * 40
    texts = [" ".join(wordings), " and ".join(reversed(wordings)), scattered + scattered.join(wordings), "apache license " + wordings[1]]
    found = {r.doc_id: r for r in licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    labels = {t.label for t in licences.TEMPLATES}
    assert all(labels <= set(found[i].labels.split(",")) and found[i].score == 1 for i in range(3))
    assert found[3].labels == "apache-2.0"


def test_few_texts_are_encoded_at_a_time():
    batches = [pa.array([f"text {i}" for i in range(1000)]), pa.array([], pa.string()), pa.array([None, "last"])]
    parts = list(bpe.in_parts(iter(batches)))
    assert max(map(len, parts)) <= 256
    assert pa.concat_arrays(parts).to_pylist() == pa.concat_arrays(batches).to_pylist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_library(spark, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, definition = Tokenizer.from_file(path), open(path, encoding="utf-8").read()
    r = random.Random(5)
    parts = ["a", "an", "th", "e", " ", "'", "s", "é", "1", ".", "\n", "in", "aaa", "<|endoftext|>", "日本", "Σ", "\x1c"]
    texts = ["", "a" * 500, "don't 's'S ''ll", *("".join(r.choices(parts, k=r.randint(1, 200))) for _ in range(300))]
    encoder, decoder, counter = bpe.encoder(definition), bpe.decoder(definition, name.startswith("word")), token_counts.counter(definition)
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = encoder.encode(text)
        assert list(memoryview(packed).cast("I")) == ids
        assert decoder.decode(packed) == library.decode(ids, skip_special_tokens=False)
        assert counter.count_text(text) == counter.count_text(text, chunk=7) == len(ids)
    df = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    both = token_counts.count_tokens(bpe.decode(bpe.encode(df, definition), definition), definition).orderBy("doc_id").collect()
    assert [(len(b.ids) // 4, b.n_tokens) for b in both] == [(0, 0), (2, 2)] and both[0].decoded == ""
    at_once = bpe.encode_and_decode(df, definition).orderBy("doc_id").collect()
    assert [(b.ids, b.decoded) for b in at_once] == [(b.ids, b.decoded) for b in both]
    assert bpe.encode_and_decode(df.limit(0), definition).count() == token_counts.count_tokens(df.limit(0), definition).count() == 0


def test_neighbours_are_near(spark):
    r = np.random.default_rng(2)
    vectors = r.normal(size=(1500, 12))
    vectors[100:400] = vectors[100]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 12), (2040, [float("nan")] * 12)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for x in neighbours.search(df, F.col("vec_id") % 20 == 0, count=10).collect():
        found.setdefault(x.query_id, set()).add(x.vec_id)
    hits = 0
    for q in range(0, 1500, 20):
        scores = np.round(vectors @ vectors[q], 9)
        scores[q] = -np.inf
        hits += len(found[q] & set(np.lexsort((np.arange(1500), -scores))[:10].tolist()))
    assert set(found) == set(range(0, 1500, 20)) and hits >= 0.9 * 750


def test_neighbours_are_found_from_a_narrow_start(spark):
    vectors = np.random.default_rng(4).normal(size=(800, 48))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.search(df, F.col("vec_id") % 20 == 0, count=10, size=8, beam=11).collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(40), np.arange(0, 800, 20)] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :10]
    assert sum(x.vec_id in nearest[x.query_id // 20] for x in found) >= 0.9 * 400


def test_neighbours_are_found_in_other_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 150)
    monkeypatch.setattr(neighbours, "VISITORS", 30)
    vectors = np.random.default_rng(5).normal(size=(1000, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.search(df, F.col("vec_id") % 10 == 0, count=10).collect()
    scores = vectors[::10] @ vectors.T
    assert all(abs(x.score - scores[x.query_id // 10, x.vec_id]) < 1e-12 for x in found)
    scores[np.arange(100), np.arange(0, 1000, 10)] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :10]
    assert len(found) == 1000 and sum(x.vec_id in nearest[x.query_id // 10] for x in found) >= 900


def test_neighbours_that_have_met_do_not_meet_again():
    vectors = np.random.default_rng(6).normal(size=(500, 8)).astype(np.float32)
    graph = neighbours._Graph(vectors, 5)
    for seed in range(2):
        graph.plant(np.random.default_rng(seed), leaf=50)
    while graph.round():
        pass
    assert not graph.new.any() and (graph.near[:, 0] < 500).all()
    graph.offer = None  # nobody is introduced any more
    assert graph.round() == 0


def test_classifier_on_held_out_rows(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.01", "labels.parquet"))
    model = quality_classifier.train(docs, labels.where("doc_id % 2 = 0"))
    scored = quality_classifier.classify(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = scored.agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.9 and 0 <= model.score(None) <= 1


def test_empty_tables(empty):
    for result in (
        suffix_dedup.remove_copies(empty), relative_lz.remove_repeats(empty), ngram_join.near_duplicates(empty),
        quality_rules.assess(empty), mixing.mix(empty), licences.scan(empty),
        neighbours.search(empty.selectExpr("doc_id AS vec_id", "array(0D) AS embedding"), F.lit(True)),
    ):
        assert result.count() == 0


def test_good_documents_keep_their_own_columns(docs, empty):
    verdicts = {r.doc_id: r.kept for r in quality_rules.assess(docs).select("doc_id", "kept").collect()}
    rows = quality_rules.keep_good(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, kept in verdicts.items() if kept)
    assert rows and {(r.n_words, r.block) for r in rows} == {("clash", 1)}
    good = quality_rules.keep_good(empty)
    assert good.columns == empty.columns and good.count() == 0
