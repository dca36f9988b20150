"""Salted joins give exactly the rows of a plain join, with hot keys on either side."""

from __future__ import annotations

import pytest

from trackstats.operators.joins import hot_keys, lookup, skew_join
from tests.oracle import normalise


def _rows(df):
    # NaN never equals itself, so compare through the NaN-aware normaliser.
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def sides(spark):
    # Made-up links: key 'hot' holds most rows, some repeated; NULL keys and orphans included.
    left = [("hot", i % 7) for i in range(300)] + [("hot", 1)] * 50 + [("a", 1), ("b", 2), (None, 3), ("orphan", 4)]
    right = [("hot", "H"), ("a", "A"), ("a", "A2"), ("b", "B"), (None, "N"), ("lonely", "L")]
    l = spark.createDataFrame(left, "lk string, lv int")
    r = spark.createDataFrame(right, "rk string, rv string")
    return l, r


@pytest.mark.parametrize("how", ["left", "inner"])
def test_left_skewed_matches_plain(sides, how):
    l, r = sides
    plain = l.join(r, l.lk == r.rk, how)
    salted = skew_join(l, r, "lk", "rk", how, keys=["hot"], skewed="left", buckets=8)
    assert _rows(salted.select(*plain.columns)) == _rows(plain)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_right_skewed_matches_plain(sides, how):
    l, r = sides
    plain = r.join(l, r.rk == l.lk, how)
    salted = skew_join(r, l, "rk", "lk", how, keys=["hot"], skewed="right", buckets=8)
    assert _rows(salted.select(*plain.columns)) == _rows(plain)


def test_hot_key_detection(sides):
    l, _ = sides
    assert hot_keys(l, "lk", share=0.3) == ["hot"]
    assert hot_keys(l.limit(0), "lk", share=0.3) == []


def test_salted_flatten_equals_plain_on_real_tables(spark, odd):
    from trackstats.operators.catalogue import flatten, track_multiplicity
    from trackstats.operators.joins import hot_keys_of
    from trackstats.sources.tables import load_catalogue

    cat = load_catalogue(spark, odd)
    # NULL and the compilation artist are hot; with a share of all rows nothing is.
    assert len(hot_keys_of(cat["r_track_artist"], ["artist_id"])["artist_id"]) > 1
    salted = _rows(flatten(cat))
    plain = _rows(flatten(cat, hot_share=1.0))
    assert salted == plain
    assert _rows(track_multiplicity(cat)) == _rows(track_multiplicity(cat, hot_share=1.0))


def test_salted_join_reads_each_side_once_and_spreads_missing_keys(spark, odd):
    from trackstats.sources.tables import load_catalogue

    cat = load_catalogue(spark, odd)
    artists = cat["artists"].select("id", "name")
    joined = skew_join(cat["r_track_artist"], artists, "artist_id", "id", "left", [None, *hot_keys(cat["r_track_artist"], "artist_id")])
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 2 and plan.count("Join") == 1


def test_rows_without_a_key_are_kept_and_match_nothing(spark):
    left = spark.createDataFrame([("a", "x"), ("b", None), ("x", "y")], "id string, key string")
    right = spark.createDataFrame([("x", 1), ("b", 2), (None, 3)], "other string, value int")
    found = lookup(left, right, "key", "other", spread_by="id").select("id", "value").collect()
    assert sorted(map(tuple, found)) == [("a", 1), ("b", None), ("x", None)]
