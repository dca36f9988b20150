"""Versions of one song, and genres passed on between artists, against plain Python and reference SQL."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trackstats.plans import genres, songs
from trackstats.sources.tables import load_catalogue
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_song_versions_match_reference(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(songs.song_versions(spark, root), root, songs.SONG_VERSIONS_DUCKDB)


def store(spark, folder, source, **rows) -> str:
    """A catalogue folder in which only the given tables have rows."""
    for name, table in load_catalogue(spark, source).items():
        made = [tuple(r.get(c) for c in table.columns) for r in rows.get(name, [])]
        spark.createDataFrame(made, table.schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_titles_and_chains(spark, tmp_path, tiny):
    # Made-up tracks; c joins a and b, which have no artist in common.
    names = {"a": "Rain - Live", "b": " RAIN (2011 Remaster)", "c": "rain", "d": "Rain", "e": "É - x", "f": "é", "g": " (x)", "h": " (x)", "i": None, "j": "Rain-Live"}
    credits = [("a", "x"), ("b", "y"), ("c", "x"), ("c", "y"), ("d", None), *[(t, "x") for t in "efghij"]]
    root = store(
        spark, tmp_path, tiny,
        tracks=[{"id": i, "name": n, "popularity": 7 if i == "b" else None} for i, n in names.items()],
        r_track_artist=[{"track_id": t, "artist_id": a} for t, a in credits * 2],
    )
    found = {r.id: tuple(r)[1:] for r in songs.song_versions(spark, root).collect()}
    assert found == {i: ("a", 3, 7) if i in "abc" else (i, 1, None) for i in names}


def passed_on(spark, root) -> dict:
    """Rounds of giving points, over all artists each time."""
    cat = load_catalogue(spark, root)
    known = {r.id for r in cat["artists"].collect()}
    credits = {(r.track_id, r.artist_id) for r in cat["r_track_artist"].collect() if r.track_id is not None and r.artist_id in known}
    own, tracks, on = defaultdict(set), defaultdict(set), defaultdict(set)
    for t, a in credits:
        tracks[a].add(t)
        on[t].add(a)
    for r in cat["r_artist_genre"].collect():
        if r.genre_id not in (None, "", "0"):
            own[r.artist_id].add(r.genre_id)
    out, number = {}, 0
    while True:
        number += 1
        gained = {}
        for a in tracks:
            points = defaultdict(float)
            for t in () if own.get(a) else tracks[a]:
                for giver in on[t]:
                    for g in own.get(giver, ()):
                        points[g] += 1 / len(tracks[giver])
            if points:
                most = max(points.values())
                best = min(g for g, p in points.items() if p >= most * (1 - 1e-9))
                gained[a] = (best, number, points[best])
        if not gained:
            return out
        out |= gained
        for a, (genre, *_) in gained.items():
            own[a] = {genre}


@pytest.mark.parametrize("folder", ["tiny", "sf001", "odd"])
def test_inferred_genres_match_plain_rounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = passed_on(spark, root)
    found = {r.artist_id: r for r in genres.infer_artist_genres(spark, root).collect()}
    assert found.keys() == want.keys() and len(want) > 0
    for a, (genre, number, points) in want.items():
        assert (found[a].genre_id, found[a].round) == (genre, number) and found[a].points == pytest.approx(points, rel=1e-9)


def test_genres_travel_along_a_chain(spark, tmp_path, tiny):
    # Made-up artists: a - b - c - d share a track with the next; e is alone.
    root = store(
        spark, tmp_path, tiny,
        artists=[{"id": a, "name": a} for a in "abcde"],
        r_artist_genre=[{"artist_id": "a", "genre_id": g} for g in ("pop", "folk", "0", "")],
        r_track_artist=[{"track_id": t, "artist_id": a} for t, both in {"1": "ab", "2": "bc", "3": "cd", "4": "e"}.items() for a in both],
    )
    rows = genres.infer_artist_genres(spark, root).orderBy("round")
    assert [tuple(r) for r in rows.collect()] == [("b", "folk", 1, 1.0), ("c", "folk", 2, 0.5), ("d", "folk", 3, 0.5)]
    assert rows.where(F.col("genre_id") == "pop").isEmpty()
