"""Deliveries of new, changed and withdrawn tracks."""

from __future__ import annotations

import pytest

from trackstats.plans import updates
from trackstats.sources.tables import load_catalogue
from trackstats.sources.versions import commit_tables, current_version
from trackstats.sources.workspace import fresh_path


@pytest.fixture
def stored(spark, tiny):
    # Made-up tracks and links.
    cat = load_catalogue(spark, tiny)
    rows = {
        "tracks": [{"id": i, "popularity": 1} for i in "abc"],
        "r_albums_tracks": [{"album_id": "x", "track_id": t} for t in ("a", "a", "b", "n", None)],
        "r_track_artist": [{"artist_id": "y", "track_id": t} for t in ("b", "c", None)],
    }
    tables = {t: spark.createDataFrame([tuple(r.get(c) for c in cat[t].columns) for r in rows[t]], cat[t].schema) for t in updates.TABLES}
    base = fresh_path(spark, "delivered")
    commit_tables(spark, base, tables)
    return base


def delivery(spark, tiny, *entries):
    schema = load_catalogue(spark, tiny)["tracks"].schema.add("entry", "integer").add("withdrawn", "boolean")
    return spark.createDataFrame([tuple({"id": i, "entry": n, "popularity": p, "withdrawn": p is None}.get(c) for c in schema.names) for i, n, p in entries], schema)


def test_the_highest_number_counts(spark, tiny, stored):
    sent = delivery(spark, tiny, ("a", 2, 9), ("a", 1, None), ("b", 1, 5), ("b", 2, None), ("n", 1, 3), ("gone", 1, None), (None, 1, 4))
    want = [("a", 9, 2, 0), ("c", 1, 0, 1), ("n", 3, 1, 0)]
    for _ in range(2):
        assert sorted(tuple(r) for r in updates.update_tracks(spark, stored, sent).collect()) == want
    links = spark.read.parquet(f"{current_version(spark, stored)}/r_albums_tracks")
    assert links.where("track_id IS NULL").count() == 1


def test_an_empty_delivery_changes_nothing(spark, tiny, stored):
    assert updates.update_tracks(spark, stored, delivery(spark, tiny)).count() == 3


def test_nothing_stored(spark, tiny):
    with pytest.raises(ValueError, match="no catalogue"):
        updates.update_tracks(spark, fresh_path(spark, "nothing"), delivery(spark, tiny))
