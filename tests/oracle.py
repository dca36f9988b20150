"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "tracks", "audio_features", "albums", "artists", "genres", "r_track_artist",
    "r_albums_tracks", "r_albums_artists", "r_artist_genre", "song_export", "flight_counts",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(df, folder: str, sql: str, places: int = 6) -> None:
    """The DataFrame's rows equal the reference SQL's, as multisets."""
    names, expected = duckdb_rows(folder, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = normalise([tuple(r) for r in df.collect()], places)
    want = normalise(expected, places)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
