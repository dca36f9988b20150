"""Hand-built edge cases for the analyses, the catalogue joins and the sources.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from trackstats import schemas
from trackstats.operators import models
from trackstats.operators import popularity as pop
from trackstats.operators.catalogue import flatten
from trackstats.plans import catalogue, training
from trackstats.sources.files import read_csv, write_csv
from trackstats.streaming import export_stream

from tests.oracle import assert_same_rows


def songs(spark, rows):
    """Export rows from dicts; unnamed columns are NULL."""
    names = [f.name for f in schemas.SONG_EXPORT.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schemas.SONG_EXPORT)


def band_song(p, a="0.9", d="0.1", e="0.1"):
    return {"id": "x", "popularity": p, "acousticness": a, "danceability": d, "energy": e}


def ranks(df):
    return sorted((r["rank"], r["max_value"], r["count"]) for r in df.collect())


def _catalogue(spark, **tables):
    cat = {t: spark.createDataFrame([], schemas.CATALOGUE[t]) for t in schemas.CATALOGUE_TABLES}
    for name, rows in tables.items():
        cat[name] = spark.createDataFrame(rows, schemas.CATALOGUE[name])
    return cat


def test_fan_out_rows(spark):
    cat = _catalogue(
        spark,
        tracks=[("t1", 1, 1000, 0, "t1", "Song", None, 1, 40, 1)],
        audio_features=[("t1", 0.1, None, 0.2, 1000, 0.3, 0.4, 5, 0.5, -5.0, 1, 0.1, 120.0, 4, 0.6)],
        albums=[("b1", "A", "album", "album", "2000", 10), ("b2", "B", "single", "single", "2001", 20)],
        artists=[("X", "a1", 30, 100), ("Y", "a2", 60, 200)],
        r_albums_tracks=[("b1", "t1"), ("b2", "t1")],
        r_track_artist=[("t1", "a1"), ("t1", "a2")],
        r_artist_genre=[("pop", "a1"), ("rock", "a1"), ("pop", "a2"), ("jazz", "a2")],
    )
    assert flatten(cat).count() == 8
    assert training.extract_rows(cat).count() == 4


def test_orphan_link_gets_no_genre(spark):
    cat = _catalogue(
        spark,
        tracks=[("t1", 1, 1000, 0, "t1", "Song", None, 1, 40, 1)],
        r_track_artist=[("t1", "ghost")],
        r_artist_genre=[("pop", "ghost")],
    )
    rows = flatten(cat).collect()
    assert len(rows) == 1 and rows[0]["artist_id"] is None and rows[0]["genre_id"] is None


def test_csv_round_trip_keeps_quotes_and_types(spark):
    # Made-up values with commas, quotes, newlines and edge spaces.
    rows = [('say "hi", ok', 5, float("nan")), ("two\nlines", None, 1.5), ("  padded ", 7, None)]
    df = spark.createDataFrame(rows, "name string, n bigint, x double")
    path = os.path.join(tempfile.mkdtemp(), "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema, keep_empty=True).collect()
    got = sorted((r.name, r.n, None if r.x is None else ("nan" if r.x != r.x else r.x)) for r in back)
    assert got == sorted([('say "hi", ok', 5, "nan"), ("two\nlines", None, 1.5), ("  padded ", 7, None)])


def test_positional_union_on_odd_tables(spark, odd):
    assert_same_rows(catalogue.union_positional(spark, odd), odd, catalogue.UNION_POSITIONAL_DUCKDB)


def test_late_export_file_is_read(spark, tmp_path):
    """A file with an old date that arrives after newer ones counts too. The songs are made up."""
    inbox, table, progress = (str(tmp_path / n) for n in ("inbox", "table", "progress"))
    os.mkdir(inbox)
    header = ",".join(f.name for f in schemas.SONG_EXPORT.fields)
    for name, age in (("new", 0), ("old", 9 * 86_400)):
        path = os.path.join(inbox, f"{name}.csv")
        with open(path, "w") as file:
            file.write(f"{header}\n{name}{',' * header.count(',')}\n")
        os.utime(path, (time.time() - age,) * 2)
        rows = export_stream.ingest_export(spark, inbox, table, progress)
    assert {r.id for r in rows.collect()} == {"new", "old"}


def test_band_counts_before_any_file(spark, tmp_path):
    os.mkdir(tmp_path / "inbox")
    shares = export_stream.update_band_counts(spark, *(str(tmp_path / n) for n in ("inbox", "counts", "progress")))
    assert shares.count() == 0


def test_unfinished_fit_is_an_error(spark):
    rows = spark.createDataFrame([(float(i % 7), i % 2) for i in range(40)], "x double, y int")
    with pytest.raises(RuntimeError, match="converge"):
        models.fit_logistic(rows, ["x"], "y", max_iter=1)
