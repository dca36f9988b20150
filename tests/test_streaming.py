"""Stream jobs pick up each arriving file once, across restarts."""

from __future__ import annotations

import os
import tempfile

from trackstats import schemas
from trackstats.sources.files import write_csv
from trackstats.streaming.export_stream import ingest_export, update_band_counts
from tests.oracle import normalise


def _songs(spark, rows):
    names = [f.name for f in schemas.SONG_EXPORT.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.SONG_EXPORT)


def test_files_are_appended_once_across_restarts(spark):
    base = tempfile.mkdtemp()
    inbox, table, checkpoint = (os.path.join(base, p) for p in ("inbox", "table", "checkpoint"))
    # Made-up export rows: a repeated row, an empty name and a quoted, multi-line one.
    first = [{"id": "a", "track_name": "x", "popularity": "10"}] * 2 + [{"id": "b", "track_name": ""}]
    second = [{"id": "c", "track_name": 'say "hi",\nok', "popularity": " 1e2 ", "album_popularity": float("nan")}]
    write_csv(_songs(spark, first), os.path.join(inbox, "wave-0"))
    assert ingest_export(spark, f"{inbox}/*", table, checkpoint).count() == 3
    assert ingest_export(spark, f"{inbox}/*", table, checkpoint).count() == 3
    write_csv(_songs(spark, second), os.path.join(inbox, "wave-1"))
    got = normalise([tuple(r) for r in ingest_export(spark, f"{inbox}/*", table, checkpoint).collect()])
    want = normalise([tuple(r) for r in _songs(spark, first + second).collect()])
    assert got == want


def test_band_counts_keep_running(spark):
    base = tempfile.mkdtemp()
    inbox, counts, checkpoint = (os.path.join(base, p) for p in ("inbox", "counts", "checkpoint"))
    # Made-up rows: two songs led by energy at popularity 45, then one led by acousticness.
    song = {"id": "s", "popularity": "45", "acousticness": "0.1", "danceability": "0.2", "energy": "0.9"}
    write_csv(_songs(spark, [song, song]), os.path.join(inbox, "wave-0"))
    shares = update_band_counts(spark, f"{inbox}/*", counts, checkpoint)
    assert [tuple(r) for r in shares.collect()] == [("40-60", "energy", 2, 100.0)]
    write_csv(_songs(spark, [{**song, "acousticness": "0.95"}]), os.path.join(inbox, "wave-1"))
    shares = update_band_counts(spark, f"{inbox}/*", counts, checkpoint)
    got = sorted(tuple(r) for r in shares.collect())
    assert [g[:3] for g in got] == [("40-60", "acousticness", 1), ("40-60", "energy", 2)]
    assert update_band_counts(spark, f"{inbox}/*", counts, checkpoint).count() == 2
