"""The rebuild in which every declared reference holds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trackstats import schemas
from trackstats.operators import integrity
from trackstats.plans import catalogue
from trackstats.sources import versions
from trackstats.sources.tables import load_catalogue
from trackstats.sources.workspace import output_path
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_references_hold_afterwards(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(catalogue.constrained_rebuild(spark, root), root, catalogue.CONSTRAINED_REBUILD_DUCKDB)
    current = versions.current_version(spark, output_path(spark, "catalogue_constrained"))
    rebuilt = versions.read_version(spark, current, schemas.CATALOGUE_TABLES)
    assert integrity.foreign_key_orphans(rebuilt).isEmpty()
    again = integrity.broken_references(rebuilt)
    assert all(df.where(F.size("broken") > 0).isEmpty() for df in again.values())
    aside = spark.read.parquet(f"{current}/set_aside_r_track_artist")
    assert aside.where("size(broken) = 0").isEmpty()


def test_a_break_goes_down_the_chain(spark, tiny, monkeypatch):
    # Made-up rows: a track without its features, links to it, and links with NULLs.
    monkeypatch.setattr(integrity, "HOT_ROWS", 1)
    cat = {t: df.limit(0) for t, df in load_catalogue(spark, tiny).items()}
    track = {"id": "t1", "audio_feature_id": "gone"}
    cat["tracks"] = spark.createDataFrame([tuple(track.get(c) for c in cat["tracks"].columns)], cat["tracks"].schema)
    links = [("t1", "nobody")] * 3 + [("t1", None), (None, None)]
    cat["r_track_artist"] = spark.createDataFrame(links, cat["r_track_artist"].schema)
    checked = integrity.broken_references(cat)
    assert [r.broken for r in checked["tracks"].collect()] == [["audio_feature_id"]]
    found = sorted((r.broken for r in checked["r_track_artist"].collect()), key=len)
    assert found == [[], ["track_id"], *[["track_id", "artist_id"]] * 3]


def test_a_stopped_write_leaves_the_old_version(spark):
    base = output_path(spark, "stopped")
    good = spark.range(3)
    first = versions.commit_tables(spark, base, {"a": good, "b": good})
    with pytest.raises(Exception, match="stopped on purpose"):
        versions.commit_tables(spark, base, {"a": good, "b": good.select(F.raise_error(F.lit("stopped on purpose")))})
    assert versions.current_version(spark, base) == first
