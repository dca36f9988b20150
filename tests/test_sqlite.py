"""The SQLite source reads every row once, whatever the number of ranges."""

from __future__ import annotations

import os
import sqlite3
import tempfile

import pytest

from trackstats import schemas
from trackstats.sources.sqlite import read_images, read_table


@pytest.fixture(scope="module")
def database():
    path = os.path.join(tempfile.mkdtemp(), "source.sqlite")
    cols = schemas.CATALOGUE["tracks"].fields
    with sqlite3.connect(path) as con:
        con.execute("CREATE TABLE tracks (" + ", ".join(f'"{f.name}"' for f in cols) + ")")
        # Made-up rows: an invalid UTF-8 byte, a text value in a number column, NULLs.
        rows = [
            ("t1", 1, 1000, 0, "t1", b"a\xffb", None, 1, 40, 1),
            ("t2", 1, 2000, 1, "t2", "Café ☕ �", "url", 2, None, None),
            ("t3", "n/a", 3000.0, 0, None, "  padded ", "", 3, 7, 0),
        ] + [(f"x{i}", 1, i, 0, f"x{i}", f"name {i}", None, 1, i % 101, 1) for i in range(40)]
        con.executemany("INSERT INTO tracks VALUES (" + ", ".join("?" for _ in cols) + ")", rows)
        con.execute("DELETE FROM tracks WHERE id IN ('x3', 'x4', 'x5', 'x20')")
    return path


@pytest.mark.parametrize("partitions,per_range", [(1, 1_000_000), (3, 1_000_000), (2, 5), (8, 1)])
def test_every_row_once(spark, database, partitions, per_range):
    df = read_table(spark, database, "tracks", schemas.CATALOGUE["tracks"], partitions, per_range)
    rows = {r.id: r for r in df.collect()}
    assert len(rows) == df.count() == 3 + 40 - 4
    assert rows["t1"].name == "ab" and rows["t1"].preview_url is None
    assert rows["t2"].name == "Café ☕ �" and rows["t2"].popularity is None
    assert rows["t3"].disc_number is None and rows["t3"].duration == 3000 and rows["t3"].preview_url == ""
    assert rows["t3"].name == "  padded "
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in schemas.CATALOGUE["tracks"].fields]


def test_a_database_of_several_files(spark):
    folder = tempfile.mkdtemp()
    cols = schemas.CATALOGUE["genres"].fields
    for part, rows in enumerate([["a", "b", "c"], [], ["d"]]):
        with sqlite3.connect(os.path.join(folder, f"genres-{part}.sqlite")) as con:
            con.execute("CREATE TABLE genres (" + ", ".join(f'"{f.name}"' for f in cols) + ")")
            con.executemany("INSERT INTO genres VALUES (" + ", ".join("?" for _ in cols) + ")", [(r,) * len(cols) for r in rows])
    with sqlite3.connect(os.path.join(folder, "other.sqlite")) as con:
        con.execute("CREATE TABLE other (id)")
    for ranges in (1, 7):
        found = read_table(spark, folder, "genres", schemas.CATALOGUE["genres"], ranges).collect()
        assert sorted(r.id for r in found) == ["a", "b", "c", "d"]


def test_images_of_database_files(spark, database):
    images = spark.read.format("binaryFile").load(database)
    schema = schemas.CATALOGUE["tracks"]
    expected = sorted(map(str, read_table(spark, database, "tracks", schema).collect()))
    for ranges in (1, 3, 60):
        found = read_images(images, "tracks", schema, ranges)
        assert found.schema == read_table(spark, database, "tracks", schema).schema
        assert sorted(map(str, found.collect())) == expected
    assert read_images(images, "genres", schemas.CATALOGUE["genres"]).count() == 0
