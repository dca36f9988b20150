"""Which tracks are versions of one song."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.operators.components import components
from trackstats.operators.joins import hot_keys, skew_join
from trackstats.sources.tables import load_catalogue
from trackstats.sources.workspace import materialize


def main_title(name: Column | str) -> Column:
    """A track's name before the first ' - ' or ' (', with A-Z as a-z and no spaces at the ends."""
    return F.translate(F.trim(F.regexp_replace(name, r"(?s) (- |\().*", "")), ascii_uppercase, ascii_lowercase)


def song_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per track, its song: the first id among its versions, their number and their greatest popularity.

    Tracks with the same main title and an artist in common are versions of one
    song, also through other tracks. Tracks without a title or an artist are
    songs of their own. The tracks of one title and artist are each linked to
    the first of them, so a title of many tracks gives no more links than tracks.
    """
    cat = load_catalogue(spark, root)
    tracks = cat["tracks"].select("id", "popularity", main_title("name").alias("_title"))
    credits = cat["r_track_artist"].na.drop().select("track_id", "artist_id").distinct()
    titled = credits.join(tracks.where("_title != ''"), F.col("track_id") == F.col("id"))
    # The length keeps an artist's end and a title's beginning apart.
    work = F.concat(F.length("artist_id").cast("string"), F.lit(" "), "artist_id", "_title")
    works = materialize(spark, titled.select("id", work.alias("work")), "works")
    first = works.groupBy(F.col("work").alias("_of")).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = skew_join(works, first, "work", "_of", "inner", hot_keys(works, "work"))
    songs = components(links.select("id", "first"), "id", "first")
    placed = tracks.join(songs, F.col("id") == F.col("node"), "left").select("id", "popularity", F.coalesce("component", "id").alias("song_id"))
    placed = materialize(spark, placed, "placed_tracks")
    totals = placed.groupBy(F.col("song_id").alias("_song")).agg(
        F.count(F.lit(1)).alias("versions"), F.max("popularity").alias("song_popularity")
    )
    return skew_join(placed, totals, "song_id", "_song", "inner", hot_keys(placed, "song_id")).select(
        "id", "song_id", "versions", "song_popularity"
    )


SONG_VERSIONS_DUCKDB = f"""
WITH RECURSIVE titled AS (
  SELECT id, popularity, translate(trim(regexp_replace(name, '(?s)( - | \\().*', ''), ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS title
  FROM tracks),
credits AS (
  SELECT DISTINCT t.id, t.title, a.artist_id FROM titled t JOIN r_track_artist a ON a.track_id = t.id
  WHERE t.title <> '' AND a.artist_id IS NOT NULL),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM credits a JOIN credits b USING (title, artist_id)),
reached(id, other) AS (SELECT a, b FROM links UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other),
songs AS (
  SELECT t.id, t.popularity, coalesce(min(r.other), t.id) AS song_id
  FROM titled t LEFT JOIN reached r ON r.id = t.id GROUP BY t.id, t.popularity)
SELECT id, song_id, COUNT(*) OVER (PARTITION BY song_id) AS versions, MAX(popularity) OVER (PARTITION BY song_id) AS song_popularity
FROM songs
"""
