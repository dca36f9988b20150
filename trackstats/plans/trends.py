"""How popularity depends on genre, release year and company, over the joined catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackstats.operators.catalogue import album_links, track_genres
from trackstats.operators.joins import hot_keys_of, skew_join
from trackstats.plans.analyses import release_year
from trackstats.sources.tables import load_catalogue


def genre_popularity_trend(spark: SparkSession, root: str, hot_share: float = 0.01) -> DataFrame:
    """Per genre and album release year, the number of matches and their mean track popularity.

    A match is a row of the joined tables, so a track counts once for every
    pair of an album link and a link to an artist's genre. The pairs are not
    formed: a track's album links are counted per year and its genre links per
    genre, and a year and a genre meet once, weighted by the product.
    """
    cat = load_catalogue(spark, root)
    hot = hot_keys_of(cat["r_albums_tracks"], ["album_id"], hot_share)
    dated = album_links(cat, True, hot, extra=("release_date",))
    years = (
        dated.select("_link_track", release_year().alias("release_year"))
        .where(F.col("release_year").isNotNull())
        .groupBy("_link_track", "release_year")
        .agg(F.count(F.lit(1)).alias("_albums"))
    )
    tracks = cat["tracks"].where(F.col("popularity") >= 0).select(F.col("id").alias("_track"), "popularity")
    rows = tracks.join(years, F.col("_track") == F.col("_link_track")).join(
        track_genres(cat, hot_share), F.col("_track") == F.col("_l_track")
    )
    matches = F.col("_albums") * F.col("_pairs")
    return rows.groupBy("genre_id", "release_year").agg(
        F.sum(matches).alias("n"), (F.sum(F.col("popularity") * matches) / F.sum(matches)).alias("avg_popularity")
    )


GENRE_POPULARITY_TREND_DUCKDB = """
SELECT g.genre_id, CAST(substr(b.release_date, 1, 4) AS INTEGER) AS release_year,
       CAST(COUNT(*) AS BIGINT) AS n, AVG(t.popularity) AS avg_popularity
FROM tracks t
JOIN r_albums_tracks tb ON tb.track_id = t.id
JOIN albums b ON b.id = tb.album_id
JOIN r_track_artist ta ON ta.track_id = t.id
JOIN artists a ON a.id = ta.artist_id
JOIN r_artist_genre g ON g.artist_id = a.id
WHERE regexp_full_match(b.release_date, '[0-9]{4}(-[0-9]{2}){0,2}') AND b.release_date NOT LIKE '0000%'
  AND g.genre_id NOT IN ('', '0') AND t.popularity >= 0
GROUP BY ALL
"""


def collaboration_gap(spark: SparkSession, root: str, hot_share: float = 0.01) -> DataFrame:
    """Per artist, the mean popularity of tracks shared with other artists minus that of solo tracks.

    Repeated credits count once. Artists without tracks of both kinds are left
    out; namesakes stay apart. Tracks credited very often, and the rows of very
    common artists, spread over many tasks.
    """
    cat = load_catalogue(spark, root)
    credits = cat["r_track_artist"].na.drop().select("track_id", "artist_id").distinct()
    sizes = credits.groupBy(F.col("track_id").alias("_sized")).agg((F.count(F.lit(1)) > 1).alias("shared"))
    tracks = cat["tracks"].where(F.col("popularity").isNotNull()).select("id", "popularity")
    known = tracks.join(sizes, F.col("id") == F.col("_sized"))
    hot = hot_keys_of(cat["r_track_artist"], ["track_id"], hot_share)["track_id"]
    rows = skew_join(credits, known, "track_id", "id", "inner", hot)
    kinds = {"solo": ~F.col("shared"), "shared": F.col("shared")}
    per_artist = rows.groupBy("artist_id").agg(
        *[F.count(F.when(kind, 1)).alias(f"{name}_tracks") for name, kind in kinds.items()],
        *[F.avg(F.when(kind, F.col("popularity"))).alias(f"avg_{name}_popularity") for name, kind in kinds.items()],
    ).where("solo_tracks > 0 AND shared_tracks > 0")
    artists = cat["artists"].select(F.col("id").alias("_artist"), F.col("name").alias("artist_name"))
    return per_artist.join(artists, F.col("artist_id") == F.col("_artist")).select(
        "artist_id", "artist_name", "solo_tracks", "shared_tracks", "avg_solo_popularity", "avg_shared_popularity",
        (F.col("avg_shared_popularity") - F.col("avg_solo_popularity")).alias("popularity_diff"),
    )


COLLABORATION_GAP_DUCKDB = """
WITH credits AS (
  SELECT DISTINCT track_id, artist_id FROM r_track_artist WHERE track_id IS NOT NULL AND artist_id IS NOT NULL),
rows AS (
  SELECT c.artist_id, t.popularity AS p, COUNT(*) OVER (PARTITION BY c.track_id) > 1 AS shared
  FROM credits c LEFT JOIN tracks t ON t.id = c.track_id)
SELECT a.id AS artist_id, a.name AS artist_name,
       CAST(COUNT(*) FILTER (WHERE NOT shared) AS BIGINT) AS solo_tracks, CAST(COUNT(*) FILTER (WHERE shared) AS BIGINT) AS shared_tracks,
       AVG(p) FILTER (WHERE NOT shared) AS avg_solo_popularity, AVG(p) FILTER (WHERE shared) AS avg_shared_popularity,
       AVG(p) FILTER (WHERE shared) - AVG(p) FILTER (WHERE NOT shared) AS popularity_diff
FROM rows r JOIN artists a ON a.id = r.artist_id
WHERE p IS NOT NULL
GROUP BY a.id, a.name
HAVING solo_tracks > 0 AND shared_tracks > 0
"""


def genre_top_tracks(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most popular tracks of every genre, each track once per genre.

    Ties go to the first id. Each task keeps its first ``k`` rows of a genre
    before rows move, so a very common genre is no burden.
    """
    cat = load_catalogue(spark, root)
    tracks = cat["tracks"].where(F.col("popularity").isNotNull()).select("id", F.col("name").alias("track_name"), "popularity")
    rows = track_genres(cat).join(tracks, F.col("_l_track") == F.col("id"))
    order = Window.partitionBy("genre_id").orderBy(F.col("popularity").desc(), "id")
    ranked = rows.select("genre_id", F.row_number().over(order).alias("rank"), "id", "track_name", "popularity")
    return ranked.where(F.col("rank") <= k)


GENRE_TOP_TRACKS_DUCKDB = """
WITH rows AS (
  SELECT DISTINCT g.genre_id, t.id, t.name AS track_name, t.popularity
  FROM tracks t JOIN r_track_artist ta ON ta.track_id = t.id JOIN artists a ON a.id = ta.artist_id
  JOIN r_artist_genre g ON g.artist_id = a.id
  WHERE g.genre_id NOT IN ('', '0') AND t.popularity IS NOT NULL)
SELECT genre_id, CAST(row_number() OVER (PARTITION BY genre_id ORDER BY popularity DESC, id) AS INTEGER) AS rank,
       id, track_name, popularity
FROM rows QUALIFY rank <= 20
"""
