"""Catalogue jobs: flattening, row counts, integrity checks, cascading
deletes, the typed rebuild, UTF-8 cleaning, and the small relational
examples over catalogue tables (literal lookup tables, positional unions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from trackstats import schemas
from trackstats.operators import cleaning, integrity
from trackstats.operators.catalogue import flatten
from trackstats.sources.files import write_csv
from trackstats.sources.tables import load_catalogue, load_table, stored_table
from trackstats.sources.versions import commit_tables, row_counts
from trackstats.sources.workspace import materialize, output_path


def flatten_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The flat songs table, also written as a CSV folder, which it replaces.

    The product of the joins is computed once, into a Parquet folder of its
    own; the CSV is written from there.
    """
    flat = materialize(spark, flatten(load_catalogue(spark, root)), "songs_flat")
    write_csv(flat, output_path(spark, "songs_flat_csv"))
    return flat


def catalogue_summary_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per catalogue table, repeated rows and NULLs included."""
    frames = [
        load_table(spark, root, t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows"
        )
        for t in schemas.CATALOGUE_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated ids of the five keyed tables."""
    return integrity.primary_key_violations(load_catalogue(spark, root))


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL references that match no parent row, for the nine foreign keys."""
    return integrity.foreign_key_orphans(load_catalogue(spark, root))


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Delete the audio features whose tempo is exactly 0.0 and their dependants.

    The pruned catalogue is written as a new committed version of all nine
    tables; the result is the row count of each table in that version.
    """
    cat = load_catalogue(spark, root)
    doomed = cat["audio_features"].where(F.coalesce(F.col("tempo") == F.lit(0.0), F.lit(False))).select("id")
    pruned = integrity.cascade_delete(cat, "audio_features", doomed)
    folder = commit_tables(spark, output_path(spark, "catalogue_pruned"), pruned)
    return row_counts(spark, folder, schemas.CATALOGUE_TABLES)


def typed_catalogue(cat: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with its columns cast to the declared types; bad values become NULL, further columns stay.

    A table that lacks a declared column is an error.
    """
    for table in schemas.CATALOGUE_TABLES:
        if missing := set(schemas.CATALOGUE[table].names) - set(cat[table].columns):
            raise ValueError(f"{table} lacks {', '.join(sorted(missing))}")
    return {t: cleaning.conform(cat[t], schemas.CATALOGUE[t]) for t in schemas.CATALOGUE_TABLES}


def typed_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the nine tables with declared types into a new committed version."""
    typed = typed_catalogue({t: stored_table(spark, root, t) for t in schemas.CATALOGUE_TABLES})
    folder = commit_tables(spark, output_path(spark, "catalogue_typed"), typed)
    return row_counts(spark, folder, schemas.CATALOGUE_TABLES)


def constrained_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the nine tables so that every declared reference holds.

    Rows that break a reference, directly or through a parent that does, are
    set aside: they are written beside the kept ones, as ``set_aside_<table>``,
    with the referring columns that found no match in ``broken``. All tables
    become current together, once each is complete. Returns how many rows of
    each table were kept and set aside.
    """
    checked = integrity.broken_references(load_catalogue(spark, root))
    kept = {t: df.where(F.size("broken") == 0).drop("broken") for t, df in checked.items()}
    aside = {f"set_aside_{t}": df.where(F.size("broken") > 0) for t, df in checked.items()}
    folder = commit_tables(spark, output_path(spark, "catalogue_constrained"), kept | aside)
    counts = row_counts(spark, folder, [*kept, *aside])
    of = F.regexp_replace("table_name", "^set_aside_", "")
    is_aside = F.col("table_name").startswith("set_aside_")
    return counts.groupBy(of.alias("table_name")).agg(
        F.sum(F.when(~is_aside, F.col("rows")).otherwise(0)).alias("rows_kept"),
        F.sum(F.when(is_aside, F.col("rows")).otherwise(0)).alias("rows_set_aside"),
    )


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """The flat export with its known columns cast to their fixed types."""
    return cleaning.conform_types(stored_table(spark, root, "song_export"))


def clean_utf8(spark: SparkSession, root: str) -> DataFrame:
    """The tracks table with invalid UTF-8 removed from every text column."""
    return cleaning.clean_utf8(stored_table(spark, root, "tracks"))


# Labels for album groups: (album_group, label, ord); NULL groups are 'Unknown'.
ALBUM_GROUP_LABELS = [
    ("album", "Album", 1),
    ("single", "Single", 2),
    ("compilation", "Compilation", 3),
    ("appears_on", "Appears on", 4),
    (None, "Unknown", None),
]
_LABEL_SCHEMA = StructType(
    [
        StructField("album_group", StringType(), True),
        StructField("label", StringType(), True),
        StructField("ord", LongType(), True),
    ]
)


def inline_table(spark: SparkSession, root: str) -> DataFrame:
    """Albums counted per label of a literal lookup table, NULL row included.

    The albums are counted per group first; the five-row literal table then
    joins those counts with a NULL-safe equality, so the NULL row counts the
    albums without a group.
    """
    labels = spark.createDataFrame(ALBUM_GROUP_LABELS, _LABEL_SCHEMA)
    counts = load_table(spark, root, "albums").groupBy(F.col("album_group").alias("_group")).agg(
        F.count(F.lit(1)).alias("albums")
    )
    joined = labels.join(counts, labels["album_group"].eqNullSafe(counts["_group"]), "left")
    return joined.select("album_group", "label", "ord", F.coalesce("albums", F.lit(0)).alias("albums"))


def union_positional(spark: SparkSession, root: str) -> DataFrame:
    """Artists' (name, id) with albums' (id, name) appended by position."""
    left = load_table(spark, root, "artists").select("name", "id")
    right = load_table(spark, root, "albums").select("id", "name")
    return left.union(right)


def union_widening(spark: SparkSession, root: str) -> DataFrame:
    """Artists' (name, popularity) with albums' (popularity, name) appended
    by position, both columns widened to text."""
    left = load_table(spark, root, "artists").select(
        F.col("name").cast("string").alias("name"), F.col("popularity").cast("string").alias("popularity")
    )
    right = load_table(spark, root, "albums").select(
        F.col("popularity").cast("string"), F.col("name").cast("string")
    )
    return left.union(right)


# ------------------------------------------------ reference SQL (DuckDB)

FLATTEN_DUCKDB = """flat AS (
  SELECT t.id, t.name AS track_name, t.popularity, t.duration, t.explicit,
         f.acousticness, f.danceability, f.energy, f.instrumentalness, f.liveness, f.loudness,
         f.speechiness, f.tempo, f.valence, f.key, f.mode, f.time_signature,
         b.id AS album_id, b.name AS album_name, b.popularity AS album_popularity,
         a.id AS artist_id, a.name AS artist_name, a.popularity AS artist_popularity,
         a.followers, g.genre_id
  FROM tracks t
  LEFT JOIN audio_features f ON f.id = t.audio_feature_id
  LEFT JOIN r_albums_tracks tb ON tb.track_id = t.id
  LEFT JOIN albums b ON b.id = tb.album_id
  LEFT JOIN r_track_artist ta ON ta.track_id = t.id
  LEFT JOIN artists a ON a.id = ta.artist_id
  LEFT JOIN r_artist_genre g ON g.artist_id = a.id)"""

def _constrained_duckdb() -> str:
    """Per table, the rows whose references all match a kept row, and the others."""
    references = {t: [(c, p) for child, c, p in schemas.FOREIGN_KEYS if child == t] for t in schemas.CATALOGUE_TABLES}
    order = sorted(references, key=lambda t: (bool(references[t]), t != "tracks"))
    holds = {t: " AND ".join(f"({c} IS NULL OR {c} IN (SELECT id FROM kept_{p}))" for c, p in references[t]) or "true" for t in order}
    ctes = ", ".join(f"kept_{t} AS (SELECT * FROM {t} WHERE {holds[t]})" for t in order)
    counts = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM kept_{t}) AS rows_kept, "
        f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM kept_{t}) AS rows_set_aside"
        for t in order
    )
    return f"WITH {ctes} {counts}"


CONSTRAINED_REBUILD_DUCKDB = _constrained_duckdb()

FLATTEN_CATALOGUE_DUCKDB = f"WITH {FLATTEN_DUCKDB} SELECT * FROM flat"

CATALOGUE_SUMMARY_COUNTS_DUCKDB = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM {t}" for t in schemas.CATALOGUE_TABLES
)

PRIMARY_KEY_CHECK_DUCKDB = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, CAST(COUNT(*) AS BIGINT) AS n FROM {t} "
    f"GROUP BY id HAVING id IS NULL OR COUNT(*) > 1"
    for t in schemas.PRIMARY_KEYS
)

FOREIGN_KEY_CHECK_DUCKDB = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, {col} AS value, CAST(COUNT(*) AS BIGINT) AS n "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {p}) GROUP BY {col}"
    for c, col, p in schemas.FOREIGN_KEYS
)

CASCADE_DELETE_DUCKDB = """
WITH gone_f AS (SELECT id FROM audio_features WHERE tempo = 0.0 AND NOT isnan(tempo)),
gone_t AS (SELECT id FROM tracks WHERE audio_feature_id IN (SELECT id FROM gone_f))
SELECT 'albums' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM albums
UNION ALL SELECT 'artists', COUNT(*) FROM artists
UNION ALL SELECT 'audio_features', COUNT(*) FROM audio_features WHERE id NOT IN (SELECT id FROM gone_f)
UNION ALL SELECT 'genres', COUNT(*) FROM genres
UNION ALL SELECT 'tracks', COUNT(*) FROM tracks WHERE id NOT IN (SELECT id FROM gone_t)
UNION ALL SELECT 'r_albums_artists', COUNT(*) FROM r_albums_artists
UNION ALL SELECT 'r_albums_tracks', COUNT(*) FROM r_albums_tracks
  WHERE track_id IS NULL OR track_id NOT IN (SELECT id FROM gone_t)
UNION ALL SELECT 'r_artist_genre', COUNT(*) FROM r_artist_genre
UNION ALL SELECT 'r_track_artist', COUNT(*) FROM r_track_artist
  WHERE track_id IS NULL OR track_id NOT IN (SELECT id FROM gone_t)
"""

TYPED_REBUILD_DUCKDB = CATALOGUE_SUMMARY_COUNTS_DUCKDB

CLEAN_UTF8_DUCKDB = "SELECT * FROM tracks"


def _conform_duckdb() -> str:
    from trackstats.plans import duckdb_text as d

    cols = []
    for f in schemas.SONG_EXPORT.fields:
        name, typ = f.name, f.dataType.simpleString()
        if name in schemas.EXPORT_DOUBLES:
            cols.append(f"{d.to_double(name)} AS {name}" if typ == "string" else f"CAST({name} AS DOUBLE) AS {name}")
        elif name in schemas.EXPORT_LONGS:
            if typ == "string":
                cols.append(f"{d.to_long(name)} AS {name}")
            elif typ == "double":
                cols.append(f"{d.double_to_long(name)} AS {name}")
            else:
                cols.append(f"CAST({name} AS BIGINT) AS {name}")
        else:
            cols.append(f"CAST({name} AS VARCHAR) AS {name}")
    return "SELECT " + ", ".join(cols) + " FROM song_export"


CONFORM_TYPES_DUCKDB = _conform_duckdb()

INLINE_TABLE_DUCKDB = """
WITH labels(album_group, label, ord) AS (
  VALUES ('album', 'Album', 1), ('single', 'Single', 2), ('compilation', 'Compilation', 3),
         ('appears_on', 'Appears on', 4), (NULL, 'Unknown', NULL))
SELECT l.album_group, l.label, CAST(l.ord AS BIGINT) AS ord,
       CAST((SELECT COUNT(*) FROM albums a WHERE a.album_group IS NOT DISTINCT FROM l.album_group) AS BIGINT)
         AS albums
FROM labels l
"""

UNION_POSITIONAL_DUCKDB = "SELECT name, id FROM artists UNION ALL SELECT id, name FROM albums"

UNION_WIDENING_DUCKDB = """
SELECT CAST(name AS VARCHAR) AS name, CAST(popularity AS VARCHAR) AS popularity FROM artists
UNION ALL SELECT CAST(popularity AS VARCHAR), CAST(name AS VARCHAR) FROM albums
"""
