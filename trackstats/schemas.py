"""Declared schemas of the catalogue, the flat export and the flight counts.

The catalogue types follow the database's declarations: text columns are
strings, integer columns 64-bit longs and real columns doubles.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

S, L, D = StringType(), LongType(), DoubleType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The nine catalogue tables, columns in source order.
CATALOGUE: dict[str, StructType] = {
    "albums": _struct(
        ("id", S), ("name", S), ("album_group", S), ("album_type", S),
        ("release_date", S), ("popularity", L),
    ),
    "artists": _struct(("name", S), ("id", S), ("popularity", L), ("followers", L)),
    "audio_features": _struct(
        ("id", S), ("acousticness", D), ("analysis_url", S), ("danceability", D),
        ("duration", L), ("energy", D), ("instrumentalness", D), ("key", L),
        ("liveness", D), ("loudness", D), ("mode", L), ("speechiness", D),
        ("tempo", D), ("time_signature", L), ("valence", D),
    ),
    "genres": _struct(("id", S)),
    "tracks": _struct(
        ("id", S), ("disc_number", L), ("duration", L), ("explicit", L),
        ("audio_feature_id", S), ("name", S), ("preview_url", S),
        ("track_number", L), ("popularity", L), ("is_playable", L),
    ),
    "r_albums_artists": _struct(("album_id", S), ("artist_id", S)),
    "r_albums_tracks": _struct(("album_id", S), ("track_id", S)),
    "r_artist_genre": _struct(("genre_id", S), ("artist_id", S)),
    "r_track_artist": _struct(("track_id", S), ("artist_id", S)),
}

CATALOGUE_TABLES: tuple[str, ...] = tuple(CATALOGUE)

# Tables with a declared primary key on ``id``.
PRIMARY_KEYS: tuple[str, ...] = ("albums", "artists", "audio_features", "genres", "tracks")

# Declared foreign keys: (child table, child column, parent table). Every
# parent key is the parent's ``id``; all cascade on delete.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("tracks", "audio_feature_id", "audio_features"),
    ("r_albums_artists", "album_id", "albums"),
    ("r_albums_artists", "artist_id", "artists"),
    ("r_albums_tracks", "album_id", "albums"),
    ("r_albums_tracks", "track_id", "tracks"),
    ("r_artist_genre", "genre_id", "genres"),
    ("r_artist_genre", "artist_id", "artists"),
    ("r_track_artist", "track_id", "tracks"),
    ("r_track_artist", "artist_id", "artists"),
)

# The flat track export as it arrives: popularity and three attributes are
# text because the file's type inference saw non-numeric values in them.
SONG_EXPORT = _struct(
    ("id", S), ("track_name", S), ("popularity", S), ("duration", L), ("explicit", L),
    ("acousticness", S), ("danceability", S), ("energy", S), ("instrumentalness", D),
    ("liveness", D), ("loudness", D), ("speechiness", D), ("tempo", D), ("valence", D),
    ("key", L), ("mode", L), ("time_signature", L), ("track_number", L),
    ("disc_number", L), ("is_playable", L), ("audio_feature_id", S), ("preview_url", S),
    ("album_name", S), ("album_group", S), ("album_type", S), ("release_date", S),
    ("album_popularity", D), ("artist_name", S), ("artist_popularity", L),
    ("followers", L), ("genre_id", S),
)

# Fixed types of the 31 export columns the analyses know about.
EXPORT_DOUBLES: tuple[str, ...] = (
    "acousticness", "energy", "loudness", "instrumentalness", "danceability",
    "liveness", "speechiness", "valence", "tempo", "album_popularity",
)
EXPORT_LONGS: tuple[str, ...] = (
    "artist_popularity", "popularity", "duration", "explicit", "key", "mode",
    "time_signature", "followers", "track_number", "disc_number", "is_playable",
)
EXPORT_STRINGS: tuple[str, ...] = (
    "id", "track_name", "artist_name", "genre_id", "audio_feature_id", "preview_url",
    "album_name", "album_group", "album_type", "release_date",
)

# What a model's report says about it.
METRICS = _struct(("model", S), ("n", L), ("accuracy", D), ("mse", D))

FLIGHT_COUNTS = _struct(
    ("DEST_COUNTRY_NAME", S), ("ORIGIN_COUNTRY_NAME", S), ("count", L)
)

# The flight counts as the examples declare them: every field non-null and
# the count carrying metadata. The JSON reader keeps the metadata but does
# not enforce the non-null flags.
FLIGHT_COUNTS_DECLARED = StructType(
    [
        StructField("DEST_COUNTRY_NAME", S, False),
        StructField("ORIGIN_COUNTRY_NAME", S, False),
        StructField("count", L, False, metadata={"hello": "world"}),
    ]
)
