"""Joining the normalised catalogue into one flat songs table.

The grain of the flat table is track x album link x artist link x genre
link: bridges are many-to-many, may repeat rows and may point at missing
parents, and nothing is de-duplicated. All joins are left outer joins from
``tracks``; an orphan link keeps its row with NULL details.

The joins are grouped by key: album links are resolved against ``albums``
on the album id, artist links against ``artists`` (already joined to their
genre links, both keyed by artist id) on the artist id, and both link sets
then join the tracks on the track id, where the output of one join is
already partitioned for the next. Every join on a bridge column salts the
keys that are hot in that column (the compilation artist, a track repeated
in a bridge), see :mod:`trackstats.operators.joins`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.operators.joins import hot_keys_of, lookup, skew_join

FEATURE_MEASURES: tuple[str, ...] = (
    "acousticness", "danceability", "energy", "instrumentalness", "liveness",
    "loudness", "speechiness", "tempo", "valence",
)
FEATURE_INTEGERS: tuple[str, ...] = ("key", "mode", "time_signature")

FLAT_COLUMNS: tuple[str, ...] = (
    "id", "track_name", "popularity", "duration", "explicit",
    *FEATURE_MEASURES, *FEATURE_INTEGERS,
    "album_id", "album_name", "album_popularity",
    "artist_id", "artist_name", "artist_popularity", "followers", "genre_id",
)


def album_links(
    cat: dict[str, DataFrame], details: bool = True, hot: dict | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """``r_albums_tracks`` left-joined to ``albums``: one row per link.

    Columns ``_link_track`` plus, with ``details``, ``album_id``,
    ``album_name``, ``album_popularity`` and any ``extra`` album columns
    (NULL for an orphan link). ``hot`` maps bridge columns to their hot keys.
    """
    links = cat["r_albums_tracks"].select(
        F.col("track_id").alias("_link_track"), F.col("album_id").alias("_link_album")
    )
    if not details:
        return links.drop("_link_album")
    albums = cat["albums"].select(
        F.col("id").alias("album_id"),
        F.col("name").alias("album_name"),
        F.col("popularity").alias("album_popularity"),
        *extra,
    )
    keys = (hot or {}).get("album_id", [])
    return skew_join(links, albums, "_link_album", "album_id", "left", keys).drop("_link_album")


def artist_links(cat: dict[str, DataFrame], hot: dict | None = None, genres: bool = True) -> DataFrame:
    """``r_track_artist`` left-joined to ``artists`` and their genre links.

    One row per link and genre link of the matched artist; an orphan link
    gets NULL artist columns and no genre. ``genres=False`` leaves out the
    genre links (one row per link).
    """
    artists = cat["artists"].select(
        F.col("id").alias("artist_id"),
        F.col("name").alias("artist_name"),
        F.col("popularity").alias("artist_popularity"),
        "followers",
    )
    if genres:
        links_g = cat["r_artist_genre"].select(F.col("artist_id").alias("_genre_artist"), "genre_id")
        artist_genres = artists.join(links_g, F.col("artist_id") == F.col("_genre_artist"), "left")
        artist_genres = artist_genres.drop("_genre_artist")
    else:
        artist_genres = artists
    links = cat["r_track_artist"].select(
        F.col("track_id").alias("_credit_track"), F.col("artist_id").alias("_credit_artist")
    )
    keys = (hot or {}).get("artist_id", [])
    return skew_join(links, artist_genres, "_credit_artist", "artist_id", "left", keys).drop("_credit_artist")


def flatten(
    cat: dict[str, DataFrame],
    features: bool = True,
    album_details: bool = True,
    genres: bool = True,
    hot_share: float = 0.01,
) -> DataFrame:
    """The flat songs table.

    ``features=False`` skips the audio-feature lookup and
    ``album_details=False`` the albums lookup; both joins are many-to-one, so
    skipping them keeps every row and only drops their columns. Jobs that do
    not read those columns pass the flags to avoid two shuffles.
    ``genres=False`` leaves out the artists' genre links; that changes the
    row multiplicity, so only jobs that de-duplicate rows without the genre
    column use it. Keys holding at least ``hot_share`` of a bridge are salted
    (see :func:`~trackstats.operators.joins.hot_keys_of`).
    """
    tracks = cat["tracks"].select(
        "id", F.col("name").alias("track_name"), "popularity", "duration", "explicit",
        "audio_feature_id",
    )
    if features:
        feats = cat["audio_features"].select(
            F.col("id").alias("_feature_id"), *FEATURE_MEASURES, *FEATURE_INTEGERS
        )
        tracks = lookup(tracks, feats, "audio_feature_id", "_feature_id", spread_by="id").drop("_feature_id")
    tracks = tracks.drop("audio_feature_id")

    # One pass over a bridge finds the hot keys of both its columns.
    album_hot = hot_keys_of(cat["r_albums_tracks"], ["track_id", "album_id"], hot_share)
    artist_hot = hot_keys_of(cat["r_track_artist"], ["track_id", "artist_id"], hot_share)
    albums = album_links(cat, album_details, album_hot)
    artists = artist_links(cat, artist_hot, genres)
    out = skew_join(tracks, albums, "id", "_link_track", "left", album_hot["track_id"], skewed="right")
    out = out.drop("_link_track")
    out = skew_join(out, artists, "id", "_credit_track", "left", artist_hot["track_id"], skewed="right")
    out = out.drop("_credit_track")
    return out.select(*[c for c in FLAT_COLUMNS if c in out.columns])


def track_multiplicity(cat: dict[str, DataFrame], hot_share: float = 0.01) -> DataFrame:
    """``(id, rows)``: how many rows each track has in the flat table.

    A track's rows are its album links (at least one) times the sum, over
    its artist links, of the matched artist's genre links (at least one per
    link; an orphan link counts once), at least one. Every factor comes
    from a bridge grouped by its key first, so copies and hot keys collapse
    map-side, and no fan-out row is ever produced: jobs whose values are
    all per track weight each track by ``rows`` instead of joining out the
    product.
    """
    album_counts = album_link_counts(cat)
    genre_counts = cat["r_artist_genre"].groupBy(F.col("artist_id").alias("_g_artist")).agg(
        F.count(F.lit(1)).alias("_genres")
    )
    artist_weight = (
        cat["artists"]
        .select(F.col("id").alias("_w_artist"))
        .join(genre_counts, F.col("_w_artist") == F.col("_g_artist"), "left")
        .groupBy("_w_artist")
        .agg(F.sum(F.greatest(F.coalesce("_genres", F.lit(0)), F.lit(1))).alias("_weight"))
    )
    links = credit_links(cat)
    hot = hot_keys_of(cat["r_track_artist"], ["artist_id"], hot_share)["artist_id"]
    weighted = skew_join(links, artist_weight, "_l_artist", "_w_artist", "left", hot)
    artist_rows = weighted.groupBy("_l_track").agg(
        F.sum(F.col("_copies") * F.coalesce("_weight", F.lit(1))).alias("_artists")
    )
    tracks = cat["tracks"].select("id")
    out = tracks.join(album_counts, F.col("id") == F.col("_a_track"), "left").join(
        artist_rows, F.col("id") == F.col("_l_track"), "left"
    )
    rows = F.greatest(F.coalesce("_albums", F.lit(0)), F.lit(1)) * F.greatest(
        F.coalesce("_artists", F.lit(0)), F.lit(1)
    )
    return out.select("id", rows.cast("bigint").alias("rows"))


def album_link_counts(cat: dict[str, DataFrame]) -> DataFrame:
    """``(_a_track, _albums)``: album links per track, repeated links included."""
    return cat["r_albums_tracks"].groupBy(F.col("track_id").alias("_a_track")).agg(
        F.count(F.lit(1)).alias("_albums")
    )


def credit_links(cat: dict[str, DataFrame]) -> DataFrame:
    """``(_l_track, _l_artist, _copies)``: distinct track-artist links with their repeat count."""
    return cat["r_track_artist"].groupBy(
        F.col("track_id").alias("_l_track"), F.col("artist_id").alias("_l_artist")
    ).agg(F.count(F.lit(1)).alias("_copies"))


def track_genres(cat: dict[str, DataFrame], hot_share: float = 0.01) -> DataFrame:
    """``(_l_track, genre_id, _pairs)``: how many artist and genre links lead from a track to a genre.

    Genres NULL, empty and '0' are left out, and so are artists that the
    catalogue lacks. Repeated links count; both bridges are grouped first.
    """
    genres = (
        cat["r_artist_genre"]
        .where(F.col("genre_id").isNotNull() & (F.col("genre_id") != "") & (F.col("genre_id") != "0"))
        .groupBy(F.col("artist_id").alias("_g_artist"), "genre_id")
        .agg(F.count(F.lit(1)).alias("_gn"))
    )
    matched = cat["artists"].select(F.col("id").alias("_artist")).distinct()
    genres = genres.join(matched, F.col("_g_artist") == F.col("_artist"), "left_semi")
    hot = hot_keys_of(cat["r_track_artist"], ["artist_id"], hot_share)["artist_id"]
    return (
        skew_join(credit_links(cat), genres, "_l_artist", "_g_artist", "inner", hot)
        .groupBy("_l_track", "genre_id")
        .agg(F.sum(F.col("_copies") * F.col("_gn")).alias("_pairs"))
    )


def distinct_track_rows(
    cat: dict[str, DataFrame],
    track_columns: tuple[str, ...],
    album_columns: tuple[str, ...],
    artist_columns: tuple[str, ...],
    hot_share: float = 0.01,
) -> DataFrame:
    """Distinct flat rows over track id plus the given track, album and artist columns.

    The flat table's rows for one track are its album links times its
    artist links (times genre links, which add no column here). Once
    reduced to distinct values, that product is the product of the
    distinct album values and the distinct artist values of the track, so
    each side is de-duplicated per track before the two meet: the product
    is only formed from distinct values and needs no distinct of its own.
    An orphan or missing link gives NULL values, as in the flat table.
    Track columns may name audio-feature columns (``FEATURE_MEASURES`` or
    ``FEATURE_INTEGERS``); ``tracks`` ids are unique, so the result has no
    repeated rows.
    """
    own = [c for c in track_columns if c not in FEATURE_MEASURES + FEATURE_INTEGERS]
    feats = [c for c in track_columns if c in FEATURE_MEASURES + FEATURE_INTEGERS]
    tracks = cat["tracks"].select("id", "audio_feature_id", *own)
    if feats:
        features = cat["audio_features"].select(F.col("id").alias("_feature_id"), *feats)
        tracks = lookup(tracks, features, "audio_feature_id", "_feature_id", spread_by="id")
    tracks = tracks.select("id", *track_columns)

    album_hot = hot_keys_of(cat["r_albums_tracks"], ["album_id"], hot_share)
    albums = album_links(cat, True, album_hot).select("_link_track", *album_columns).distinct()
    artist_hot = hot_keys_of(cat["r_track_artist"], ["artist_id"], hot_share)
    artists = artist_links(cat, artist_hot, genres=False).select("_credit_track", *artist_columns).distinct()

    out = tracks.join(albums, F.col("id") == F.col("_link_track"), "left").drop("_link_track")
    out = out.join(artists, F.col("id") == F.col("_credit_track"), "left").drop("_credit_track")
    return out.select("id", *track_columns, *album_columns, *artist_columns)
