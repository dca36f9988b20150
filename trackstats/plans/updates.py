"""Updating the stored catalogue from deliveries instead of rebuilding it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.operators.deliveries import delivered
from trackstats.sources.versions import commit_tables, current_version, read_version

#: The tables that refer to tracks, with their referring column.
LINKS = {"r_albums_tracks": "track_id", "r_track_artist": "track_id"}
TABLES = ("tracks", *LINKS)


def update_tracks(spark: SparkSession, base: str, delivery: DataFrame) -> DataFrame:
    """Apply a delivery of tracks to the catalogue stored under ``base``; return :func:`linked_tracks` of the result.

    ``delivery`` has the columns of tracks, the number ``entry`` and the flag
    ``withdrawn``. The updated tables become the current version once all are
    written; until then readers see the old one. Delivering twice changes nothing.
    """
    current = current_version(spark, base)
    if current is None:
        raise ValueError(f"no catalogue is stored under {base}")
    updated = delivered(read_version(spark, current, TABLES), "tracks", delivery, LINKS)
    return linked_tracks(read_version(spark, commit_tables(spark, base, updated), TABLES))


def linked_tracks(cat: dict[str, DataFrame]) -> DataFrame:
    """Each track with its popularity and its numbers of album and artist links, repeated ones included."""
    rows = cat["tracks"].select("id", "popularity")
    for table, name in zip(LINKS, ("album_links", "artist_links"), strict=True):
        counts = cat[table].where(F.col(LINKS[table]).isNotNull()).groupBy(F.col(LINKS[table]).alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
        rows = rows.join(counts, F.col("id") == F.col("_of"), "left").withColumn(name, F.coalesce("_n", F.lit(0))).drop("_of", "_n")
    return rows
