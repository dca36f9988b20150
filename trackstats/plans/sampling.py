"""Sampling, splitting and partition layout jobs over catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackstats.functions.expressions import HASH_RANGE
from trackstats.operators import sampling
from trackstats.sources.tables import load_table

SEED = 5


def sample_fraction(spark: SparkSession, root: str, fraction: float = 0.5) -> DataFrame:
    """A repeatable half of the tracks, chosen by a seeded hash of the id."""
    return sampling.sample_fraction(load_table(spark, root, "tracks"), fraction, SEED, ["id"])


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Each track's part in a four-way equal split by a seeded hash."""
    tracks = load_table(spark, root, "tracks")
    part = sampling.split_index([0.25, 0.25, 0.25, 0.25], SEED, ["id"])
    return tracks.select("id", part.cast("int").alias("part"))


def sample_n(spark: SparkSession, root: str, n: int = 100_000) -> DataFrame:
    """Exactly ``n`` tracks (or all), the ones with the smallest seeded hash."""
    return sampling.sample_n(load_table(spark, root, "tracks"), n, SEED, "id")


def repartition_even(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The track-artist links spread round-robin over ``n`` partitions.

    Round-robin ignores the key, so the compilation artist's links are
    spread like any others.
    """
    return load_table(spark, root, "r_track_artist").repartition(n)


def repartition_by_key(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The track-artist links hash-partitioned by artist into ``n`` partitions."""
    return load_table(spark, root, "r_track_artist").repartition(n, "artist_id")


def coalesce_partitions(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The key-partitioned links merged into ``n`` partitions without a shuffle."""
    return repartition_by_key(spark, root).coalesce(n)


SAMPLE_FRACTION_DUCKDB = f"""
SELECT * FROM tracks
WHERE ('0x' || substr(md5('5|' || id), 1, 15))::BIGINT < {HASH_RANGE // 2}
"""
RANDOM_SPLIT_DUCKDB = """
SELECT id, CAST(floor(4 * (('0x' || substr(md5('5|' || id), 1, 15))::BIGINT / 1152921504606846976.0)) AS INTEGER) AS part
FROM tracks
"""
SAMPLE_N_DUCKDB = """
SELECT * EXCLUDE (h) FROM (SELECT *, ('0x' || substr(md5('5|' || id), 1, 15))::BIGINT AS h FROM tracks)
ORDER BY h, id LIMIT 100000
"""
LAYOUT_DUCKDB = "SELECT * FROM r_track_artist"
