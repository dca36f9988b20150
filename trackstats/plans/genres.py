"""Genres for artists that have none, from the company they keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackstats.operators.joins import hot_keys, skew_join
from trackstats.sources.tables import load_catalogue
from trackstats.sources.workspace import fresh_path, materialize

#: Sums of points this close, relative to the greatest, are equal: their last digits depend on the order of adding.
TIE = 1e-9


def _without(credits: DataFrame, artists: DataFrame, hot: list) -> DataFrame:
    """The credits of all other artists."""
    known = artists.select(F.col("artist_id").alias("_known")).distinct()
    return skew_join(credits, known, "artist_id", "_known", "left", hot).where(F.col("_known").isNull()).drop("_known")


def infer_artist_genres(spark: SparkSession, root: str, hot_share: float = 0.01) -> DataFrame:
    """The genre, round and points of every artist that gains a genre from its collaborations.

    An artist with genres gives each of them one point, shared equally among
    its credited tracks. An artist without one takes the genre with the most
    points on its own tracks, the first of equal ones, and gives it on from the
    next round. Rounds end when nobody gains a genre.

    Whoever is given any points gains a genre at once. So points in a round come
    from artists that gained theirs in the round before, and only those are joined.
    """
    cat = load_catalogue(spark, root)
    artists = cat["artists"].select(F.col("id").alias("_artist"))
    pairs = cat["r_track_artist"].na.drop().select("track_id", "artist_id").distinct()
    hot = hot_keys(cat["r_track_artist"], "artist_id", hot_share)
    credits = materialize(spark, skew_join(pairs, artists, "artist_id", "_artist", "inner", hot).drop("_artist"), "credits")
    share = credits.groupBy(F.col("artist_id").alias("_giver")).agg((1 / F.count(F.lit(1))).alias("share"))
    share = materialize(spark, share, "shares")

    giving = cat["r_artist_genre"].where(F.col("artist_id").isNotNull() & ~F.col("genre_id").isin("", "0")).select("artist_id", "genre_id").distinct()
    waiting = credits
    folder, paths = fresh_path(spark, "inferred_genres"), []
    while True:
        waiting = materialize(spark, _without(waiting, giving, hot), "waiting")
        gifts = share.join(giving, F.col("_giver") == F.col("artist_id")).select("_giver", "genre_id", "share")
        given = skew_join(credits, gifts, "artist_id", "_giver", "inner", hot).groupBy(F.col("track_id").alias("_track"), "genre_id").agg(F.sum("share").alias("points"))
        sums = waiting.join(given, F.col("track_id") == F.col("_track")).groupBy("artist_id", "genre_id").agg(F.sum("points").alias("points"))
        most = F.max("points").over(Window.partitionBy("artist_id"))
        close = sums.withColumn("_most", most).where(F.col("points") >= F.col("_most") * (1 - TIE))
        gained = close.groupBy("artist_id").agg(F.min(F.struct("genre_id", "points")).alias("best"))
        paths.append(f"{folder}/{len(paths) + 1}")
        gained.select("artist_id", "best.genre_id", F.lit(len(paths)).alias("round"), "best.points").write.parquet(paths[-1])
        giving = spark.read.parquet(paths[-1])
        if giving.isEmpty():
            return spark.read.parquet(*paths)
