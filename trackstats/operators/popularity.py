"""The three popularity analyses as DataFrame transformations.

Each takes rows whose values are already typed (see the jobs in
:mod:`trackstats.plans.analyses` for how the export's text is parsed) and
returns a small aggregate. All aggregates are algebraic (count, sum, mean),
so Spark combines them map-side before the shuffle and a hot group such as
the compilation artist costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackstats.functions.expressions import band_floor, band_label, row_argmax

ATTRIBUTES: tuple[str, ...] = ("acousticness", "danceability", "energy")


def artist_summary(rows: DataFrame) -> DataFrame:
    """Mean song and artist popularity per exact artist name, with a text line.

    ``rows`` has ``artist_name``, ``popularity`` and ``artist_popularity``.
    Rows with a NULL or empty name, or a value that is NULL or not above 0,
    are left out; namesakes merge and every row counts.
    """
    kept = rows.where(
        F.col("artist_name").isNotNull()
        & (F.col("artist_name") != "")
        & (F.col("popularity") > 0)
        & (F.col("artist_popularity") > 0)
    )
    means = kept.groupBy("artist_name").agg(
        F.avg("popularity").alias("avg_song_popularity"),
        F.avg("artist_popularity").alias("artist_popularity"),
    )
    return with_summary_line(means)


def with_summary_line(means: DataFrame) -> DataFrame:
    """Append ``result``: the name and both means as one line of text."""
    return means.withColumn(
        "result",
        F.concat(
            F.col("artist_name"),
            F.lit(", Average song popularity: "),
            F.col("avg_song_popularity").cast("string"),
            F.lit(", Artist popularity: "),
            F.col("artist_popularity").cast("string"),
        ),
    )


def top_artist_gap(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` artists with the highest popularity and ``artist - song`` gap.

    Ties break on the name in code-point order. ``orderBy().limit()`` plans
    as a per-task top-k followed by one merge of ``k`` rows per task.
    """
    return (
        summary.orderBy(F.col("artist_popularity").desc(), F.col("artist_name").asc())
        .limit(k)
        .select(
            "artist_name",
            "avg_song_popularity",
            "artist_popularity",
            (F.col("artist_popularity") - F.col("avg_song_popularity")).alias("popularity_diff"),
        )
    )


def genre_gap(rows: DataFrame, sentinels: Sequence[str] = ("0",)) -> DataFrame:
    """Mean song minus mean album popularity per exact genre, ordered by genre.

    ``rows`` has ``genre_id``, ``popularity`` and ``album_popularity``. NULL
    and empty genres and the ``sentinels`` are left out, as are rows with a
    NULL or negative value.
    """
    g = F.col("genre_id")
    keep = g.isNotNull() & (g != "") & (F.col("popularity") >= 0) & (F.col("album_popularity") >= 0)
    if sentinels:
        keep = keep & ~g.isin(list(sentinels))
    return (
        rows.where(keep)
        .groupBy("genre_id")
        .agg(
            F.avg("popularity").alias("avg_song_popularity"),
            F.avg("album_popularity").alias("avg_album_popularity"),
        )
        .withColumn("popularity_diff", F.col("avg_song_popularity") - F.col("avg_album_popularity"))
        .orderBy("genre_id")
    )


def shares_from_counts(counts: DataFrame) -> DataFrame:
    """Each ``(rank, max_value, count)`` row with its count's share of its rank.

    The window runs over the aggregated rows (a handful per band), never
    over row-level data, so its single partition per band stays tiny.
    """
    per_rank = Window.partitionBy("rank")
    return counts.withColumn("percentage", F.col("count") / F.sum("count").over(per_rank) * F.lit(100))


def band_shares(labelled: DataFrame) -> DataFrame:
    """Count rows per ``(rank, max_value)`` and each count's share of its rank."""
    return shares_from_counts(labelled.groupBy("rank", "max_value").count())


def dominant_attribute(rows: DataFrame, width: int = 20, top: int = 100) -> DataFrame:
    """Per popularity band, how often each attribute is a song's largest.

    ``rows`` has an integer ``popularity`` and the three attributes as
    32-bit floats; rows with any of them missing are dropped. Bands are
    ``0-20`` ... ``80-100`` (100 joins the top band; no range check).
    """
    clean = rows.select("popularity", *ATTRIBUTES).na.drop()
    return band_shares(dominant_attribute_labels(clean, width, top))


def dominant_attribute_labels(rows: DataFrame, width: int = 20, top: int = 100) -> DataFrame:
    """``(rank, max_value)`` per complete row: its band label and leading attribute."""
    return rows.select(
        band_label(band_floor("popularity", width, top), width, top).alias("rank"),
        row_argmax(ATTRIBUTES).alias("max_value"),
    )


def relabel_for_chart(shares: DataFrame) -> DataFrame:
    """Bands as ``'0 to 20'`` and attribute names capitalised."""
    name = F.col("max_value")
    for attribute in ATTRIBUTES:
        name = F.replace(name, F.lit(attribute), F.lit(attribute.capitalize()))
    return shares.select(
        F.replace(F.col("rank"), F.lit("-"), F.lit(" to ")).alias("rank"),
        name.alias("max_value"),
        "count",
        "percentage",
    )
