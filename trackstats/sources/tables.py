"""Loading the project's tables from a folder of Parquet datasets.

A table named ``t`` lives at ``<root>/t.parquet`` (a file or a folder of
part files). Loading is lazy: Catalyst prunes columns and pushes filters
into the Parquet scan of whatever the job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackstats import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


DECLARED = {**schemas.CATALOGUE, "song_export": schemas.SONG_EXPORT, "flight_counts": schemas.FLIGHT_COUNTS}


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder.

    The project's own tables are read with their declared schemas, which
    skips the footer-reading job that schema inference would run for each
    table (narrower stored integer types widen to the declared longs).
    """
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with the columns and types it is stored with, whatever is declared."""
    return spark.read.parquet(table_path(root, name))


def load_catalogue(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine catalogue tables, by name."""
    return {name: load_table(spark, root, name) for name in schemas.CATALOGUE_TABLES}


def load_songs(spark: SparkSession, root: str) -> DataFrame:
    """The flat track export."""
    return load_table(spark, root, "song_export")


def load_flights(spark: SparkSession, root: str) -> DataFrame:
    """The flight-route counts."""
    return load_table(spark, root, "flight_counts")
