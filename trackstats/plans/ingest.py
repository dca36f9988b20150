"""Loading the catalogue from its source database into typed Parquet tables.

Each of the nine tables is read in parallel rowid ranges with its declared
schema, text loses only invalid UTF-8 byte sequences, and nothing is
dropped, de-duplicated or repaired. The nine typed tables are written as a
new committed version (see :mod:`trackstats.sources.versions`): a rerun
after a stop leaves the previous complete version current, never a
partial or mixed copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackstats import schemas
from trackstats.sources import sqlite
from trackstats.sources.versions import commit_tables, row_counts


def read_source_table(spark: SparkSession, database: str | DataFrame, table: str, partitions: int = 8) -> DataFrame:
    """One catalogue table from the source database, with its declared schema.

    ``database`` is a path that SQLite can open on every executor, or images
    of SQLite files (see :mod:`trackstats.sources.sqlite`).
    """
    if isinstance(database, DataFrame):
        return sqlite.read_images(database, table, schemas.CATALOGUE[table], partitions)
    return sqlite.read_table(spark, database, table, schemas.CATALOGUE[table], partitions)


def ingest_catalogue(spark: SparkSession, database: str | DataFrame, target: str, partitions: int = 8) -> DataFrame:
    """Store all nine tables as a new typed version under ``target``; return rows per table."""
    tables = {t: read_source_table(spark, database, t, partitions) for t in schemas.CATALOGUE_TABLES}
    folder = commit_tables(spark, target, tables)
    return row_counts(spark, folder, schemas.CATALOGUE_TABLES)
