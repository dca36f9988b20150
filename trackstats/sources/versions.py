"""Whole-catalogue versions that replace each other only when complete.

A new catalogue is written table by table into a fresh version folder that
no reader uses yet. Only after every table has been written is a commit
record added; readers take the newest committed version. A job stopped
half-way therefore leaves the previous version current, never a mix, and a
rerun writes another fresh folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "commits"


def commit_tables(spark: SparkSession, base: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as a new version under ``base`` and commit it; return its folder."""
    name = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    folder = f"{base}/{name}"
    for table, df in tables.items():
        df.write.parquet(f"{folder}/{table}")
    record = spark.createDataFrame([(name, sorted(tables))], "version string, tables array<string>")
    record.coalesce(1).write.json(f"{base}/{_COMMITS}/{name}")
    return folder


def current_version(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest committed version under ``base``, or None."""
    try:
        commits = (
            spark.read.schema("version string").option("recursiveFileLookup", "true").json(f"{base}/{_COMMITS}")
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = commits.agg(F.max("version")).first()
    return f"{base}/{row[0]}" if row and row[0] else None


def read_version(spark: SparkSession, folder: str, tables) -> dict[str, DataFrame]:
    """The tables of one version folder."""
    return {t: spark.read.parquet(f"{folder}/{t}") for t in tables}


def row_counts(spark: SparkSession, folder: str, tables) -> DataFrame:
    """``(table_name, rows)`` for the tables of a version, read back from storage."""
    frames = [
        spark.read.parquet(f"{folder}/{t}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows"
        )
        for t in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
