"""Bringing stored tables up to date with a delivery of new, changed and withdrawn rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.sources.workspace import materialize

#: What a delivery has besides the columns of the table: the entry's number and whether the row is withdrawn.
ENTRY, WITHDRAWN = "entry", "withdrawn"


def last_entries(delivery: DataFrame, key: str = "id") -> DataFrame:
    """The entry with the highest number of each key, in whatever order they arrive.

    Entries without a key are left out. Of two entries with the same number,
    the greater row counts, so that a delivery always has the same result.
    """
    others = [c for c in delivery.columns if c not in (key, ENTRY)]
    last = delivery.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(ENTRY, *others)).alias("_last"))
    return last.select(*[F.col(c) if c == key else F.col("_last")[c].alias(c) for c in delivery.columns])


def delivered(stored: Mapping[str, DataFrame], table: str, delivery: DataFrame, links: Mapping[str, str], key: str = "id") -> dict[str, DataFrame]:
    """``stored`` after ``delivery`` to ``table``, whose rows are known by ``key``.

    A delivered row is added or takes the place of the stored one. A withdrawal
    removes the row and what refers to it in the other tables, named in
    ``links`` with their referring column.
    """
    last = materialize(delivery.sparkSession, last_entries(delivery, key), "last_entries")
    named = last.select(F.col(key).alias("_delivered"), WITHDRAWN)
    gone = named.where(WITHDRAWN)
    kept = stored[table].join(named, F.col(key) == F.col("_delivered"), "left_anti")
    out = {table: kept.unionByName(last.where(~F.col(WITHDRAWN)).select(*stored[table].columns))}
    for child, column in links.items():
        out[child] = stored[child].join(gone, F.col(column) == F.col("_delivered"), "left_anti")
    return out
