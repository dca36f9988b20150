"""Catalogue integrity as table-level jobs.

The source database declares primary and foreign keys but never enforced
them, so NULL or repeated ids and orphan references can be present. These
operators report them and apply cascading deletes the way the declared
``ON DELETE CASCADE`` keys would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats import schemas
from trackstats.operators.joins import skew_join
from trackstats.sources.workspace import materialize

#: An orphan value on more rows than this is spread over many tasks; the plan names at most ``MOST_HOT``.
HOT_ROWS, MOST_HOT = 1_000_000, 1000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def primary_key_violations(cat: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, id, n)`` for every NULL id and every id held by several rows.

    All NULL ids of a table form one row. A clean catalogue gives no rows.
    """
    frames = []
    for table in schemas.PRIMARY_KEYS:
        counts = cat[table].groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            counts.where(F.col("id").isNull() | (F.col("n") > 1)).select(
                F.lit(table).alias("table_name"), "id", "n"
            )
        )
    return _union(frames)


def foreign_key_orphans(cat: dict[str, DataFrame]) -> DataFrame:
    """``(child_table, child_column, value, n)`` for references that match no parent.

    Each child column is first reduced to its distinct values with their row
    counts (combined map-side, so a hot value costs one row per task), and
    only those distinct values are anti-joined with the parent's ids.
    """
    frames = []
    for child, column, parent in schemas.FOREIGN_KEYS:
        values = (
            cat[child]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        parents = cat[parent].select(F.col("id").alias("_parent_id"))
        # ``n > 0`` always holds; naming the count keeps Catalyst from moving
        # the anti join below the aggregation, so the join sees one row per
        # distinct value rather than every child row of a hot value.
        orphans = values.join(
            parents, (F.col("value") == F.col("_parent_id")) & (F.col("n") > 0), "left_anti"
        )
        frames.append(
            orphans.select(
                F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), "value", "n"
            )
        )
    return _union(frames)


def broken_references(cat: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every table with a column ``broken``: the referring columns of a row that match no kept row.

    Rows that break a reference are not kept themselves, so what refers to them
    breaks too: parents are settled before their children. NULL breaks nothing.
    A column's orphan values are found among its distinct values, so a value
    that many rows share is looked up once, and each table is stored with its
    findings before its children ask for them.
    """
    spark = next(iter(cat.values())).sparkSession
    references = {t: [(column, parent) for child, column, parent in schemas.FOREIGN_KEYS if child == t] for t in cat}
    settled: dict[str, DataFrame] = {}
    while waiting := [t for t in cat if t not in settled]:
        for table in waiting:
            if any(parent not in settled for _, parent in references[table]):
                continue
            rows, found = cat[table], []
            for column, parent in references[table]:
                kept = settled[parent].where(F.size("broken") == 0).select(F.col("id").alias("_kept"))
                values = cat[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
                # As in foreign_key_orphans, the count keeps the anti join above the aggregation.
                orphans = values.join(kept, (F.col("_value") == F.col("_kept")) & (F.col("_n") > 0), "left_anti")
                orphans = materialize(spark, orphans.select(F.col("_value").alias(f"_{column}"), "_n"), "orphans")
                hot = [r[0] for r in orphans.where(F.col("_n") > HOT_ROWS).select(f"_{column}").take(MOST_HOT)]
                rows = skew_join(rows, orphans.drop("_n"), column, f"_{column}", "left", hot)
                found.append(F.when(F.col(f"_{column}").isNotNull(), F.lit(column)))
            broken = F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")
            rows = rows.select(*cat[table].columns, broken.alias("broken"))
            settled[table] = materialize(spark, rows, "checked") if found else rows
    return settled


def cascade_delete(cat: dict[str, DataFrame], table: str, doomed: DataFrame) -> dict[str, DataFrame]:
    """The catalogue without the rows of ``table`` whose id is in ``doomed``
    (a one-column DataFrame of ids) and without every row that depends on
    them through the declared cascading foreign keys.

    Dependants are found with a semi join against the deleted ids and
    removed with an anti join, table by table in dependency order (for
    audio features: tracks, then the tracks' bridge rows). Rows that only
    reference missing parents (orphans) are not touched, so the deletion
    creates no new orphan.
    """
    out = dict(cat)
    pending = [(table, doomed.select(F.col(doomed.columns[0]).alias("_doomed")).distinct())]
    while pending:
        parent, ids = pending.pop(0)
        # Stored, since each dependent table asks for them.
        ids = materialize(ids.sparkSession, ids, "doomed")
        out[parent] = out[parent].join(ids, F.col("id") == F.col("_doomed"), "left_anti")
        for child, column, target in schemas.FOREIGN_KEYS:
            if target != parent:
                continue
            if child in schemas.PRIMARY_KEYS:
                child_ids = (
                    cat[child]
                    .join(ids, F.col(column) == F.col("_doomed"), "left_semi")
                    .select(F.col("id").alias("_doomed"))
                )
                pending.append((child, child_ids))
            else:
                out[child] = out[child].join(ids, F.col(column) == F.col("_doomed"), "left_anti")
    return out
