"""Relational building blocks that Spark lacks as a single call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackstats.sources.workspace import materialize


def ordered_positions(
    spark: SparkSession, df: DataFrame, order: Sequence[Column], name: str = "pos", partitions: int | None = None
) -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order``.

    A single window over all rows would pull the table into one task.
    Instead the rows are range-partitioned on the order keys and stored
    once (range bounds come from a sample, so they must be fixed before
    rows are counted); each range is counted, the counts' running totals
    give each range its offset, and rows are numbered inside their range.
    Only one count per range reaches the driver. Unless given, the number
    of ranges follows the input's partition count (which grows with the
    data) and is at least the session's shuffle partitions.
    """
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
    # Rows with equal keys are interchangeable; a positional tiebreak lets a
    # large group of them (copies of one row, say) spread over several
    # ranges instead of landing in one task. It is stored with the rows,
    # so recounting or renumbering sees the same order.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    full_order = [*order, F.col("_tie")]
    ranged = tied.repartitionByRange(n, *full_order).withColumn("_range", F.spark_partition_id())
    stored = materialize(spark, ranged, "ordered_positions")
    counts = sorted((r["_range"], r["count"]) for r in stored.groupBy("_range").count().collect())
    offsets, running = [], 0
    for part, count in counts:
        offsets.append((part, running))
        running += count
    offset_table = spark.createDataFrame(offsets or [(0, 0)], "_range int, _offset long")
    within = Window.partitionBy("_range").orderBy(*full_order)
    numbered = stored.join(F.broadcast(offset_table), "_range").withColumn(
        name, F.col("_offset") + F.row_number().over(within)
    )
    return numbered.drop("_range", "_offset", "_tie")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``, optionally numbered 1..k in ``name``.

    ``orderBy().limit()`` keeps ``k`` rows per task and merges them, so only
    ``k`` rows per task move; numbering runs over those ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    if name is None:
        return head
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
