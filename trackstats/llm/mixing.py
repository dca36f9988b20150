"""Mixing sources to target weights by repeating documents.

Tokens are counted per source; weights turn them into a target for each
source, and target over size is the source's repetition rate. A document is
emitted ``floor(rate)`` times, plus once more if a hash of the document,
seeded, falls below the rate's fraction. The hash makes reruns and retried
tasks agree, and needs no shuffle of documents: only the per-source table,
one row a source, is joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstats.llm.text import spare_name, word_count
from trackstats.sources.workspace import materialize


def source_targets(sizes: DataFrame, weights: DataFrame | None = None, max_repeats: float = 3.0) -> DataFrame:
    """Targets for sources of given ``source_size``: columns source, source_size, target.

    ``sizes`` has one row a source. The total size is shared by weight; a
    source gets at most ``max_repeats`` times its own size, and what it leaves
    is shared among the others by weight until none is above. ``weights``
    (source, weight) defaults to 1, 2, 3, 1, ... by the source's code points,
    null last; sources without a weight get 0. Sorted by how soon they fill
    up, the full sources come first, so running sums find them in one pass.
    """
    if weights is None:
        turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        sizes = sizes.withColumn("weight", ((turn - 1) % 3 + 1).cast("double"))
    else:
        own = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
        sizes = sizes.join(own, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").na.fill(0.0, ["weight"])
    full = F.col("source_size") * F.lit(float(max_repeats))
    by_fill = Window.orderBy(
        F.when(F.col("weight") > 0, full / F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last()
    )
    everywhere = Window.partitionBy()
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(0, Window.unboundedFollowing)
    ranked = sizes.withColumns(
        {
            "left": F.sum("source_size").over(everywhere) - F.coalesce(F.sum(full).over(before), F.lit(0.0)),
            "open": F.sum("weight").over(after),
        }
    ).withColumn("filled", (F.col("weight") > 0) & (full * F.col("open") <= F.col("weight") * F.col("left")))
    rest = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(F.when(F.col("filled"), full)).over(everywhere), F.lit(0.0))
    shares = F.sum(F.when(~F.col("filled"), F.col("weight"))).over(everywhere)
    target = F.when(F.col("filled"), full).when(F.col("weight") > 0, F.least(full, F.col("weight") * rest / shares)).otherwise(0.0)
    return ranked.select("source", "source_size", target.cast("double").alias("target"))


def with_copies(
    docs: DataFrame,
    size: Column | None = None,
    weights: DataFrame | None = None,
    max_repeats: float = 3.0,
    seed: int = 17,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """``docs`` with size, source_size, target and ``copies``, how often the mix takes each document.

    ``size`` defaults to the words of the column ``text``. Rows that agree in
    ``key`` and size get the same number of copies. A null source is a source
    of its own. An empty table gives an empty result. Columns of the added
    names are replaced.
    """
    docs = docs.withColumn("size", word_count(F.col("text")) if size is None else size)
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum("size").alias("source_size"))
    # Written, so that its size is known when Spark chooses how to join it.
    targets = materialize(docs.sparkSession, source_targets(sizes, weights, max_repeats), "source_targets")
    of = spare_name(docs, "mixed_source")
    joined = docs.drop("source_size", "target").join(
        targets.withColumnRenamed("source", of), F.col(source).eqNullSafe(F.col(of)), "left"
    )
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col("size")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    copies = F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long")
    return joined.withColumn("copies", copies.cast("long")).drop(of)


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as :func:`with_copies` says, with its own columns."""
    columns, turn = docs.columns, spare_name(docs, "turn")
    added = {"size", "source_size", "target", "copies"} & {c.lower() for c in columns}
    if added:  # keep the caller's columns of these names
        docs = docs.withColumnsRenamed({c: f"own_{c}" for c in columns if c.lower() in added})
    kept = docs.columns
    taken = with_copies(docs, **options).where(F.col("copies") > 0)
    repeated = taken.withColumn(turn, F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[F.col(k).alias(c) for k, c in zip(kept, columns, strict=True)])
