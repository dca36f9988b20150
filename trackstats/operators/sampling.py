"""Repeatable sampling and splitting by a seeded hash of a row key.

Every row gets ``h``, the 60-bit :func:`~trackstats.functions.expressions.seeded_hash`
of the seed and its key. Decisions depend on ``h`` alone, so results do not
change with partitioning, row order or the number of tasks, and any SQL
engine with ``md5`` can reproduce them.

Taking the ``k`` rows with the smallest ``h`` does not need a global sort:
rows are counted per hash bucket (the top bits of ``h``), the bucket where
the running count crosses ``k`` is found from those few counts (and split
by further bits while it is too large for one task), rows below it are
taken whole and only that one bucket is ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstats.functions.expressions import HASH_RANGE, seeded_hash

HASH_BITS = 60


def with_hash(df: DataFrame, seed: int, keys: Sequence[Column | str], name: str = "_h") -> DataFrame:
    return df.withColumn(name, seeded_hash(seed, *keys))


def sample_fraction(df: DataFrame, fraction: float, seed: int, keys: Sequence[Column | str]) -> DataFrame:
    """Rows whose hash falls below ``fraction`` of the hash range (Bernoulli, no replacement)."""
    threshold = int(fraction * HASH_RANGE)
    return df.where(seeded_hash(seed, *keys) < F.lit(threshold))


def split_index(weights: Sequence[float], seed: int, keys: Sequence[Column | str]) -> Column:
    """Index of the weighted part each row falls in: the first part whose
    cumulative normalised weight exceeds ``u = h / 16**15``."""
    total = float(sum(weights))
    u = seeded_hash(seed, *keys).cast("double") / F.lit(float(HASH_RANGE))
    bounds, running = [], 0.0
    for w in weights[:-1]:
        running += w / total
        bounds.append(running)
    expr = None
    for i, bound in enumerate(bounds):
        expr = F.when(u < F.lit(bound), F.lit(i)) if expr is None else expr.when(u < F.lit(bound), F.lit(i))
    last = F.lit(len(weights) - 1)
    return last if expr is None else expr.otherwise(last)


def random_split(df: DataFrame, weights: Sequence[float], seed: int, keys: Sequence[Column | str]) -> list[DataFrame]:
    """Disjoint, exhaustive weighted parts of ``df``."""
    idx = split_index(weights, seed, keys)
    return [df.where(idx == F.lit(i)) for i in range(len(weights))]


def mark_smallest(
    df: DataFrame,
    h: str,
    tiebreak: Sequence[str],
    k: int,
    name: str = "_first",
    bits: int = 12,
    max_ranked: int = 1_000_000,
) -> DataFrame:
    """``df`` with a boolean column ``name``: whether the row is among the
    ``k`` smallest by ``(h, *tiebreak)``.

    Rows are counted per bucket of the top ``bits`` bits of ``h`` and the
    bucket where the running count reaches ``k`` is found from those
    counts. While that bucket holds more than ``max_ranked`` rows it is
    split again by the next ``bits`` bits (one more counting pass over the
    rows of that bucket only). Rows of lower buckets are taken, higher ones
    not, and only the final straddling bucket is ranked by a window, so no
    task sorts more than about ``max_ranked`` rows and only ``2 ** bits``
    counts per level reach the driver. ``h`` values are spread uniformly
    (a hash of distinct keys), which keeps buckets even.
    """
    prefix_bits, prefix, need = 0, 0, k
    in_prefix = F.lit(True)
    while True:
        level = min(bits, HASH_BITS - prefix_bits)
        shift = HASH_BITS - prefix_bits - level
        sub = F.shiftright(F.col(h), shift) - F.lit(prefix << level)
        counts = sorted(
            (r[0], r[1]) for r in df.where(in_prefix).groupBy(sub.alias("b")).count().collect()
        )
        below, cut, size = 0, None, 0
        for b, n in counts:
            if below + n >= need:
                cut, size = b, n
                break
            below += n
        if cut is None:
            # Fewer rows than asked for under this prefix: every row is among them.
            return df.withColumn(name, F.lit(True) if prefix_bits == 0 else in_prefix | _below(h, prefix, prefix_bits))
        need -= below
        prefix, prefix_bits = (prefix << level) | cut, prefix_bits + level
        in_prefix = F.shiftright(F.col(h), HASH_BITS - prefix_bits) == F.lit(prefix)
        if size <= max_ranked or prefix_bits >= HASH_BITS:
            break
    order = Window.partitionBy(F.shiftright(F.col(h), HASH_BITS - prefix_bits)).orderBy(
        F.col(h), *[F.col(c) for c in tiebreak]
    )
    plain = df.where(~in_prefix).withColumn(name, _below(h, prefix, prefix_bits))
    ranked = df.where(in_prefix).withColumn(name, F.row_number().over(order) <= F.lit(need))
    return plain.unionByName(ranked)


def _below(h: str, prefix: int, prefix_bits: int) -> Column:
    """Whether ``h`` lies in a bucket before ``prefix`` at ``prefix_bits`` bits."""
    return F.shiftright(F.col(h), HASH_BITS - prefix_bits) < F.lit(prefix)


def sample_n(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``n`` rows (all if fewer): those with the smallest ``(h, key)``."""
    hashed = with_hash(df, seed, [key])
    return mark_smallest(hashed, "_h", [key], n).where("_first").drop("_h", "_first")
