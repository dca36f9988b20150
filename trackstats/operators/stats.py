"""Feature scaling and Pearson correlation as single-pass aggregations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scaling_stats(train: DataFrame, features: Sequence[str]) -> list[tuple[str, float, float]]:
    """``(feature, mean, population standard deviation)`` over ``train``.

    One aggregation; only ``2 * len(features)`` numbers reach the driver.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    return [(f, row[f"m_{f}"], row[f"s_{f}"]) for f in features]


def z_score(c: Column, mean: float | None, std: float | None) -> Column:
    """``(x - mean) / std``, or 0 for a constant (or empty) feature."""
    if mean is None or std is None or std == 0.0:
        return F.when(c.isNotNull(), F.lit(0.0))
    return (c - F.lit(mean)) / F.lit(std)


def standardize(df: DataFrame, stats: Sequence[tuple[str, float, float]], prefix: str = "z_") -> DataFrame:
    """Append ``z_<feature>`` columns computed with the given statistics."""
    return df.select("*", *[z_score(F.col(f), m, s).alias(f"{prefix}{f}") for f, m, s in stats])


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols``, over rows complete in all of them.

    Rows with a NULL or NaN in any column are dropped first (listwise). Two
    passes over those rows: the first aggregation gives the count, column
    means and constant columns; the second sums the products of the centred
    columns for every pair (one small matrix per task, summed by Spark).
    Centring before multiplying keeps large-valued columns such as
    durations and follower counts free of cancellation. r is NULL when a
    column is constant (its minimum equals its maximum) or fewer than two
    rows remain; the diagonal is
    exactly 1 otherwise and values are clamped to [-1, 1]. Returns
    ``(feature_a, feature_b, r)``, ``len(cols) ** 2`` rows.
    """
    cols = list(cols)
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop()
    first = complete.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[(F.min(c) == F.max(c)).alias(f"k{i}") for i, c in enumerate(cols)],
    ).first()
    n, means = first["n"], [first[f"m{i}"] for i in range(len(cols))]
    constant = {i for i in range(len(cols)) if first[f"k{i}"]}
    sums = {} if n < 2 else _centred_products(complete, cols, means)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            rows.append((a, b, None if i in constant or j in constant else _pearson(sums, i, j)))
    spark = df.sparkSession
    return spark.createDataFrame(rows, "feature_a string, feature_b string, r double")


def _centred_products(df: DataFrame, cols: list[str], means: list[float]) -> dict:
    """``s{i}_{j}``: the sum over rows of ``(x_i - mean_i) * (x_j - mean_j)``, for i <= j.

    Each task forms its rows' centred cross-product matrix with one NumPy
    product per Arrow batch and emits its upper triangle as ``(pair, value)``
    rows; Spark sums them per pair. The means are data, not code, so the
    aggregation's generated code is the same for every call.
    """
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    upper = (np.array([i for i, _ in pairs]), np.array([j for _, j in pairs]))
    mu = np.asarray(means, dtype=float)

    def products(batches):
        total = np.zeros((len(cols), len(cols)))
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float) - mu
            total += x.T @ x
        yield pd.DataFrame({"pair": np.arange(len(pairs), dtype=np.int32), "value": total[upper]})

    partial = df.select(*cols).mapInPandas(products, "pair int, value double")
    sums = partial.groupBy("pair").agg(F.sum("value").alias("value")).collect()
    return {f"s{pairs[r['pair']][0]}_{pairs[r['pair']][1]}": r["value"] for r in sums}


def _pearson(sums: dict, i: int, j: int) -> float | None:
    a, b = min(i, j), max(i, j)
    saa, sbb = sums.get(f"s{a}_{a}"), sums.get(f"s{b}_{b}")
    if not saa or not sbb or saa <= 0.0 or sbb <= 0.0:
        return None
    if a == b:
        return 1.0
    r = sums[f"s{a}_{b}"] / math.sqrt(saa * sbb)
    return max(-1.0, min(1.0, r))


def correlation_square(pairs: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The long pairs as a square table: one row per feature, one column per feature.

    Rows follow ``cols``; the pivot lists the values, so Spark skips the
    pass that would discover them.
    """
    wide = pairs.groupBy(F.col("feature_a").alias("feature")).pivot("feature_b", list(cols)).agg(F.first("r"))
    return in_feature_order(wide.select("feature", *[F.col(c).cast("double") for c in cols]), cols)


def in_feature_order(square: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of a square table sorted by the position of their ``feature`` in ``cols``."""
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    return square.orderBy(order[F.col("feature")])
