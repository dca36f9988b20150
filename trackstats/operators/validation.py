"""Cross-validation in which all folds are fitted together.

A fold's training rows are all rows but its own, so whatever a fit needs of
them can be put together from the other folds' sums. One aggregation gives the
moments of each fold and label, another the products for least squares, and
the logistic fits of all folds share their passes over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.operators import models


class Moments:
    """Count, means and population variances of features over some rows, which add up."""

    def __init__(self, n: int, mean: np.ndarray, var: np.ndarray, least: np.ndarray, most: np.ndarray):
        self.n, self.mean, self.var, self.least, self.most = n, mean, var, least, most

    @classmethod
    def total(cls, parts: Sequence[Moments]) -> Moments:
        counts = np.array([p.n for p in parts], dtype=float)[:, None]
        means = np.array([p.mean for p in parts])
        mean = (counts * means).sum(axis=0) / counts.sum()
        var = (counts * (np.array([p.var for p in parts]) + (means - mean) ** 2)).sum(axis=0) / counts.sum()
        least, most = np.min([p.least for p in parts], axis=0), np.max([p.most for p in parts], axis=0)
        # The same value everywhere has no spread, whatever rounding says.
        return cls(int(counts.sum()), mean, np.where(least == most, 0.0, var), least, most)


def _moments(rows: DataFrame, features: Sequence[str], target: str, fold: str) -> dict[tuple[int, int], Moments]:
    measures = {"mean": F.avg, "var": F.var_pop, "least": F.min, "most": F.max}
    aggs = [F.array(*[measure(f).cast("double") for f in features]).alias(name) for name, measure in measures.items()]
    found = rows.groupBy(fold, target).agg(F.count(F.lit(1)).alias("n"), *aggs).collect()
    return {(r[fold], r[target]): Moments(r["n"], *[np.array(r[name]) for name in measures]) for r in found}


def _naive_bayes(features: Sequence[str], by_label: dict[int, Moments], whole: Moments, smoothing: float = 1e-9) -> models.Model:
    """What :func:`trackstats.operators.models.fit_gaussian_nb` finds on scaled rows, from their moments before."""
    std = np.sqrt(whole.var)
    scale = np.where(std > 0, std, np.inf)
    labels = sorted(by_label)
    eps = smoothing * float((std > 0).any())
    return models.Model(
        models.GAUSSIAN_NB,
        list(features),
        labels=labels,
        priors=[by_label[v].n / whole.n for v in labels],
        means=[((by_label[v].mean - whole.mean) / scale).tolist() for v in labels],
        variances=[(by_label[v].var / scale**2 + eps).tolist() for v in labels],
    )


def fit_folds(rows: DataFrame, features: Sequence[str], target: str, fold: str) -> dict[int, dict[str, models.Model]]:
    """For each fold with other rows than its own, the three models fitted on those, by name.

    Each model is what its own fit would give on the other folds' rows, scaled
    with their statistics, which it carries in ``scaling``. ``rows`` should be
    stored, since every pass of the logistic fit reads them.
    """
    moments = _moments(rows, features, target, fold)
    if not moments:
        return {}
    everything = Moments.total(list(moments.values()))
    std = np.sqrt(everything.var)
    # Least squares adds up products of features near 0, so that they keep their digits.
    near = [(F.col(f).cast("double") - F.lit(float(m))) / F.lit(float(s) or 1.0) for f, m, s in zip(features, everything.mean, std, strict=True)]
    p = len(features) + 1
    found = rows.groupBy(fold).agg(*models.normal_sums(near, F.col(target).cast("double"))).collect()
    products = {r[fold]: models.normal_equations(r, p) for r in found}

    fitted, sets = {}, {}
    for own in sorted(products):
        others = {key: m for key, m in moments.items() if key[0] != own}
        if not others:
            continue
        labels = sorted({label for _, label in others})
        by_label = {v: Moments.total([m for (_, label), m in others.items() if label == v]) for v in labels}
        whole = Moments.total(list(others.values()))
        spread = np.sqrt(whole.var)
        scaling = [(f, float(m), float(s)) for f, m, s in zip(features, whole.mean, spread, strict=True)]
        sets[own] = models.TrainingSet({v: by_label[v].n for v in labels}, whole.mean, spread, without=own)
        # From the common scale to that of these rows.
        change = np.zeros((p, p))
        change[0, 0] = 1.0
        for j, (mean, s) in enumerate(zip(whole.mean, spread, strict=True)):
            if s > 0:
                change[0, j + 1] = (everything.mean[j] - mean) / s
                change[j + 1, j + 1] = (std[j] or 1.0) / s
        xtx = sum(products[f][0] for f in products if f != own)
        xty = sum(products[f][1] for f in products if f != own)
        fitted[own] = {
            models.GAUSSIAN_NB: _naive_bayes(features, by_label, whole),
            models.LINEAR: models.linear_model(features, change.T @ xtx @ change, change.T @ xty),
        }
        for m in fitted[own].values():
            m.scaling = scaling
    logistic = models.fit_logistic_sets(rows, features, target, list(sets.values()), fold)
    for own, m in zip(sets, logistic, strict=True):
        m.scaling = fitted[own][models.LINEAR].scaling
        fitted[own][models.LOGISTIC] = m
    return fitted


def most_frequent(m: models.Model) -> int:
    """The label with the largest prior, the lowest on ties."""
    return m.labels[int(np.argmax(m.priors))]
