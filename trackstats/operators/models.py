"""Popularity models: L2 one-vs-rest logistic regression, Gaussian naive
Bayes and ordinary least squares, fitted and applied on Spark.

Fitting reduces the training rows to a few sufficient statistics per class
(counts, means, variances, or gradient and Hessian sums), which are
combined map-side and are the only thing that reaches the driver; their
size depends on the number of classes and features, never on the rows.
The linear model scores with built-in column expressions; the two
many-class models score with one vectorised matrix product per Arrow
batch, because a hundred class scores overflow generated code.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstats.functions.expressions import round_clip

LOGISTIC, GAUSSIAN_NB, LINEAR = KINDS = ("logistic_regression", "gaussian_naive_bayes", "linear_regression")


@dataclass
class Model:
    """A fitted model: its kind, parameters and the scaling it expects.

    ``labels`` are the classes in ascending order (empty for the linear
    model); ``intercepts`` and ``coefficients`` hold one entry per class for
    logistic regression and a single entry for the linear model; naive
    Bayes keeps ``priors``, ``means`` and ``variances`` per class.
    ``scaling`` is ``(feature, mean, std)`` per raw feature, in order;
    ``source`` names the data the model was trained on.
    """

    kind: str
    features: list[str]
    labels: list[int] = field(default_factory=list)
    intercepts: list[float] = field(default_factory=list)
    coefficients: list[list[float]] = field(default_factory=list)
    priors: list[float] = field(default_factory=list)
    means: list[list[float]] = field(default_factory=list)
    variances: list[list[float]] = field(default_factory=list)
    scaling: list[tuple[str, float, float]] = field(default_factory=list)
    iterations: int = 0
    source: str | None = None


# ------------------------------------------------------------- linear


def normal_sums(xs: Sequence[Column], y: Column) -> list[Column]:
    """Sums of all products among ``xs``, led by a constant 1, and with ``y``."""
    xs = [F.lit(1.0), *xs]
    products = [F.sum(xs[i] * xs[j]).alias(f"xx{i}_{j}") for i in range(len(xs)) for j in range(i, len(xs))]
    return products + [F.sum(x * y).alias(f"xy{i}") for i, x in enumerate(xs)]


def normal_equations(row, p: int) -> tuple[np.ndarray, np.ndarray]:
    """``X'X`` and ``X'y`` of ``p`` columns from a row of :func:`normal_sums`."""
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx{i}_{j}"] or 0.0
    return xtx, np.array([row[f"xy{i}"] or 0.0 for i in range(p)])


def linear_model(features: Sequence[str], xtx: np.ndarray, xty: np.ndarray) -> Model:
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    return Model(LINEAR, list(features), intercepts=[float(beta[0])], coefficients=[[float(b) for b in beta[1:]]])


def fit_linear(train: DataFrame, features: Sequence[str], target: str) -> Model:
    """Least squares with intercept from the normal equations.

    One aggregation gathers ``X'X`` and ``X'y`` (with a leading column of
    ones); the 7 x 7 system is solved on the driver.
    """
    sums = normal_sums([F.col(f).cast("double") for f in features], F.col(target).cast("double"))
    return linear_model(features, *normal_equations(train.agg(*sums).first(), len(features) + 1))


# -------------------------------------------------------- naive Bayes


def fit_gaussian_nb(train: DataFrame, features: Sequence[str], target: str, smoothing: float = 1e-9) -> Model:
    """Class priors, per-class feature means and population variances.

    Variances are smoothed by ``smoothing`` times the largest population
    variance of a single feature over all rows, so a one-row class gets
    exactly that epsilon.
    """
    overall = train.agg(*[F.var_pop(f).alias(f) for f in features]).first()
    eps = smoothing * max([overall[f] or 0.0 for f in features] + [0.0])
    per_class = (
        train.groupBy(F.col(target).alias("label"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.avg(f).alias(f"m_{f}") for f in features],
            *[F.var_pop(f).alias(f"v_{f}") for f in features],
        )
        .collect()
    )
    per_class.sort(key=lambda r: r["label"])
    total = float(sum(r["n"] for r in per_class))
    return Model(
        GAUSSIAN_NB,
        list(features),
        labels=[int(r["label"]) for r in per_class],
        priors=[r["n"] / total for r in per_class],
        means=[[float(r[f"m_{f}"]) for f in features] for r in per_class],
        variances=[[float(r[f"v_{f}"]) + eps for f in features] for r in per_class],
    )


# ------------------------------------------------------------ logistic

ROWS_AT_ONCE = 512


@dataclass
class TrainingSet:
    """Which rows a fit uses, and how it scales them.

    All rows but those whose fold is ``without`` (all if None), each feature as
    ``(x - mean) / std``, or 0 where ``std`` is 0. ``counts`` holds the labels
    among these rows and their numbers.
    """

    counts: dict[int, int]
    means: np.ndarray
    stds: np.ndarray
    without: int | None = None

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.where(self.stds > 0, (x - self.means) / np.where(self.stds > 0, self.stds, 1.0), 0.0)


def _partials(features: Sequence[str], target: str, fold: str | None, problems: list[tuple[TrainingSet, np.ndarray, np.ndarray, np.ndarray]]):
    """Per-partition loss, gradient and Hessian sums of the classes in ``problems``.

    Each problem is a training set with places, labels and weights of its
    classes. For rows ``x`` (by features, led by 1) with scores ``z = x . w``
    and ``own``, the sum of the class's rows, the loss is
    ``sum log(1 + exp(z)) - own . w``, the gradient ``sum s x - own`` and the
    Hessian ``sum s (1 - s) x x'`` with ``s = sigmoid(z)``. The Hessian's upper
    triangle for all classes is one product of the per-class weights with
    the pairwise feature products. Few rows are taken at a time, whose scores
    for all classes stay in the processor's cache.
    """
    p = len(features) + 1
    pairs = [(a, b) for a in range(p) for b in range(a, p)]
    left = np.array([a for a, _ in pairs])
    right = np.array([b for _, b in pairs])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros((len(at), 1 + p + len(pairs))) for _, at, _, _ in problems]
        for pdf in batches:
            raw, target_of = pdf[list(features)].to_numpy(dtype=float), pdf[target].to_numpy(dtype=float)
            for (part, _, labels, weights), total in zip(problems, sums, strict=True):
                used = slice(None) if part.without is None else (pdf[fold] != part.without).to_numpy()
                scaled, target_used = part.scaled(raw[used]), target_of[used]
                for a in range(0, len(scaled), ROWS_AT_ONCE):
                    rows = scaled[a : a + ROWS_AT_ONCE]
                    x = np.column_stack([np.ones(len(rows)), rows])
                    own = (labels[:, None] == target_used[a : a + ROWS_AT_ONCE]).astype(float) @ x
                    z = weights @ x.T
                    e = np.exp(-np.abs(z))
                    s = np.where(z >= 0, 1.0, e) / (1.0 + e)
                    total[:, 0] += (np.log1p(e) + np.maximum(z, 0.0)).sum(axis=1) - (own * weights).sum(axis=1)
                    total[:, 1 : p + 1] += s @ x - own
                    total[:, p + 1 :] += (s * (1.0 - s)) @ (x[:, left] * x[:, right])
        names = ["loss", *[f"g{j}" for j in range(p)], *[f"h{a}_{b}" for a, b in pairs]]
        places = np.concatenate([at for _, at, _, _ in problems]).astype(np.int32)
        yield pd.DataFrame({"k": places, **dict(zip(names, np.concatenate(sums).T, strict=True))})

    return run


def fit_logistic_sets(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    sets: Sequence[TrainingSet],
    fold: str | None = None,
    c: float = 1.0,
    max_iter: int = 50,
    tol: float = 1e-10,
) -> list[Model]:
    """:func:`fit_logistic` for several training sets among ``rows``, all in the same passes.

    Newton's method runs for all labels of all sets at once: each pass over the
    rows (``mapInPandas``) emits per-partition loss, gradient and Hessian sums,
    Spark adds them up, and the driver solves one small system per label. A
    step that raises a label's objective is halved before the next pass. A
    label that has converged takes no part in later passes; labels that have
    not after ``max_iter`` passes are an error.
    """
    p = len(features) + 1
    hcols = [f"h{a}_{b}" for a in range(p) for b in range(a, p)]
    sums = ["loss", *[f"g{j}" for j in range(p)], *hcols]
    schema = "k int, " + ", ".join(f"{name} double" for name in sums)
    labels = [np.array(sorted(part.counts), dtype=float) for part in sets]
    borders = np.cumsum([0, *map(len, labels)])
    k = int(borders[-1])

    def evaluate(w: np.ndarray, still_open: np.ndarray):
        problems = []
        for part, own, start in zip(sets, labels, borders[:-1], strict=True):
            at = np.flatnonzero(still_open[start : start + len(own)])
            if len(at):
                problems.append((part, at + start, own[at], w[at + start]))
        found = rows.mapInPandas(_partials(features, target, fold, problems), schema)
        obj, grad, hess = np.zeros(k), np.zeros((k, p)), np.zeros((k, p, p))
        for r in found.groupBy("k").agg(*[F.sum(x).alias(x) for x in sums]).collect():
            i = r["k"]
            obj[i] = 0.5 * (w[i] @ w[i]) + c * r["loss"]
            grad[i] = w[i] + c * np.array([r[f"g{j}"] for j in range(p)])
            upper = np.zeros((p, p))
            upper[np.triu_indices(p)] = [r[h] for h in hcols]
            hess[i] = np.eye(p) + c * (upper + np.triu(upper, 1).T)
        return obj, grad, hess

    # Start each class at its log-odds with zero slopes: a rare class's
    # intercept sits far below zero, where Newton steps from the origin
    # creep about one unit per pass.
    w = np.zeros((k, p))
    for part, own, start in zip(sets, labels, borders[:-1], strict=True):
        n = np.array([part.counts[int(label)] for label in own], dtype=float)
        w[start : start + len(own), 0] = np.clip(np.log(np.maximum(n, 0.5) / np.maximum(n.sum() - n, 0.5)), -30.0, 30.0)
    base_w, base_obj = w.copy(), np.full(k, np.inf)
    direction, step = np.zeros((k, p)), np.ones(k)
    still_open = np.ones(k, dtype=bool)
    it = 0
    while still_open.any() and it < max_iter:
        it += 1
        obj, grad, hess = evaluate(w, still_open)
        for i in np.flatnonzero(still_open):
            if obj[i] > base_obj[i] + 1e-12 * max(1.0, abs(base_obj[i])) and step[i] > 1e-8:
                step[i] *= 0.5
                w[i] = base_w[i] + step[i] * direction[i]
                continue
            base_w[i], base_obj[i] = w[i].copy(), obj[i]
            direction[i] = -np.linalg.solve(hess[i], grad[i])
            step[i] = 1.0
            w[i] = base_w[i] + direction[i]
            still_open[i] = np.max(np.abs(direction[i])) > tol * max(1.0, np.max(np.abs(base_w[i])))
    if still_open.any():
        raise RuntimeError(f"{int(still_open.sum())} of {k} classes did not converge in {max_iter} passes")
    return [
        Model(
            LOGISTIC,
            list(features),
            labels=[int(v) for v in own],
            intercepts=[float(v) for v in w[start : start + len(own), 0]],
            coefficients=[[float(v) for v in row[1:]] for row in w[start : start + len(own)]],
            iterations=it,
        )
        for own, start in zip(labels, borders[:-1], strict=True)
    ]


def fit_logistic(train: DataFrame, features: Sequence[str], target: str, **options) -> Model:
    """One-vs-rest L2 logistic regression, one binary model per label.

    For each label it minimises ``0.5 * |w|^2 + c * sum(log(1 + exp(-t * w.x)))``
    with ``x`` led by a constant 1, so the intercept is penalised like the
    other weights. ``train`` should be stored (see
    :func:`trackstats.sources.workspace.materialize`) since it is read once
    per pass. For ``options`` see :func:`fit_logistic_sets`.
    """
    # Every pass reads these rows; keep them in executor memory (spilling to disk) for the length of the fit.
    rows = train.select(*features, target).where(F.col(target).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {int(r[0]): r[1] for r in rows.groupBy(target).count().collect()}
        everything = TrainingSet(counts, np.zeros(len(features)), np.ones(len(features)))
        return fit_logistic_sets(rows, features, target, [everything], **options)[0]
    finally:
        rows.unpersist()


# ------------------------------------------------------------ scoring


def _dot(weights: Sequence[float], cols: Sequence[Column]) -> Column:
    out = None
    for wt, col in zip(weights, cols):
        term = col * F.lit(float(wt))
        out = term if out is None else out + term
    return out


def _argmax_udf(weights: np.ndarray, bias: np.ndarray, labels: Sequence[int], quadratic: bool):
    """A vectorised scorer: the label with the largest ``bias + weights . f(x)``.

    ``f(x)`` is ``x``, or ``[x, x*x]`` with ``quadratic``. With about a
    hundred classes the scores do not fit in generated Java code (one
    method may not exceed 64 KB, and Spark then falls back to interpreting
    the whole stage), so scoring runs on Arrow batches as one matrix
    product per batch. The lowest label wins ties; a row with a missing
    feature gets NULL.
    """
    w, b = np.asarray(weights, dtype=float), np.asarray(bias, dtype=float)
    lab = np.asarray(labels, dtype=np.int64)

    @F.pandas_udf("bigint")
    def best(frame: pd.DataFrame) -> pd.Series:
        x = frame.to_numpy(dtype=float)
        feats = np.hstack([x * x, x]) if quadratic else x
        missing = np.isnan(feats).any(axis=1)
        scores = np.nan_to_num(feats) @ w.T + b
        out = pd.Series(lab[scores.argmax(axis=1)], dtype="Int64")
        out[missing] = pd.NA
        return out

    return best


def prediction(model: Model, cols: Sequence[Column]) -> Column:
    """The model's integer prediction from scaled feature columns, in order."""
    if model.kind == LINEAR:
        return round_clip(F.lit(model.intercepts[0]) + _dot(model.coefficients[0], cols))
    features = F.struct(*[c.cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
    if model.kind == LOGISTIC:
        scorer = _argmax_udf(np.array(model.coefficients), np.array(model.intercepts), model.labels, False)
        return scorer(features)
    if model.kind == GAUSSIAN_NB:
        # log prior - 0.5 * sum(log(2 pi v) + (x - m)^2 / v), expanded into a
        # linear form over [x^2, x]: sum(-0.5/v * x^2 + m/v * x) + const.
        mean, var = np.array(model.means), np.array(model.variances)
        weights = np.hstack([-0.5 / var, mean / var])
        bias = np.log(np.array(model.priors)) - 0.5 * (np.log(2.0 * np.pi * var) + mean * mean / var).sum(axis=1)
        return _argmax_udf(weights, bias, model.labels, True)(features)
    raise ValueError(f"unknown model kind {model.kind!r}")
