"""Saving and loading fitted models by name.

Each name has one storage folder. A save writes the model's parameters,
scaling statistics and kind as a new committed version of that folder
(see :mod:`trackstats.sources.versions`), so saving again replaces the
model atomically and a reader never sees half of one. Loading a name that
was never saved raises ``ValueError``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from trackstats.operators.models import Model
from trackstats.sources.versions import commit_tables, current_version, read_version

_TABLE = "model"
_SCHEMA = (
    "kind string, features array<string>, iterations int, source string, "
    "scaling array<struct<feature:string,mean:double,std:double>>, "
    "pos int, label bigint, intercept double, coefficients array<double>, prior double, "
    "means array<double>, variances array<double>"
)


def save_model(spark: SparkSession, model: Model, root: str, name: str, source: str | None = None) -> str:
    """Store ``model`` under ``root/name``, replacing an earlier one; return the version folder.

    One small table holds one row per class (one row for the linear
    model), each carrying the model's kind, features, scaling statistics
    and ``source`` (the catalogue it was trained on).
    """
    n = max(len(model.labels), len(model.intercepts), 1)
    scaling = [(f, m, s) for f, m, s in model.scaling]

    def at(values, i):
        return values[i] if i < len(values) else None

    rows = [
        (
            model.kind, list(model.features), model.iterations, source, scaling, i,
            at(model.labels, i), at(model.intercepts, i), at(model.coefficients, i),
            at(model.priors, i), at(model.means, i), at(model.variances, i),
        )
        for i in range(n)
    ]
    table = spark.createDataFrame(rows, _SCHEMA).coalesce(1)
    return commit_tables(spark, f"{root}/{name}", {_TABLE: table})


def load_model(spark: SparkSession, root: str, name: str) -> Model:
    """The model last saved under ``root/name``; ``ValueError`` if there is none."""
    folder = current_version(spark, f"{root}/{name}")
    if folder is None:
        raise ValueError(f"no stored model named {name!r}")
    rows = sorted(read_version(spark, folder, [_TABLE])[_TABLE].collect(), key=lambda r: r["pos"])
    head = rows[0]
    model = Model(
        head["kind"],
        list(head["features"]),
        scaling=[(s["feature"], s["mean"], s["std"]) for s in head["scaling"] or []],
        iterations=head["iterations"] or 0,
        source=head["source"],
    )
    if head["label"] is not None:
        model.labels = [r["label"] for r in rows]
    if head["intercept"] is not None:
        model.intercepts = [r["intercept"] for r in rows]
        model.coefficients = [list(r["coefficients"]) for r in rows]
    if head["prior"] is not None:
        model.priors = [r["prior"] for r in rows]
        model.means = [list(r["means"]) for r in rows]
        model.variances = [list(r["variances"]) for r in rows]
    return model
