"""Comparing the popularity models over folds that never split a track."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.functions.expressions import seeded_hash
from trackstats.operators import models, validation
from trackstats.plans.training import FEATURES, SEED, TARGET, predicted, training_extract
from trackstats.sources.workspace import materialize

FOLDS = 5
CONSTANT = "constant"


def cross_validate_models(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and mean squared error of each model on each fold, trained on the other four.

    A track's rows share a fold, chosen by a hash of its id, so no model is
    tested on a track that it has seen. ``constant`` always guesses the most
    frequent popularity. A fold without rows has NULL figures.
    """
    extract = training_extract(spark, root).withColumn("fold", (seeded_hash(SEED, "id") % FOLDS).cast("int"))
    rows = materialize(spark, extract, "folds")
    fitted = validation.fit_folds(rows, FEATURES, TARGET, "fold")
    return reduce(DataFrame.unionByName, [_figures(rows.where(F.col("fold") == k), k, fitted.get(k)) for k in range(FOLDS)])


def _figures(test: DataFrame, fold: int, fitted: dict[str, models.Model] | None) -> DataFrame:
    """One row per model for the fold's test rows."""
    scored = test.select(*FEATURES, TARGET)
    for name in models.KINDS:
        if fitted is None:
            scored = scored.withColumn(name, F.lit(None).cast("bigint"))
        else:
            scored = predicted(scored, fitted[name]).withColumnRenamed("prediction", name)
    guess = None if fitted is None else validation.most_frequent(fitted[models.GAUSSIAN_NB])
    scored = scored.withColumn(CONSTANT, F.lit(guess).cast("bigint"))
    figures = [
        F.struct(
            F.lit(name).alias("model"),
            F.count(F.lit(1)).alias("n_test"),
            F.avg((F.col(name) == F.col(TARGET)).cast("double")).alias("accuracy"),
            F.avg(((F.col(name) - F.col(TARGET)) ** 2).cast("double")).alias("mse"),
        )
        for name in (*models.KINDS, CONSTANT)
    ]
    rows = scored.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))
    return rows.select("model", F.lit(fold).alias("fold"), "n_test", "accuracy", "mse")
