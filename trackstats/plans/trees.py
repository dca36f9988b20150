"""A popularity model that also learns thresholds and combined effects.

A straight line through the six features explains most of popularity. Decision
trees are fitted on what it leaves over, so they needn't imitate the line in steps.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.functions.expressions import round_clip
from trackstats.plans.training import FEATURES, KEY, SEED, TARGET, holdout_split, models_root, reports
from trackstats.sources.versions import commit_tables, current_version, read_version
from trackstats.sources.workspace import fresh_path, materialize

NAME = "line_and_trees"
TREES, DEPTH = 60, 6


def with_vector(rows: DataFrame) -> DataFrame:
    """``rows`` with the six features as one vector."""
    return rows.withColumn("_features", array_to_vector(F.array(*[F.col(f).cast("double") for f in FEATURES])))


def fit_trees(train: DataFrame) -> PipelineModel:
    """A line fitted on the rows, and trees fitted on what it leaves over."""
    rows = with_vector(train)
    line = LinearRegression(featuresCol="_features", labelCol=TARGET, predictionCol="_line").fit(rows)
    forest = RandomForestRegressor(
        featuresCol="_features", labelCol="_rest", predictionCol="_more", numTrees=TREES, maxDepth=DEPTH, maxBins=64,
        minInstancesPerNode=20, featureSubsetStrategy="0.5", seed=SEED,
    )
    return PipelineModel([line, forest.fit(line.transform(rows).withColumn("_rest", F.col(TARGET) - F.col("_line")))])


def save_trees(spark: SparkSession, model: PipelineModel, name: str = NAME) -> None:
    """Store the model under its name; an earlier one is in use until this one is complete."""
    folder = fresh_path(spark, "trees")
    model.save(folder)
    commit_tables(spark, f"{models_root(spark)}/{name}", {"location": spark.createDataFrame([(folder,)], "folder string")})


def load_trees(spark: SparkSession, name: str = NAME) -> PipelineModel:
    """The model last saved under the name; ``ValueError`` if there is none."""
    version = current_version(spark, f"{models_root(spark)}/{name}")
    if version is None:
        raise ValueError(f"no stored model named {name!r}")
    return PipelineModel.load(read_version(spark, version, ["location"])["location"].first()["folder"])


def predicted_by_trees(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``rows`` with ``prediction``, a whole number from 0 to 100."""
    scored = model.transform(with_vector(rows))
    return scored.select(*rows.columns, round_clip(F.col("_line") + F.col("_more")).alias("prediction"))


def nonlinear_popularity_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted popularity of the held-out rows, by a line and trees fitted on all train rows.

    The model is stored as ``line_and_trees``, and a report of the same name
    holds its metrics and confusion matrix. Without train rows there is nothing
    to store, and every prediction is 50.
    """
    parts = materialize(spark, holdout_split(spark, root), "tree_rows")
    train, test = (parts.where(F.col("part") == part) for part in ("train", "test"))
    if train.isEmpty():
        return test.select(*KEY, TARGET, F.lit(50).cast("bigint").alias("prediction"))
    save_trees(spark, fit_trees(train))
    scored = materialize(spark, predicted_by_trees(test, load_trees(spark)), "tree_predictions")
    reports(spark, scored.select(F.lit(NAME).alias("model"), F.col(TARGET).alias("label"), "prediction"), [NAME])
    return scored.select(*KEY, TARGET, "prediction")
