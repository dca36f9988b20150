"""Accuracy, mean squared error and confusion matrices on label values.

Everything is derived from the confusion cells ``(label, prediction, n)``,
one aggregation over the scored rows whose output has at most one row per
label pair; the metrics are then sums over those cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.sources.files import write_csv
from trackstats.sources.workspace import materialize, output_path


def confusion_cells(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(label, prediction, n)`` for every pair that occurs; rows with either NULL are dropped."""
    return (
        df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
        .groupBy(F.col(label).cast("bigint").alias("label"), F.col(prediction).cast("bigint").alias("prediction"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def metrics_from_cells(cells: DataFrame) -> DataFrame:
    """One row ``n, accuracy, mse`` from confusion cells; NULL metrics when empty."""
    n = F.sum("n")
    hits = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0)))
    diff = F.col("prediction").cast("double") - F.col("label").cast("double")
    sq = F.sum(F.col("n") * diff * diff)
    total = F.coalesce(n, F.lit(0)).cast("bigint")
    return cells.agg(
        total.alias("n"),
        F.try_divide(hits.cast("double"), n.cast("double")).alias("accuracy"),
        F.try_divide(sq, n.cast("double")).alias("mse"),
    )


def dense_matrix(cells: DataFrame) -> DataFrame:
    """The square confusion matrix: a row for each true label, a column for each predicted one, 0 where empty.

    Both follow the sorted union of labels and predictions. Only these values
    reach the driver, as column names; the counts are pivoted by Spark.
    """
    values = cells.select("label").union(cells.select("prediction")).distinct()
    axis = sorted(r[0] for r in values.collect())
    named = cells.withColumnRenamed("label", "of")
    grid = values.join(named, F.col("label") == F.col("of"), "left")
    return grid.groupBy("label").pivot("prediction", axis).agg(F.sum("n")).na.fill(0).orderBy("label")


def write_report(spark: SparkSession, name: str, cells: DataFrame) -> DataFrame:
    """Write a model's report and return its metrics row ``model, n, accuracy, mse``.

    The report folder ``reports/<name>`` under the output folder holds a
    ``metrics`` CSV and a ``matrix`` CSV whose rows and columns are named by
    real label values. Each is computed from the stored confusion cells, one
    row per occurring pair of labels.
    """
    stored = materialize(spark, cells, "confusion_cells")
    metrics = metrics_from_cells(stored).select(F.lit(name).alias("model"), "n", "accuracy", "mse")
    base = output_path(spark, "reports", name)
    write_csv(dense_matrix(stored), f"{base}/matrix")
    write_csv(metrics, f"{base}/metrics")
    return metrics
