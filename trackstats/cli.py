"""Command entry: analyse an export file, or train and correlate on a catalogue.

    python -m trackstats.cli <option> <export> [--catalogue DIR] [--out DIR] [--model NAME] [--scaling model|batch]
    python -m trackstats.cli train <catalogue> [--rows N]
    python -m trackstats.cli correlate <catalogue> [--rows N]

Options: 1 scores the export with a stored model, by default the logistic one
(trained on ``--catalogue`` first if none is stored for it), 2 the artist
summary, 3 the genre gap, 4 the popularity-band shares. Each runs in its
DataFrame and its SQL form; results are written as CSV folders under
``--out`` (default: the session's output folder). The export may be a CSV
file or folder with a header, or a Parquet dataset.

``train`` fits, stores and reports on the three popularity models; ``correlate``
writes the feature correlation matrix. Both use all rows of the catalogue
folder, or a repeatable random sample of ``--rows``.
"""

from __future__ import annotations

import argparse
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats import schemas
from trackstats.operators import models
from trackstats.plans import analyses, training
from trackstats.sources.files import read_csv, write_csv
from trackstats.sources.tables import load_songs
from trackstats.sources.workspace import output_path

ANALYSES = {2: "artists", 3: "genres", 4: "bands"}


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """An export given as CSV (declared schema) or as a Parquet dataset."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_csv(spark, path, schemas.SONG_EXPORT)


def run_option(
    spark: SparkSession,
    option: int,
    songs: DataFrame,
    catalogue: str | None = None,
    model: str = models.LOGISTIC,
    scaling: str = "model",
) -> dict[str, DataFrame]:
    """The chosen analysis in both forms, by form name."""
    if option in ANALYSES:
        return analyses.both_forms(spark, songs, ANALYSES[option])
    if option == 1:
        if catalogue is None:
            raise ValueError("option 1 needs --catalogue")
        chosen = training.stored_model(spark, catalogue, model)
        frame = training.export_features(songs)
        sql = spark.sql(training.EXPORT_FEATURES_SPARK_SQL, songs=songs)
        return {
            "dataframe": training.classify(spark, frame, chosen, f"{model}-dataframe-spark", "predictions-dataframe", scaling),
            "sql": training.classify(spark, sql, chosen, f"{model}-sql-spark", "predictions-sql", scaling),
        }
    raise ValueError(f"unknown option {option}; choose 1 to 4")


def analysis_entry(spark: SparkSession, root: str, option: int = 4) -> DataFrame:
    """Option 4 (band shares) on the folder's export, both forms, labelled by form."""
    forms = run_option(spark, option, load_songs(spark, root), root)
    return reduce(
        DataFrame.unionByName, [df.withColumn("form", F.lit(name)) for name, df in forms.items()]
    )


def run_train(spark: SparkSession, catalogue: str, most: int | None = None) -> DataFrame:
    """Train, store and report on the models; what their reports say, read back."""
    names = [r.model for r in training.train_and_compare(spark, catalogue, most).collect()]
    schema = schemas.METRICS
    return reduce(DataFrame.unionByName, [read_csv(spark, output_path(spark, "reports", n, "metrics"), schema) for n in names])


def run_correlate(spark: SparkSession, catalogue: str, most: int | None = None) -> DataFrame:
    """Write the correlation matrix; what the file says, read back."""
    columns = training.correlation_wide(spark, catalogue, most).schema
    return read_csv(spark, output_path(spark, "correlation_matrix"), columns)


def catalogue_entry(spark: SparkSession, root: str) -> DataFrame:
    """Both catalogue commands on all rows: every figure that they wrote, one a row."""
    figures = run_train(spark, root).unpivot("model", ["accuracy", "mse"], "measure", "value")
    cells = run_correlate(spark, root).unpivot("feature", training.CORRELATION_FEATURES, "measure", "value")
    return figures.select(F.lit("train").alias("command"), F.col("model").alias("name"), "measure", "value").unionByName(
        cells.select(F.lit("correlate").alias("command"), F.col("feature").alias("name"), "measure", "value")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trackstats", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["1", "2", "3", "4", "train", "correlate"])
    parser.add_argument("data", help="the export, or for train and correlate the catalogue folder")
    parser.add_argument("--catalogue")
    parser.add_argument("--out")
    parser.add_argument("--model", default=models.LOGISTIC, choices=models.KINDS)
    parser.add_argument("--scaling", default="model", choices=["model", "batch"])
    parser.add_argument("--rows", type=int)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("trackstats").getOrCreate()
    if args.command in ("train", "correlate"):
        (run_train if args.command == "train" else run_correlate)(spark, args.data, args.rows).show(truncate=False)
        return 0
    option = int(args.command)
    forms = run_option(spark, option, read_export(spark, args.data), args.catalogue, args.model, args.scaling)
    for name, df in forms.items():
        target = f"{args.out}/{option}-{name}" if args.out else output_path(spark, f"option{option}-{name}")
        write_csv(df, target)
        print(f"{name}: {target}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
