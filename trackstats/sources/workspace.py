"""The shared folder where jobs write their outputs and cut lineage.

Outputs (CSV and JSON folders, typed catalogue versions, stored models,
stream checkpoints) go under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. When the setting
is absent on a local-mode session (tests, a laptop), a fresh temporary
folder is created and set; on a cluster an unset checkpoint folder is an
error, because a machine-local folder would not survive losing a machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_KEY = "spark.trackstats.outputDir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions if absent."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="trackstats-")
        sc.setCheckpointDir(root)
        # Pin the outputs to this folder for the rest of the session.
        spark.conf.set(_OUTPUT_KEY, f"{root}/trackstats")
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``spark.trackstats.outputDir`` or a subfolder of the checkpoint folder."""
    explicit = spark.conf.get(_OUTPUT_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_root(spark)}/trackstats"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder name under the output root (never reused)."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage of a result that several later passes read (a
    training set, an extract): a lost executor then re-reads Parquet instead
    of recomputing joins, and each pass scans columnar files.
    """
    path = fresh_path(spark, "materialized", name)
    df.write.parquet(path)
    return spark.read.parquet(path)
