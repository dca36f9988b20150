"""Making this package importable in Spark's Python workers."""

from __future__ import annotations

import pathlib
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED = "spark.trackstats.shipped"


def ship_package(spark: SparkSession) -> None:
    """Send the package to all workers of the session, once, so that functions may refer to its modules."""
    application = spark.sparkContext.applicationId
    if spark.conf.get(_SHIPPED, None) == application:
        return
    package = pathlib.Path(__file__).resolve().parents[1]
    archive = pathlib.Path(tempfile.mkdtemp(prefix="trackstats-ship-")) / "trackstats.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))
    spark.conf.set(_SHIPPED, application)
