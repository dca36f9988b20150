"""Export files arriving in a folder, processed incrementally.

Both jobs read the folder as a file stream with the export's declared
schema (no inference), so each new CSV file is picked up once. Progress
(which files were read) and, for the counts, the aggregation state live in
a checkpoint folder; a run that stops and starts again resumes from there
without reading a file twice. Runs use ``availableNow``: everything that
has arrived is processed, then the query stops, which suits a scheduled
ingestion job as well as a long-running one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats import schemas
from trackstats.operators import popularity as pop
from trackstats.plans.analyses import band_rows
from trackstats.sources.files import CSV_READ_OPTIONS, KEEP_EMPTY


def export_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The export folder as a stream of typed rows (text columns stay text).

    NULL and empty text stay distinct, as in the files.
    """
    # By default a file much older than the newest one is skipped, however late it arrives.
    options = {**CSV_READ_OPTIONS, **KEEP_EMPTY, "maxFileAge": "36500d"}
    if max_files:
        options["maxFilesPerTrigger"] = str(max_files)
    return spark.readStream.schema(schemas.SONG_EXPORT).options(**options).csv(source)


def ingest_export(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = 1000
) -> DataFrame:
    """Append the export files that arrived since the last run to the Parquet table.

    The file sink commits each micro-batch in its own log, and the
    checkpoint records which source files each batch read, so a restart
    neither loses nor repeats a file. A backlog is read at most
    ``max_files`` files per micro-batch. Returns the table's rows.
    """
    query = (
        export_stream(spark, source, max_files)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )
    query.awaitTermination()
    return spark.read.schema(schemas.SONG_EXPORT).parquet(table)


def band_counts_stream(rows: DataFrame) -> DataFrame:
    """Running row counts per (rank, max_value) of a stream of export rows."""
    typed = band_rows(rows).na.drop()
    labelled = pop.dominant_attribute_labels(typed)
    return labelled.groupBy("rank", "max_value").count()


def update_band_counts(
    spark: SparkSession, source: str, counts: str, checkpoint: str, max_files: int | None = 1000
) -> DataFrame:
    """Fold newly arrived export files into the stored band counts.

    The grouped counts are kept in the streaming state store (one entry per
    band and attribute, so the state stays tiny); after each micro-batch
    the complete counts are written to a folder named by the batch id,
    which makes a replayed batch overwrite its own output. Returns the
    shares computed from the newest counts.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{counts}/batch={batch_id:012d}")

    query = (
        band_counts_stream(export_stream(spark, source, max_files))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    ran = [p["batchId"] for p in query.recentProgress if p.get("numInputRows", 0) > 0]
    return latest_shares(spark, counts, max(ran) if ran else None)


_COUNTS_SCHEMA = "rank string, max_value string, count bigint"


def latest_shares(spark: SparkSession, counts: str, batch: int | None = None) -> DataFrame:
    """Percentages per band from the stored counts of ``batch``, or of the newest batch.

    Every batch stores the complete counts, so the newest batch is the
    whole answer; when its id is known only that folder is read. Before any
    batch there are no shares.
    """
    if batch is None:
        try:
            stored = spark.read.schema(_COUNTS_SCHEMA + ", batch long").parquet(counts)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return pop.shares_from_counts(spark.createDataFrame([], _COUNTS_SCHEMA))
        batch = stored.agg(F.max("batch")).first()[0]
    current = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{counts}/batch={batch:012d}")
    return pop.shares_from_counts(current)
