"""CSV and JSON-lines folders: reading with declared schemas, overwriting sinks.

CSV quoting follows RFC 4180: a field holding a comma, quote, newline or
edge white space is enclosed in double quotes and inner quotes are doubled.
Spark's CSV default escape character is a backslash, which splits such a
field and shifts every later column, so both directions set ``escape='"'``.
Multi-line values need ``multiLine`` on read; white space is kept as is.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "encoding": "UTF-8",
    # Columns go by the names in the header; a file with others than expected is an error.
    "enforceSchema": "false",
}


# A NULL marker no real text holds: with it, an unquoted empty field reads
# as NULL and a quoted empty field ("") as the empty string.
KEEP_EMPTY = {"nullValue": "\u0000"}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, keep_empty: bool = False
) -> DataFrame:
    """Read a CSV folder with a header; the schema is inferred when not given.

    ``schema`` gives columns their types by name: a file may have them in any
    order, lack some, or have others, which are read as text.

    With ``multiLine`` each file is read by one task; a folder of many part
    files (as Spark writes them) still reads in parallel. By default empty
    text reads as NULL; ``keep_empty`` keeps a quoted empty field as ``''``,
    which makes a write-read round trip exact.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS, **(KEEP_EMPTY if keep_empty else {}))
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        types = {f.name: f for f in schema.fields}
        try:
            names = reader.csv(path).columns
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            names = schema.names  # a folder without files
        own = StructType([types.get(n, StructField(n, StringType())) for n in names])
        reader = reader.schema(own).option("mode", "PERMISSIVE")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the folder's contents with ``df`` as CSV with a header line."""
    (
        df.write.mode("overwrite")
        .options(header="true", quote='"', escape='"', quoteAll="false", encoding="UTF-8",
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON lines, inferring the schema unless one is declared.

    A field absent from an object reads as NULL; a declared ``nullable=False``
    is not enforced by the reader, and field metadata is kept.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str) -> None:
    """Replace the folder's contents with ``df`` as JSON lines (NULL fields left out)."""
    df.write.mode("overwrite").json(path)
