"""Reading SQLite tables in parallel with a declared schema.

PySpark ships no SQLite JDBC driver, so this is a Python data source. The
table's ``rowid`` range is split into contiguous ranges, one Spark task
per range; each task opens the database read-only and streams its range
as Arrow record batches, so no row is read twice or missed however many
ranges there are. Text is read as raw bytes and decoded by Spark (see
:func:`read_table`), because the source may hold invalid UTF-8 that a
Python decode would reject. The database file must be on storage every
executor can read; ingest it once and work from the Parquet copy.

A large database may be a folder of SQLite files (``*.sqlite``), each with a
part of the rows of some tables. Every file has ranges of its own.

SQLite opens local paths only. In an object store or HDFS, a database is
kept as *images*: rows that each hold the bytes of a SQLite file in the column
``content``, be they read with Spark's ``binaryFile`` format or from Parquet.
"""

from __future__ import annotations

import glob
import os
import sqlite3
import sys
from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField, StructType

from trackstats.operators.cleaning import decode_text

FORMAT = "trackstats_sqlite"
BATCH_ROWS = 10_000
_HAS_TABLE = "SELECT 1 FROM sqlite_master WHERE type = 'table' AND lower(name) = lower(?)"


def _connect(path: str) -> sqlite3.Connection:
    con = sqlite3.connect(f"file:{path}?mode=ro", uri=True)
    con.text_factory = bytes
    return con


def _files_with(path: str, table: str) -> list[str]:
    """The database's file, or those of its files that hold a part of the table."""
    if not os.path.isdir(path):
        return [path]
    found = []
    for file in sorted(glob.glob(os.path.join(glob.escape(path), "*.sqlite"))):
        with closing(_connect(file)) as con:
            if con.execute(_HAS_TABLE, (table,)).fetchone():
                found.append(file)
    if not found:
        raise ValueError(f"no file in {path} has a table {table}")
    return found


class _Range(InputPartition):
    def __init__(self, file: str, low: int, high: int):
        super().__init__((file, low, high))
        self.file, self.low, self.high = file, low, high


def _number(value, kind):
    """A SQLite value as the declared number type, or None if it is not one."""
    if value is None:
        return None
    if isinstance(value, (bytes, str)):
        text = value.decode("utf-8", "replace") if isinstance(value, bytes) else value
        try:
            value = float(text.strip())
        except ValueError:
            return None
    if kind == "double":
        return float(value)
    if isinstance(value, float):
        if value != value or value in (float("inf"), float("-inf")):
            return None
        value = int(value)
    return value if -(2**63) <= value < 2**63 else None


def _rows(con: sqlite3.Connection, table: str, schema: StructType, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """The table's rows with a rowid from ``low`` to before ``high``."""
    names = [f.name for f in schema.fields]
    kinds = [
        "binary" if isinstance(f.dataType, BinaryType) else "double" if isinstance(f.dataType, DoubleType) else "long"
        for f in schema.fields
    ]
    types = {"binary": pa.binary(), "double": pa.float64(), "long": pa.int64()}
    cols = ", ".join(f'"{n}"' for n in names)
    cur = con.execute(f'SELECT {cols} FROM "{table}" WHERE rowid >= ? AND rowid < ? ORDER BY rowid', (low, high))
    while rows := cur.fetchmany(BATCH_ROWS):
        arrays = []
        for i, kind in enumerate(kinds):
            if kind == "binary":
                values = [v if isinstance(v, bytes) or v is None else str(v).encode() for v in (r[i] for r in rows)]
            else:
                values = [_number(r[i], kind) for r in rows]
            arrays.append(pa.array(values, type=types[kind]))
        yield pa.RecordBatch.from_arrays(arrays, names=names)


class _Reader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.path = options["path"]
        self.table = options["table"]
        self.ranges = int(options.get("partitions", "8"))
        self.rows_per_range = int(options.get("rowsPerRange", "1000000"))

    def partitions(self):
        files = _files_with(self.path, self.table)
        found = []
        for file in files:
            with closing(_connect(file)) as con:
                low, high = con.execute(f'SELECT min(rowid), max(rowid) FROM "{self.table}"').fetchone()
            if low is None:
                continue
            span = high - low + 1
            ranges = max(-(-self.ranges // len(files)), -(-span // self.rows_per_range))
            width = max(1, -(-span // ranges))
            found += [_Range(file, a, min(a + width, high + 1)) for a in range(low, high + 1, width)]
        return found or [_Range(files[0], 0, 0)]

    def read(self, partition: _Range) -> Iterator[pa.RecordBatch]:
        with closing(_connect(partition.file)) as con:
            yield from _rows(con, self.table, self.schema, partition.low, partition.high)


class SQLiteSource(DataSource):
    """``spark.read.format("trackstats_sqlite")`` with options path, table, partitions."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        raise ValueError("declare the schema with .schema(...)")

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(schema, self.options)


def read_table(
    spark: SparkSession, path: str, table: str, schema: StructType, partitions: int = 8,
    rows_per_range: int = 1_000_000,
) -> DataFrame:
    """One SQLite table with the declared schema, read in rowid ranges.

    ``path`` is a SQLite file, or a folder of them that each hold a part.

    There are at least ``partitions`` ranges, and more when the rowid span
    exceeds ``rows_per_range`` per range, so a large table still gives
    tasks of bounded size.

    String columns are fetched as bytes and decoded with invalid UTF-8
    dropped; long and double columns take SQLite's numbers as they are and
    turn text that is not a number into NULL.
    """
    # Ship this module's classes with the source itself, so Python workers
    # need not be able to import this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(SQLiteSource)
    raw = (
        spark.read.format(FORMAT)
        .schema(_raw(schema))
        .option("path", path)
        .option("table", table)
        .option("partitions", str(partitions))
        .option("rowsPerRange", str(rows_per_range))
        .load()
    )
    return _decoded(raw, schema)


def read_images(images: DataFrame, table: str, schema: StructType, partitions: int = 8) -> DataFrame:
    """One table with the declared schema from all ``images`` that have it, as :func:`read_table` gives it.

    If there are fewer images than ``partitions``, each is read in several
    rowid ranges. An image is held in memory by the tasks that read it, so a
    large database should have many. Where they have a column ``table_name``,
    only those of that table are read.
    """
    if "table_name" in images.columns:
        images = images.where(F.col("table_name") == table)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    raw = _raw(schema)
    ranges = -(-partitions // max(images.count(), 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, turn in zip(batch.column("content"), batch.column("turn").to_pylist(), strict=True):
                with closing(sqlite3.connect(":memory:")) as con:
                    con.deserialize(content.as_py())
                    con.text_factory = bytes
                    if not con.execute(_HAS_TABLE, (table,)).fetchone():
                        continue
                    low, high = con.execute(f'SELECT min(rowid), max(rowid) FROM "{table}"').fetchone()
                    if low is not None:
                        span = high - low + 1
                        yield from _rows(con, table, raw, low + span * turn // ranges, low + span * (turn + 1) // ranges)

    pieces = images.select("content", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("turn"))
    if ranges > 1:
        pieces = pieces.repartition(partitions)
    return _decoded(pieces.mapInArrow(read, raw), schema)


def _raw(schema: StructType) -> StructType:
    return StructType([StructField(f.name, BinaryType() if isinstance(f.dataType, StringType) else f.dataType, True) for f in schema.fields])


def _decoded(raw: DataFrame, schema: StructType) -> DataFrame:
    return raw.select(
        *[
            decode_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in schema.fields
        ]
    )
