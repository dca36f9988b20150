"""Row cleaning and type conforming, all as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructField, StructType

from trackstats import schemas
from trackstats.functions.parsing import to_double, to_long

#: One well-formed character of UTF-8 in hexadecimal, by its first byte.
_CHARACTER = "|".join(
    (
        "[0-7].",
        "(?:C[2-9A-F]|D.)[89AB].",
        "E0[AB].[89AB].",
        "(?:E[1-9A-CEF])(?:[89AB].){2}",
        "ED[89].[89AB].",
        "F0[9AB].(?:[89AB].){2}",
        "F[1-3](?:[89AB].){3}",
        "F48.(?:[89AB].){2}",
    )
)


def utf8_clean(c: Column) -> Column:
    """The text without its invalid UTF-8 bytes; all well-formed characters stay.

    In text that is invalid somewhere, each match takes a character, which is
    put back, or else a single byte, which is not.
    """
    kept = F.regexp_replace(F.hex(c.cast("binary")), f"({_CHARACTER})|..", "$1")
    return F.when(F.is_valid_utf8(c), c).otherwise(F.unhex(kept).cast("string"))


def clean_utf8(df: DataFrame) -> DataFrame:
    """Drop invalid UTF-8 from every string column; other columns are untouched."""
    return df.select(
        *[
            utf8_clean(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def decode_text(c: Column) -> Column:
    """Binary holding UTF-8 text as a string, with invalid sequences dropped."""
    return utf8_clean(c.cast("string"))


def cast_lenient(c: Column, source: DataType, target: DataType) -> Column:
    """Cast to a target type; values that do not convert become NULL.

    Text is parsed by the literal rules of
    :mod:`trackstats.functions.parsing`, doubles truncate toward zero into
    longs, NaN stays NaN in doubles and NULL stays NULL.
    """
    name = source.simpleString()
    if isinstance(target, DoubleType):
        return to_double(c, name)
    if isinstance(target, LongType):
        return to_long(c, name)
    if isinstance(target, StringType):
        return c.cast("string")
    return c.try_cast(target)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns named in ``schema`` to their declared types.

    Columns keep their order; columns the schema does not name are left as
    they are.
    """
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for f in df.schema.fields:
        target = declared.get(f.name)
        if target is None or f.dataType == target:
            cols.append(F.col(f.name))
        else:
            cols.append(cast_lenient(F.col(f.name), f.dataType, target).alias(f.name))
    return df.select(*cols)


def export_types() -> StructType:
    """Fixed types of the 31 known export columns."""
    fields = (
        [(n, DoubleType()) for n in schemas.EXPORT_DOUBLES]
        + [(n, LongType()) for n in schemas.EXPORT_LONGS]
        + [(n, StringType()) for n in schemas.EXPORT_STRINGS]
    )
    return StructType([StructField(n, t, True) for n, t in fields])


def conform_types(df: DataFrame) -> DataFrame:
    """Cast whichever of the 31 known export columns exist to their fixed types."""
    return conform(df, export_types())
