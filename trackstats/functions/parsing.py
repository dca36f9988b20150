"""Lenient text-to-number parsing that never fails a job.

Exported text holds values such as ``' 45 '``, ``'12.7'``, ``'1e2'``, ``'n/a'``
or ``'0,5'``. Spark's own casts accept more than plain numbers (``'5d'``,
``'NaN'``, ``'Infinity'``), and under ANSI mode a bad cast raises. These
helpers accept exactly the literal forms below and give NULL for anything
else, so they behave the same with ANSI mode on or off and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent literal: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer literal with an optional fraction that is truncated away.
TRUNCATABLE_INTEGER = r"^[+-]?[0-9]+(\.[0-9]*)?$"
# Leading and trailing white space.
EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text with leading and trailing white space removed."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def text_to_double(c: Column | str) -> Column:
    """Double value of a trimmed decimal or exponent literal, else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast("double"))


def text_to_float(c: Column | str) -> Column:
    """32-bit float value of a trimmed decimal or exponent literal, else NULL.

    The text is rounded to float directly, as a float cast of the column does.
    """
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast("float"))


def text_to_long(c: Column | str) -> Column:
    """Integer part of a trimmed ``[sign]digits[.fraction]`` literal, else NULL.

    The fraction is truncated toward zero; values outside 64 bits are NULL.
    """
    t = trimmed(c)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(TRUNCATABLE_INTEGER), whole.try_cast("bigint"))


def double_or_null(c: Column | str) -> Column:
    """A double column with NaN turned into NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def double_to_long(c: Column | str) -> Column:
    """Truncate a double toward zero; NaN, NULL and out-of-range values give NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c.try_cast("bigint"))


def to_double(c: Column | str, dtype: str) -> Column:
    """Lenient double of a column of any simple type (text is parsed)."""
    return text_to_double(c) if dtype == "string" else _col(c).try_cast("double")


def to_long(c: Column | str, dtype: str) -> Column:
    """Lenient truncating long of a column of any simple type."""
    if dtype == "string":
        return text_to_long(c)
    if dtype in ("double", "float"):
        return double_to_long(c)
    return _col(c).try_cast("bigint")
