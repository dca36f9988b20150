"""Scalar column logic shared by the analyses and the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_floor(popularity: Column | str, width: int = 20, top: int = 100) -> Column:
    """Lower edge of the fixed-width band holding a popularity value.

    The edge is ``trunc(p / width) * width``; the top value itself joins the
    band below it, so 100 lands in 80. There is no range check: -5 gives 0
    and 105 gives 100.
    """
    p = _col(popularity)
    low = (p / F.lit(width)).try_cast("bigint") * F.lit(width)
    return F.when(p == F.lit(top), F.lit(top - width).cast("bigint")).otherwise(low)


def band_label(low: Column | str, width: int = 20, top: int = 100, inclusive: bool = False) -> Column:
    """Text label of a band: ``'0-20'``, or with ``inclusive`` ``'0-19'``.

    The inclusive form still labels the top band ``'80-100'`` because it holds
    the top value.
    """
    lo = _col(low)
    if not inclusive:
        return F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(width)).cast("string"))
    return F.when(
        lo == F.lit(top - width),
        F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(width)).cast("string")),
    ).otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(width - 1)).cast("string")))


def row_argmax(names: Sequence[str], cols: Sequence[Column] | None = None) -> Column:
    """Name of the first column equal to the greatest of them.

    ``greatest`` skips NULLs, so a NULL column never wins and the result is
    NULL only when every column is NULL. Earlier columns win ties.
    """
    values = [F.col(n) for n in names] if cols is None else list(cols)
    top = F.greatest(*values)
    expr = None
    for name, value in zip(names, values):
        expr = F.when(value == top, F.lit(name)) if expr is None else expr.when(value == top, F.lit(name))
    return expr


def round_clip(c: Column | str, low: int = 0, high: int = 100) -> Column:
    """Round half to even and clamp into ``[low, high]``; NULL stays NULL."""
    r = F.bround(_col(c), 0)
    clipped = F.least(F.greatest(r, F.lit(float(low))), F.lit(float(high)))
    return F.when(r.isNotNull(), clipped.try_cast("bigint"))


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """A portable 60-bit hash of ``seed|key1|key2...``.

    It is the integer value of the first 15 hexadecimal digits of the MD5
    digest, so it does not depend on partitioning or row order and any SQL
    engine with ``md5`` can reproduce it. NULL parts are spelled ``NULL``.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(_col(k).cast("string"), F.lit("NULL")) for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


HASH_RANGE = 16 ** 15
"""Number of distinct values of :func:`seeded_hash`."""
