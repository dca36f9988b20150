"""Equi-joins that stay balanced when one key holds a large share of the rows.

The catalogue's bridge tables are skewed: one compilation artist is credited
on about a tenth of all track-artist links, and a bridge may repeat a row
many times. A plain sort-merge join sends every row of a key to one task, so
a hot key makes one straggler task that may spill or fail. Hot keys are found
with one pass of a heavy-hitter sketch; at most ``1 / share`` keys qualify, so
the list handed to the plan is bounded regardless of data size. Both sides
then get a salt: rows of hot keys are spread over ``buckets`` values on the
skewed side, the other side's rows of those keys are repeated once per value,
and all other rows have salt 0. One join on key and salt reads each side once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values a sketch keeps count of; its counts are off by less than a thousandth of the rows.
SKETCH_ITEMS = 10_000


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys holding at least ``share`` of the rows of ``df``; see :func:`hot_keys_of`."""
    return hot_keys_of(df, [key], share)[key]


def hot_keys_of(df: DataFrame, keys: Sequence[str], share: float = 0.01) -> dict[str, list]:
    """Hot keys of several columns of one table, at most ``1 / share`` per column.

    A key is hot when it holds about ``share`` of all rows or more, however
    many those are. All columns are read in one pass, combined map-side. NULL
    can be hot too: its rows match nothing, but a left join keeps them.
    """
    most = int(1 / share) + 1
    sketches = [F.expr(f"approx_top_k(`{k}`, {most}, {SKETCH_ITEMS})") for k in keys]
    total, *found = df.agg(F.count(F.lit(1)), *sketches).first()
    return {k: [i["item"] for i in items if i["count"] >= share * total] for k, items in zip(keys, found, strict=True)}


def lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str, spread_by: str) -> DataFrame:
    """``left.join(right, left_key == right_key, "left")`` for text keys that may be missing.

    Rows without a key match nothing, but a plain join sends them all to one
    task. Here they are dealt by ``spread_by`` instead.
    """
    key = F.coalesce(F.col(left_key), F.col(spread_by).cast("string"))
    return left.join(right, (key == F.col(right_key)) & F.col(left_key).isNotNull(), "left")


def _is_hot(key: str, keys: Sequence) -> Column:
    """True for the hot keys that can match, those other than NULL."""
    return F.coalesce(F.col(key).isin([k for k in keys if k is not None]), F.lit(False))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    keys: Sequence | None = None,
    skewed: str = "left",
    buckets: int = 32,
) -> DataFrame:
    """``left.join(right, left_key == right_key, how)`` with hot keys salted.

    ``keys`` are the hot keys (for instance from :func:`hot_keys` on the
    skewed side); with none, this is a plain join. ``skewed`` names the side
    holding them, where each of them must occur. ``how`` is ``"left"`` or
    ``"inner"``.

    The salt is a hash of the row's contents, so a task that is run again
    gives each row the same one, whatever order its input comes in. Left rows
    without a key are spread as well.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    if skewed not in ("left", "right"):
        raise ValueError(f"skewed must be 'left' or 'right', not {skewed!r}")
    if left_key == right_key:
        raise ValueError("join keys must have different names")
    on = F.col(left_key) == F.col(right_key)
    if not keys:
        return left.join(right, on, how)

    def spread(df: DataFrame, key: str, hot: Column) -> Column:
        return F.when(hot | F.col(key).isNull(), F.pmod(F.xxhash64(*df.columns), F.lit(buckets))).otherwise(F.lit(0)).cast("int")

    def repeated(hot: Column) -> Column:
        return F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0))))

    hot_left, hot_right = _is_hot(left_key, keys), _is_hot(right_key, keys)
    if skewed == "left":
        left = left.withColumn("_salt", spread(left, left_key, hot_left))
        right = right.withColumn("_salt_r", repeated(hot_right))
    else:
        left = left.withColumn("_salt", repeated(hot_left))
        right = right.withColumn("_salt_r", spread(right, right_key, hot_right))
    out = left.join(right, on & (F.col("_salt") == F.col("_salt_r")), how)
    if skewed == "right" and how == "left":
        # A hot key has matches, but perhaps not for each salt its row was repeated for.
        out = out.where(~hot_left | F.col(right_key).isNotNull())
    return out.drop("_salt", "_salt_r")
