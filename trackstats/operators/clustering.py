"""Grouping rows by their measures, with the sizes and means of the groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Starts that are compared; one alone may end in a poor grouping.
STARTS = 4
#: Rounds after which a start ends, if its centres still move by more than ``TOLERANCE``.
ROUNDS = 200
TOLERANCE = 1e-6


def first_centres(rows: DataFrame, measures: Sequence[str], k: int, seed: int) -> np.ndarray:
    """Up to ``k`` distinct centres, drawn in parallel from the rows (k-means||)."""
    vectors = rows.select(array_to_vector(F.array(*measures)).alias("features"))
    return np.array(KMeans(k=k, initMode="k-means||", initSteps=5, maxIter=0, seed=seed, solver="row").fit(vectors).clusterCenters())


def _blocks(rows: DataFrame, measures: Sequence[str]) -> RDD:
    """The rows as arrays of some thousand columns each: a line for each measure and one of ones."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = np.stack([*(c.to_numpy(zero_copy_only=False) for c in batch.columns), np.ones(batch.num_rows)])
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], ["block"])

    lines = len(measures) + 1
    return rows.select(*measures).mapInArrow(pack, "block binary").rdd.map(lambda r: np.frombuffer(r.block).reshape(lines, -1))


def _group_sums(centres: dict[int, np.ndarray]) -> Callable[[Iterator[np.ndarray]], Iterator[dict[int, np.ndarray]]]:
    """Per start, the sum of each measure and the number of rows of every group, over one partition's blocks."""
    # Times a block, this is the squared distance to each centre, less the row's own square.
    weights = {start: np.column_stack([-2.0 * c, (c * c).sum(axis=1)]) for start, c in centres.items()}

    def run(blocks: Iterator[np.ndarray]) -> Iterator[dict[int, np.ndarray]]:
        sums = {start: np.zeros(w.shape) for start, w in weights.items()}
        for block in blocks:
            for start, w in weights.items():
                away = w @ block
                own = away == away.min(axis=0)
                if np.count_nonzero(own) > block.shape[1]:  # equally near centres: the first one
                    own &= np.cumsum(own, axis=0) == 1
                sums[start] += own.astype(float) @ block.T
        yield sums

    return run


def best_centres(rows: DataFrame, measures: Sequence[str], k: int, starts: int = STARTS) -> np.ndarray:
    """The k-means centres with the smallest total distance among several starts.

    All starts share each pass over the rows, which sends only sums per group;
    a start whose centres have settled takes no part in later passes. ``rows``
    should be stored, and not be empty.
    """
    centres = {start: first_centres(rows, measures, k, start) for start in range(1, starts + 1)}
    totals, moving = {}, set(centres)
    blocks = _blocks(rows, measures).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        for _ in range(ROUNDS):
            parts = blocks.mapPartitions(_group_sums({start: centres[start] for start in moving})).collect()
            for start in sorted(moving):
                old, found = centres[start], sum(part[start] for part in parts)
                sums, sizes = found[:, :-1], found[:, -1:]
                # Less the squares of all rows, which are the same for every start.
                totals[start] = float((sizes * old * old - 2.0 * old * sums).sum())
                centres[start] = np.where(sizes > 0, sums / np.maximum(sizes, 1.0), old)
                if ((centres[start] - old) ** 2).sum(axis=1).max() <= TOLERANCE**2:
                    moving.remove(start)
            if not moving:
                break
    finally:
        blocks.unpersist()
    return centres[min(totals, key=totals.get)]


def nearest_centre(measures: Sequence[str], centres: np.ndarray) -> Column:
    """The number of the centre nearest to a row, the first of equally near ones."""
    # Squared distances, less the row's own square.
    away = F.array(*[sum((F.col(m) * F.lit(float(-2.0 * x)) for m, x in zip(measures, c, strict=True)), F.lit(float(c @ c))) for c in centres])
    return F.array_position(away, F.array_min(away)) - 1


def grouped(rows: DataFrame, measures: Sequence[Column], k: int, name: str) -> DataFrame:
    """``rows`` with ``name``, the group from 0 that each row belongs to by its ``measures``, largest group first.

    Groups have near squared Euclidean centres; rows of equal measures share
    one. There are fewer than ``k`` if there are fewer distinct measures. An
    empty table stays empty.
    """
    if rows.isEmpty():
        return rows.withColumn(name, F.lit(None).cast("int"))
    names = [f"_m{i}" for i in range(len(measures))]
    placed = rows.select("*", *[m.cast("double").alias(n) for m, n in zip(measures, names, strict=True)])
    centres = best_centres(placed, names, k)
    centre = nearest_centre(names, centres)
    # At most k rows.
    sizes = dict(placed.select(centre.alias("_centre")).groupBy("_centre").count().collect())
    numbers = {c: number for number, c in enumerate(sorted(range(len(centres)), key=lambda c: (-sizes.get(c, 0), c)))}
    return placed.withColumn(name, F.get(F.array(*[F.lit(numbers[c]) for c in range(len(centres))]), centre.cast("int"))).drop(*names)
