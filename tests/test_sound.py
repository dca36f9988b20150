"""Sound groups against many NumPy starts on the same tracks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from trackstats.operators import clustering


def distances(x, centres):
    return ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def best_total(x: np.ndarray, k: int, starts: int = 60) -> float:
    totals = []
    for seed in range(starts):
        centres = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
        for _ in range(60):
            own = distances(x, centres).argmin(axis=1)
            centres = np.array([x[own == g].mean(axis=0) if (own == g).any() else centres[g] for g in range(k)])
        totals.append(distances(x, centres).min(axis=1).sum())
    return min(totals)


def test_few_distinct_measures(spark):
    rows = spark.createDataFrame([(i, float(i % 3)) for i in range(30)], "id int, m double")
    found = clustering.grouped(rows, [F.col("m")], 8, "own").groupBy("m").agg(F.collect_set("own").alias("own")).collect()
    assert sorted(r.own[0] for r in found) == [0, 1, 2] and all(len(r.own) == 1 for r in found)
    assert clustering.grouped(rows.limit(0), [F.col("m")], 8, "own").count() == 0


def test_starts_share_their_passes(spark):
    """Four starts together read the rows no more often than the slowest of them, and end where k-means does."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 2)) + rng.choice([-1.5, 0.0, 1.5], size=(3000, 2))
    rows = spark.createDataFrame(x.tolist(), "a double, b double").coalesce(2).localCheckpoint()
    vectors = rows.select(array_to_vector(F.array("a", "b")).alias("features"))
    alone = [KMeans(k=6, initSteps=5, maxIter=200, tol=1e-6, seed=seed).fit(vectors) for seed in range(1, 5)]
    passes = []
    group_sums = clustering._group_sums

    def counted(centres):
        passes.append(len(centres))
        return group_sums(centres)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(clustering, "_group_sums", counted)
        centres = clustering.best_centres(rows, ["a", "b"], 6)
    assert len(passes) <= max(m.summary.numIter for m in alone) + 1
    best = min(alone, key=lambda m: m.summary.trainingCost)
    total = distances(x, centres).min(axis=1).sum()
    assert total == pytest.approx(distances(x, np.array(best.clusterCenters())).min(axis=1).sum(), rel=1e-6)
