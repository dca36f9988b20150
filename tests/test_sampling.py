"""Hash sampling, splits and partition layout."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from trackstats.operators import sampling as ops
from trackstats.plans import sampling
from trackstats.sources.tables import load_table
from tests.oracle import assert_same_rows

CASES = [
    (sampling.sample_fraction, sampling.SAMPLE_FRACTION_DUCKDB),
    (sampling.random_split, sampling.RANDOM_SPLIT_DUCKDB),
    (sampling.sample_n, sampling.SAMPLE_N_DUCKDB),
    (sampling.repartition_even, sampling.LAYOUT_DUCKDB),
    (sampling.repartition_by_key, sampling.LAYOUT_DUCKDB),
    (sampling.coalesce_partitions, sampling.LAYOUT_DUCKDB),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), root, sql)


def test_sample_n_smaller_than_table(spark, sf001):
    tracks = load_table(spark, sf001, "tracks")
    got = ops.sample_n(tracks, 1000, 5, "id")
    assert got.count() == 1000
    expected = (
        tracks.withColumn("_h", ops.seeded_hash(5, "id")).orderBy("_h", "id").limit(1000).select("id")
    )
    assert sorted(r.id for r in got.select("id").collect()) == sorted(r.id for r in expected.collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    tracks = load_table(spark, sf001, "tracks")
    a = ops.sample_n(tracks, 777, 5, "id")
    b = ops.sample_n(tracks.repartition(13), 777, 5, "id")
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())


def test_split_is_disjoint_and_complete(spark, sf001):
    tracks = load_table(spark, sf001, "tracks")
    parts = ops.random_split(tracks, [1, 2, 3], 7, ["id"])
    ids = [r.id for p in parts for r in p.select("id").collect()]
    assert len(ids) == len(set(ids)) == tracks.count()


def test_holdout_size_on_eleven_rows(spark):
    df = spark.createDataFrame([(str(i),) for i in range(11)], "id string")
    hashed = ops.with_hash(df, 5, ["id"])
    marked = ops.mark_smallest(hashed, "_h", ["id"], 8, name="first", bits=2)
    assert marked.where("first").count() == 8 and marked.where("not first").count() == 3


def _sizes(df):
    return [n for n in df.rdd.glom().map(len).collect()]


def test_layouts(spark, odd):
    even = sampling.repartition_even(spark, odd)
    sizes = _sizes(even)
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1
    keyed = sampling.repartition_by_key(spark, odd)
    assert keyed.rdd.getNumPartitions() == 5
    merged = sampling.coalesce_partitions(spark, odd)
    assert merged.rdd.getNumPartitions() == 2
    for df in (keyed, merged):
        placed = df.select("artist_id", F.spark_partition_id().alias("p")).distinct()
        per_key = Counter(r.artist_id for r in placed.collect())
        assert max(per_key.values()) == 1
    plan = merged._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert "Coalesce 2" in final and final.count("Exchange") == 1 and "RoundRobin" not in final


@pytest.mark.parametrize("k", [0, 1, 57, 400, 999, 1000, 5000])
def test_smallest_with_refinement_matches_sort(spark, k):
    df = spark.range(1000).selectExpr("cast(id as string) as id")
    hashed = ops.with_hash(df, 9, ["id"])
    marked = ops.mark_smallest(hashed, "_h", ["id"], k, name="first", bits=2, max_ranked=10)
    got = sorted(r.id for r in marked.where("first").collect())
    want = sorted(r.id for r in hashed.orderBy("_h", "id").limit(k).collect())
    assert got == want
    assert marked.count() == 1000
