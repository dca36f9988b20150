"""The flight-count jobs against reference SQL, and the laws of the others."""

from __future__ import annotations

from collections import Counter

import pytest

from trackstats.plans import flights
from trackstats.sources.tables import load_flights
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (flights.flight_destination_counts, flights.FLIGHT_DESTINATION_COUNTS_DUCKDB),
    (flights.flight_destination_totals, flights.FLIGHT_DESTINATION_TOTALS_DUCKDB),
    (flights.flight_max_count, flights.FLIGHT_MAX_COUNT_DUCKDB),
    (flights.flight_top_destinations, flights.FLIGHT_TOP_DESTINATIONS_DUCKDB),
    (flights.flight_distinct_routes, flights.FLIGHT_DISTINCT_ROUTES_DUCKDB),
    (flights.flight_route_count, flights.FLIGHT_ROUTE_COUNT_DUCKDB),
    (flights.flight_avg_with_distinct, flights.FLIGHT_AVG_WITH_DISTINCT_DUCKDB),
    (flights.flight_annotated, flights.FLIGHT_ANNOTATED_DUCKDB),
    (flights.flight_column_operations, flights.FLIGHT_COLUMN_OPERATIONS_DUCKDB),
    (flights.flight_small_routes, flights.FLIGHT_SMALL_ROUTES_DUCKDB),
    (flights.flight_smallest_routes, flights.FLIGHT_SMALLEST_ROUTES_DUCKDB),
    (flights.flight_routes_sorted, flights.FLIGHT_ROUTES_SORTED_DUCKDB),
    (flights.csv_sink, flights.CSV_SINK_DUCKDB),
    (flights.json_sink, flights.JSON_SINK_DUCKDB),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), root, sql)


def test_limit_is_a_sub_multiset(spark, odd):
    got = Counter(tuple(r) for r in flights.limit_rows(spark, odd).collect())
    assert sum(got.values()) == 5
    every = Counter(tuple(r) for r in load_flights(spark, odd).collect())
    assert not got - every


def test_approx_distinct_within_five_percent(spark, odd):
    row = flights.flight_avg_with_approx_distinct(spark, odd).first()
    _, exact = duckdb_rows(odd, flights.FLIGHT_AVG_WITH_DISTINCT_DUCKDB)
    assert abs(row.avg_count - exact[0][0]) < 1e-9 * max(1.0, abs(exact[0][0]))
    assert abs(row.approx_destinations - exact[0][1]) <= 0.05 * exact[0][1]


def test_sinks_replace_previous_contents(spark, odd):
    first = flights.csv_sink(spark, odd).count()
    second = flights.csv_sink(spark, odd).count()
    assert first == second == load_flights(spark, odd).count()


def test_positions_survive_many_ranges(spark, odd):
    from pyspark.sql import functions as F

    from trackstats.operators.relational import ordered_positions

    df = load_flights(spark, odd)
    order = [F.col("count").desc_nulls_last(), F.col("DEST_COUNTRY_NAME"), F.col("ORIGIN_COUNTRY_NAME")]
    pos = sorted(r.pos for r in ordered_positions(spark, df, order, partitions=7).collect())
    assert pos == list(range(1, df.count() + 1))


def test_positions_spread_a_large_group_of_copies(spark):
    from pyspark.sql import functions as F

    from trackstats.operators.relational import ordered_positions

    # Made-up rows: one row repeated 600 times among 60 distinct others.
    rows = [("Hot", "Home", 5)] * 600 + [(f"D{i}", "Home", i) for i in range(60)]
    df = spark.createDataFrame(rows, "DEST_COUNTRY_NAME string, ORIGIN_COUNTRY_NAME string, count long")
    out = ordered_positions(spark, df, [F.col("count").desc(), F.col("DEST_COUNTRY_NAME")], partitions=6)
    got = sorted((r["pos"], r["count"], r["DEST_COUNTRY_NAME"]) for r in out.collect())
    assert [g[0] for g in got] == list(range(1, 661))
    hot = [g[0] for g in got if g[2] == "Hot"]
    assert hot == list(range(hot[0], hot[0] + 600))
    assert [g[1] for g in got] == sorted([g[1] for g in got], reverse=True)
