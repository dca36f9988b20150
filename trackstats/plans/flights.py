"""The relational examples over flight-route counts.

``flight_counts`` holds (destination, origin, count) rows; these jobs show
grouping, distinct counting, sorting, top-k, filters, computed columns and
JSON/CSV sinks on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats import schemas
from trackstats.operators.relational import ordered_positions, top_k
from trackstats.sources.files import read_csv, read_json, write_csv, write_json
from trackstats.sources.tables import load_flights
from trackstats.sources.workspace import materialize, output_path

DEST, ORIGIN, COUNT = "DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "count"
HOME_COUNTRY = "Valdoria"


def flight_destination_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per exact destination name."""
    return load_flights(spark, root).groupBy(DEST).count()


def destination_totals(flights: DataFrame) -> DataFrame:
    """Sum of counts per exact destination (NULL when all its counts are NULL)."""
    return flights.groupBy(DEST).agg(F.sum(COUNT).alias("destination_total"))


def flight_destination_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total flights per destination."""
    return destination_totals(load_flights(spark, root))


def flight_max_count(spark: SparkSession, root: str) -> DataFrame:
    """The largest single route count."""
    return load_flights(spark, root).agg(F.max(COUNT).alias("max_count"))


def flight_top_destinations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five destinations with the most flights, also written as JSON lines."""
    order = [F.col("destination_total").desc_nulls_last(), F.col(DEST).asc()]
    top = top_k(destination_totals(load_flights(spark, root)), order, k)
    rows = materialize(spark, top, "top_destinations").orderBy(*order)
    write_json(rows.coalesce(1), output_path(spark, "top_destinations_json"))
    return rows


def flight_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (origin, destination) pairs; a NULL origin is a value of its own."""
    return load_flights(spark, root).select(ORIGIN, DEST).distinct()


def flight_route_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct routes and of distinct origins, NULL counted as a value.

    One shuffle reduces the table to its distinct routes; both numbers come
    from that small result in a second, tiny aggregation.
    """
    routes = load_flights(spark, root).select(ORIGIN, DEST).distinct()
    return routes.agg(
        F.count(F.lit(1)).alias("routes"),
        (F.count_distinct(ORIGIN) + F.coalesce(F.max(F.col(ORIGIN).isNull().cast("bigint")), F.lit(0))).alias("origins"),
    )


def flight_avg_with_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Mean count and exact number of distinct destinations in one query."""
    return load_flights(spark, root).agg(
        F.avg(COUNT).alias("avg_count"), F.count_distinct(DEST).alias("distinct_destinations")
    )


def flight_avg_with_approx_distinct(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Mean count and a HyperLogLog++ estimate of distinct destinations.

    The sketch has a fixed size per task, so this stays one pass with a
    bounded shuffle however many destinations there are.
    """
    return load_flights(spark, root).agg(
        F.avg(COUNT).alias("avg_count"), F.approx_count_distinct(DEST, rsd).alias("approx_destinations")
    )


def flight_annotated(spark: SparkSession, root: str) -> DataFrame:
    """Each row with a same-country flag, a constant and arithmetic on the count."""
    # try_ arithmetic turns a 64-bit overflow into NULL instead of failing the job.
    c = F.col(COUNT)
    minus5 = F.try_subtract(c, F.lit(5))
    return load_flights(spark, root).select(
        DEST, ORIGIN, COUNT,
        (F.col(DEST) == F.col(ORIGIN)).alias("withinCountry"),
        F.lit(1).cast("int").alias("One"),
        minus5.alias("count_minus_5"),
        (F.try_subtract(F.try_multiply(minus5, F.lit(200)), F.lit(6)) < c).alias("grows"),
    )


def flight_column_operations(spark: SparkSession, root: str) -> DataFrame:
    """Flight rows as a route report prints them: headings to read, a label for each route, counts as doubles."""
    report = load_flights(spark, root).withColumnRenamed(DEST, "Flying to").withColumn("Flights", F.col(COUNT).cast("double"))
    return report.withColumn("Route", F.expr(f"{ORIGIN} || ' > ' || `Flying to`")).drop(ORIGIN, COUNT)


def flight_small_routes(spark: SparkSession, root: str) -> DataFrame:
    """Rows with fewer than two flights from outside the home country (two chained filters)."""
    return load_flights(spark, root).where(F.col(COUNT) < 2).where(F.col(ORIGIN) != HOME_COUNTRY)


def flight_smallest_routes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five smallest rows by count, destination and origin, numbered 1..5."""
    order = [F.col(COUNT).asc_nulls_first(), F.col(DEST).asc_nulls_first(), F.col(ORIGIN).asc_nulls_first()]
    head = top_k(load_flights(spark, root), order, k, name="pos")
    return head.select(F.col("pos").cast("int"), DEST, ORIGIN, COUNT)


def flight_routes_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Every row with its position by count descending, destination and origin ascending.

    Directions are given per key, never parsed from text such as
    ``'count desc'`` (which Spark reads as an alias and sorts ascending).
    """
    order = [F.col(COUNT).desc_nulls_last(), F.col(DEST).asc_nulls_first(), F.col(ORIGIN).asc_nulls_first()]
    numbered = ordered_positions(spark, load_flights(spark, root), order)
    return numbered.select("pos", DEST, ORIGIN, COUNT)


def limit_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A quick preview: any ``n`` rows, unordered."""
    return load_flights(spark, root).limit(n)


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite a CSV folder with the flight rows and read it back."""
    path = output_path(spark, "flight_counts_csv")
    write_csv(load_flights(spark, root), path)
    return read_csv(spark, path, schemas.FLIGHT_COUNTS, keep_empty=True)


def json_sink(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite a JSON-lines folder with per-destination totals and read it back."""
    path = output_path(spark, "destination_totals_json")
    totals = destination_totals(load_flights(spark, root))
    write_json(totals, path)
    return read_json(spark, path, totals.schema)


# ------------------------------------------------ reference SQL (DuckDB)

FLIGHT_DESTINATION_COUNTS_DUCKDB = (
    "SELECT DEST_COUNTRY_NAME, CAST(COUNT(*) AS BIGINT) AS count FROM flight_counts GROUP BY 1"
)
FLIGHT_DESTINATION_TOTALS_DUCKDB = (
    "SELECT DEST_COUNTRY_NAME, CAST(SUM(count) AS BIGINT) AS destination_total FROM flight_counts GROUP BY 1"
)
FLIGHT_MAX_COUNT_DUCKDB = "SELECT MAX(count) AS max_count FROM flight_counts"
FLIGHT_TOP_DESTINATIONS_DUCKDB = f"""
{FLIGHT_DESTINATION_TOTALS_DUCKDB}
ORDER BY destination_total DESC NULLS LAST, DEST_COUNTRY_NAME ASC LIMIT 5
"""
FLIGHT_DISTINCT_ROUTES_DUCKDB = "SELECT DISTINCT ORIGIN_COUNTRY_NAME, DEST_COUNTRY_NAME FROM flight_counts"
FLIGHT_ROUTE_COUNT_DUCKDB = """
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT ORIGIN_COUNTRY_NAME, DEST_COUNTRY_NAME
                                          FROM flight_counts)) AS routes,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT ORIGIN_COUNTRY_NAME FROM flight_counts)) AS origins
"""
FLIGHT_AVG_WITH_DISTINCT_DUCKDB = """
SELECT AVG(count) AS avg_count, CAST(COUNT(DISTINCT DEST_COUNTRY_NAME) AS BIGINT) AS distinct_destinations
FROM flight_counts
"""
FLIGHT_ANNOTATED_DUCKDB = """
SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, count,
       DEST_COUNTRY_NAME = ORIGIN_COUNTRY_NAME AS withinCountry, CAST(1 AS INTEGER) AS One,
       count - 5 AS count_minus_5, ((count - 5) * 200) - 6 < count AS grows
FROM flight_counts
"""
FLIGHT_SMALL_ROUTES_DUCKDB = "SELECT * FROM flight_counts WHERE count < 2 AND ORIGIN_COUNTRY_NAME <> 'Valdoria'"
FLIGHT_SMALLEST_ROUTES_DUCKDB = """
SELECT CAST(row_number() OVER (ORDER BY count ASC NULLS FIRST, DEST_COUNTRY_NAME ASC NULLS FIRST,
                               ORIGIN_COUNTRY_NAME ASC NULLS FIRST) AS INTEGER) AS pos,
       DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, count
FROM flight_counts
ORDER BY pos LIMIT 5
"""
FLIGHT_ROUTES_SORTED_DUCKDB = """
SELECT row_number() OVER (ORDER BY count DESC NULLS LAST, DEST_COUNTRY_NAME ASC NULLS FIRST,
                          ORIGIN_COUNTRY_NAME ASC NULLS FIRST) AS pos,
       DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, count
FROM flight_counts
"""
FLIGHT_COLUMN_OPERATIONS_DUCKDB = """
SELECT DEST_COUNTRY_NAME AS "Flying to", CAST(count AS DOUBLE) AS "Flights",
       ORIGIN_COUNTRY_NAME || ' > ' || DEST_COUNTRY_NAME AS "Route"
FROM flight_counts
"""
CSV_SINK_DUCKDB = "SELECT * FROM flight_counts"
JSON_SINK_DUCKDB = FLIGHT_DESTINATION_TOTALS_DUCKDB
