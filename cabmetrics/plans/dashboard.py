"""Dashboard queries over the serving table.

Every query reads the final rows (one per trip identity, newest version) unless it says
otherwise, so that replayed loads count once. Each job takes ``(spark, root)``. The SQL
constants state the same results in portable SQL over the same tables; the test suite runs
them on DuckDB and compares.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmetrics.operators.dedup import latest
from cabmetrics.operators.enrich import enrich_for_serving
from cabmetrics.plans.metrics import default_view
from cabmetrics.plans.rollup import build_rollup, measure_parts
from cabmetrics.plans.warehouse import Warehouse
from cabmetrics.schema import IDENTITY

VIEW = default_view()

MEASURES_SQL = """
    COUNT(*) AS total_trips_measure,
    AVG(trip_distance) AS average_trip_distance_measure,
    SUM(fare_amount) AS total_fare_amount_measure,
    AVG(fare_amount) AS average_fare_amount_measure,
    SUM(tip_amount) AS total_tip_amount_measure,
    AVG(tip_amount) AS average_tip_amount_measure,
    SUM(total_amount) AS total_revenue_measure,
    AVG(trip_duration) AS average_trip_duration_measure,
    MAX(trip_distance) AS max_trip_distance_measure,
    MIN(trip_distance) AS min_trip_distance_measure"""

# Final rows of the serving table: one per identity, newest version.
FINAL_ROWS_SQL = f"""
    SELECT {", ".join(IDENTITY)}, MAX(_version) AS _version
    FROM stored_trips
    GROUP BY {", ".join(IDENTITY)}"""


def final_rows(spark: SparkSession, root: str) -> DataFrame:
    return latest(Warehouse(spark, root).stored)


# -- the flagship slice -------------------------------------------------------------


def borough_hour_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and mean duration by pickup borough and hour, from newly landed files.

    Every landed trip is enriched and conformed, rows identical in all serving columns but
    the version count once, and the three measures are computed per (borough, hour).
    """
    wh = Warehouse(spark, root)
    trips = enrich_for_serving(wh.trips, wh.lookup, version=0)
    # Equal rows are brought together first, so tasks that read much of a file don't hold all its rows as groups.
    unique = trips.select(*IDENTITY).repartition(*IDENTITY).distinct()
    return VIEW.query(
        unique,
        ["total_trips_measure", "total_revenue_measure", "average_trip_duration_measure"],
        ["pickup_borough", "hour_of_day"],
    )


BOROUGH_HOUR_SUMMARY_SQL = """
WITH zones AS (
    SELECT CAST(trim("LocationID") AS BIGINT) AS zone_id, "Borough", "Zone"
    FROM taxi_zones
    WHERE regexp_full_match(trim("LocationID"), '[+-]?[0-9]+')
), trips AS (
    SELECT DISTINCT
        date_trunc('second', t.tpep_pickup_datetime) AS p,
        date_trunc('second', t.tpep_dropoff_datetime) AS d,
        t.PULocationID, t.DOLocationID, t.trip_distance, t.fare_amount, t.tip_amount,
        t.total_amount, t.payment_type,
        round((trunc(epoch(t.tpep_dropoff_datetime)) - trunc(epoch(t.tpep_pickup_datetime))) / 60.0, 2) AS trip_duration,
        coalesce(lpad(CAST(hour(t.tpep_pickup_datetime) AS VARCHAR), 2, '0'), '') AS hour_of_day,
        coalesce(pz."Borough", '') AS pickup_borough,
        coalesce(pz."Zone", '') AS pickup_zone,
        coalesce(dz."Borough", '') AS dropoff_borough,
        coalesce(dz."Zone", '') AS dropoff_zone
    FROM trip_records t
    LEFT JOIN zones pz ON t.PULocationID = pz.zone_id
    LEFT JOIN zones dz ON t.DOLocationID = dz.zone_id
)
SELECT pickup_borough, hour_of_day,
       COUNT(*) AS total_trips_measure,
       SUM(coalesce(total_amount, 0)) AS total_revenue_measure,
       AVG(coalesce(trip_duration, 0)) AS average_trip_duration_measure
FROM trips
GROUP BY pickup_borough, hour_of_day
"""


# -- single measures over the final rows ----------------------------------------------


def _extreme(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A minimum or maximum, which repeated rows do not change: no deduplication."""
    return VIEW.query(Warehouse(spark, root).stored, [name])


def _measure(spark: SparkSession, root: str, name: str) -> DataFrame:
    return VIEW.query(final_rows(spark, root), [name])


def total_trips(spark: SparkSession, root: str) -> DataFrame:
    """Number of final rows."""
    return _measure(spark, root, "total_trips_measure")


def average_trip_distance(spark: SparkSession, root: str) -> DataFrame:
    """Mean trip distance over the final rows."""
    return _measure(spark, root, "average_trip_distance_measure")


def total_fare_amount(spark: SparkSession, root: str) -> DataFrame:
    """Sum of fares over the final rows."""
    return _measure(spark, root, "total_fare_amount_measure")


def average_fare_amount(spark: SparkSession, root: str) -> DataFrame:
    """Mean fare per trip over the final rows."""
    return _measure(spark, root, "average_fare_amount_measure")


def total_tip_amount(spark: SparkSession, root: str) -> DataFrame:
    """Sum of tips over the final rows."""
    return _measure(spark, root, "total_tip_amount_measure")


def average_tip_amount(spark: SparkSession, root: str) -> DataFrame:
    """Mean tip per trip, zero tips included, over the final rows."""
    return _measure(spark, root, "average_tip_amount_measure")


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the stored total amount over the final rows."""
    return _measure(spark, root, "total_revenue_measure")


def average_trip_duration(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the stored, rounded durations over the final rows."""
    return _measure(spark, root, "average_trip_duration_measure")


def max_trip_distance(spark: SparkSession, root: str) -> DataFrame:
    """Longest trip distance among the final rows."""
    return _extreme(spark, root, "max_trip_distance_measure")


def min_trip_distance(spark: SparkSession, root: str) -> DataFrame:
    """Shortest trip distance among the final rows."""
    return _extreme(spark, root, "min_trip_distance_measure")


def _single_measure_sql(expression: str, name: str) -> str:
    return f"SELECT {expression} AS {name} FROM ({FINAL_ROWS_SQL}) AS final"


TOTAL_TRIPS_SQL = _single_measure_sql("COUNT(*)", "total_trips_measure")
AVERAGE_TRIP_DISTANCE_SQL = _single_measure_sql("AVG(trip_distance)", "average_trip_distance_measure")
TOTAL_FARE_AMOUNT_SQL = _single_measure_sql("SUM(fare_amount)", "total_fare_amount_measure")
AVERAGE_FARE_AMOUNT_SQL = _single_measure_sql("AVG(fare_amount)", "average_fare_amount_measure")
TOTAL_TIP_AMOUNT_SQL = _single_measure_sql("SUM(tip_amount)", "total_tip_amount_measure")
AVERAGE_TIP_AMOUNT_SQL = _single_measure_sql("AVG(tip_amount)", "average_tip_amount_measure")
TOTAL_REVENUE_SQL = _single_measure_sql("SUM(total_amount)", "total_revenue_measure")
AVERAGE_TRIP_DURATION_SQL = _single_measure_sql("AVG(trip_duration)", "average_trip_duration_measure")
MAX_TRIP_DISTANCE_SQL = _single_measure_sql("MAX(trip_distance)", "max_trip_distance_measure")
MIN_TRIP_DISTANCE_SQL = _single_measure_sql("MIN(trip_distance)", "min_trip_distance_measure")


# -- breakdowns by one dimension -------------------------------------------------------


def _breakdown(spark: SparkSession, root: str, dimension: str) -> DataFrame:
    return VIEW.query(final_rows(spark, root), "*", [dimension])


def by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    """All ten measures per stored payment code."""
    return _breakdown(spark, root, "payment_type")


def by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """All ten measures per pickup clock hour."""
    return _breakdown(spark, root, "hour_of_day")


def by_pickup_borough(spark: SparkSession, root: str) -> DataFrame:
    """All ten measures per pickup borough."""
    return _breakdown(spark, root, "pickup_borough")


def by_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    """All ten measures per pickup zone name."""
    return _breakdown(spark, root, "pickup_zone")


def by_dropoff_borough(spark: SparkSession, root: str) -> DataFrame:
    """All ten measures per drop-off borough."""
    return _breakdown(spark, root, "dropoff_borough")


def by_dropoff_zone(spark: SparkSession, root: str) -> DataFrame:
    """All ten measures per drop-off zone name."""
    return _breakdown(spark, root, "dropoff_zone")


def by_pickup_location_id(spark: SparkSession, root: str) -> DataFrame:
    """All ten measures per pickup zone id (column ``PULocationID``)."""
    return _breakdown(spark, root, "Pickup Location ID")


def by_dropoff_location_id(spark: SparkSession, root: str) -> DataFrame:
    """All ten measures per drop-off zone id (column ``DOLocationID``)."""
    return _breakdown(spark, root, "Drop Off Location ID")


def _breakdown_sql(column: str) -> str:
    return f"SELECT {column}, {MEASURES_SQL} FROM ({FINAL_ROWS_SQL}) AS final GROUP BY {column}"


BY_PAYMENT_TYPE_SQL = _breakdown_sql("payment_type")
BY_HOUR_OF_DAY_SQL = _breakdown_sql("hour_of_day")
BY_PICKUP_BOROUGH_SQL = _breakdown_sql("pickup_borough")
BY_PICKUP_ZONE_SQL = _breakdown_sql("pickup_zone")
BY_DROPOFF_BOROUGH_SQL = _breakdown_sql("dropoff_borough")
BY_DROPOFF_ZONE_SQL = _breakdown_sql("dropoff_zone")
BY_PICKUP_LOCATION_ID_SQL = _breakdown_sql("PULocationID")
BY_DROPOFF_LOCATION_ID_SQL = _breakdown_sql("DOLocationID")


# -- general view queries --------------------------------------------------------------


def metrics_query(
    spark: SparkSession,
    root: str,
    measures: str | list[str] = "*",
    dimensions: tuple[str, ...] = ("pickup_borough", "hour_of_day"),
) -> DataFrame:
    """Any declared measures by any declared dimensions (default: borough and hour)."""
    return VIEW.query(final_rows(spark, root), measures, list(dimensions))


METRICS_QUERY_SQL = (
    f"SELECT pickup_borough, hour_of_day, {MEASURES_SQL} "
    f"FROM ({FINAL_ROWS_SQL}) AS final GROUP BY pickup_borough, hour_of_day"
)


def metrics_timeseries(
    spark: SparkSession, root: str, grain: str = "day", dimensions: tuple[str, ...] = ()
) -> DataFrame:
    """All measures per time bucket of pickup time (default: per day)."""
    return VIEW.timeseries_query(final_rows(spark, root), grain, "*", list(dimensions))


METRICS_TIMESERIES_SQL = f"""
SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS tpep_pickup_datetime, {MEASURES_SQL}
FROM ({FINAL_ROWS_SQL}) AS final
GROUP BY 1"""


def explore_all_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Every measure by each declared dimension in turn: (dimension, value, measures)."""
    return VIEW.explore(final_rows(spark, root), "*", "*")


EXPLORE_ALL_DIMENSIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d.name}' AS dimension, CAST({d.column} AS VARCHAR) AS value, {MEASURES_SQL} "
    f"FROM ({FINAL_ROWS_SQL}) AS final GROUP BY {d.column}"
    for d in VIEW.dimensions
)


def dimension_leaderboard(
    spark: SparkSession,
    root: str,
    dimension: str = "pickup_zone",
    measure: str = "total_revenue_measure",
    k: int = 10,
    ascending: bool = False,
) -> DataFrame:
    """Top ``k`` values of a dimension by a measure, ties broken on the value."""
    return VIEW.top(final_rows(spark, root), dimension, measure, k, ascending)


DIMENSION_LEADERBOARD_SQL = f"""
SELECT pickup_zone, total_revenue_measure, CAST(rank AS INTEGER) AS rank FROM (
    SELECT pickup_zone, SUM(total_amount) AS total_revenue_measure,
           row_number() OVER (ORDER BY SUM(total_amount) DESC, pickup_zone) AS rank
    FROM ({FINAL_ROWS_SQL}) AS final
    GROUP BY pickup_zone
) WHERE rank <= 10"""


def filtered_metrics(
    spark: SparkSession,
    root: str,
    start: datetime = datetime(2023, 10, 1),
    end: datetime = datetime(2023, 11, 1),
    boroughs: tuple[str, ...] = ("Northgate", "Eastbank"),
    excluded_payment_types: tuple[str, ...] = ("3", "4"),
) -> DataFrame:
    """All measures by hour for chosen boroughs and payment types within a time range.

    The filters are written after deduplication; they name identity columns only, so the
    optimizer applies them before the dedup shuffle and the day bounds prune partitions.
    """
    return VIEW.query(
        final_rows(spark, root),
        "*",
        ["hour_of_day"],
        start=start,
        end=end,
        include={"pickup_borough": list(boroughs)},
        exclude={"payment_type": list(excluded_payment_types)},
    )


FILTERED_METRICS_SQL = f"""
SELECT hour_of_day, {MEASURES_SQL}
FROM ({FINAL_ROWS_SQL}) AS final
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-10-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2023-11-01 00:00:00'
  AND pickup_borough IN ('Northgate', 'Eastbank')
  AND payment_type NOT IN ('3', '4')
GROUP BY hour_of_day"""


def stored_vs_final_measures(spark: SparkSession, root: str) -> DataFrame:
    """The measures over the rows as stored and over the final rows, as two rows.

    One scan and one shuffle: rows are grouped by identity once, counting copies; each
    stored measure weights an identity by its copies and each final measure counts it once.
    Copies of one identity share every measured value, so extremes agree for both.
    """
    stored = Warehouse(spark, root).stored
    per_identity = stored.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    weighted = []
    for m in VIEW.measures:
        fn, col = measure_parts(m)
        if fn == "COUNT":
            w = F.sum(copies) if col == "*" else F.sum(F.when(F.col(col).isNotNull(), copies))
            weighted.append(F.coalesce(w, F.lit(0)).cast("bigint").alias(m.name))
        elif fn == "SUM":
            weighted.append(F.sum(F.col(col) * copies).alias(m.name))
        elif fn == "AVG":
            w = F.sum(F.col(col) * copies) / F.sum(F.when(F.col(col).isNotNull(), copies))
            weighted.append(w.alias(m.name))
        else:
            weighted.append(m.column())
    both = per_identity.agg(
        F.struct(F.lit("stored").alias("reading"), *weighted).alias("stored"),
        F.struct(F.lit("final").alias("reading"), *[m.column() for m in VIEW.measures]).alias("final"),
    )
    return both.select(F.explode(F.array("stored", "final")).alias("r")).select("r.*")


STORED_VS_FINAL_MEASURES_SQL = f"""
SELECT 'stored' AS reading, {MEASURES_SQL} FROM stored_trips
UNION ALL
SELECT 'final' AS reading, {MEASURES_SQL} FROM ({FINAL_ROWS_SQL}) AS final"""


def daily_revenue_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per pickup day and pickup borough."""
    return VIEW.timeseries_query(
        final_rows(spark, root), "day", ["total_trips_measure", "total_revenue_measure"], ["pickup_borough"]
    )


DAILY_REVENUE_BY_BOROUGH_SQL = f"""
SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS tpep_pickup_datetime, pickup_borough,
       COUNT(*) AS total_trips_measure, SUM(total_amount) AS total_revenue_measure
FROM ({FINAL_ROWS_SQL}) AS final
GROUP BY 1, 2"""


def hourly_demand_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per pickup hour and pickup zone, for demand heat maps."""
    return VIEW.timeseries_query(
        final_rows(spark, root), "hour", ["total_trips_measure", "total_revenue_measure"], ["pickup_zone"]
    )


HOURLY_DEMAND_BY_ZONE_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS tpep_pickup_datetime, pickup_zone,
       COUNT(*) AS total_trips_measure, SUM(total_amount) AS total_revenue_measure
FROM ({FINAL_ROWS_SQL}) AS final
GROUP BY 1, 2"""


def zone_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Origin-destination matrix by zone name: trips, revenue, mean duration and distance."""
    return VIEW.query(
        final_rows(spark, root),
        ["total_trips_measure", "total_revenue_measure", "average_trip_duration_measure", "average_trip_distance_measure"],
        ["pickup_zone", "dropoff_zone"],
    )


ZONE_PAIR_FLOWS_SQL = f"""
SELECT pickup_zone, dropoff_zone, COUNT(*) AS total_trips_measure, SUM(total_amount) AS total_revenue_measure,
       AVG(trip_duration) AS average_trip_duration_measure, AVG(trip_distance) AS average_trip_distance_measure
FROM ({FINAL_ROWS_SQL}) AS final
GROUP BY 1, 2"""


def top_routes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest pickup-to-drop-off zone id pairs, with revenue and rank."""
    per_pair = final_rows(spark, root).groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("total_trips_measure"), F.sum("total_amount").alias("total_revenue_measure")
    )
    order = [F.col("total_trips_measure").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()]
    winners = per_pair.orderBy(*order).limit(int(k))
    return winners.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


TOP_ROUTES_SQL = f"""
SELECT PULocationID, DOLocationID, total_trips_measure, total_revenue_measure, CAST(rank AS INTEGER) AS rank FROM (
    SELECT PULocationID, DOLocationID, COUNT(*) AS total_trips_measure, SUM(total_amount) AS total_revenue_measure,
           row_number() OVER (ORDER BY COUNT(*) DESC, PULocationID, DOLocationID) AS rank
    FROM ({FINAL_ROWS_SQL}) AS final
    GROUP BY 1, 2
) WHERE rank <= 20"""


def metrics_rollup(spark: SparkSession, root: str, grain: str = "hour") -> DataFrame:
    """Hourly partial aggregates of every measure per dimension value, from the final rows.

    Dashboards answer totals and single-dimension breakdowns over whole hours from this
    table (see :mod:`cabmetrics.plans.rollup`) instead of deduplicating the trip table.
    """
    return build_rollup(VIEW, final_rows(spark, root), grain)


def period_comparison(
    spark: SparkSession,
    root: str,
    start: datetime = datetime(2023, 11, 1),
    end: datetime = datetime(2023, 12, 1),
    dimension: str = "pickup_borough",
) -> DataFrame:
    """Every measure by one dimension in a period, beside the equally long period before it."""
    return VIEW.compare(final_rows(spark, root), dimension, start, end)


PERIOD_COMPARISON_SQL = f"""
WITH trips AS (
    SELECT *, tpep_pickup_datetime >= TIMESTAMP '2023-11-01' AS is_current FROM ({FINAL_ROWS_SQL})
    WHERE tpep_pickup_datetime >= TIMESTAMP '2023-10-02' AND tpep_pickup_datetime < TIMESTAMP '2023-12-01'
), compared AS (
    {" UNION ALL ".join(f"""
    SELECT pickup_borough, '{m.name}' AS measure, CAST({m.expression} FILTER (WHERE is_current) AS DOUBLE) AS cur,
           CAST({m.expression} FILTER (WHERE NOT is_current) AS DOUBLE) AS prev
    FROM trips GROUP BY pickup_borough""" for m in VIEW.measures)}
)
SELECT pickup_borough, measure, cur, prev, cur - prev, CASE WHEN prev <> 0 THEN (cur - prev) / prev END
FROM compared"""
