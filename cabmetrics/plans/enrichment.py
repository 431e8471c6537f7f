"""Jobs that read landed trip files and show each enrichment step on its own.

Each takes ``(spark, root)`` and reads the landed files and the zone lookup under ``root``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.functions.time import duration_minutes, hour_of_day, pickup_date
from cabmetrics.functions.version import version_stamp
from cabmetrics.operators.enrich import conform, enrich, project_trips, with_zone
from cabmetrics.plans.sql import load_template, run_sql
from cabmetrics.plans.warehouse import Warehouse
from cabmetrics.schema import DROPOFF, PICKUP, RAW_TRIP_COLUMNS

# Load clock the jobs below use unless given another: 2024-01-15 10:00:00 UTC.
DEFAULT_CLOCK = datetime(2024, 1, 15, 10, 0, 0, tzinfo=timezone.utc)

RAW_COLUMN_LIST = ", ".join(RAW_TRIP_COLUMNS)

# Zone lookup keyed by the integer read of the trimmed LocationID, in DuckDB SQL.
ZONES_SQL = """
    SELECT CAST(trim("LocationID") AS BIGINT) AS zone_id, "Borough", "Zone"
    FROM taxi_zones
    WHERE regexp_full_match(trim("LocationID"), '[+-]?[0-9]+')"""


def scan_trips_parquet(spark: SparkSession, root: str, name: str = "yellow_tripdata_2024-01.parquet") -> DataFrame:
    """Rows of one landed file with the file's own schema; a missing file raises."""
    return Warehouse(spark, root).landing.file(name)


SCAN_TRIPS_PARQUET_SQL = """
SELECT * EXCLUDE (source_file) FROM trip_records WHERE source_file = 'yellow_tripdata_2024-01.parquet'"""


def scan_merge_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file of both layouts as one table with the union of their columns."""
    return Warehouse(spark, root).landing.merged()


SCAN_MERGE_SCHEMA_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       CAST(payment_type AS DOUBLE) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       CAST(NULL AS DOUBLE) AS cbd_congestion_fee, source_file
FROM trip_records
UNION ALL
SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE),
       trip_distance, CAST(RatecodeID AS DOUBLE), store_and_fwd_flag, CAST(PULocationID AS BIGINT),
       CAST(DOLocationID AS BIGINT), payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, source_file
FROM trip_records_recent"""


def scan_months(
    spark: SparkSession, root: str, months: tuple[int, ...] = (202312, 202401, 202402, 202403, 202404)
) -> DataFrame:
    """Raw trips of the files for ``months`` in one schema, tagged with each file's month."""
    return Warehouse(spark, root).landing.months(months)


SCAN_MONTHS_SQL = f"""
SELECT {RAW_COLUMN_LIST},
       CAST(replace(substr(source_file, 17, 7), '-', '') AS INTEGER) AS month
FROM trip_records
UNION ALL
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
       trip_distance, fare_amount, tip_amount, total_amount,
       CASE WHEN payment_type = floor(payment_type) THEN CAST(payment_type AS BIGINT) END,
       CAST(replace(substr(source_file, 17, 7), '-', '') AS INTEGER)
FROM trip_records_recent"""


def project_trip_columns(spark: SparkSession, root: str) -> DataFrame:
    """The nine raw columns the enrichment reads, every landed row kept."""
    return project_trips(Warehouse(spark, root).trips)


PROJECT_TRIP_COLUMNS_SQL = f"SELECT {RAW_COLUMN_LIST} FROM trip_records"


def enrich_trips(spark: SparkSession, root: str, now: datetime = DEFAULT_CLOCK) -> DataFrame:
    """Every landed trip with pickup date, duration, hour, version and zone names."""
    wh = Warehouse(spark, root)
    return enrich(wh.trips, wh.lookup, now=now)


def _enriched_sql(version: int) -> str:
    return f"""
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, CAST(t.tpep_pickup_datetime AS DATE) AS pickup_datetime,
       t.PULocationID, t.DOLocationID, t.trip_distance, t.fare_amount, t.tip_amount, t.total_amount, t.payment_type,
       round((trunc(epoch(t.tpep_dropoff_datetime)) - trunc(epoch(t.tpep_pickup_datetime))) / 60.0, 2) AS trip_duration,
       lpad(CAST(hour(t.tpep_pickup_datetime) AS VARCHAR), 2, '0') AS hour_of_day,
       pz."Borough" AS pickup_borough, pz."Zone" AS pickup_zone,
       dz."Borough" AS dropoff_borough, dz."Zone" AS dropoff_zone,
       CAST({version} AS BIGINT) AS _version
FROM trip_records t
LEFT JOIN ({ZONES_SQL}) pz ON t.PULocationID = pz.zone_id
LEFT JOIN ({ZONES_SQL}) dz ON t.DOLocationID = dz.zone_id"""


ENRICH_TRIPS_SQL = _enriched_sql(version_stamp(DEFAULT_CLOCK))


def conform_serving_schema(spark: SparkSession, root: str, now: datetime = DEFAULT_CLOCK) -> DataFrame:
    """Enriched trips coerced to the serving types, NULLs filled."""
    wh = Warehouse(spark, root)
    return conform(enrich(wh.trips, wh.lookup, now=now))


CONFORM_SERVING_SCHEMA_SQL = f"""
SELECT coalesce(date_trunc('second', tpep_pickup_datetime), TIMESTAMP '1970-01-01 00:00:00') AS tpep_pickup_datetime,
       coalesce(date_trunc('second', tpep_dropoff_datetime), TIMESTAMP '1970-01-01 00:00:00') AS tpep_dropoff_datetime,
       coalesce(pickup_datetime, DATE '1970-01-01') AS pickup_datetime,
       coalesce(CAST(PULocationID AS INTEGER), 0) AS PULocationID,
       coalesce(CAST(DOLocationID AS INTEGER), 0) AS DOLocationID,
       coalesce(trip_distance, 0) AS trip_distance, coalesce(fare_amount, 0) AS fare_amount,
       coalesce(tip_amount, 0) AS tip_amount, coalesce(total_amount, 0) AS total_amount,
       coalesce(CAST(payment_type AS VARCHAR), '') AS payment_type,
       coalesce(trip_duration, 0) AS trip_duration, coalesce(hour_of_day, '') AS hour_of_day,
       coalesce(pickup_borough, '') AS pickup_borough, coalesce(pickup_zone, '') AS pickup_zone,
       coalesce(dropoff_borough, '') AS dropoff_borough, coalesce(dropoff_zone, '') AS dropoff_zone,
       _version
FROM ({ENRICH_TRIPS_SQL}) AS enriched"""


def join_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    """The nine raw columns plus pickup borough and zone; unmatched trips kept."""
    wh = Warehouse(spark, root)
    return with_zone(project_trips(wh.trips), wh.lookup, "PULocationID", "pickup")


JOIN_PICKUP_ZONE_SQL = f"""
SELECT {", ".join("t." + c for c in RAW_TRIP_COLUMNS)}, z."Borough" AS pickup_borough, z."Zone" AS pickup_zone
FROM trip_records t LEFT JOIN ({ZONES_SQL}) z ON t.PULocationID = z.zone_id"""


def join_dropoff_zone(spark: SparkSession, root: str) -> DataFrame:
    """The nine raw columns plus drop-off borough and zone; unmatched trips kept."""
    wh = Warehouse(spark, root)
    return with_zone(project_trips(wh.trips), wh.lookup, "DOLocationID", "dropoff")


JOIN_DROPOFF_ZONE_SQL = f"""
SELECT {", ".join("t." + c for c in RAW_TRIP_COLUMNS)}, z."Borough" AS dropoff_borough, z."Zone" AS dropoff_zone
FROM trip_records t LEFT JOIN ({ZONES_SQL}) z ON t.DOLocationID = z.zone_id"""


def pickup_date_of_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each landed trip's pickup time and wall-clock pickup date."""
    return Warehouse(spark, root).trips.select(PICKUP, pickup_date(PICKUP).alias("pickup_datetime"))


PICKUP_DATE_SQL = "SELECT tpep_pickup_datetime, CAST(tpep_pickup_datetime AS DATE) AS pickup_datetime FROM trip_records"


def trip_duration_of_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each landed trip's times and duration in minutes on whole seconds, 2 decimals."""
    return Warehouse(spark, root).trips.select(
        PICKUP, DROPOFF, duration_minutes(PICKUP, DROPOFF).alias("trip_duration")
    )


TRIP_DURATION_MINUTES_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       round((trunc(epoch(tpep_dropoff_datetime)) - trunc(epoch(tpep_pickup_datetime))) / 60.0, 2) AS trip_duration
FROM trip_records"""


def hour_of_day_of_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each landed trip's pickup time and its two-digit pickup hour."""
    return Warehouse(spark, root).trips.select(PICKUP, hour_of_day(PICKUP).alias("hour_of_day"))


HOUR_OF_DAY_SQL = """
SELECT tpep_pickup_datetime, lpad(CAST(hour(tpep_pickup_datetime) AS VARCHAR), 2, '0') AS hour_of_day
FROM trip_records"""


def sql_template(spark: SparkSession, root: str, now: datetime = DEFAULT_CLOCK) -> DataFrame:
    """The enrichment run from its SQL template, with trips and zones bound to placeholders."""
    wh = Warehouse(spark, root)
    return run_sql(
        spark,
        load_template("enrich_trips.sql"),
        args={"version": version_stamp(now)},
        trips=wh.trips,
        zones=wh.zones,
    )
