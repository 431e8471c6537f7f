"""Jobs that check landed files and the zone lookup before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.operators import quality
from cabmetrics.plans.enrichment import ZONES_SQL
from cabmetrics.plans.warehouse import Warehouse
from cabmetrics.sources import fs
from cabmetrics.sources.zones import write_validated_zones, zone_ids


def file_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file of both layouts: rows, repeats and anomaly counts."""
    wh = Warehouse(spark, root)
    return quality.file_quality_report(wh.landing.merged(), zone_ids(wh.zones))


def unmatched_location_ids(spark: SparkSession, root: str) -> DataFrame:
    """Zone ids in landed trips that match no lookup row, per side, with trip counts."""
    wh = Warehouse(spark, root)
    return quality.unmatched_location_ids(wh.trips, zone_ids(wh.zones))


UNMATCHED_LOCATION_IDS_SQL = f"""
WITH ids AS (SELECT DISTINCT zone_id FROM ({ZONES_SQL})),
sides AS (
    SELECT 'pickup' AS side, PULocationID AS location_id FROM trip_records
    UNION ALL
    SELECT 'dropoff' AS side, DOLocationID AS location_id FROM trip_records
)
SELECT side, location_id, COUNT(*) AS trips
FROM sides
WHERE location_id IS NULL OR location_id NOT IN (SELECT zone_id FROM ids)
GROUP BY side, location_id"""


def validate_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Zone lookup rows that would break or fan out the joins, with the reason.

    The clean lookup and the quarantined rows are written to separate folders under the
    checkpoint root; the quarantined rows are returned as read back.
    """
    wh = Warehouse(spark, root)
    out = fs.scratch_dir(spark, "zone-validation")
    _, quarantined = write_validated_zones(wh.zones, f"{out}/clean", f"{out}/quarantine")
    return quarantined


VALIDATE_ZONE_LOOKUP_SQL = """
WITH keyed AS (
    SELECT "LocationID", "Borough", "Zone",
           CASE WHEN regexp_full_match(trim("LocationID"), '[+-]?[0-9]+') THEN TRY_CAST(trim("LocationID") AS BIGINT) END AS zone_id
    FROM taxi_zones
), counted AS (
    SELECT *, COUNT(*) OVER (PARTITION BY zone_id) AS n FROM keyed
)
SELECT "LocationID", "Borough", "Zone",
       CASE WHEN zone_id IS NULL THEN 'not_integer' ELSE 'duplicate_id' END AS reason
FROM counted
WHERE zone_id IS NULL OR n > 1"""


def days_touched_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file of both layouts: the pickup days it writes into, with row counts."""
    return quality.days_touched_by_file(Warehouse(spark, root).landing.raw())


DAYS_TOUCHED_BY_FILE_SQL = """
WITH landed AS (
    SELECT source_file, tpep_pickup_datetime FROM trip_records
    UNION ALL
    SELECT source_file, tpep_pickup_datetime FROM trip_records_recent
)
SELECT source_file, CAST(tpep_pickup_datetime AS DATE) AS pickup_datetime, COUNT(*) AS rows,
       coalesce(year(tpep_pickup_datetime) * 100 + month(tpep_pickup_datetime)
                = CAST(replace(substr(source_file, 17, 7), '-', '') AS INTEGER), false) AS in_month
FROM landed GROUP BY 1, 2, 4"""


FILE_QUALITY_REPORT_SQL = f"""
WITH ids AS (SELECT DISTINCT zone_id FROM ({ZONES_SQL})),
landed AS (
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
    FROM trip_records_recent
), distinct_rows AS (
    SELECT source_file, COUNT(*) AS n FROM (SELECT DISTINCT * FROM landed) GROUP BY source_file
)
SELECT l.source_file,
       COUNT(*) AS rows,
       COUNT(*) - any_value(d.n) AS repeated_rows,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_dropoff,
       COUNT(*) FILTER (WHERE trunc(epoch(tpep_dropoff_datetime)) < trunc(epoch(tpep_pickup_datetime))) AS negative_duration,
       COUNT(*) FILTER (WHERE trunc(epoch(tpep_dropoff_datetime)) = trunc(epoch(tpep_pickup_datetime))) AS zero_duration,
       COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       COUNT(*) FILTER (WHERE total_amount < 0) AS negative_total,
       COUNT(*) FILTER (WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT zone_id FROM ids)) AS unmatched_pickup,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL
                        AND year(tpep_pickup_datetime) * 100 + month(tpep_pickup_datetime)
                            <> CAST(replace(substr(l.source_file, 17, 7), '-', '') AS INTEGER)) AS outside_month
FROM landed l JOIN distinct_rows d ON l.source_file = d.source_file
GROUP BY l.source_file"""
