-- Enrich raw trips: pickup date, duration in minutes, pickup hour, load version and the
-- pickup and drop-off zone names. Placeholders: the trips and zones tables in braces, and
-- the named parameter version.
WITH zones AS (
    SELECT
        CASE WHEN regexp_replace(LocationID, r'^\s+|\s+$', '') RLIKE '^[+-]?[0-9]+$' THEN try_cast(regexp_replace(LocationID, r'^\s+|\s+$', '') AS BIGINT) END AS zone_id,
        Borough,
        Zone
    FROM {zones}
),
trips AS (
    SELECT
        tpep_pickup_datetime,
        tpep_dropoff_datetime,
        to_date(tpep_pickup_datetime) AS pickup_datetime,
        PULocationID,
        DOLocationID,
        trip_distance,
        fare_amount,
        tip_amount,
        total_amount,
        payment_type,
        round(CAST(unix_timestamp(tpep_dropoff_datetime) - unix_timestamp(tpep_pickup_datetime) AS DOUBLE) / 60, 2)
            AS trip_duration,
        lpad(CAST(hour(tpep_pickup_datetime) AS STRING), 2, '0') AS hour_of_day,
        CAST(:version AS BIGINT) AS _version
    FROM {trips}
)
SELECT
    t.tpep_pickup_datetime,
    t.tpep_dropoff_datetime,
    t.pickup_datetime,
    t.PULocationID,
    t.DOLocationID,
    t.trip_distance,
    t.fare_amount,
    t.tip_amount,
    t.total_amount,
    t.payment_type,
    t.trip_duration,
    t.hour_of_day,
    pickup_zones.Borough AS pickup_borough,
    pickup_zones.Zone AS pickup_zone,
    dropoff_zones.Borough AS dropoff_borough,
    dropoff_zones.Zone AS dropoff_zone,
    t._version
FROM trips AS t
LEFT JOIN zones AS pickup_zones ON t.PULocationID = pickup_zones.zone_id
LEFT JOIN zones AS dropoff_zones ON t.DOLocationID = dropoff_zones.zone_id
