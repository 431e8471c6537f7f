"""Demand over time, from the final rows: trips underway at once, spells of close pickups and a forecast."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.operators.forecast import forecast_hours
from cabmetrics.operators.intervals import busy_spells, peak_underway
from cabmetrics.plans.dashboard import FINAL_ROWS_SQL, final_rows


def peak_trips_underway(spark: SparkSession, root: str) -> DataFrame:
    """The most trips underway at once on each day, and from when: how many cabs were needed."""
    return peak_underway(final_rows(spark, root))


PEAK_TRIPS_UNDERWAY_SQL = f"""
WITH trips AS (
    SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM ({FINAL_ROWS_SQL})
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime
), changes AS (
    SELECT p AS t, 1 AS n FROM trips
    UNION ALL SELECT d, -1 FROM trips
    UNION ALL SELECT unnest(generate_series((SELECT date_trunc('day', min(p)) FROM trips), (SELECT max(d) FROM trips),
                                            INTERVAL 1 DAY)), 0
), underway AS (
    SELECT t, SUM(SUM(n)) OVER (ORDER BY t) AS n FROM changes GROUP BY t
)
SELECT CAST(t AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak_trips, arg_min(t, (-n, t)) AS peak_start
FROM underway GROUP BY 1 HAVING max(n) > 0"""


def busy_spells_by_zone(spark: SparkSession, root: str, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Spells of pickups in a zone that follow one another by less than ``gap``."""
    return busy_spells(final_rows(spark, root), gap=gap)


BUSY_SPELLS_BY_ZONE_SQL = f"""
WITH gaps AS (
    SELECT PULocationID, tpep_pickup_datetime AS t,
           coalesce(t - lag(t) OVER (PARTITION BY PULocationID ORDER BY t) >= INTERVAL 30 MINUTE, true) AS starts
    FROM ({FINAL_ROWS_SQL})
), spells AS (
    SELECT PULocationID, t,
           SUM(CAST(starts AS INT)) OVER (PARTITION BY PULocationID ORDER BY t) AS spell
    FROM gaps
)
SELECT PULocationID, min(t) AS spell_start, max(t) AS spell_end, COUNT(*) AS trips
FROM spells GROUP BY PULocationID, spell"""


def forecast_demand(
    spark: SparkSession,
    root: str,
    cutoff: datetime = datetime(2023, 11, 24),
    horizon: timedelta = timedelta(days=7),
) -> DataFrame:
    """Expected pickups per borough in each hour after ``cutoff``, beside the actual ones: how many cabs to plan."""
    return forecast_hours(final_rows(spark, root), "pickup_borough", cutoff, horizon)
