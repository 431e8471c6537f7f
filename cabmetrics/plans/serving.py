"""Queries over the serving table as stored: reads, filters, deduplication and audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.functions.time import year_month
from cabmetrics.operators import audit
from cabmetrics.operators.dedup import latest
from cabmetrics.operators.filters import filter_dimensions as _filter_dimensions
from cabmetrics.operators.filters import filter_month as _filter_month
from cabmetrics.operators.filters import filter_time_range as _filter_time_range
from cabmetrics.plans import upkeep
from cabmetrics.plans.dashboard import FINAL_ROWS_SQL
from cabmetrics.plans.warehouse import Warehouse
from cabmetrics.schema import DAY, IDENTITY, SERVING_COLUMNS
from cabmetrics.sources import fs

SERVING_COLUMN_LIST = ", ".join(SERVING_COLUMNS)


def dedup_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """One row per trip identity, carrying the highest load version."""
    return latest(Warehouse(spark, root).stored)


DEDUP_LATEST_VERSION_SQL = FINAL_ROWS_SQL


def scan_serving_table(spark: SparkSession, root: str, final: bool = True) -> DataFrame:
    """The serving table for ad hoc queries; deduplicated unless ``final`` is false."""
    stored = Warehouse(spark, root).stored
    return latest(stored) if final else stored


SCAN_SERVING_TABLE_SQL = FINAL_ROWS_SQL


def filter_month(spark: SparkSession, root: str, yyyymm: int = 202310) -> DataFrame:
    """Stored rows, every version and repeat, whose pickup day is in month ``yyyymm``."""
    return _filter_month(Warehouse(spark, root).stored, yyyymm)


FILTER_MONTH_SQL = f"""
SELECT {SERVING_COLUMN_LIST} FROM stored_trips
WHERE pickup_datetime BETWEEN DATE '2023-10-01' AND DATE '2023-10-31'"""


def filter_time_range(
    spark: SparkSession,
    root: str,
    start: datetime = datetime(2023, 10, 15, 6, 0, 0),
    end: datetime = datetime(2023, 11, 2, 0, 0, 0),
) -> DataFrame:
    """Stored rows with ``start <= pickup < end`` (wall clock)."""
    return _filter_time_range(Warehouse(spark, root).stored, start, end)


FILTER_TIME_RANGE_SQL = f"""
SELECT {SERVING_COLUMN_LIST} FROM stored_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-10-15 06:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2023-11-02 00:00:00'"""


def filter_dimensions(
    spark: SparkSession,
    root: str,
    include: dict | None = None,
    exclude: dict | None = None,
) -> DataFrame:
    """Stored rows passing the dashboard filter (default: two boroughs, no payment 3 or 4)."""
    if include is None:
        include = {"pickup_borough": ["Northgate", "Eastbank"]}
    if exclude is None:
        exclude = {"payment_type": ["3", "4"]}
    return _filter_dimensions(Warehouse(spark, root).stored, include, exclude)


FILTER_DIMENSIONS_SQL = f"""
SELECT {SERVING_COLUMN_LIST} FROM stored_trips
WHERE pickup_borough IN ('Northgate', 'Eastbank')
  AND (payment_type IS NULL OR payment_type NOT IN ('3', '4'))"""


def year_month_of_pickup(spark: SparkSession, root: str) -> DataFrame:
    """Each stored row's pickup day and its YYYYMM."""
    stored = Warehouse(spark, root).stored
    return stored.select(DAY, year_month(DAY).alias("year_month"))


YEAR_MONTH_SQL = """
SELECT pickup_datetime, CAST(year(pickup_datetime) * 100 + month(pickup_datetime) AS INTEGER) AS year_month
FROM stored_trips"""


def monthly_trip_count(spark: SparkSession, root: str, yyyymm: int | None = None) -> DataFrame:
    """Stored rows per pickup month, optionally for one month."""
    return audit.monthly_counts(Warehouse(spark, root).stored, yyyymm)


MONTHLY_TRIP_COUNT_SQL = """
SELECT CAST(year(pickup_datetime) * 100 + month(pickup_datetime) AS INTEGER) AS month, COUNT(*) AS count
FROM stored_trips GROUP BY 1"""


def dedup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup month: stored rows, distinct identities and duplicates."""
    return audit.dedup_audit(Warehouse(spark, root).stored)


DEDUP_AUDIT_SQL = f"""
WITH per_identity AS (
    SELECT {", ".join(IDENTITY)}, COUNT(*) AS copies FROM stored_trips GROUP BY ALL
)
SELECT CAST(year(pickup_datetime) * 100 + month(pickup_datetime) AS INTEGER) AS month,
       CAST(SUM(copies) AS BIGINT) AS stored, COUNT(*) AS "unique",
       CAST(SUM(copies) AS BIGINT) - COUNT(*) AS duplicates
FROM per_identity GROUP BY 1"""


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows and pickup days per pickup month and load version."""
    return audit.version_history(Warehouse(spark, root).stored)


VERSION_HISTORY_SQL = """
SELECT CAST(year(pickup_datetime) * 100 + month(pickup_datetime) AS INTEGER) AS month, _version,
       COUNT(*) AS rows, COUNT(DISTINCT pickup_datetime) AS days
FROM stored_trips GROUP BY 1, 2"""


def partition_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day partition: rows, unique trips, versions and the newest version."""
    return audit.partition_day_counts(Warehouse(spark, root).stored)


PARTITION_DAY_COUNTS_SQL = f"""
WITH per_day AS (
    SELECT pickup_datetime, COUNT(*) AS rows, COUNT(DISTINCT _version) AS versions, MAX(_version) AS newest_version
    FROM stored_trips GROUP BY 1
), uniq AS (
    SELECT pickup_datetime, COUNT(*) AS "unique" FROM (SELECT DISTINCT {", ".join(IDENTITY)} FROM stored_trips) GROUP BY 1
)
SELECT per_day.pickup_datetime, rows, uniq."unique", versions, newest_version
FROM per_day JOIN uniq USING (pickup_datetime)"""


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per recorded load: rows and pickup days the serving table still holds under its version."""
    wh = Warehouse(spark, root)
    return audit.load_reconciliation(wh.ledger, wh.stored)


LOAD_RECONCILIATION_SQL = """
WITH per_version AS (
    SELECT _version, COUNT(*) AS stored_rows, COUNT(DISTINCT pickup_datetime) AS stored_days,
           MIN(pickup_datetime) AS first_day, MAX(pickup_datetime) AS last_day
    FROM stored_trips GROUP BY _version
)
SELECT l.month, coalesce(l._version, v._version) AS _version, l.row_count,
       coalesce(v.stored_rows, 0) AS stored_rows, coalesce(v.stored_days, 0) AS stored_days,
       v.first_day, v.last_day
FROM load_ledger l FULL OUTER JOIN per_version v ON l._version = v._version"""


def corrected_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips stored with several different tips or totals, which revenue counts repeatedly."""
    return audit.corrected_trips(Warehouse(spark, root).stored)


CORRECTED_TRIPS_SQL = f"""
SELECT {", ".join(audit.TRIP_KEY)}, COUNT(DISTINCT (tip_amount, total_amount)) AS amounts,
       min(tip_amount) AS lowest_tip, max(tip_amount) AS highest_tip,
       min(total_amount) AS lowest_total, max(total_amount) AS highest_total
FROM stored_trips GROUP BY {", ".join(audit.TRIP_KEY)} HAVING amounts > 1"""


def load_changes(spark: SparkSession, root: str, month: int = 202310) -> DataFrame:
    """Per pickup day, how many trips the latest reload of ``month`` withdrew and added.

    The trips themselves are written to a folder under the checkpoint root.
    """
    wh = Warehouse(spark, root)
    return upkeep.compare_loads(wh.stored, *upkeep.last_two_loads(wh.ledger, month), fs.scratch_dir(spark, "load-changes"))


LOAD_CHANGES_SQL = f"""
WITH loads AS (
    SELECT DISTINCT _version AS v FROM load_ledger WHERE month = 202310 ORDER BY v DESC LIMIT 2
), copies AS (
    SELECT {", ".join(IDENTITY)},
           COUNT(*) FILTER (WHERE _version = (SELECT min(v) FROM loads)) AS b,
           COUNT(*) FILTER (WHERE _version = (SELECT max(v) FROM loads)) AS a
    FROM stored_trips GROUP BY ALL
)
SELECT pickup_datetime, CAST(SUM(b) AS BIGINT) AS trips_before, CAST(SUM(a) AS BIGINT) AS trips_after,
       CAST(SUM(greatest(b - a, 0)) AS BIGINT) AS withdrawn, CAST(SUM(greatest(a - b, 0)) AS BIGINT) AS added
FROM copies WHERE a + b > 0 GROUP BY pickup_datetime"""


def restated_reports(spark: SparkSession, root: str) -> DataFrame:
    """What the dashboard reported for each month after each load: why earlier reports changed."""
    return audit.restated_reports(Warehouse(spark, root).stored)


RESTATED_REPORTS_SQL = f"""
WITH trips AS (
    SELECT {", ".join(IDENTITY)}, MIN(_version) AS first_load FROM stored_trips GROUP BY ALL
)
SELECT l._version, CAST(year(pickup_datetime) * 100 + month(pickup_datetime) AS INTEGER) AS month,
       COUNT(*) AS total_trips_measure, SUM(total_amount) AS total_revenue_measure
FROM (SELECT DISTINCT _version FROM stored_trips) l JOIN trips ON first_load <= l._version
GROUP BY 1, 2"""
