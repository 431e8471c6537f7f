"""Monthly loads into the serving table: one month, the next pending month, catch-up,
backfill and full rebuild.

A load reads one landed monthly file, enriches and conforms it in one pass (two broadcast
zone joins, no shuffle), and appends it to the day-partitioned table under a single version.
The number of rows written is observed during the write itself, and the ledger row is added
only after the write commits, so a failed load leaves its month pending. Loads never
overwrite: a replay appends a newer copy, and compaction of the days it touched leaves one
row per trip identity.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabmetrics.functions.time import month_first_day, year_month
from cabmetrics.functions.version import version_stamp
from cabmetrics.operators.enrich import conform, enrich, enrich_for_serving
from cabmetrics.plans.enrichment import DEFAULT_CLOCK
from cabmetrics.plans.warehouse import Warehouse
from cabmetrics.schema import DAY, IDENTITY, SOURCE_FILE, VERSION
from cabmetrics.sources import fs
from cabmetrics.sources.landing import Landing, file_month, file_name
from cabmetrics.sources.ledger import Ledger
from cabmetrics.sources.legacy import legacy_trips
from cabmetrics.sources.table import ServingTable

FIRST_MONTH = 201301
# The day the warehouse jobs below take as today unless given another.
DEFAULT_TODAY = date(2024, 4, 15)


class StaleVersionError(ValueError):
    """A load's version is not newer than the rows already stored."""


class FutureMonthError(ValueError):
    """The month to load starts after today."""


@dataclass(frozen=True)
class LoadResult:
    month: int | None
    version: int
    row_count: int


def _month_start(yyyymm: int) -> date:
    return date(int(yyyymm) // 100, int(yyyymm) % 100, 1)


def load_month(
    landing: Landing,
    lookup: DataFrame,
    table: ServingTable,
    yyyymm: int,
    now: datetime | None = None,
    version: int | None = None,
) -> LoadResult:
    """Load one month's landed file: enrich, conform and append under one version.

    Nothing is filtered: pickups outside the month, negative amounts and repeated rows all
    load. A month without a landed file raises before anything is written.
    """
    v = version if version is not None else version_stamp(now)
    raw = landing.month_rows(yyyymm)
    rows = enrich_for_serving(raw, lookup, version=v)
    observed = Observation(f"load_{yyyymm}_{v}_{uuid.uuid4().hex[:8]}")
    table.append(rows, observed)
    return LoadResult(int(yyyymm), v, int(observed.get["rows"]))


def appended_rows(table: ServingTable, version: int) -> DataFrame:
    """The rows a load appended, found by its version.

    Every file of a table holds one version, so Parquet statistics skip the other files.
    """
    return table.read(final=False).where(F.col(VERSION) == F.lit(version))


def pending_months(ledger: DataFrame, today: date, start: int = FIRST_MONTH) -> DataFrame:
    """Months from ``start`` through the month holding ``today`` with no ledger row."""
    first = month_first_day(F.lit(int(start)))
    last = F.trunc(F.lit(today), "month")
    calendar = ledger.agg(F.count(F.lit(1)).alias("_n")).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("_d")
    )
    months = calendar.select(year_month("_d").alias("month"))
    return months.join(ledger.select("month").distinct(), "month", "left_anti")


def next_pending_month(ledger: DataFrame, start: int = FIRST_MONTH) -> int:
    """The smallest month from ``start`` on with no ledger row (``start`` on an empty ledger)."""
    loaded = ledger.select("month").where(F.col("month") >= int(start)).distinct()
    top = loaded.agg(F.max("month").alias("_top"))
    first = month_first_day(F.lit(int(start)))
    candidates = top.select(
        F.explode(
            F.sequence(
                first,
                F.greatest(first, F.add_months(month_first_day(F.coalesce("_top", F.lit(int(start)))), 1)),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("_d")
    ).select(year_month("_d").alias("month"))
    row = candidates.join(loaded, "month", "left_anti").agg(F.min("month")).first()
    return int(row[0]) if row and row[0] is not None else int(start)


def newest_version(table: ServingTable, ledger: Ledger | None = None) -> int | None:
    """The highest version stored in the table or, if given, recorded in the ledger."""
    stored = [table.read(final=False)] + ([ledger.read()] if ledger else [])
    versions = [rows.agg(F.max(VERSION)).first()[0] for rows in stored]
    return max((int(v) for v in versions if v is not None), default=None)


def require_newest(table: ServingTable, ledger: Ledger | None, version: int) -> None:
    """Raise :class:`StaleVersionError` unless ``version`` is newer than all that is stored.

    Rows with an older version would lose to the stored ones in every comparison.
    """
    newest = newest_version(table, ledger)
    if newest is not None and newest >= version:
        raise StaleVersionError(f"version {version} is not newer than the stored {newest}")


def load_next(
    landing: Landing,
    lookup: DataFrame,
    table: ServingTable,
    ledger: Ledger,
    start: int = FIRST_MONTH,
    today: date | None = None,
    now: datetime | None = None,
    version: int | None = None,
) -> LoadResult:
    """Load the next pending month after the ledger and record it.

    Raises :class:`FutureMonthError` (writing nothing) when that month starts after
    ``today``, and propagates a missing file or a failed write, leaving the month pending.
    """
    today = today or datetime.now(timezone.utc).date()
    month = next_pending_month(ledger.read(), start)
    if _month_start(month) > today:
        raise FutureMonthError(f"month {month} starts after {today}")
    version = version_stamp(now) if version is None else version
    require_newest(table, ledger, version)
    result = load_month(landing, lookup, table, month, version=version)
    ledger.record(result.month, result.version, result.row_count)
    return result


def catch_up(
    landing: Landing,
    lookup: DataFrame,
    table: ServingTable,
    ledger: Ledger,
    start: int = FIRST_MONTH,
    today: date | None = None,
    clock: Callable[[], datetime] | None = None,
) -> list[LoadResult]:
    """Load pending months in order until the next one starts after ``today``.

    Each month is loaded and recorded under its own version, newer than all that is stored
    even if the clock is late or does not move between loads. A failure stops the loop and leaves that
    month pending.
    """
    today = today or datetime.now(timezone.utc).date()
    clock = clock or (lambda: datetime.now(timezone.utc))
    last = newest_version(table, ledger)
    done: list[LoadResult] = []
    while True:
        month = next_pending_month(ledger.read(), start)
        if _month_start(month) > today:
            return done
        v = version_stamp(clock())
        if last is not None and v <= last:
            v = last + 1
        result = load_month(landing, lookup, table, month, version=v)
        ledger.record(result.month, result.version, result.row_count)
        done.append(result)
        last = result.version


def backfill(
    landing: Landing,
    lookup: DataFrame,
    table: ServingTable,
    ledger: Ledger,
    months: Iterable[int],
    now: datetime | None = None,
) -> DataFrame:
    """Reload named months under one newer version, then compact the days they touched.

    Each month's rows are appended and recorded in the ledger; then every pickup day that
    received rows keeps one row per identity, the newest. Later pending months are left
    alone. Returns the whole table as stored.
    """
    months = [int(m) for m in months]
    v = version_stamp(now)
    landing.require(_file_names(months))
    require_newest(table, ledger, v)
    for month in months:
        result = load_month(landing, lookup, table, month, version=v)
        ledger.record(result.month, result.version, result.row_count)
    touched = appended_rows(table, v).select(DAY).distinct()
    return table.compact(days=touched)


def load_legacy(
    trips: DataFrame, areas: DataFrame, lookup: DataFrame, table: ServingTable, now: datetime | None = None
) -> LoadResult:
    """Append trips of the oldest layout, whose zones are found from coordinates, under one version.

    See :func:`cabmetrics.sources.legacy.legacy_trips` for ``areas``. The result names no month.
    """
    version = version_stamp(now)
    require_newest(table, None, version)
    added = Observation()
    table.append(enrich_for_serving(legacy_trips(trips, areas), lookup, version=version), added)
    return LoadResult(None, version, int(added.get["rows"]))


class UnbalancedLoadError(RuntimeError):
    """The rows appended and set apart are not all the rows a load produced."""


def load_strict(
    landing: Landing, lookup: DataFrame, table: ServingTable, quarantine: str, now: datetime | None = None
) -> DataFrame:
    """Append the trips that are complete in every serving column; set the others apart.

    No value is invented: every enriched row with a NULL is written to the new folder
    ``quarantine``, with its file's name and ``missing``, the names of the columns it lacks.
    Returns those rows. What is appended and what is set apart is counted during the writes and
    must add up to all enriched rows; otherwise :class:`UnbalancedLoadError` names the version
    that the appended rows carry.

    Both writes read the landed files, whose unused rows are filtered out right after the zone
    joins: cheaper than storing the enriched rows in between.
    """
    version = version_stamp(now)
    require_newest(table, None, version)
    enriched = enrich(landing.raw(), lookup, version=version, keep=[SOURCE_FILE])
    rows = conform(enriched, nulls="keep")
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in IDENTITY]))
    marked = rows.withColumn("missing", missing)
    incomplete = F.size("missing") > 0
    apart, added = Observation(), Observation()
    counted = marked.observe(apart, F.count(F.lit(1)).alias("rows"), F.count_if(incomplete).alias("incomplete"))
    counted.where(incomplete).drop(VERSION).write.mode("errorifexists").parquet(quarantine)
    table.append(rows.dropna(subset=list(IDENTITY)), added)
    if apart.get["incomplete"] + added.get["rows"] != apart.get["rows"]:
        raise UnbalancedLoadError(f"{apart.get} and {added.get} appended under version {version}")
    return rows.sparkSession.read.parquet(quarantine)


def _file_names(months: Iterable[int]) -> list[str]:
    return [file_name(m) for m in months]


def rebuild(
    landing: Landing,
    lookup: DataFrame,
    table: ServingTable,
    ledger: Ledger,
    now: datetime | None = None,
) -> DataFrame:
    """Rebuild the table from every landed file under one new version, one row per identity.

    The new contents are staged completely before the old rows are replaced. The ledger
    gains one row per landed month with the rows that month's file produced.
    """
    v = version_stamp(now)
    raw = landing.raw()
    rows = enrich_for_serving(raw, lookup, version=v)
    per_month = _rows_per_month(raw, lookup)
    result = table.replace(rows, deduplicated=True)
    for month, count in per_month:
        ledger.record(month, v, count)
    return result


def _rows_per_month(raw: DataFrame, lookup: DataFrame) -> list[tuple[int, int]]:
    """Serving rows each landed month produces, zone fan-out included.

    Counted from the zone ids alone: trips are counted per (file, pickup id, drop-off id)
    map-side, and each group is weighted by how many lookup rows match either side. The
    result has one row per month.
    """
    fan = lookup.groupBy("zone_id").agg(F.count(F.lit(1)).alias("_m"))
    pu = fan.select(F.col("zone_id").alias("_pu"), F.col("_m").alias("_mp"))
    do = fan.select(F.col("zone_id").alias("_do"), F.col("_m").alias("_md"))
    per_pair = raw.groupBy(SOURCE_FILE, "PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("_n"))
    weighted = (
        per_pair.join(pu, per_pair["PULocationID"] == pu["_pu"], "left")
        .join(do, per_pair["DOLocationID"] == do["_do"], "left")
        .select(
            file_month(SOURCE_FILE).alias("month"),
            (F.col("_n") * F.coalesce("_mp", F.lit(1)) * F.coalesce("_md", F.lit(1))).alias("_rows"),
        )
    )
    totals = weighted.groupBy("month").agg(F.sum("_rows").cast("bigint").alias("rows")).orderBy("month")
    return [(int(r["month"]), int(r["rows"])) for r in totals.collect()]


# -- jobs over a warehouse folder ------------------------------------------------------


def etl_month(
    spark: SparkSession, root: str, year: int = 2024, month: int = 1, now: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Load one month into a new serving table under the checkpoint root; returns its rows."""
    wh = Warehouse(spark, root)
    table = ServingTable(spark, fs.scratch_dir(spark, "serving"))
    table.create()
    result = load_month(wh.landing, wh.lookup, table, year * 100 + month, now=now)
    return appended_rows(table, result.version)


def sink_partitioned_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Append the stored serving rows to a new day-partitioned folder; returns it read back."""
    table = ServingTable(spark, fs.scratch_dir(spark, "serving"))
    table.create()
    table.append(Warehouse(spark, root).stored)
    return table.read(final=False)


def rebuild_serving_table(spark: SparkSession, root: str, now: datetime = DEFAULT_CLOCK) -> DataFrame:
    """Rebuild a serving table from every landed file of both layouts; returns its rows."""
    wh = Warehouse(spark, root)
    workspace = fs.scratch_dir(spark, "rebuild")
    table = ServingTable(spark, f"{workspace}/taxi_trips")
    table.create()
    ledger = Ledger(spark, f"{workspace}/load_ledger").create()
    return rebuild(wh.landing, wh.lookup, table, ledger, now=now)


def strict_load(spark: SparkSession, root: str, now: datetime = DEFAULT_CLOCK) -> DataFrame:
    """Load every landed file into a new serving table without inventing values; returns the rows set apart."""
    wh = Warehouse(spark, root)
    workspace = fs.scratch_dir(spark, "strict")
    table = ServingTable(spark, f"{workspace}/taxi_trips")
    table.create()
    return load_strict(wh.landing, wh.lookup, table, f"{workspace}/quarantine", now=now)


def pending_months_job(
    spark: SparkSession, root: str, today: date = DEFAULT_TODAY, start: int = FIRST_MONTH
) -> DataFrame:
    """Months from ``start`` through today's month that the ledger has not recorded."""
    return pending_months(Warehouse(spark, root).ledger, today, start)


PENDING_MONTHS_SQL = """
SELECT CAST(strftime(d, '%Y%m') AS INTEGER) AS month
FROM range(DATE '2013-01-01', DATE '2024-04-01' + INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS t(d)
WHERE CAST(strftime(d, '%Y%m') AS INTEGER) NOT IN (SELECT month FROM load_ledger)"""


def serving_rows_sql(version: int, where: str = "TRUE") -> str:
    """DuckDB SQL for the serving rows a load of the landed files matching ``where`` appends.

    Both file layouts are cast to one schema, zones are matched by trimmed integer id with
    fan-out, and NULLs are filled as the load fills them. ``source_file`` is kept.
    """
    return f"""
WITH zones AS (
    SELECT CAST(trim("LocationID") AS BIGINT) AS zone_id, "Borough", "Zone"
    FROM taxi_zones WHERE regexp_full_match(trim("LocationID"), '[+-]?[0-9]+')
), landed AS (
    SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID AS pu, DOLocationID AS dl,
           trip_distance, fare_amount, tip_amount, total_amount, CAST(payment_type AS VARCHAR) AS pay, source_file
    FROM trip_records
    UNION ALL
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
           trip_distance, fare_amount, tip_amount, total_amount,
           CASE WHEN payment_type = floor(payment_type) THEN CAST(CAST(payment_type AS BIGINT) AS VARCHAR) END,
           source_file
    FROM trip_records_recent
)
SELECT coalesce(date_trunc('second', l.p), TIMESTAMP '1970-01-01 00:00:00') AS tpep_pickup_datetime,
       coalesce(date_trunc('second', l.d), TIMESTAMP '1970-01-01 00:00:00') AS tpep_dropoff_datetime,
       coalesce(CAST(l.p AS DATE), DATE '1970-01-01') AS pickup_datetime,
       coalesce(CAST(l.pu AS INTEGER), 0) AS PULocationID,
       coalesce(CAST(l.dl AS INTEGER), 0) AS DOLocationID,
       coalesce(l.trip_distance, 0) AS trip_distance, coalesce(l.fare_amount, 0) AS fare_amount,
       coalesce(l.tip_amount, 0) AS tip_amount, coalesce(l.total_amount, 0) AS total_amount,
       coalesce(l.pay, '') AS payment_type,
       coalesce(round((trunc(epoch(l.d)) - trunc(epoch(l.p))) / 60.0, 2), 0) AS trip_duration,
       coalesce(lpad(CAST(hour(l.p) AS VARCHAR), 2, '0'), '') AS hour_of_day,
       coalesce(pz."Borough", '') AS pickup_borough, coalesce(pz."Zone", '') AS pickup_zone,
       coalesce(dz."Borough", '') AS dropoff_borough, coalesce(dz."Zone", '') AS dropoff_zone,
       CAST({int(version)} AS BIGINT) AS _version,
       l.source_file
FROM landed l
LEFT JOIN zones pz ON l.pu = pz.zone_id
LEFT JOIN zones dz ON l.dl = dz.zone_id
WHERE {where}"""


_SERVING_COLUMN_LIST = ", ".join(
    [
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "pickup_datetime", "PULocationID", "DOLocationID",
        "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type", "trip_duration",
        "hour_of_day", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone", "_version",
    ]
)

# etl_month with its defaults: the 2024-01 file under the version of the default clock.
ETL_MONTH_SQL = (
    f"SELECT {_SERVING_COLUMN_LIST} FROM ("
    + serving_rows_sql(version_stamp(DEFAULT_CLOCK), "l.source_file = 'yellow_tripdata_2024-01.parquet'")
    + ")"
)

# rebuild_serving_table: every landed file, one row per identity, under the default clock.
REBUILD_SERVING_TABLE_SQL = (
    f"SELECT DISTINCT {_SERVING_COLUMN_LIST} FROM (" + serving_rows_sql(version_stamp(DEFAULT_CLOCK)) + ")"
)

SINK_PARTITIONED_SORTED_SQL = f"SELECT {_SERVING_COLUMN_LIST} FROM stored_trips"


def _strict_load_sql() -> str:
    names = [name for name in _SERVING_COLUMN_LIST.split(", ") if name != "_version"]
    missing = ", ".join(f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in names)
    return f"""
WITH zones AS (
    SELECT CAST(trim("LocationID") AS BIGINT) AS zone_id, "Borough", "Zone"
    FROM taxi_zones WHERE regexp_full_match(trim("LocationID"), '[+-]?[0-9]+')
), landed AS (
    SELECT source_file, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID AS pu, DOLocationID AS dl,
           trip_distance, fare_amount, tip_amount, total_amount, CAST(payment_type AS VARCHAR) AS payment_type
    FROM trip_records
    UNION ALL
    SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
           trip_distance, fare_amount, tip_amount, total_amount, CAST(CAST(payment_type AS BIGINT) AS VARCHAR)
    FROM trip_records_recent
), enriched AS (
    SELECT source_file, date_trunc('second', p) AS tpep_pickup_datetime, date_trunc('second', d) AS tpep_dropoff_datetime,
           CAST(p AS DATE) AS pickup_datetime, CAST(pu AS INTEGER) AS PULocationID, CAST(dl AS INTEGER) AS DOLocationID,
           trip_distance, fare_amount, tip_amount, total_amount, payment_type,
           round((trunc(epoch(d)) - trunc(epoch(p))) / 60.0, 2) AS trip_duration,
           lpad(CAST(hour(p) AS VARCHAR), 2, '0') AS hour_of_day, pz."Borough" AS pickup_borough, pz."Zone" AS pickup_zone,
           dz."Borough" AS dropoff_borough, dz."Zone" AS dropoff_zone
    FROM landed LEFT JOIN zones pz ON pu = pz.zone_id LEFT JOIN zones dz ON dl = dz.zone_id
)
SELECT *, list_filter([{missing}], lambda name: name IS NOT NULL) AS missing FROM enriched WHERE len(missing) > 0"""


STRICT_LOAD_SQL = _strict_load_sql()
