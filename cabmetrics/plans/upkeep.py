"""Upkeep of the stored table: comparing and removing replaced loads, renaming zones in place.

What changes the table finds the days it concerns from a few columns, rewrites only those day
partitions, and changes nothing when run again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.operators import audit
from cabmetrics.operators.enrich import with_zone
from cabmetrics.schema import DAY, SERVING_COLUMNS, VERSION
from cabmetrics.sources.table import ServingTable
from cabmetrics.sources.zones import zone_names

_NAMES = ("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")


def superseded_versions(ledger: DataFrame) -> list[int]:
    """Versions of which every month was loaded again later. One version may cover several months."""
    newest = ledger.groupBy("month").agg(F.max(VERSION).alias("_newest"))
    per_version = ledger.join(newest, "month").groupBy(VERSION)
    replaced = per_version.agg(F.bool_and(F.col(VERSION) < F.col("_newest")).alias("_replaced")).where("_replaced")
    return sorted(r[0] for r in replaced.select(VERSION).collect())  # at most one entry per load


def remove_superseded_loads(table: ServingTable, ledger: DataFrame) -> list[int]:
    """Remove the rows of loads that later loads of the same months replaced; returns their versions.

    Compaction keeps a trip that a reload no longer brings, or brings with other amounts, because
    its identity has no newer row. Removing the whole earlier load drops such trips. All other
    rows stay as stored, repeats and versions that the ledger does not name included.
    """
    versions = superseded_versions(ledger)
    gone = F.col(VERSION).isin(versions)
    days = [r[0] for r in table.read(final=False).where(gone).select(DAY).distinct().collect()]
    table.rewrite(lambda rows: rows.where(~gone), days)
    return versions if days else []


def _renamed(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Rows with the zone names that ``names`` gives for their ids, '' where it gives none."""
    for side, id_column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        rows = with_zone(rows.drop(f"{side}_borough", f"{side}_zone"), names, id_column, side)
    return rows.fillna("", subset=list(_NAMES)).select(*SERVING_COLUMNS)


def refresh_zone_names(table: ServingTable, zones: DataFrame) -> list[date]:
    """Give every stored trip its zones' names in the lookup ``zones``; returns the days rewritten.

    Each zone id has one pair of names afterwards (see :func:`cabmetrics.sources.zones.zone_names`).
    Rows that then have one identity become one row with the newest version. Days whose names
    are all right and which hold no repeats keep their files.
    """
    names = zone_names(zones)
    stored = table.read(final=False)
    old = stored.select(DAY, "PULocationID", "DOLocationID", *_NAMES).distinct()
    for side, id_column in (("new_pickup", "PULocationID"), ("new_dropoff", "DOLocationID")):
        old = with_zone(old, names, id_column, side)
    differs: Column = F.lit(False)
    for name in _NAMES:
        differs = differs | (F.col(name) != F.coalesce(f"new_{name}", F.lit("")))
    changed = {r[0] for r in old.where(differs).select(DAY).distinct().collect()}
    days = sorted(changed.union(table.days_with_repeats()))
    table.rewrite(lambda rows: _renamed(rows, names), days, unique=True)
    return days


def last_two_loads(ledger: DataFrame, month: int) -> tuple[int, int]:
    """Versions of the last load of ``month`` but one and of the last; fewer than two is an error."""
    of_month = ledger.where(F.col("month") == month).select(VERSION).distinct()
    versions = [r[0] for r in of_month.orderBy(F.desc(VERSION)).limit(2).collect()]
    if len(versions) < 2:
        raise ValueError(f"month {month} has {len(versions)} loads; comparing takes two")
    return versions[1], versions[0]


def compare_loads(stored: DataFrame, before: int, after: int, path: str) -> DataFrame:
    """Per pickup day, what the load ``after`` changed over the load ``before``, to verify a reload.

    Writes to the new folder ``path`` every trip of which the two loads hold different numbers of
    copies, with both numbers. Returns per day of either load its rows in each (``trips_before``,
    ``trips_after``) and how many copies were ``withdrawn`` and ``added``. Only the written trips are compared
    by identity; the day totals come from two narrow columns.
    """
    audit.load_differences(stored, before, after).write.mode("errorifexists").parquet(path)
    more = F.col("copies_after") - F.col("copies_before")
    changed = stored.sparkSession.read.parquet(path).groupBy(DAY).agg(
        F.sum(F.greatest(-more, F.lit(0))).alias("withdrawn"), F.sum(F.greatest(more, F.lit(0))).alias("added")
    )
    days = stored.where(F.col(VERSION).isin(before, after)).groupBy(DAY).agg(
        F.count_if(F.col(VERSION) == before).alias("trips_before"),
        F.count_if(F.col(VERSION) == after).alias("trips_after"),
    )
    return days.join(changed, DAY, "left").fillna(0, subset=["withdrawn", "added"])
