"""Checks on landed files before they load. Nothing here filters the load itself.

Each check is an aggregate: per-row flags are computed in one projection (zone matching is
a broadcast join against the distinct valid zone ids), then rows are counted per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions.time import epoch_seconds, pickup_date, year_month
from cabmetrics.schema import DROPOFF, PICKUP, SOURCE_FILE
from cabmetrics.sources.landing import file_month
from cabmetrics.sources.zones import ZONE_ID


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.col("_copies")).otherwise(0)).cast("bigint")


def file_quality_report(landed: DataFrame, valid_ids: DataFrame) -> DataFrame:
    """Per landed file: rows, exact repeats and the anomalies a load keeps.

    ``landed`` has every column of the files plus ``source_file``; ``valid_ids`` holds the
    distinct zone ids that match a lookup row (``zone_id``). Identical rows are grouped once
    (one shuffle hashed on every column); since a row's flags depend only on its values, the
    per-file counts then come from the groups, weighted by their copies. Rows are shuffled before
    they are grouped, so tasks that read much of a file don't hold all its rows as groups.
    """
    ids = valid_ids.select(F.col(ZONE_ID).alias("_zone_id"), F.lit(True).alias("_pu_match"))
    flagged = landed.join(ids, landed["PULocationID"] == ids["_zone_id"], "left").drop("_zone_id")
    groups = flagged.repartition(*flagged.columns).groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("_copies"))
    p, d = F.col(PICKUP), F.col(DROPOFF)
    seconds = epoch_seconds(d) - epoch_seconds(p)
    return groups.groupBy(SOURCE_FILE).agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("repeated_rows"),
        _count_if(p.isNull()).alias("null_pickup"),
        _count_if(d.isNull()).alias("null_dropoff"),
        _count_if(seconds < 0).alias("negative_duration"),
        _count_if(seconds == 0).alias("zero_duration"),
        _count_if(F.col("trip_distance") == 0).alias("zero_distance"),
        _count_if(F.col("total_amount") < 0).alias("negative_total"),
        _count_if(F.col("_pu_match").isNull()).alias("unmatched_pickup"),
        _count_if(p.isNotNull() & (year_month(pickup_date(p)) != file_month(SOURCE_FILE))).alias("outside_month"),
    )


def unmatched_location_ids(raw: DataFrame, valid_ids: DataFrame) -> DataFrame:
    """Zone ids per side (pickup, dropoff) that are NULL or match no zone, with trip counts.

    Trips are counted per (side, id) first, map-side; only those few rows meet the lookup.
    """
    sides = F.explode(
        F.array(
            F.struct(F.lit("pickup").alias("side"), F.col("PULocationID").cast("bigint").alias("location_id")),
            F.struct(F.lit("dropoff").alias("side"), F.col("DOLocationID").cast("bigint").alias("location_id")),
        )
    )
    per_id = (
        raw.select(sides.alias("s"))
        .select("s.side", "s.location_id")
        .groupBy("side", "location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    ids = valid_ids.select(F.col(ZONE_ID).alias("location_id"))
    return per_id.join(ids, "location_id", "left_anti").select("side", "location_id", "trips")


def days_touched_by_file(raw: DataFrame) -> DataFrame:
    """Per landed file and pickup day: rows, and whether the day is in the file's month.

    Rows with a NULL pickup form one row with a NULL day, which is not in the month.
    """
    day = pickup_date(PICKUP).alias("pickup_datetime")
    return (
        raw.groupBy(SOURCE_FILE, day)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn(
            "in_month",
            F.coalesce(year_month("pickup_datetime") == file_month(SOURCE_FILE), F.lit(False)),
        )
    )
