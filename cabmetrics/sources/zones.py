"""The zone lookup: a small CSV mapping zone ids to borough and zone names.

The file is read with its header and no type inference, so every column is text exactly as
written. Joins use :func:`zone_lookup`, which keeps rows whose id reads as an integer; Spark
broadcasts it while it is below the session's size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.functions.codes import integer_id, is_integer_text, trimmed

ZONE_ID = "zone_id"


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV: header row, every column a string, nothing trimmed."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def write_zones_csv(zones: DataFrame, path: str) -> None:
    """Write a zone lookup as CSV with a header, keeping surrounding spaces and NULLs."""
    (
        zones.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("quoteAll", False)
        .csv(path)
    )


def zone_lookup(zones: DataFrame) -> DataFrame:
    """Join-ready lookup: ``zone_id`` (bigint), ``Borough``, ``Zone``.

    ``zone_id`` is ``LocationID`` trimmed and read as an integer; rows whose id does not read
    as one are left out, so they match nothing. Repeated ids stay and fan joins out.
    """
    lookup = zones.select(
        integer_id("LocationID").alias(ZONE_ID), F.col("Borough"), F.col("Zone")
    ).where(F.col(ZONE_ID).isNotNull())
    return lookup


def zone_names(zones: DataFrame) -> DataFrame:
    """One pair of names per zone id: ``zone_id``, ``Borough``, ``Zone``, trimmed, blank as NULL.

    Of several rows for one id, the one with the smallest zone name, then the smallest borough,
    counts; a missing name sorts last.
    """
    named = zone_lookup(zones).select(
        ZONE_ID, *[F.nullif(trimmed(name), F.lit("")).alias(name) for name in ("Borough", "Zone")]
    )
    order = F.struct(F.isnull("Zone").alias("a"), "Zone", F.isnull("Borough").alias("b"), "Borough")
    return named.groupBy(ZONE_ID).agg(F.min(order).alias("_first")).select(ZONE_ID, "_first.Borough", "_first.Zone")


def zone_ids(zones: DataFrame) -> DataFrame:
    """Distinct valid zone ids, for match tests that must not fan out."""
    return zones.select(integer_id("LocationID").alias(ZONE_ID)).where(F.col(ZONE_ID).isNotNull()).distinct()


def validate_zones(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a lookup into clean rows and quarantined rows that would break or fan out joins.

    Quarantined rows carry ``reason``: ``not_integer`` when the trimmed id is not a decimal
    integer (or NULL), ``duplicate_id`` when its integer id appears on more than one row.
    Returns ``(clean, quarantined)``; clean rows keep the lookup's own columns.
    """
    keyed = zones.withColumn(ZONE_ID, integer_id("LocationID"))
    repeated = (
        keyed.where(F.col(ZONE_ID).isNotNull())
        .groupBy(ZONE_ID)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(ZONE_ID, F.lit(True).alias("_repeated"))
    )
    flagged = keyed.join(repeated, ZONE_ID, "left").withColumn(
        "reason",
        F.when(~F.coalesce(is_integer_text("LocationID"), F.lit(False)), F.lit("not_integer")).when(
            F.col("_repeated"), F.lit("duplicate_id")
        ),
    )
    quarantined = flagged.where(F.col("reason").isNotNull()).select(
        "LocationID", "Borough", "Zone", "reason"
    )
    clean = flagged.where(F.col("reason").isNull()).select(*zones.columns)
    return clean, quarantined


def write_validated_zones(
    zones: DataFrame, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the clean lookup and the quarantined rows to separate Parquet folders.

    Returns both as read back.
    """
    clean, quarantined = validate_zones(zones)
    clean.write.mode("errorifexists").parquet(clean_path)
    quarantined.write.mode("errorifexists").parquet(quarantine_path)
    spark = zones.sparkSession
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)
