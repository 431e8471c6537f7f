"""Hourly demand of the days to come, from the usual course of a day and a week."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.schema import PICKUP
from cabmetrics.sources.fs import scratch_dir

WEEK = 168  # hours
# Weeks from which the course of days and weeks is learned, and those that set a group's level.
SHAPE_WEEKS, LEVEL_WEEKS = 8, 4
# A group's own course of the day counts as much as everyone's once it has this many trips.
COMMON_TRIPS = 1000


def forecast_hours(trips: DataFrame, group: str, cutoff: datetime, horizon: timedelta) -> DataFrame:
    """Expected and actual pickups in each hour from ``cutoff`` on, for each ``group`` with an earlier trip.

    A group's mean hourly number of trips in the last four weeks is multiplied by the course of
    its day and by that of everyone's week, both learned from the last eight weeks. A group with few trips borrows
    the course of its day from all others. With less history, only its whole weeks count; within the first week all
    days count as equal. Trips from the cutoff on only enter ``actual_trips``.

    The trips are read once: they are first counted by hour and group, in a table whose size does
    not depend on their number.
    """
    spark = trips.sparkSession
    hours = horizon // timedelta(hours=1)
    start = F.lit(cutoff).cast("timestamp_ntz")
    since = F.floor((F.unix_timestamp(PICKUP) - F.unix_timestamp(start)) / 3600)
    path = scratch_dir(spark, "hourly-trips")
    (
        trips.select(F.col(group).alias("g"), F.greatest(since, F.lit(-SHAPE_WEEKS * WEEK - 1)).alias("i"))
        .where(F.col("i") < hours)
        .groupBy("g", "i")
        .agg(F.count(F.lit(1)).alias("n"))
        .write.parquet(path)
    )
    counts = spark.read.parquet(path)

    recent = counts.where(F.col("i").between(-SHAPE_WEEKS * WEEK, -1))
    first = recent.agg(F.min("i")).first()[0] or -1
    weeks = -first // WEEK
    known = weeks * WEEK or -first
    level_hours = min(known, LEVEL_WEEKS * WEEK)
    learned = recent.where(F.col("i") >= -known).select(
        "g", "n", "i", F.pmod("i", F.lit(24)).alias("hour"), F.pmod(F.floor(F.col("i") / 24), F.lit(7)).alias("day")
    )
    total = learned.agg(F.sum("n")).first()[0] or 1
    levels = learned.groupBy("g").agg(
        F.sum("n").alias("of_group"), (F.sum(F.when(F.col("i") >= -level_hours, F.col("n"))) / level_hours).alias("level")
    )
    by_day = learned.groupBy("day").agg((F.sum("n") * 7 / total if weeks else F.lit(1.0)).alias("day_factor"))
    by_hour = learned.groupBy("hour").agg((F.sum("n") / total).alias("common_share"))
    own = learned.groupBy("g", "hour").agg(F.sum("n").alias("own"))

    slots = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))) if hours > 0 else F.explode(F.array().cast("array<int>"))
    wanted = counts.where("i < 0").select("g").distinct().select("g", slots.alias("i"))
    wanted = wanted.select("g", "i", (F.col("i") % 24).alias("hour"), (F.floor(F.col("i") / 24) % 7).alias("day"))
    level, own = levels.toDF("level_g", "of_group", "level"), own.toDF("own_g", "own_hour", "own")
    by_hour, by_day = by_hour.toDF("common_hour", "common_share"), by_day.toDF("common_day", "day_factor")
    actual = counts.where("i >= 0").toDF("actual_g", "actual_i", "actual")
    share = (F.coalesce("own", F.lit(0)) + COMMON_TRIPS * F.coalesce("common_share", F.lit(0))) / (
        F.col("of_group") + COMMON_TRIPS
    )
    expected = 24 * F.col("level") * share * F.coalesce("day_factor", F.lit(0 if weeks else 1))
    return (
        # <=>: trips without a group are a group of their own
        wanted.join(level, F.expr("g <=> level_g"), "left")
        .join(own, F.expr("g <=> own_g AND hour = own_hour"), "left")
        .join(by_hour, F.expr("hour = common_hour"), "left")
        .join(by_day, F.expr("day = common_day"), "left")
        .join(actual, F.expr("g <=> actual_g AND i = actual_i"), "left")
        .select(
            (start + F.make_dt_interval(hours=F.col("i"))).alias("hour"),
            F.col("g").alias(group),
            F.coalesce(expected, F.lit(0.0)).alias("expected_trips"),
            F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual_trips"),
        )
    )
