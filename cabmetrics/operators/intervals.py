"""Trips as stretches of time: how many are underway at once, and spells of close pickups.

Both read trips of whole-second times. They first count trips per moment, which combines within each
task, so what is then put in order is at most one row per second of a day, however many trips there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.schema import DROPOFF, PICKUP


def peak_underway(trips: DataFrame, start: str = PICKUP, end: str = DROPOFF) -> DataFrame:
    """Per calendar day: ``peak_trips`` underway at once at most, and ``peak_start``, when first.

    A trip is underway from its start until just before its end; one that ends no later than it
    starts never is. Days without a trip underway are left out.

    Starts add one and ends take one. Running sums are taken within each day; what is underway
    when a day begins is the sum of all earlier days' totals, taken over one row per day.
    """
    change = lambda time, by: F.struct(F.col(time).alias("at"), F.lit(by).alias("change"))
    changes = F.explode(F.array(change(start, 1), change(end, -1)))
    moments = (
        trips.where(F.col(end) > F.col(start))
        .select(changes.alias("_c"))
        .groupBy(F.to_date("_c.at").alias("day"), F.col("_c.at").alias("at"))
        .agg(F.sum("_c.change").alias("change"))
    )
    in_day = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    midnight = F.col("day").cast("timestamp_ntz")
    # The most underway since midnight, not counting what the day began with, and when first.
    top = F.min(F.struct((-F.col("sum")).alias("less"), "at"))
    days = (
        moments.withColumn("sum", F.sum("change").over(in_day))
        .groupBy("day")
        .agg(F.sum("change").alias("change"), top.alias("top"), F.min("at").alias("first"))
        # A day that begins without a change has the trips it began with from midnight on.
        .withColumn("from_midnight", (F.col("first") > midnight) & (F.col("top.less") >= 0))
    )
    by_day = Window.orderBy("day")
    carried = F.coalesce(F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.withColumn("carried", carried).withColumn("next", F.lead("day").over(by_day))
    busy = days.select(
        "day",
        (F.col("carried") - F.when(F.col("from_midnight"), 0).otherwise(F.col("top.less"))).alias("peak_trips"),
        F.when(F.col("from_midnight"), midnight).otherwise(F.col("top.at")).alias("peak_start"),
    )
    # Days between two changes, which trips span as a whole.
    spanned = (
        days.where((F.col("carried") + F.col("change") > 0) & (F.date_diff("next", "day") > 1))
        .select(
            F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"),
            (F.col("carried") + F.col("change")).alias("peak_trips"),
        )
        .select("day", "peak_trips", midnight.alias("peak_start"))
    )
    return busy.where("peak_trips > 0").unionByName(spanned)


def _join_close(spells: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Join spells of equal ``keys`` that start less than ``gap`` after the one before them ends."""
    in_order = Window.partitionBy(*keys).orderBy("spell_start")
    is_new = F.col("spell_start") >= F.lag("spell_end").over(in_order) + F.lit(gap)
    return (
        spells.withColumn("_new", F.coalesce(is_new, F.lit(True)).cast("int"))
        .withColumn("_spell", F.sum("_new").over(in_order))
        .groupBy(*keys, "_spell")
        .agg(F.min("spell_start").alias("spell_start"), F.max("spell_end").alias("spell_end"), F.sum("trips").alias("trips"))
        .drop("_spell")
    )


def busy_spells(trips: DataFrame, key: str = "PULocationID", gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Spells of pickups that follow one another by less than ``gap``, per value of ``key``.

    Returns ``key``, ``spell_start`` and ``spell_end`` (the first and last pickup) and ``trips``.
    Spells are found within each day first and then joined over midnight, so even the busiest
    zone is worked on day by day; the second step sees only whole spells.
    """
    moments = trips.groupBy(key, PICKUP).agg(F.count(F.lit(1)).alias("trips"))
    points = moments.select(
        key, F.to_date(PICKUP).alias("_day"), F.col(PICKUP).alias("spell_start"), F.col(PICKUP).alias("spell_end"), "trips"
    )
    return _join_close(_join_close(points, [key, "_day"], gap), [key], gap).select(key, "spell_start", "spell_end", "trips")
