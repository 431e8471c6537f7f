"""Hourly summaries that answer distinct counts and quantiles over any hours.

Counts of distinct routes and quantiles of fares do not add up over hours, but sketches of them
merge. A summary table holds, per pickup hour and value of a dimension, the number of trips, a sketch of the
distinct routes (a few kilobytes) and one of the fares. Any set of whole hours is then answered from
the summaries alone, with the same error as a sketch over all its trips.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.functions.time import bucket_start, year_month
from cabmetrics.plans.dashboard import final_rows
from cabmetrics.schema import PICKUP
from cabmetrics.sources import fs

# log2 of the number of buckets of a route sketch: a standard error of about 0.8 %.
ROUTES_LG_K = 14
# Size of a fare sketch: a returned fare's rank is off by less than 1 % of all trips.
FARES_K = 800

HOUR = "hour"


def hourly_summaries(trips: DataFrame, dimension: str = "pickup_borough") -> DataFrame:
    """One row per pickup hour and value of ``dimension``: ``trips``, ``routes`` and ``fares`` sketches.

    Sketches combine within each task, so a busy hour does not load one task.
    """
    route = F.shiftleft(F.col("PULocationID").cast("long"), 32) + F.col("DOLocationID")
    return trips.groupBy(bucket_start(PICKUP, "hour").alias(HOUR), dimension).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg(route, ROUTES_LG_K).alias("routes"),
        F.kll_sketch_agg_double("fare_amount", FARES_K).alias("fares"),
    )


def write_summaries(summaries: DataFrame, path: str) -> DataFrame:
    """Write summaries to a new folder, in order of time so that a range of hours skips files; reads them back."""
    in_order = summaries.repartitionByRange(HOUR).sortWithinPartitions(HOUR)
    in_order.write.mode("errorifexists").parquet(path)
    return summaries.sparkSession.read.parquet(path)


def answer(summaries: DataFrame, *keys: Column | str, quantiles: Mapping[str, float]) -> DataFrame:
    """Trips, distinct routes and fare quantiles per ``keys`` over the hours in ``summaries``.

    ``quantiles`` maps a column name to the share of fares below it.
    """
    merged = summaries.groupBy(*keys).agg(
        F.sum("trips").alias("total_trips_measure"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).cast("double").alias("routes_estimate"),
        F.kll_merge_agg_double("fares").alias("_fares"),
    )
    fares = {name: F.kll_sketch_get_quantile_double("_fares", F.lit(share)) for name, share in quantiles.items()}
    return merged.withColumns(fares).drop("_fares")


def rollup_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Trips, distinct routes, median and 90th percentile fare per month and borough, from stored summaries."""
    summaries = write_summaries(hourly_summaries(final_rows(spark, root)), fs.scratch_dir(spark, "summaries"))
    month = year_month(HOUR).alias("month")
    return answer(summaries, month, "pickup_borough", quantiles={"p50_fare": 0.5, "p90_fare": 0.9})
