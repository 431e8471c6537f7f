"""Estimated measures for tables too large for exact distinct counts or sorts.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), quantiles use
Greenwald-Khanna summaries (``percentile_approx``); both merge map-side, so no group's rows
are ever gathered in one place. Repeated rows change no sketch, so distinct counts and the
heavy-hitter view read the rows as stored, without deduplicating them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmetrics.operators import audit
from cabmetrics.operators.dedup import latest
from cabmetrics.plans.warehouse import Warehouse
from cabmetrics.schema import IDENTITY

# Rank accuracy of the quantile summaries: the returned value's rank is within n / ACCURACY.
QUANTILE_ACCURACY = 10_000

# A zone with a third of all trips may stray by 0.1 % of the total, so by 0.3 % of its own count:
# four standard errors of a merged sketch of 2 ** 21 buckets. Small zones are counted in list mode.
TOP_SKETCH_LG_K = 21


def _final(spark: SparkSession, root: str) -> DataFrame:
    return latest(Warehouse(spark, root).stored)


def approx_dedup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup month: exact stored rows and estimated unique identities and duplicates."""
    return audit.approx_dedup_audit(Warehouse(spark, root).stored)


def approx_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct (pickup id, drop-off id) pairs per pickup borough; repeats do not count."""
    return Warehouse(spark, root).stored.groupBy("pickup_borough").agg(
        audit.approx_distinct("PULocationID", "DOLocationID").alias("routes_estimate")
    )


def approx_duration_quantiles_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Exact trips and approximate median and 90th percentile duration per pickup borough."""
    q = F.percentile_approx("trip_duration", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _final(spark, root)
        .groupBy("pickup_borough")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select("pickup_borough", "trips", F.col("_q")[0].alias("p50_duration"), F.col("_q")[1].alias("p90_duration"))
    )


def approx_fare_quantiles_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Exact trips and approximate 50th, 90th and 99th percentile fare per pickup hour."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _final(spark, root)
        .groupBy("hour_of_day")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            "hour_of_day",
            "trips",
            F.col("_q")[0].alias("p50_fare"),
            F.col("_q")[1].alias("p90_fare"),
            F.col("_q")[2].alias("p99_fare"),
        )
    )


def approx_top_pickup_zones(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` pickup zone ids with the most distinct trips by estimate, ranked, ties by id."""
    trips = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*IDENTITY), TOP_SKETCH_LG_K))
    counts = Warehouse(spark, root).stored.groupBy("PULocationID").agg(trips.alias("trips_estimate"))
    order = [F.col("trips_estimate").desc(), F.col("PULocationID").asc()]
    winners = counts.orderBy(*order).limit(int(k))
    return winners.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "PULocationID", "trips_estimate"
    )
