"""Audits of the serving table: what replays and repeats it holds, per month and per day.

All of them are aggregates that read the table once. Exact unique counts group by the full
identity first (one shuffle, hashed on every identity column) and then count per month or
day; the estimated variants use HyperLogLog sketches instead and need no identity shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.functions.time import year_month
from cabmetrics.operators.filters import filter_month
from cabmetrics.schema import DAY, DROPOFF, IDENTITY, PICKUP, VERSION

# Size of the HyperLogLog sketches, as log2 of the number of buckets. At 16 the relative
# standard error is about 0.4 %, so an estimate strays 3 % only at seven standard errors;
# small groups stay in the sketch's exact list mode. A sketch is about 32 KiB per group.
SKETCH_LG_K = 16


def approx_distinct(*cols: str) -> F.Column:
    """Estimated number of distinct value tuples of ``cols`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*cols), SKETCH_LG_K)).cast("double")


def monthly_counts(df: DataFrame, yyyymm: int | None = None) -> DataFrame:
    """Stored rows per pickup month (YYYYMM), repeats and every version included."""
    rows = df if yyyymm is None else filter_month(df, yyyymm)
    return rows.groupBy(year_month(DAY).alias("month")).agg(F.count(F.lit(1)).alias("count"))


def dedup_audit(df: DataFrame) -> DataFrame:
    """Per pickup month: stored rows, distinct identities, and their difference."""
    per_identity = df.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_identity.groupBy(year_month(DAY).alias("month"))
        .agg(F.sum("_copies").cast("bigint").alias("stored"), F.count(F.lit(1)).alias("unique"))
        .withColumn("duplicates", F.col("stored") - F.col("unique"))
    )


def approx_dedup_audit(df: DataFrame) -> DataFrame:
    """Per pickup month: exact stored rows, estimated distinct identities and duplicates.

    Sketches merge map-side, so the only shuffle carries one sketch per month per task.
    """
    return (
        df.groupBy(year_month(DAY).alias("month"))
        .agg(F.count(F.lit(1)).alias("stored"), approx_distinct(*IDENTITY).alias("unique_estimate"))
        .withColumn("duplicates_estimate", F.col("stored") - F.col("unique_estimate"))
    )


def version_history(df: DataFrame) -> DataFrame:
    """Rows and distinct pickup days per pickup month and load version."""
    return df.groupBy(year_month(DAY).alias("month"), F.col(VERSION)).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(DAY).alias("days")
    )


def partition_day_counts(df: DataFrame) -> DataFrame:
    """Per day partition: stored rows, distinct identities, versions and the newest version.

    Rows and versions need only the day and ``_version`` columns, so that side reads almost
    nothing; distinct identities take the identity shuffle. Both sides hold one row per day
    before they are joined.
    """
    per_day = df.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(VERSION).alias("versions"),
        F.max(VERSION).alias("newest_version"),
    )
    unique = df.select(*IDENTITY).distinct().groupBy(DAY).agg(F.count(F.lit(1)).alias("unique"))
    return per_day.join(unique, DAY, "left").select(
        DAY,
        "rows",
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        "versions",
        "newest_version",
    )


def load_reconciliation(ledger: DataFrame, stored: DataFrame) -> DataFrame:
    """Per ledger row: rows the table still holds under that load's version, and their days.

    Loads write one version each, so a load whose rows were all replaced by a later replay
    and compacted away shows 0 stored rows; versions in the table that no ledger row names
    are listed with a NULL month. The table side is aggregated per version before the join,
    so only one row per version meets the ledger.
    """
    per_version = stored.groupBy(VERSION).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.countDistinct(DAY).alias("stored_days"),
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
    )
    loads = ledger.select("month", VERSION, "row_count")
    joined = loads.join(per_version, VERSION, "full_outer")
    return joined.select(
        "month",
        VERSION,
        "row_count",
        F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
        F.coalesce("stored_days", F.lit(0)).cast("bigint").alias("stored_days"),
        "first_day",
        "last_day",
    )


# What tells one trip from another at the source, whatever was paid and however zones are named.
TRIP_KEY = (PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "payment_type")


def corrected_trips(df: DataFrame) -> DataFrame:
    """Trips stored with several different pairs of tip and total, with the range of each.

    Such corrections differ in the row identity, so compaction keeps them side by side and
    revenue counts every one. Repeated rows and zone names make no difference.
    """
    amounts = df.select(*TRIP_KEY, "tip_amount", "total_amount").distinct()
    return (
        amounts.groupBy(*TRIP_KEY)
        .agg(
            F.count(F.lit(1)).alias("amounts"),
            F.min("tip_amount").alias("lowest_tip"),
            F.max("tip_amount").alias("highest_tip"),
            F.min("total_amount").alias("lowest_total"),
            F.max("total_amount").alias("highest_total"),
        )
        .where("amounts > 1")
    )


def load_differences(df: DataFrame, before: int, after: int) -> DataFrame:
    """Trips of which two loads hold different numbers of copies, with ``copies_before`` and ``copies_after``.

    A load is every row of its version. Trips are told apart by the row identity.
    """
    copies = df.where(F.col(VERSION).isin(before, after)).groupBy(*IDENTITY)
    return copies.agg(
        F.count_if(F.col(VERSION) == before).alias("copies_before"),
        F.count_if(F.col(VERSION) == after).alias("copies_after"),
    ).where("copies_before <> copies_after")


def restated_reports(df: DataFrame) -> DataFrame:
    """Trips and revenue of each month as reported after each load, from the month's first load on.

    A trip counts from the first load that brought it; replays add nothing. The trips are
    reduced to what each load brought to each month before anything is added up, so the running
    totals cover one row per load and month.
    """
    first_seen = df.groupBy(*IDENTITY).agg(F.min(VERSION).alias(VERSION))
    brought = first_seen.groupBy(year_month(DAY).alias("month"), VERSION).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    since = brought.groupBy("month").agg(F.min(VERSION).alias("_first"))
    loads = df.select(VERSION).distinct()
    reports = since.join(loads, F.col(VERSION) >= F.col("_first")).drop("_first")
    so_far = Window.partitionBy("month").orderBy(VERSION)
    return reports.join(brought, ["month", VERSION], "left").select(
        VERSION,
        "month",
        F.sum("trips").over(so_far).alias("total_trips_measure"),
        F.sum("revenue").over(so_far).alias("total_revenue_measure"),
    )
