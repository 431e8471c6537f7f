"""Running counters over landed trip files, kept current as each file lands.

Both counters are streaming aggregations whose state lives in the stream checkpoint, so a
restart neither loses nor double-counts a file. There is no watermark: late and stray pickups
update their own group however late they arrive, and state is bounded by the number of groups
(hours times zones, or boroughs), not by the number of trips. For large state, run the
session with the RocksDB state store provider.

Each micro-batch emits only the groups it changed (update mode); they are appended with the
batch id to a results folder, and :func:`current_counts` reads the newest value per group.
A re-run batch writes identical rows under the same batch id, which the read collapses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics.functions.time import bucket_start
from cabmetrics.schema import PICKUP, RAW_TRIP_SCHEMA
from cabmetrics.streaming.ingest import landed_file_stream

BATCH = "_batch_id"


def hourly_zone_counts(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup hour and pickup zone id; NULL pickups left out."""
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(bucket_start(PICKUP, "hour").alias("hour"), F.col("PULocationID").cast("bigint").alias("PULocationID"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )


def borough_revenue(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips and revenue per pickup borough after the zone join; unmatched trips under ''."""
    names = lookup.select(F.col("zone_id").alias("_zone_id"), F.col("Borough").alias("_borough"))
    joined = trips.join(names, trips["PULocationID"] == names["_zone_id"], "left")
    return joined.groupBy(F.coalesce(F.col("_borough"), F.lit("")).alias("pickup_borough")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )


def run_counter(
    counts: DataFrame, results: str, checkpoint: str, until_done: bool = True, name: str | None = None
):
    """Run a streaming aggregation, appending each batch's changed groups to ``results``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(results)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.start()


def current_counts(spark: SparkSession, results: str, key: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """The newest value of every group in a results folder written by :func:`run_counter`."""
    rows = spark.read.schema(schema).parquet(results) if schema is not None else spark.read.parquet(results)
    values = [c for c in rows.columns if c not in key and c != BATCH]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return newest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def stream_hourly_zone_counts(
    spark: SparkSession, landing_dir: str, results: str, checkpoint: str, schema: T.StructType = RAW_TRIP_SCHEMA
):
    """Keep per-hour, per-zone trip and revenue counts current as files land."""
    counts = hourly_zone_counts(landed_file_stream(spark, landing_dir, schema))
    return run_counter(counts, results, checkpoint)


def stream_borough_revenue(
    spark: SparkSession,
    landing_dir: str,
    lookup: DataFrame,
    results: str,
    checkpoint: str,
    schema: T.StructType = RAW_TRIP_SCHEMA,
):
    """Keep per-borough trip and revenue totals current as files land."""
    counts = borough_revenue(landed_file_stream(spark, landing_dir, schema), lookup)
    return run_counter(counts, results, checkpoint)
