"""Continuous ingestion of landed trip files into the serving table.

The stream carries the paths of landed files, not their rows, since monthly files come in more
than one layout; each batch reads its files with their own schemas. The stream's checkpoint
records which files were taken, so a restart resumes after the last committed batch and
never takes a file twice. Each micro-batch is enriched against the static zone lookup,
conformed and appended to the day-partitioned serving table through ``foreachBatch``.

A batch gets one load version, newer than all that is stored. The version is written to the checkpoint folder before the
batch's rows, so a batch that is re-run after a crash stamps the same version and its rows
are exact repeats, which compaction removes.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics.functions.version import version_stamp
from cabmetrics.operators.enrich import enrich_for_serving
from cabmetrics.schema import RAW_TRIP_SCHEMA
from cabmetrics.sources import fs
from cabmetrics.sources.landing import FILE_PREFIX, read_landed
from cabmetrics.sources.table import ServingTable

BATCH_VERSIONS_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("_version", T.LongType())]
)


def landed_file_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType = RAW_TRIP_SCHEMA, files_per_batch: int = 1
) -> DataFrame:
    """A stream of the rows of monthly files landing in ``landing_dir``, with ``source_file``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", FILE_PREFIX + "*.parquet")
        .parquet(landing_dir)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )


def landed_path_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the paths of monthly files landing in ``landing_dir``; no content is read."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", FILE_PREFIX + "*.parquet")
        .load(landing_dir)
        .select("path")
    )


class _BatchVersions:
    """Load versions of micro-batches, kept beside the stream's checkpoint."""

    def __init__(self, table: ServingTable, path: str, clock: Callable[[], datetime]):
        self.spark = table.spark
        self.table = table
        self.path = path
        self.clock = clock

    def _known(self) -> DataFrame | None:
        if not fs.exists(self.spark, self.path):
            return None
        return self.spark.read.schema(BATCH_VERSIONS_SCHEMA).parquet(self.path)

    def version_for(self, batch_id: int) -> int:
        known = self._known()
        if known is not None:
            row = known.agg(
                F.max(F.when(F.col("batch_id") == batch_id, F.col("_version"))).alias("mine"),
                F.max("_version").alias("latest"),
            ).first()
            if row["mine"] is not None:
                return int(row["mine"])
            latest = row["latest"]
        else:
            latest = None
        stored = self.table.read(final=False).agg(F.max("_version")).first()[0]
        v = max([version_stamp(self.clock()), *(int(old) + 1 for old in (latest, stored) if old is not None)])
        row_df = self.spark.createDataFrame([(int(batch_id), v)], BATCH_VERSIONS_SCHEMA)
        row_df.coalesce(1).write.mode("append").parquet(self.path)
        return v


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    lookup: DataFrame,
    table: ServingTable,
    checkpoint: str,
    clock: Callable[[], datetime] | None = None,
    files_per_batch: int = 1,
    until_done: bool = True,
    lock_wait_seconds: float = 600.0,
):
    """Stream landed files into the serving table.

    With ``until_done`` the query takes every file available now and stops (a scheduled
    catch-up run); otherwise it keeps running and the caller owns the returned query. A batch
    waits up to ``lock_wait_seconds`` while another job (a compaction, say) writes the table.
    """
    versions = _BatchVersions(table, checkpoint.rstrip("/") + "/batch_versions", clock or (lambda: datetime.now(timezone.utc)))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [row["path"] for row in batch.collect()]  # at most files_per_batch
        if not paths:
            return
        v = versions.version_for(batch_id)
        table.append(enrich_for_serving(read_landed(spark, paths), lookup, version=v), wait_seconds=lock_wait_seconds)

    writer = (
        landed_path_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint.rstrip("/") + "/stream")
        .queryName(f"ingest_{abs(hash(checkpoint)) % 10**8}")
    )
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.start()
