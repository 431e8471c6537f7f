"""The serving table: Parquet partitioned by pickup day, sorted by the row identity.

Loads only ever append. A replayed or backfilled month therefore adds a second copy of its
trips under a newer ``_version``; :meth:`ServingTable.read` with ``final=True`` shows one row
per identity, and :meth:`ServingTable.compact` rewrites chosen day partitions so that only
those rows remain. Compaction logs the days it leaves clean, and a final read deduplicates
only the days changed since, so a compacted table is read without a shuffle. Every write
holds a lock file so that one writer runs at a time, and rewrites are staged in the
checkpoint folder before any partition is replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics.operators.dedup import latest
from cabmetrics.schema import DAY, DROPOFF, IDENTITY, PICKUP, SERVING_COLUMNS, SERVING_SCHEMA, VERSION, serving_ddl
from cabmetrics.sources import fs


# Without adaptive execution, each day is spread over this many hash buckets of the identity.
DAY_SPREAD_WITHOUT_AQE = 16

# Days are balanced over this many partitions at most. Beyond 200, Spark by default holds all rows that a task reads in
# memory, to sort them by partition.
MOST_DAY_PARTITIONS = 200

# Bytes of stored files for each task that holds all rows it reads.
HELD_BYTES = 16 << 20


def reading_small_parts(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose tasks read at most ``HELD_BYTES`` of files each.

    Stored rows take many times their file size in memory. A task that sorts or groups the rows it reads
    would otherwise hold those of 128 MB of files, and spill them to disk.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", str(HELD_BYTES))
    return session


def _layout(df: DataFrame) -> DataFrame:
    """Rows ready for a day-partitioned write: balanced by day, sorted by identity.

    The rebalance hint lets adaptive execution split a hot day over several tasks and merge
    small days, so one busy day never lands on a single task; each file stays sorted. If
    adaptive execution is off, a day is instead spread over a fixed number of identity hash
    buckets.
    """
    rest = [c for c in IDENTITY if c != DAY]
    rows = df.select(*SERVING_COLUMNS)
    if str(rows.sparkSession.conf.get("spark.sql.adaptive.enabled", "true")).lower() == "true":
        partitions = min(MOST_DAY_PARTITIONS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        rows = rows.hint("rebalance", partitions, DAY)
    else:
        bucket = F.pmod(F.xxhash64(*rest), F.lit(DAY_SPREAD_WITHOUT_AQE))
        rows = rows.repartition(F.col(DAY), bucket)
    return rows.sortWithinPartitions(DAY, *rest)


def _latest_layout(df: DataFrame) -> DataFrame:
    """The newest row of each identity, ready for a day-partitioned write.

    Rows are dealt by ranges of day, times and zones. The rows of an identity meet in one range, busy days
    take several ranges and quiet ones share one, so a single shuffle serves both the deduplication and
    the layout, and no task groups more than its range.
    """
    ranges = df.select(*SERVING_COLUMNS).repartitionByRange(DAY, PICKUP, DROPOFF, "PULocationID", "DOLocationID")
    return latest(ranges).sortWithinPartitions(DAY, *[c for c in IDENTITY if c != DAY])


def write_partitioned(
    df: DataFrame,
    path: str,
    mode: str = "append",
    observation: Observation | None = None,
    unique: bool = False,
) -> None:
    """Write serving rows as Snappy Parquet, one folder per pickup day.

    With ``unique``, only the newest row of each identity is written.

    With ``observation``, the rows written are counted under ``rows`` in the write's final
    stage, whose task results count once even when tasks or executors are lost and rerun.
    """
    laid_out = _latest_layout(df) if unique else _layout(df)
    if observation is not None:
        laid_out = laid_out.observe(observation, F.count(F.lit(1)).alias("rows"))
    laid_out.write.mode(mode).option("compression", "snappy").partitionBy(DAY).parquet(path)


def copy_partitioned(staged: DataFrame, path: str, dynamic: bool) -> None:
    """Overwrite day partitions of ``path`` (all, or with ``dynamic`` those in ``staged``).

    ``staged`` was written by :func:`write_partitioned`: each of its files holds rows of one day in
    identity order. They are copied as they are, without another shuffle.
    """
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .option("compression", "snappy")
        .partitionBy(DAY)
        .parquet(path)
    )


class StagedReplaceError(RuntimeError):
    """Replacing partitions failed after the new rows were staged; the stage is kept."""


COMPACTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField(DAY, T.DateType()),
        T.StructField("newest_version", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _day_stats(rows: DataFrame) -> DataFrame:
    """Newest version and row count per day; reads only the day and ``_version``."""
    return rows.groupBy(DAY).agg(F.max(VERSION).alias("newest_version"), F.count(F.lit(1)).alias("rows"))


class LocationConflictError(ValueError):
    """A catalog table of the wanted name keeps its rows elsewhere."""


class ServingTable:
    """A serving table at ``path`` (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # Beside the table folder, so that replacing the table's contents leaves them alone.
        self.lock_path = self.path + ".writer-lock"
        self.compaction_log_path = self.path + ".compaction-log"
        self.catalog_name: str | None = None

    def create(self, name: str | None = None, database: str | None = None) -> DataFrame:
        """Create the folder and, if named, the catalog database and table, when absent.

        Creating again keeps existing rows. A catalog table of that name at another location
        raises :class:`LocationConflictError`. Returns the table's rows as stored.
        """
        fs.mkdirs(self.spark, self.path)
        if name:
            qualified = f"`{name}`"
            if database:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
                qualified = f"`{database}`.`{name}`"
            location = fs.qualified(self.spark, self.path).replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified} ({serving_ddl()}) "
                f"USING parquet OPTIONS (compression 'snappy') PARTITIONED BY ({DAY}) LOCATION '{location}'"
            )
            details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'")
            stored_at = fs.qualified(self.spark, details.first()["data_type"])
            if stored_at != fs.qualified(self.spark, self.path):
                raise LocationConflictError(f"{qualified} exists at {stored_at}, not at {self.path}")
            self.catalog_name = qualified
            self._refresh()
        return self.read(final=False)

    def _refresh(self) -> None:
        """Make the catalog and cached plans see the partitions a write added or replaced."""
        if self.catalog_name:
            self.spark.sql(f"ALTER TABLE {self.catalog_name} RECOVER PARTITIONS")
            self.spark.sql(f"REFRESH TABLE {self.catalog_name}")
        self.spark.catalog.refreshByPath(self.path)

    def exists(self) -> bool:
        return fs.exists(self.spark, self.path)

    def read(self, final: bool = True) -> DataFrame:
        """The table's rows in serving column order.

        ``final=True`` keeps one row per identity, the one with the newest version, so that
        replayed loads count once; ``final=False`` shows rows as stored.

        Only days that may hold repeats are deduplicated. Compaction logs each day it leaves
        clean with the day's newest version and row count; a day whose current figures still
        match its log entry is read as stored, and every other day goes through the
        deduplicating aggregate. The figures come from the ``_version`` column alone, which is
        constant within each file and costs almost nothing to scan; the resulting day lists
        (at most one entry per calendar day) become partition filters, so every file is read
        once and the clean days are never shuffled.
        """
        rows = self.spark.read.schema(SERVING_SCHEMA).parquet(self.path).select(*SERVING_COLUMNS)
        if not final:
            return rows
        if not fs.exists(self.spark, self.compaction_log_path):
            return latest(rows)
        dirty = self.dirty_days(rows)
        if not dirty:
            return rows
        in_dirty = F.col(DAY).isin(dirty)
        return rows.where(~in_dirty).unionByName(latest(rows.where(in_dirty)))

    def dirty_days(self, rows: DataFrame | None = None) -> list[date]:
        """Days that may hold more than one row per identity: days never compacted, and days
        whose newest version or row count changed since their last compaction.

        At most one entry per calendar day; computed from the day and ``_version`` columns.
        """
        if rows is None:
            rows = self.read(final=False)
        stats = _day_stats(rows)
        log = self._compaction_log()
        if log is None:
            return sorted(r[0] for r in stats.select(DAY).collect())
        keys = [DAY, "newest_version", "rows"]
        logged = log.select(*keys).distinct().withColumn("_clean", F.lit(True))
        status = stats.join(logged, keys, "left").select(DAY, F.col("_clean").isNotNull())
        return sorted(r[0] for r in status.collect() if not r[1])

    def _compaction_log(self) -> DataFrame | None:
        if not fs.exists(self.spark, self.compaction_log_path):
            return None
        return self.spark.read.schema(COMPACTION_LOG_SCHEMA).parquet(self.compaction_log_path)

    def _log_clean(self, chosen: DataFrame) -> None:
        """Record the figures of days that now hold one row per identity."""
        _day_stats(chosen).coalesce(1).write.mode("append").parquet(self.compaction_log_path)

    def append(self, df: DataFrame, observation: Observation | None = None, wait_seconds: float = 0.0) -> None:
        """Append serving rows, one partition per pickup day, sorted by identity.

        With ``observation``, the number of rows written is recorded under ``rows`` during the
        write itself. If another job holds the table, wait up to ``wait_seconds`` for it.
        """
        with fs.exclusive(self.spark, self.lock_path, wait_seconds):
            write_partitioned(df, self.path, mode="append", observation=observation)
            self._refresh()

    def compact(self, days: Iterable[date] | DataFrame | str | None = None) -> DataFrame:
        """Rewrite chosen day partitions (all by default) to one row per identity.

        ``days`` is a list of dates, a DataFrame with a ``pickup_datetime`` column, or
        ``"dirty"`` for the days changed since their last compaction (:meth:`dirty_days`). The
        deduplicated rows are staged in the checkpoint folder first; then only the chosen
        partitions are replaced, and other days keep their files. The chosen days become a
        partition filter, so only their files are read. Idempotent. Returns the whole table
        as stored afterwards.
        """
        if isinstance(days, str):
            if days != "dirty":
                raise ValueError("days must be dates, a DataFrame of days, 'dirty' or None")
            days = self.dirty_days()
        elif isinstance(days, DataFrame):
            # at most one entry per calendar day; fixed before any file changes
            days = [r[0] for r in days.select(DAY).distinct().collect()]
        self.rewrite(lambda rows: rows, days, unique=True)
        return self.read(final=False)

    def rewrite(
        self, change: Callable[[DataFrame], DataFrame], days: Iterable[date] | None = None, unique: bool = False
    ) -> None:
        """Replace the rows of chosen day partitions (all by default) by ``change`` of them.

        ``change`` must leave every row on its day. Only the chosen days are read and replaced;
        a day that it leaves without rows keeps a file that holds none. With ``unique``, only the
        newest of the changed rows of each identity stays, and the days are logged as compacted.
        """
        days = None if days is None else sorted(set(days))
        if days == []:
            return
        with fs.exclusive(self.spark, self.lock_path):
            self._replace(change(self._on(days)), dynamic=True, label="rewrite", days=days, unique=unique)
            self._refresh()
            if unique:
                self._log_clean(self._on(days))

    def _on(self, days: list[date] | None) -> DataFrame:
        """Rows of the given days as stored; the days become a partition filter."""
        stored = self.read(final=False)
        return stored if days is None else stored.where(F.col(DAY).isin(days))

    def days_with_repeats(self) -> list[date]:
        """Days that hold several rows of one identity.

        Days that are unchanged since their last compaction are not read. Days found without
        repeats are logged as compacted, so the next call skips them too.
        """
        candidates = self.dirty_days()
        if not candidates:
            return []
        copies = self._on(candidates).groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("_rows"))
        repeated = {r[0] for r in copies.where("_rows > 1").select(DAY).distinct().collect()}
        clean = [day for day in candidates if day not in repeated]
        if clean:
            self._log_clean(self._on(clean))
        return sorted(repeated)

    def replace(self, df: DataFrame, deduplicated: bool = False) -> DataFrame:
        """Replace the whole table with ``df``, staged completely before the old rows go.

        With ``deduplicated``, only the newest row of each identity in ``df`` is written and every
        day is logged as clean.
        """
        with fs.exclusive(self.spark, self.lock_path):
            if fs.exists(self.spark, self.compaction_log_path):
                # Cleared first: after a crash, no entry may describe rows that are gone.
                self._compaction_log().limit(0).write.mode("overwrite").parquet(self.compaction_log_path)
            self._replace(df, dynamic=False, label="rebuild", unique=deduplicated)
            self._refresh()
            if deduplicated:
                self._log_clean(self.read(final=False))
        return self.read(final=False)

    def _replace(
        self, df: DataFrame, dynamic: bool, label: str, days: list[date] | None = None, unique: bool = False
    ) -> None:
        """Write ``df`` to a stage, then replace table partitions from the stage.

        The stage is a complete copy of the new partitions, written before the table is
        touched, so a failure while computing them leaves the table as it was. If replacing
        fails, the stage is kept and named in the error, so the table can be restored from
        it; after success it is removed. ``days`` are partitions to empty if ``df`` has no row
        for them. With ``unique``, one row per identity is written.
        """
        stage = fs.scratch_dir(self.spark, f"stage-{label}")
        try:
            write_partitioned(df, stage, mode="errorifexists", unique=unique)
        except Exception:
            if fs.exists(self.spark, stage):
                fs.delete_created(self.spark, stage)
            raise
        # A write to day partitions sorts the rows of each task by day.
        staged = reading_small_parts(self.spark).read.schema(SERVING_SCHEMA).parquet(stage)
        filled = set(fs.list_names(self.spark, stage, f"{DAY}=*"))
        emptied = [name for name in (f"{DAY}={day}" for day in days or []) if name not in filled]
        try:
            copy_partitioned(staged, self.path, dynamic)
            for name in emptied:
                no_rows = staged.limit(0).drop(DAY)
                no_rows.write.mode("overwrite").parquet(f"{self.path}/{name}")
        except Exception as exc:
            raise StagedReplaceError(f"replacing partitions of {self.path} failed; the new rows are kept in {stage}") from exc
        fs.delete_created(self.spark, stage)
