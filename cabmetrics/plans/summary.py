"""A stored hourly summary of the serving table, kept up to date by recomputing touched hours.

The summary only grows: a refresh appends the hours that hold rows of newer loads, computed anew
from the whole table, with the newest load they include. Readers take each hour's latest figures. Which load
the summary has reached is noted after the write, so a refresh that stopped halfway is repeated
in full and its leftovers do no harm.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.functions.time import bucket_start
from cabmetrics.operators.dedup import latest
from cabmetrics.plans.loads import catch_up, newest_version
from cabmetrics.plans.metrics import MetricsView
from cabmetrics.schema import DAY, VERSION
from cabmetrics.sources import fs
from cabmetrics.sources.landing import Landing
from cabmetrics.sources.ledger import Ledger
from cabmetrics.sources.table import ServingTable


class HourlySummary:
    """Every measure of ``view`` per hour and value of ``dimension``, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str, view: MetricsView, dimension: str = "pickup_borough"):
        self.spark, self.path, self.view = spark, path.rstrip("/"), view
        self.dimension = view.dimension(dimension).column
        self.mark_path = self.path + ".reached"

    def read(self) -> DataFrame:
        """The summary: one row per hour and value with a trip."""
        key = [self.view.timeseries, self.dimension]
        return latest(self.spark.read.parquet(self.path), key).drop(VERSION)

    def reached(self) -> int | None:
        """The newest load that the summary includes; None before the first refresh."""
        if not fs.exists(self.spark, self.mark_path):
            return None
        return self.spark.read.parquet(self.mark_path).agg(F.max(VERSION)).first()[0]

    def refresh(self, table: ServingTable) -> None:
        """Recompute the hours that loads since the last refresh brought rows for.

        Loads must have ascending versions, as those of :mod:`cabmetrics.plans.loads` do. Rows that were removed
        from the table since are not noticed.
        """
        reached, newest = self.reached(), newest_version(table)
        if reached is not None and (newest is None or newest <= reached):
            return
        rows = table.read(final=False)
        if newest is not None:
            rows = rows.where(F.col(VERSION) <= newest)  # loads that end from now on are for the next refresh
        if reached is not None:
            rows = self._of_touched_hours(rows, reached)
        measured = self.view.timeseries_query(latest(rows), "hour", "*", [self.dimension])
        measured.withColumn(VERSION, F.lit(newest).cast("bigint")).write.mode("append").parquet(self.path)
        self.spark.catalog.refreshByPath(self.path)
        mark = self.spark.createDataFrame([(newest,)], f"{VERSION} bigint")
        mark.coalesce(1).write.mode("append").parquet(self.mark_path)

    def _of_touched_hours(self, rows: DataFrame, reached: int) -> DataFrame:
        """All rows of the hours in which rows newer than ``reached`` lie.

        Files hold one version each, so finding the hours reads only new files. A scan of two columns then
        finds the day partitions that hold those hours, and only these are read in full.
        """
        hour = bucket_start(self.view.timeseries, "hour")
        # At most one entry per hour of the calendar, so the rows of the table are not shuffled to meet them.
        touched = F.broadcast(rows.where(F.col(VERSION) > reached).select(hour.alias("_hour")).distinct())
        placed = rows.withColumn("_hour", hour).join(touched, "_hour", "left_semi")
        days = [r[0] for r in placed.select(DAY).distinct().collect()]  # at most one entry per calendar day
        return rows.where(F.col(DAY).isin(days)).withColumn("_hour", hour).join(touched, "_hour", "left_semi").drop("_hour")


def refresh_dashboard(
    landing: Landing,
    lookup: DataFrame,
    table: ServingTable,
    ledger: Ledger,
    summary: HourlySummary,
    today: date | None = None,
    clock: Callable[[], datetime] | None = None,
) -> DataFrame:
    """Load every pending month, then bring the summary up to date; returns the summary.

    May be repeated at any time: after a failure it goes on with the month that failed, and without
    new months it changes nothing.
    """
    catch_up(landing, lookup, table, ledger, today=today, clock=clock)
    summary.refresh(table)
    return summary.read()
