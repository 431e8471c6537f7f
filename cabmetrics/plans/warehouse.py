"""A folder of tables, one Parquet file or folder per table, under a root path.

``trip_records`` and ``trip_records_recent`` hold landed trip files as rows (older and newer
file layouts), with ``source_file`` naming each row's file; ``taxi_zones`` is the zone lookup;
``stored_trips`` is the serving table as stored; ``load_ledger`` lists loaded months.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.schema import SERVING_COLUMNS
from cabmetrics.sources.landing import Landing
from cabmetrics.sources.zones import zone_lookup


class Warehouse:
    """Readers for the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    @property
    def trips(self) -> DataFrame:
        """Landed trips in the older file layout."""
        return self.table("trip_records")

    @property
    def recent_trips(self) -> DataFrame:
        """Landed trips in the newer file layout."""
        return self.table("trip_records_recent")

    @property
    def landing(self) -> Landing:
        """All landed files, both layouts."""
        return Landing.from_tables(self.table("trip_records"), self.table("trip_records_recent"))

    @property
    def zones(self) -> DataFrame:
        return self.table("taxi_zones")

    @cached_property
    def lookup(self) -> DataFrame:
        """Join-ready zone lookup."""
        return zone_lookup(self.zones)

    @property
    def stored(self) -> DataFrame:
        """The serving table as stored, in serving column order."""
        return self.table("stored_trips").select(*SERVING_COLUMNS)

    @property
    def ledger(self) -> DataFrame:
        return self.table("load_ledger")
