"""The load ledger: one row per successful monthly load (month, version, rows appended).

A month is recorded only after its rows are written, so a load that fails stays pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.schema import LEDGER_SCHEMA
from cabmetrics.sources import fs


class Ledger:
    """A ledger kept as a Parquet folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self) -> Ledger:
        """Create an empty ledger if none exists."""
        if not fs.exists(self.spark, self.path):
            self.spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        """The ledger rows. A missing ledger raises, rather than restarting from scratch."""
        if not fs.exists(self.spark, self.path):
            raise FileNotFoundError(f"no load ledger at {self.path}")
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def record(self, month: int, version: int, row_count: int) -> None:
        """Append one ledger row."""
        row = self.spark.createDataFrame([(int(month), int(version), int(row_count))], LEDGER_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path)

    def copy_from(self, rows: DataFrame) -> Ledger:
        """Append existing ledger rows, for example when moving a ledger."""
        rows.select(*LEDGER_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.path)
        return self
