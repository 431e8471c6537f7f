"""The oldest trip files, which give coordinates in place of zone ids and words in place of codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions.codes import trimmed
from cabmetrics.operators.areas import area_cells, with_area
from cabmetrics.schema import RAW_TRIP_SCHEMA

# Columns of the oldest files, by the raw trip column that each becomes.
LEGACY_COLUMNS = {
    "tpep_pickup_datetime": "Trip_Pickup_DateTime",
    "tpep_dropoff_datetime": "Trip_Dropoff_DateTime",
    "trip_distance": "Trip_Distance",
    "fare_amount": "Fare_Amt",
    "tip_amount": "Tip_Amt",
    "total_amount": "Total_Amt",
}
PAYMENT_CODES = {"credit": 1, "cash": 2, "no charge": 3, "dispute": 4}


def legacy_trips(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Trips of the oldest layout as raw trips of today's.

    Zone ids are found from the coordinates: ``areas`` has one row per zone with ``area_id`` and
    its ``outline`` (see :func:`cabmetrics.operators.areas.area_cells`). A point that is missing or in no zone
    gives a NULL id, an unknown payment word a NULL code and an unreadable time a NULL time.
    """
    code = F.lit(None).cast("bigint")
    for word, number in PAYMENT_CODES.items():
        code = F.when(F.lower(trimmed("Payment_Type")) == word, number).otherwise(code)
    cells, size = area_cells(areas)
    placed = with_area(trips, cells, size, "Start_Lon", "Start_Lat", to="PULocationID")
    placed = with_area(placed, cells, size, "End_Lon", "End_Lat", to="DOLocationID")
    values = {name: F.col(old) for name, old in LEGACY_COLUMNS.items()} | {"payment_type": code}
    return placed.select(
        *[values.get(f.name, F.col(f.name)).try_cast(f.dataType).alias(f.name) for f in RAW_TRIP_SCHEMA]
    )
