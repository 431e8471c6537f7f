from datetime import date, datetime

from pyspark.sql import functions as F

from cabmetrics.operators.quality import days_touched_by_file, file_quality_report, unmatched_location_ids
from cabmetrics.sources.zones import zone_ids


def _landed(spark):
    rows = [
        (datetime(2024, 1, 5, 10), datetime(2024, 1, 5, 10, 5), 1, 2, 1.0, 5.0, "yellow_tripdata_2024-01.parquet"),
        (datetime(2024, 1, 5, 10), datetime(2024, 1, 5, 10, 5), 1, 2, 1.0, 5.0, "yellow_tripdata_2024-01.parquet"),
        (datetime(2023, 12, 31, 23), datetime(2023, 12, 31, 22), 7, 2, 0.0, -1.0, "yellow_tripdata_2024-01.parquet"),
        (None, datetime(2024, 1, 2), None, None, 0.0, None, "yellow_tripdata_2024-01.parquet"),
        (datetime(2024, 1, 9, 1, 0, 0, 500000), datetime(2024, 1, 9, 1, 0, 0, 900000), 2, 1, 3.0, 4.0, "yellow_tripdata_2024-01.parquet"),
    ]
    return spark.createDataFrame(
        rows,
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID bigint, "
        "DOLocationID bigint, trip_distance double, total_amount double, source_file string",
    )


def test_file_quality_report(spark, golden_zones):
    r = file_quality_report(_landed(spark), zone_ids(golden_zones)).first().asDict()
    assert r == {
        "source_file": "yellow_tripdata_2024-01.parquet",
        "rows": 5,
        "repeated_rows": 1,
        "null_pickup": 1,
        "null_dropoff": 0,
        "negative_duration": 1,
        "zero_duration": 1,
        "zero_distance": 2,
        "negative_total": 1,
        "unmatched_pickup": 2,
        "outside_month": 1,
    }


def test_unmatched_ids(spark, golden_zones):
    got = {(r["side"], r["location_id"]): r["trips"] for r in unmatched_location_ids(_landed(spark), zone_ids(golden_zones)).collect()}
    assert got == {("pickup", 7): 1, ("pickup", None): 1, ("dropoff", None): 1}


def test_days_touched(spark):
    got = {(r["pickup_datetime"], r["rows"], r["in_month"]) for r in days_touched_by_file(_landed(spark)).collect()}
    assert got == {
        (date(2024, 1, 5), 2, True),
        (date(2023, 12, 31), 1, False),
        (None, 1, False),
        (date(2024, 1, 9), 1, True),
    }
    assert days_touched_by_file(_landed(spark)).where(F.col("source_file").isNull()).count() == 0
