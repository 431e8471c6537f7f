from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cabmetrics.sources.landing import Landing, MissingFileError, file_month, file_name

from conftest import land

OLD = (
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID bigint, "
    "DOLocationID bigint, trip_distance double, fare_amount double, tip_amount double, total_amount double, "
    "payment_type bigint, airport_fee double"
)
NEW = (
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, "
    "DOLocationID int, trip_distance double, fare_amount double, tip_amount double, total_amount double, "
    "payment_type double, Airport_fee double, cbd_congestion_fee double"
)
T = datetime(2024, 3, 1, 1)


def test_file_names():
    assert file_name(202401) == "yellow_tripdata_2024-01.parquet"
    assert file_name(201312) == "yellow_tripdata_2013-12.parquet"


def test_file_month(spark):
    df = spark.createDataFrame([("yellow_tripdata_2024-01.parquet",), ("other.parquet",)], "source_file string")
    assert [r[0] for r in df.select(file_month("source_file")).collect()] == [202401, None]


def test_folder_with_two_layouts(spark, workdir):
    landing_dir = f"{workdir}/landing"
    land(spark, spark.createDataFrame([(T, T, 1, 2, 1.0, 2.0, 0.0, 2.0, 1, 1.25)], OLD), landing_dir, file_name(202402))
    land(spark, spark.createDataFrame([(T, T, 1, 2, 1.0, 2.0, 0.0, 2.0, 2.0, 1.75, 0.75)], NEW), landing_dir, file_name(202403))
    landing = Landing.from_folder(spark, landing_dir)
    assert len(landing.layouts) == 2
    assert landing.file_names() == [file_name(202402), file_name(202403)]
    own = landing.file(file_name(202403))
    assert dict(own.dtypes)["payment_type"] == "double" and "cbd_congestion_fee" in own.columns
    months = landing.months([202402, 202403])
    assert sorted((r["month"], r["payment_type"]) for r in months.collect()) == [(202402, 1), (202403, 2)]
    one = landing.months([202402])
    assert [f.rsplit("/", 1)[-1] for f in one.inputFiles()] == [file_name(202402)]
    merged = landing.merged()
    assert "airport_fee" in merged.columns and "Airport_fee" not in merged.columns
    assert merged.columns[-1] == "source_file"
    assert sorted(r["airport_fee"] for r in merged.collect()) == [1.25, 1.75]
    with pytest.raises(MissingFileError):
        landing.file(file_name(202404))
    with pytest.raises(MissingFileError):
        landing.months([202402, 202404])


def test_table_landing_missing_file(spark):
    df = spark.createDataFrame([(T, T, 1, 2, 1.0, 2.0, 0.0, 2.0, 1, 1.0, file_name(202403))], OLD + ", source_file string")
    landing = Landing.from_tables(df)
    assert landing.file(file_name(202403)).count() == 1
    with pytest.raises(MissingFileError):
        landing.file(file_name(202401))
    assert landing.raw().where(F.col("source_file") == file_name(202403)).count() == 1


def test_read_trips_merges_layouts(spark, workdir):
    from cabmetrics.sources.landing import read_months, read_trips

    a = land(spark, spark.createDataFrame([(T, T, 1, 2, 1.0, 2.0, 0.0, 2.0, 1, 1.25)], OLD), f"{workdir}/l", file_name(202402))
    b = land(spark, spark.createDataFrame([(T, T, 1, 2, 1.0, 2.0, 0.0, 2.0, 2.0, 1.75, 0.75)], NEW), f"{workdir}/l", file_name(202403))
    merged = read_trips(spark, a, b)
    types = dict(merged.dtypes)
    assert types["payment_type"] == "double" and types["PULocationID"] == "bigint"
    assert merged.count() == 2
    assert read_months(spark, f"{workdir}/l", [202403]).first()["payment_type"] == 2


def test_version_zone():
    from datetime import timezone

    from cabmetrics.functions.version import version_stamp

    now = datetime(2024, 1, 15, 10, 0, 0, tzinfo=timezone.utc)
    assert version_stamp(now) == 1705332600
    assert version_stamp(now, tz="UTC") == 1705312800
