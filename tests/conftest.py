import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics.sources import fs


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cabmetrics-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cabmetrics-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir(spark):
    """A fresh folder for one test, under the checkpoint root."""
    return fs.scratch_dir(spark, "test")


# Golden trips: hand-written rows covering a repeat, a correction, a midnight crossing, an
# unmatched zone, a negative duration and a stray pickup from the previous year.
GOLDEN_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.LongType()),
    ]
)

D = datetime
GOLDEN_TRIPS = [
    ("plain", D(2013, 1, 1, 8, 0, 0), D(2013, 1, 1, 8, 15, 30), 1, 2, 2.5, 10.0, 2.0, 12.5, 1),
    ("duplicate", D(2013, 1, 1, 8, 0, 0), D(2013, 1, 1, 8, 15, 30), 1, 2, 2.5, 10.0, 2.0, 12.5, 1),
    ("corrected", D(2013, 1, 1, 8, 0, 0), D(2013, 1, 1, 8, 15, 30), 1, 2, 2.5, 10.0, 3.0, 13.5, 1),
    ("midnight", D(2013, 1, 31, 23, 50, 0), D(2013, 2, 1, 0, 10, 0), 2, 3, 8.0, 24.0, 0.0, 24.5, 2),
    ("unmatched", D(2013, 1, 2, 0, 0, 0), D(2013, 1, 2, 0, 1, 40), 99, 1, 0.5, 3.0, 0.0, 3.5, 2),
    ("negative", D(2013, 1, 3, 12, 0, 0), D(2013, 1, 3, 11, 59, 10), 3, 3, 0.0, -5.0, 0.0, -5.5, 4),
    ("stray", D(2012, 12, 31, 23, 59, 59), D(2012, 12, 31, 23, 59, 59), 1, None, 0.0, 2.5, None, 3.0, None),
]

GOLDEN_ZONES = [
    ("1", "North", "Harbor", None),
    ("2", "North", "Market, East", None),
    ("3", "South", "Airport", None),
    ("n/a", "Nowhere", "Malformed", None),
]
ZONE_SCHEMA = "LocationID string, Borough string, Zone string, service_zone string"


@pytest.fixture()
def golden_trips(spark):
    return spark.createDataFrame(GOLDEN_TRIPS, GOLDEN_TRIP_SCHEMA)


@pytest.fixture()
def golden_zones(spark):
    return spark.createDataFrame(GOLDEN_ZONES, ZONE_SCHEMA)


def land(spark, rows_df, landing_dir: str, name: str) -> str:
    """Write ``rows_df`` as the single landed file ``landing_dir/name``."""
    tmp = fs.scratch_dir(spark, "land")
    rows_df.coalesce(1).write.parquet(tmp)
    part = fs.list_names(spark, tmp, "part-*.parquet")[0]
    fs.mkdirs(spark, landing_dir)
    fs.rename(spark, f"{tmp}/{part}", f"{landing_dir}/{name}")
    fs.delete_created(spark, tmp)
    return f"{landing_dir}/{name}"


def with_source_file(df, name):
    return df.withColumn("source_file", F.lit(name))
