"""Column names and types shared by every stage.

Raw trips carry nine columns that the enrichment reads; the serving table carries 17 columns,
partitioned by the pickup day. A serving row has no trip id: its identity is every column but
the load version.
"""

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DAY = "pickup_datetime"
VERSION = "_version"
SOURCE_FILE = "source_file"

# The nine raw trip columns the enrichment reads, with the type each is read as.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.LongType()),
    ]
)
RAW_TRIP_COLUMNS = tuple(f.name for f in RAW_TRIP_SCHEMA.fields)

# The serving table, in storage order.
SERVING_SCHEMA = T.StructType(
    [
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField(DAY, T.DateType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("trip_duration", T.DoubleType()),
        T.StructField("hour_of_day", T.StringType()),
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("pickup_zone", T.StringType()),
        T.StructField("dropoff_borough", T.StringType()),
        T.StructField("dropoff_zone", T.StringType()),
        T.StructField(VERSION, T.LongType()),
    ]
)
SERVING_COLUMNS = tuple(f.name for f in SERVING_SCHEMA.fields)

# Identity of a serving row: every column but the load version, in sort-key order.
IDENTITY = tuple(c for c in SERVING_COLUMNS if c != VERSION)

ENRICHED_COLUMNS = SERVING_COLUMNS

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("month", T.IntegerType()),
        T.StructField(VERSION, T.LongType()),
        T.StructField("row_count", T.LongType()),
    ]
)

ZONE_COLUMNS = ("LocationID", "Borough", "Zone", "service_zone")


def serving_ddl() -> str:
    """The serving schema as a DDL column list, for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SERVING_SCHEMA.fields)
