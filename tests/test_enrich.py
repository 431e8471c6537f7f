from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cabmetrics.operators.dedup import latest
from cabmetrics.operators.enrich import conform, enrich, enrich_for_serving, project_trips, with_zone
from cabmetrics.plans.metrics import default_view
from cabmetrics.schema import RAW_TRIP_COLUMNS, SERVING_COLUMNS, SERVING_SCHEMA
from cabmetrics.sources.landing import MissingColumnError, canonical_raw
from cabmetrics.sources.zones import validate_zones, zone_lookup

EXPECTED = {
    "plain": (date(2013, 1, 1), 15.5, "08", "North", "Harbor", "North", "Market, East"),
    "duplicate": (date(2013, 1, 1), 15.5, "08", "North", "Harbor", "North", "Market, East"),
    "corrected": (date(2013, 1, 1), 15.5, "08", "North", "Harbor", "North", "Market, East"),
    "midnight": (date(2013, 1, 31), 20.0, "23", "North", "Market, East", "South", "Airport"),
    "unmatched": (date(2013, 1, 2), 1.67, "00", None, None, "North", "Harbor"),
    "negative": (date(2013, 1, 3), -0.83, "12", "South", "Airport", "South", "Airport"),
    "stray": (date(2012, 12, 31), 0.0, "23", "North", "Harbor", None, None),
}

STORED = {
    "total_trips_measure": 7,
    "average_trip_distance_measure": 2.285714,
    "total_fare_amount_measure": 54.5,
    "average_fare_amount_measure": 7.785714,
    "total_tip_amount_measure": 7.0,
    "average_tip_amount_measure": 1.0,
    "total_revenue_measure": 64.0,
    "average_trip_duration_measure": 9.62,
    "max_trip_distance_measure": 8.0,
    "min_trip_distance_measure": 0.0,
}
DEDUPLICATED = {
    "total_trips_measure": 6,
    "average_trip_distance_measure": 2.25,
    "total_fare_amount_measure": 44.5,
    "average_fare_amount_measure": 7.416667,
    "total_tip_amount_measure": 5.0,
    "average_tip_amount_measure": 0.833333,
    "total_revenue_measure": 51.5,
    "average_trip_duration_measure": 8.64,
    "max_trip_distance_measure": 8.0,
    "min_trip_distance_measure": 0.0,
}


def test_project_keeps_nine_columns(golden_trips):
    projected = project_trips(golden_trips)
    assert tuple(projected.columns) == RAW_TRIP_COLUMNS
    assert projected.count() == golden_trips.count()


def test_enrich_golden_rows(spark, golden_trips, golden_zones):
    lookup = zone_lookup(golden_zones)
    labelled = golden_trips.withColumn("_label", F.col("label"))
    # enrich drops extra columns, so join labels back on the raw values
    enriched = enrich(golden_trips, lookup, version=1700019800)
    assert tuple(enriched.columns) == SERVING_COLUMNS
    assert enriched.count() == 7
    got = {}
    keyed = labelled.select("label", *RAW_TRIP_COLUMNS)
    rows = enriched.collect()
    for r in keyed.collect():
        match = [
            e for e in rows
            if all(e[c] == r[c] for c in RAW_TRIP_COLUMNS)
        ]
        got[r["label"]] = {
            (m["pickup_datetime"], m["trip_duration"], m["hour_of_day"], m["pickup_borough"],
             m["pickup_zone"], m["dropoff_borough"], m["dropoff_zone"])
            for m in match
        }
    for label, exp in EXPECTED.items():
        assert exp in got[label], label
    assert {r["_version"] for r in rows} == {1700019800}


def test_enrich_keeps_raw_types(golden_trips, golden_zones):
    enriched = enrich(golden_trips, zone_lookup(golden_zones), version=1)
    types = dict(enriched.dtypes)
    assert types["PULocationID"] == "bigint" and types["payment_type"] == "bigint"
    assert types["tpep_pickup_datetime"] == "timestamp_ntz"


def test_conform_types_and_fills(golden_trips, golden_zones):
    rows = conform(enrich(golden_trips, zone_lookup(golden_zones), version=5))
    assert rows.schema == SERVING_SCHEMA or [f.dataType for f in rows.schema] == [f.dataType for f in SERVING_SCHEMA]
    stray = rows.where(F.col("pickup_datetime") == date(2012, 12, 31)).first()
    assert stray["DOLocationID"] == 0 and stray["tip_amount"] == 0.0 and stray["payment_type"] == ""
    assert stray["dropoff_borough"] == "" and stray["dropoff_zone"] == ""
    unmatched = rows.where(F.col("PULocationID") == 99).first()
    assert unmatched["pickup_borough"] == "" and unmatched["payment_type"] == "2"
    assert rows.where(F.col("_version") != 5).count() == 0


def test_conform_fills_null_timestamps(spark, golden_zones):
    raw = spark.createDataFrame(
        [(None, None, 1, 2, 1.0, 1.0, 0.0, 1.0, 1)],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID bigint, "
        "DOLocationID bigint, trip_distance double, fare_amount double, tip_amount double, total_amount double, payment_type bigint",
    )
    row = conform(enrich(raw, zone_lookup(golden_zones), version=1)).first()
    assert row["tpep_pickup_datetime"] == datetime(1970, 1, 1)
    assert row["pickup_datetime"] == date(1970, 1, 1)
    assert row["hour_of_day"] == "" and row["trip_duration"] == 0.0


def test_conform_truncates_fractional_seconds(spark, golden_zones):
    raw = spark.createDataFrame(
        [(datetime(2024, 1, 1, 10, 0, 0, 750000), datetime(2024, 1, 1, 10, 5, 0, 250000), 1, 1, 1.0, 1.0, 0.0, 1.0, 1)],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID bigint, "
        "DOLocationID bigint, trip_distance double, fare_amount double, tip_amount double, total_amount double, payment_type bigint",
    )
    row = conform(enrich(raw, zone_lookup(golden_zones), version=1)).first()
    assert row["tpep_pickup_datetime"] == datetime(2024, 1, 1, 10, 0, 0)
    assert row["tpep_dropoff_datetime"] == datetime(2024, 1, 1, 10, 5, 0)
    assert row["trip_duration"] == 5.0


def test_strict_conform_raises(golden_trips, golden_zones):
    rows = conform(enrich(golden_trips, zone_lookup(golden_zones), version=1), nulls="error")
    with pytest.raises(Exception, match="NULL in serving column"):
        rows.collect()


def test_duplicate_zone_id_fans_out(spark, golden_trips):
    zones = spark.createDataFrame(
        [("1", "North", "Harbor", None), (" 1 ", "North", "Harbor annex", None), ("2", "North", "Market, East", None)],
        "LocationID string, Borough string, Zone string, service_zone string",
    )
    joined = with_zone(project_trips(golden_trips), zone_lookup(zones), "PULocationID", "pickup")
    # four trips start in zone 1, each matched twice
    assert joined.where(F.col("PULocationID") == 1).count() == 8
    assert joined.count() == 7 + 4


def test_measures_stored_and_deduplicated(golden_trips, golden_zones):
    view = default_view()
    rows = enrich_for_serving(golden_trips, zone_lookup(golden_zones), version=1)
    for frame, expected in ((rows, STORED), (latest(rows), DEDUPLICATED)):
        got = view.query(frame).first().asDict()
        for name, value in expected.items():
            assert got[name] == pytest.approx(value, abs=1e-6), name


def test_dedup_keeps_correction_and_is_idempotent(golden_trips, golden_zones):
    rows = enrich_for_serving(golden_trips, zone_lookup(golden_zones), version=1)
    once = latest(rows)
    twice = latest(once)
    assert once.count() == 6
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where(F.col("tip_amount") == 3.0).count() == 1


def test_validate_zones(spark):
    zones = spark.createDataFrame(
        [("1", "A", "a", None), ("105", "W", "x", None), ("105", "W", "y", None), ("n/a", "U", "m", None), (" 77 ", "R", "t", None), (None, "N", "n", None)],
        "LocationID string, Borough string, Zone string, service_zone string",
    )
    clean, bad = validate_zones(zones)
    reasons = sorted((r["LocationID"] or "", r["reason"]) for r in bad.collect())
    assert reasons == [("", "not_integer"), ("105", "duplicate_id"), ("105", "duplicate_id"), ("n/a", "not_integer")]
    assert sorted(r["LocationID"] for r in clean.collect()) == [" 77 ", "1"]


def test_latest_with_narrower_key(spark):
    df = spark.createDataFrame(
        [("a", 1, "x", 5), ("a", 1, "w", 5), ("a", 1, "z", 9), ("b", 2, None, 3), ("b", 2, "y", 3), ("c", 3, "q", 1)],
        "k string, d int, name string, _version bigint",
    )
    got = sorted(tuple(r) for r in latest(df, key=["k", "d"]).collect())
    assert got == [("a", 1, "z", 9), ("b", 2, None, 3), ("c", 3, "q", 1)]
    assert latest(df, key=["k", "d"]).columns == df.columns


def test_zone_ids_are_trimmed_of_any_white_space(spark, golden_trips):
    zones = spark.createDataFrame([("\t1\n", "North", "Harbor", None), ("1" * 20, "Far", "Off", None)], "LocationID string, Borough string, Zone string, service_zone string")
    assert [r["zone_id"] for r in zone_lookup(zones).collect()] == [1]
    clean, quarantined = validate_zones(zones)
    assert clean.count() == 2 and quarantined.count() == 0


def test_files_without_a_needed_column_are_refused(golden_trips):
    with pytest.raises(MissingColumnError, match="fare_amount"):
        canonical_raw(golden_trips.drop("fare_amount"))


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/New_York"])
def test_serving_rows_do_not_depend_on_session_zone(spark, data_dir, zone):
    from cabmetrics.plans.warehouse import Warehouse

    wh = Warehouse(spark, f"{data_dir}/odd")
    lookup = zone_lookup(wh.zones)
    in_utc = sorted(enrich_for_serving(wh.trips, lookup, version=1).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        elsewhere = sorted(enrich_for_serving(wh.trips, lookup, version=1).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert elsewhere == in_utc


def test_time_range_keeps_rows_stored_under_another_day(spark):
    from datetime import date, datetime

    from cabmetrics.operators.filters import filter_time_range

    rows = [(datetime(2023, 9, 30, 13), date(2023, 10, 2)), (datetime(2023, 9, 30, 14), date(2023, 9, 30))]
    stored = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, pickup_datetime date")
    assert filter_time_range(stored, datetime(2023, 9, 30, 12), datetime(2023, 9, 30, 23)).count() == 2
