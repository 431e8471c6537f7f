from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from cabmetrics.plans import loads
from cabmetrics.sources.landing import Landing, MissingFileError
from cabmetrics.sources.ledger import Ledger
from cabmetrics.sources.table import ServingTable
from cabmetrics.sources.zones import zone_lookup

from conftest import land

CLOCK = datetime(2023, 11, 14, 22, 13, 20, tzinfo=timezone.utc)


@pytest.fixture()
def setup(spark, workdir, golden_trips, golden_zones):
    landing_dir = f"{workdir}/landing"
    raw = golden_trips.drop("label")
    land(spark, raw, landing_dir, "yellow_tripdata_2013-01.parquet")
    # 2012-12 holds only the stray trip, as its own file
    land(spark, raw.where(F.col("tpep_pickup_datetime") < datetime(2013, 1, 1)), landing_dir, "yellow_tripdata_2012-12.parquet")
    table = ServingTable(spark, f"{workdir}/taxi_trips")
    table.create()
    ledger = Ledger(spark, f"{workdir}/ledger").create()
    return Landing.from_folder(spark, landing_dir), zone_lookup(golden_zones), table, ledger


def test_load_month_appends_every_row(setup):
    landing, lookup, table, _ = setup
    result = loads.load_month(landing, lookup, table, 201301, now=CLOCK)
    assert result.version == 1700019800 and result.row_count == 7
    assert loads.appended_rows(table, result.version).count() == 7


def test_missing_month_raises(setup):
    landing, lookup, table, _ = setup
    with pytest.raises(MissingFileError):
        loads.load_month(landing, lookup, table, 201305, now=CLOCK)
    assert table.read(final=False).count() == 0


def test_first_run_and_future_month(setup):
    landing, lookup, table, ledger = setup
    result = loads.load_next(landing, lookup, table, ledger, today=date(2013, 1, 15), now=CLOCK)
    assert result.month == 201301
    with pytest.raises(loads.FutureMonthError):
        loads.load_next(landing, lookup, table, ledger, today=date(2013, 1, 15), now=CLOCK)
    assert [tuple(r) for r in ledger.read().collect()] == [(201301, 1700019800, 7)]


def test_rollover(spark, setup):
    landing, lookup, table, ledger = setup
    ledger.copy_from(spark.createDataFrame([(201300 + m, 1, 1) for m in range(1, 13)], "month int, _version bigint, row_count bigint"))
    assert loads.next_pending_month(ledger.read()) == 201401


def test_failed_write_leaves_month_pending(spark, setup, monkeypatch):
    landing, lookup, table, ledger = setup

    def broken(*args, **kwargs):
        raise OSError("sink down")

    monkeypatch.setattr(table, "append", broken)
    with pytest.raises(OSError):
        loads.load_next(landing, lookup, table, ledger, today=date(2013, 2, 1), now=CLOCK)
    assert ledger.read().count() == 0
    assert loads.next_pending_month(ledger.read()) == 201301


def test_unreadable_ledger_raises(spark, workdir, setup):
    landing, lookup, table, _ = setup
    with pytest.raises(FileNotFoundError):
        loads.load_next(landing, lookup, table, Ledger(spark, f"{workdir}/nowhere"), today=date(2013, 2, 1))


def test_stray_pickup_survives_backfill(spark, setup):
    landing, lookup, table, ledger = setup
    loads.load_month(landing, lookup, table, 201212, now=CLOCK)
    later = datetime(2023, 11, 15, tzinfo=timezone.utc)
    after_df = loads.backfill(landing, lookup, table, ledger, [201301], now=later)
    dec31 = after_df.where(F.col("pickup_datetime") == date(2012, 12, 31)).collect()
    after = after_df.collect()
    # December's own copy and the backfilled copy are one identity: one row, newest version
    assert len(dec31) == 1 and dec31[0]["_version"] == 1700006400 + 19800
    assert len(after) == 6
    # backfilling again changes nothing but versions
    again = loads.backfill(landing, lookup, table, ledger, [201301], now=datetime(2023, 11, 16, tzinfo=timezone.utc))
    assert sorted(tuple(r)[:-1] for r in again.collect()) == sorted(tuple(r)[:-1] for r in after)
    assert ledger.read().count() == 2


def test_catch_up_versions_increase(spark, setup):
    landing, lookup, table, ledger = setup
    ledger.copy_from(spark.createDataFrame([(201211, 1700000000, 1)], "month int, _version bigint, row_count bigint"))
    done = loads.catch_up(landing, lookup, table, ledger, start=201211, today=date(2013, 1, 20), clock=lambda: CLOCK)
    assert [r.month for r in done] == [201212, 201301]
    assert done[0].version < done[1].version
    assert loads.catch_up(landing, lookup, table, ledger, start=201211, today=date(2013, 1, 20), clock=lambda: CLOCK) == []


def test_type_drift_across_layouts(spark, workdir, golden_zones):
    old = spark.createDataFrame(
        [(datetime(2024, 3, 1, 1), datetime(2024, 3, 1, 2), 1, 2, 1.0, 1.0, 0.0, 1.0, 1, "yellow_tripdata_2024-03.parquet")],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID bigint, DOLocationID bigint, "
        "trip_distance double, fare_amount double, tip_amount double, total_amount double, payment_type bigint, source_file string",
    )
    new = spark.createDataFrame(
        [(datetime(2024, 4, 1, 1), datetime(2024, 4, 1, 2), 1, 2, 1.0, 1.0, 0.0, 1.0, 1.0, 0.75, "yellow_tripdata_2024-04.parquet")],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, "
        "trip_distance double, fare_amount double, tip_amount double, total_amount double, payment_type double, "
        "cbd_congestion_fee double, source_file string",
    )
    landing = Landing.from_tables(old, new)
    months = landing.months([202403, 202404])
    assert sorted(r["payment_type"] for r in months.collect()) == [1, 1]
    merged = landing.merged()
    assert dict(merged.dtypes)["payment_type"] == "double"
    assert merged.where(F.col("source_file").contains("03")).first()["cbd_congestion_fee"] is None
    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    for m in (202403, 202404):
        loads.load_month(landing, zone_lookup(golden_zones), table, m, now=CLOCK)
    assert sorted(r["payment_type"] for r in table.read(final=False).collect()) == ["1", "1"]
    with pytest.raises(MissingFileError):
        landing.months([202405])


def test_rebuild_one_row_per_identity(spark, setup, workdir):
    landing, lookup, table, ledger = setup
    loads.load_month(landing, lookup, table, 201301, now=CLOCK)
    rebuilt = loads.rebuild(landing, lookup, table, ledger, now=datetime(2024, 1, 1, tzinfo=timezone.utc))
    # the stray trip is in both files: one identity
    assert rebuilt.count() == 6
    assert {r["_version"] for r in rebuilt.collect()} == {1704067200 + 19800}
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in ledger.read().collect()) == [(201212, 1), (201301, 7)]


def test_pending_months_calendar(spark):
    ledger = spark.createDataFrame(
        [(201311, 1, 1), (201311, 2, 1), (201401, 3, 1)], "month int, _version bigint, row_count bigint"
    )
    got = [r[0] for r in loads.pending_months(ledger, date(2014, 3, 1), start=201310).orderBy("month").collect()]
    assert got == [201310, 201312, 201402, 201403]
    empty = spark.createDataFrame([], "month int, _version bigint, row_count bigint")
    assert [r[0] for r in loads.pending_months(empty, date(2013, 2, 28)).orderBy("month").collect()] == [201301, 201302]
    assert loads.next_pending_month(ledger, start=201310) == 201310
    assert loads.next_pending_month(ledger, start=201311) == 201312


def test_late_clock_still_gives_the_newest_version(spark, setup):
    landing, lookup, table, ledger = setup
    loads.load_month(landing, lookup, table, 201212, version=1900000000)  # not in the ledger
    done = loads.catch_up(landing, lookup, table, ledger, start=201212, today=date(2013, 1, 20), clock=lambda: CLOCK)
    assert [r.version for r in done] == [1900000001, 1900000002]
    with pytest.raises(loads.StaleVersionError):
        loads.require_newest(table, None, 1900000002)


def test_strict_load_parts_complete_and_incomplete_rows(spark, workdir, golden_trips, golden_zones):
    raw = golden_trips.drop("label")
    land(spark, raw, f"{workdir}/landing", "yellow_tripdata_2013-01.parquet")
    zones = golden_zones.unionByName(golden_zones.where("LocationID = '3'").withColumn("Borough", F.lit(None).cast("string")))
    table = ServingTable(spark, f"{workdir}/strict")
    table.create()
    landing = Landing.from_folder(spark, f"{workdir}/landing")
    apart = loads.load_strict(landing, zone_lookup(zones), table, f"{workdir}/quarantine", now=CLOCK).collect()
    # zone 3 is listed twice, once without a borough: its trips fan out into both parts
    assert sorted(r["missing"] for r in apart) == sorted(
        [
            ["DOLocationID", "tip_amount", "payment_type", "dropoff_borough", "dropoff_zone"],
            ["pickup_borough", "pickup_zone"],
            ["dropoff_borough"],
            ["pickup_borough"],
            ["dropoff_borough"],
            ["pickup_borough", "dropoff_borough"],
        ]
    )
    assert {r["source_file"] for r in apart} == {"yellow_tripdata_2013-01.parquet"} and "_version" not in apart[0]
    assert table.read(final=False).count() == 5
    everything = loads.load_month(landing, zone_lookup(zones), table, 201301, version=2000000000)
    assert everything.row_count == 5 + len(apart)


def test_unbalanced_strict_load_is_an_error(spark, workdir, setup, monkeypatch):
    landing, lookup, table, _ = setup
    append = table.append
    monkeypatch.setattr(table, "append", lambda rows, observed: append(rows.limit(1), observed))
    with pytest.raises(loads.UnbalancedLoadError):
        loads.load_strict(landing, lookup, table, f"{workdir}/quarantine", now=CLOCK)
