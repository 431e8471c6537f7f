from datetime import datetime, timezone

from pyspark.sql import functions as F

from cabmetrics.operators.dedup import latest
from cabmetrics.operators.enrich import enrich_for_serving
from cabmetrics.sources.table import ServingTable
from cabmetrics.sources.zones import zone_lookup
from cabmetrics.streaming import counters
from cabmetrics.streaming.ingest import ingest_stream

from conftest import land


def _clock():
    t = [1700000000]

    def now():
        t[0] += 1
        return datetime.fromtimestamp(t[0], timezone.utc)

    return now


def test_ingest_takes_each_file_once(spark, workdir, golden_trips, golden_zones):
    raw = golden_trips.drop("label")
    jan = raw.where(F.col("tpep_pickup_datetime") >= datetime(2013, 1, 1))
    dec = raw.where(F.col("tpep_pickup_datetime") < datetime(2013, 1, 1))
    landing = f"{workdir}/landing"
    land(spark, dec, landing, "yellow_tripdata_2012-12.parquet")
    table = ServingTable(spark, f"{workdir}/taxi_trips")
    table.create()
    lookup = zone_lookup(golden_zones)
    clock = _clock()
    ckpt = f"{workdir}/ckpt"

    ingest_stream(spark, landing, lookup, table, ckpt, clock=clock)
    assert table.read(final=False).count() == 1
    # restart, nothing new
    ingest_stream(spark, landing, lookup, table, ckpt, clock=clock)
    assert table.read(final=False).count() == 1
    # a new file lands
    land(spark, jan, landing, "yellow_tripdata_2013-01.parquet")
    ingest_stream(spark, landing, lookup, table, ckpt, clock=clock)
    stored = table.read(final=False)
    assert stored.count() == 7
    versions = sorted(r[0] for r in stored.select("_version").distinct().collect())
    assert len(versions) == 2
    expected = latest(enrich_for_serving(raw, lookup, version=0)).collect()
    assert sorted(tuple(r)[:-1] for r in latest(stored).collect()) == sorted(tuple(r)[:-1] for r in expected)


def test_ingest_takes_files_of_both_layouts(spark, workdir, golden_trips, golden_zones):
    raw = golden_trips.drop("label")
    newer = raw.withColumns({"PULocationID": F.col("PULocationID").cast("int"), "payment_type": F.col("payment_type").cast("double")})
    landing = f"{workdir}/landing"
    land(spark, raw, landing, "yellow_tripdata_2023-12.parquet")
    land(spark, newer, landing, "yellow_tripdata_2024-03.parquet")
    table = ServingTable(spark, f"{workdir}/taxi_trips")
    table.create()
    lookup = zone_lookup(golden_zones)
    for _ in range(2):  # the restart repeats neither file
        ingest_stream(spark, landing, lookup, table, f"{workdir}/ckpt", clock=_clock())
        stored = table.read(final=False)
        assert stored.count() == 2 * enrich_for_serving(raw, lookup, version=0).count()
        assert latest(stored).count() == latest(enrich_for_serving(raw, lookup, version=0)).count()


def test_counters_survive_restart(spark, workdir, golden_trips, golden_zones):
    raw = golden_trips.drop("label")
    landing = f"{workdir}/landing"
    land(spark, raw.where(F.col("PULocationID") == 1), landing, "yellow_tripdata_2013-01.parquet")
    results, ckpt = f"{workdir}/results", f"{workdir}/ckpt"
    lookup = zone_lookup(golden_zones)
    counters.stream_borough_revenue(spark, landing, lookup, results, ckpt)
    counters.stream_borough_revenue(spark, landing, lookup, results, ckpt)
    land(spark, raw.where(F.col("PULocationID") != 1), landing, "yellow_tripdata_2013-02.parquet")
    counters.stream_borough_revenue(spark, landing, lookup, results, ckpt)
    got = {r["pickup_borough"]: (r["trips"], r["revenue"]) for r in counters.current_counts(spark, results, ["pickup_borough"]).collect()}
    assert got == {"North": (5, 12.5 * 2 + 13.5 + 3.0 + 24.5), "South": (1, -5.5), "": (1, 3.5)}

    hourly_results, hourly_ckpt = f"{workdir}/hourly", f"{workdir}/hourly_ckpt"
    counters.stream_hourly_zone_counts(spark, landing, hourly_results, hourly_ckpt)
    counters.stream_hourly_zone_counts(spark, landing, hourly_results, hourly_ckpt)
    hourly = counters.current_counts(spark, hourly_results, ["hour", "PULocationID"])
    assert hourly.agg(F.sum("trips")).first()[0] == 7
    row = hourly.where((F.col("hour") == datetime(2013, 1, 1, 8)) & (F.col("PULocationID") == 1)).first()
    assert row["trips"] == 3


def test_batch_versions_are_stable_across_replays(spark, workdir):
    from cabmetrics.streaming.ingest import _BatchVersions

    fixed = datetime(2024, 1, 15, 10, tzinfo=timezone.utc)
    table = ServingTable(spark, f"{workdir}/taxi_trips")
    table.create()
    versions = _BatchVersions(table, f"{workdir}/versions", lambda: fixed)
    first = versions.version_for(0)
    assert versions.version_for(0) == first
    second = versions.version_for(1)
    assert second == first + 1
    # a restarted stream reading the same folder sees the same versions
    again = _BatchVersions(table, f"{workdir}/versions", lambda: fixed)
    assert again.version_for(1) == second
