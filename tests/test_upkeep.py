"""Removing replaced loads and renaming zones rewrite only the days they concern, once."""

import contextlib
import io
from datetime import date

import pytest
from pyspark.sql import functions as F

from cabmetrics.operators.enrich import enrich_for_serving
from cabmetrics.plans import upkeep
from cabmetrics.schema import IDENTITY
from cabmetrics.sources import fs
from cabmetrics.sources.table import HELD_BYTES, ServingTable, copy_partitioned, reading_small_parts
from cabmetrics.sources.zones import zone_lookup, zone_names

JAN_1, JAN_2, JAN_3 = date(2013, 1, 1), date(2013, 1, 2), date(2013, 1, 3)


@pytest.fixture()
def loaded(spark, workdir, golden_trips, golden_zones):
    """A table with the golden trips under version 100."""
    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    table.append(enrich_for_serving(golden_trips, zone_lookup(golden_zones), version=100))
    return table


def _files(table):
    days = fs.list_names(table.spark, table.path, "pickup_datetime=*")
    return {day: fs.list_names(table.spark, f"{table.path}/{day}", "*.parquet") for day in days}


def test_superseded_versions_need_every_month_reloaded(spark):
    ledger = spark.createDataFrame(
        [(202301, 1, 5), (202302, 1, 5), (202302, 2, 5), (202303, 3, 5), (202303, 4, 5), (202304, 4, 5), (202304, 6, 5)],
        "month int, _version long, row_count long",
    )
    # version 1 still holds the only load of 202301, and version 4 the newest of 202303
    assert upkeep.superseded_versions(ledger) == [3]


def test_superseded_load_goes_with_its_withdrawn_trips(spark, loaded):
    ledger = spark.createDataFrame([(201301, 100, 7), (201301, 200, 2)], "month int, _version long, row_count long")
    reload = loaded.read(final=False).where(F.col("pickup_datetime") == JAN_1).withColumn("_version", F.lit(200).cast("long"))
    loaded.append(reload.unionByName(reload))  # repeats of the newer load stay
    loaded.append(reload.where("tip_amount = 3").withColumn("_version", F.lit(7).cast("long")))  # not in the ledger
    assert upkeep.remove_superseded_loads(loaded, ledger) == [100]
    rows = loaded.read(final=False)
    assert sorted((r["pickup_datetime"], r["_version"]) for r in rows.collect()) == [(JAN_1, 7)] + [(JAN_1, 200)] * 6
    before = _files(loaded)
    assert upkeep.remove_superseded_loads(loaded, ledger) == []
    assert _files(loaded) == before
    assert loaded.compact().count() == 2


def test_nothing_superseded_changes_nothing(spark, loaded):
    before = _files(loaded)
    ledger = spark.createDataFrame([(201301, 100, 7)], "month int, _version long, row_count long")
    assert upkeep.remove_superseded_loads(loaded, ledger) == []
    assert upkeep.remove_superseded_loads(loaded, ledger.limit(0)) == []
    assert _files(loaded) == before


def test_zone_names_take_the_smallest_trimmed_name(spark):
    zones = spark.createDataFrame(
        [("1", " B ", "Pier", None), (" 1", "A", "Pier ", None), ("2", "A", None, None), ("2", "Z", "Dock", None),
         ("3", "  ", "", None), ("n/a", "A", "A", None)],
        "LocationID string, Borough string, Zone string, service_zone string",
    )
    assert sorted(tuple(r) for r in zone_names(zones).collect()) == [(1, "A", "Pier"), (2, "Z", "Dock"), (3, None, None)]


def test_renaming_rewrites_changed_days_and_merges(spark, loaded, golden_zones):
    loaded.compact()
    before = _files(loaded)
    # zone 3 becomes "Air": it is on 3 and 31 January only
    zones = golden_zones.withColumn("Zone", F.when(F.col("LocationID") == "3", "Air").otherwise(F.col("Zone")))
    assert upkeep.refresh_zone_names(loaded, zones) == [JAN_3, date(2013, 1, 31)]
    after = _files(loaded)
    assert {day for day in after if after[day] != before[day]} == {"pickup_datetime=2013-01-03", "pickup_datetime=2013-01-31"}
    assert {r[0] for r in loaded.read().where("PULocationID = 3").select("pickup_zone").collect()} == {"Air"}
    assert upkeep.refresh_zone_names(loaded, zones) == []
    assert _files(loaded) == after


def test_rows_that_differed_in_names_merge_to_the_newest(spark, loaded, golden_zones):
    other = loaded.read().where(F.col("pickup_datetime") == JAN_2)
    loaded.append(other.withColumn("dropoff_zone", F.lit("Old name")).withColumn("_version", F.lit(300).cast("long")))
    upkeep.refresh_zone_names(loaded, golden_zones)
    rows = loaded.read(final=False)
    assert rows.count() == rows.select(*IDENTITY).distinct().count() == 6
    merged = rows.where(F.col("pickup_datetime") == JAN_2).collect()
    assert [(r["_version"], r["dropoff_zone"], r["pickup_zone"]) for r in merged] == [(300, "Harbor", "")]


def test_staged_rows_are_not_shuffled_again(spark, loaded, workdir, monkeypatch):
    plans = []

    def copied(staged, path, dynamic):
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            staged.explain()
        plans.append(text.getvalue())
        copy_partitioned(staged, path, dynamic)

    monkeypatch.setattr("cabmetrics.sources.table.copy_partitioned", copied)
    loaded.compact()
    assert len(plans) == 1 and "Exchange" not in plans[0] and "Sort" not in plans[0]


def test_staged_rows_are_sorted_in_small_parts(loaded, monkeypatch):
    sizes = []

    def copied(staged, path, dynamic):
        sizes.append(staged.sparkSession.conf.get("spark.sql.files.maxPartitionBytes"))
        copy_partitioned(staged, path, dynamic)

    monkeypatch.setattr("cabmetrics.sources.table.copy_partitioned", copied)
    loaded.compact()
    assert sizes == [str(HELD_BYTES)]


def test_reading_small_parts_keeps_other_settings(spark):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("fs.example.key", "made up")
    try:
        session = reading_small_parts(spark)
    finally:
        spark.conf.unset("fs.example.key")
    assert session.conf.get("fs.example.key") == "made up"
    assert session.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == size


def test_load_changes_count_copies(spark, loaded, workdir):
    rows = loaded.read(final=False)
    later = rows.where("pickup_datetime <> DATE'2013-01-03'").distinct().withColumn("_version", F.lit(200).cast("long"))
    stored = rows.unionByName(later)
    got = upkeep.compare_loads(stored, 100, 200, f"{workdir}/changes").orderBy("pickup_datetime").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 1, 0, 0), (3, 2, 1, 0), (1, 1, 0, 0), (1, 0, 1, 0), (1, 1, 0, 0)]
    listed = spark.read.parquet(f"{workdir}/changes")
    assert sorted((r["copies_before"], r["copies_after"]) for r in listed.collect()) == [(1, 0), (2, 1)]
    swapped = upkeep.compare_loads(stored, 200, 100, f"{workdir}/swapped").orderBy("pickup_datetime").collect()
    assert [(r[2], r[1], r[4], r[3]) for r in swapped] == [tuple(r)[1:] for r in got]
    ledger = spark.createDataFrame([(201301, 100, 7)], "month int, _version long, row_count long")
    with pytest.raises(ValueError, match="1 loads"):
        upkeep.last_two_loads(ledger, 201301)
