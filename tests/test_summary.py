"""The stored hourly summary equals one computed anew, whatever was loaded or interrupted."""

import pytest
from pyspark.sql import functions as F

from cabmetrics.operators.dedup import latest
from cabmetrics.operators.enrich import enrich_for_serving
from cabmetrics.plans.dashboard import VIEW
from cabmetrics.plans.summary import HourlySummary
from cabmetrics.sources.table import ServingTable
from cabmetrics.sources.zones import zone_lookup
from oracle import assert_same_rows


@pytest.fixture()
def table(spark, workdir, golden_trips, golden_zones):
    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    table.append(enrich_for_serving(golden_trips, zone_lookup(golden_zones), version=100))
    return table


def _anew(table):
    return VIEW.timeseries_query(latest(table.read(final=False)), "hour", "*", ["pickup_borough"]).collect()


def _stored(summary):
    return summary.spark.read.parquet(summary.path)


def test_only_touched_hours_are_recomputed(spark, workdir, table):
    summary = HourlySummary(spark, f"{workdir}/s", VIEW)
    summary.refresh(table)
    assert_same_rows(summary.read().collect(), _anew(table))
    hours = _stored(summary).count()
    # A replay of one trip, another trip within its hour and day folder of its own, and a late one.
    first = table.read(final=False).where("tip_amount = 3").withColumn("_version", F.lit(200).cast("long"))
    other = first.withColumn("total_amount", F.lit(99.0)).withColumn("pickup_datetime", F.lit("2013-01-09").cast("date"))
    late = first.withColumn("tpep_pickup_datetime", F.lit("2012-05-05 05:05:05").cast("timestamp_ntz"))
    table.append(first.unionByName(other).unionByName(late))
    summary.refresh(table)
    assert_same_rows(summary.read().collect(), _anew(table))
    assert _stored(summary).where("_version = 200").count() == 2
    assert _stored(summary).count() == hours + 2
    summary.refresh(table)
    assert _stored(summary).count() == hours + 2


def test_interrupted_refresh_is_repeated(spark, workdir, table):
    summary = HourlySummary(spark, f"{workdir}/s", VIEW)
    summary.refresh(table)
    table.append(table.read(final=False).withColumn("fare_amount", F.lit(1.0)).withColumn("_version", F.lit(200).cast("long")))
    summary.refresh(table)
    # As if it had stopped after writing some hours, before noting the load.
    halfway = HourlySummary(spark, f"{workdir}/h", VIEW)
    _stored(summary).where("_version = 100 OR pickup_borough = 'North'").write.parquet(halfway.path)
    spark.createDataFrame([(100,)], "_version long").write.parquet(halfway.mark_path)
    halfway.refresh(table)
    assert_same_rows(halfway.read().collect(), _anew(table))


def test_empty_table(spark, workdir):
    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    summary = HourlySummary(spark, f"{workdir}/s", VIEW)
    summary.refresh(table)
    assert summary.read().isEmpty() and summary.reached() is None


def test_touched_hours_are_found_without_shuffling_the_table(spark, workdir, table):
    summary = HourlySummary(spark, f"{workdir}/s", VIEW)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all sides were large
    try:
        plan = summary._of_touched_hours(table.read(final=False), 99)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
