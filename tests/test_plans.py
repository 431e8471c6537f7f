"""Physical plan properties that keep the jobs cheap at scale."""

import re

import pytest
from pyspark.sql import functions as F

from cabmetrics.plans import dashboard, enrichment, quality, serving
from cabmetrics.schema import DAY, SERVING_SCHEMA
from cabmetrics.sources.table import ServingTable, _latest_layout, _layout


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_prunes_columns_and_broadcasts(spark, data_dir):
    df = enrichment.enrich_trips(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan
    # the raw file has 20 columns; only the nine used are read
    assert "passenger_count" not in plan and "congestion_surcharge" not in plan


@pytest.mark.parametrize("job", [enrichment.enrich_trips, serving.filter_month])
def test_row_by_row_jobs_do_not_shuffle(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


@pytest.mark.parametrize("job", [dashboard.max_trip_distance, dashboard.min_trip_distance])
def test_extremes_read_one_column_without_deduplicating(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "hashpartitioning" not in plan and "total_amount" not in plan


def test_no_python_evaluation_in_queries(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (dashboard.borough_hour_summary, dashboard.explore_all_dimensions, serving.dedup_audit):
        plan = _plan(job(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_reach_the_scan_below_dedup(spark, data_dir):
    df = dashboard.filtered_metrics(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "pickup_borough" in plan.split("PushedFilters")[1]


def test_month_filter_prunes_day_partitions(spark, data_dir, workdir):
    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    table.append(serving.Warehouse(spark, f"{data_dir}/sf0.001").stored)
    from cabmetrics.operators.filters import filter_month

    df = filter_month(table.read(final=False), 202310)
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "pickup_datetime" in plan.split("PartitionFilters: [")[1][:200]
    assert df.count() == df.where("pickup_datetime >= DATE'2023-10-01' AND pickup_datetime < DATE'2023-11-01'").count()


@pytest.mark.parametrize("job", [dashboard.total_trips, dashboard.by_pickup_zone])
def test_dedup_is_one_aggregate_shuffle(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "Window" not in plan


def test_time_range_prunes_day_partitions(spark, data_dir, workdir):
    from datetime import datetime

    from cabmetrics.operators.filters import filter_time_range

    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    table.append(serving.Warehouse(spark, f"{data_dir}/sf0.001").stored)
    df = filter_time_range(table.read(final=False), datetime(2023, 10, 15, 6), datetime(2023, 11, 2), day_column="pickup_datetime")
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "pickup_datetime" in plan.split("PartitionFilters: [")[1][:300]
    assert "PushedFilters" in plan and "tpep_pickup_datetime" in plan.split("PushedFilters")[1][:400]


def test_leaderboard_is_a_top_k(spark, data_dir):
    df = dashboard.dimension_leaderboard(spark, f"{data_dir}/sf0.001")
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize(
    "job, first", [(dashboard.borough_hour_summary, "tpep_pickup_datetime"), (quality.file_quality_report, "VendorID")]
)
def test_rows_are_shuffled_before_they_are_grouped(spark, data_dir, job, first):
    before_shuffle = _plan(job(spark, f"{data_dir}/sf0.001")).split(f"Exchange hashpartitioning({first}")
    assert len(before_shuffle) == 2 and f"Aggregate(keys=[{first}" not in before_shuffle[1]


def test_deduplicating_writes_shuffle_once(spark, data_dir):
    stored = serving.Warehouse(spark, f"{data_dir}/sf0.001").stored
    plan = _plan(_latest_layout(stored))
    assert plan.count("Exchange") == 1 and "Exchange rangepartitioning" in plan
    assert sorted(_latest_layout(stored).collect()) == sorted(serving.dedup_latest_version(spark, f"{data_dir}/sf0.001").collect())


def test_appended_rows_are_not_held_in_memory_by_many_shuffle_partitions(spark):
    days = spark.range(9).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias(DAY))
    rows = days.select(DAY, *[F.lit(None).cast(f.dataType).alias(f.name) for f in SERVING_SCHEMA.fields if f.name != DAY])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        plan = _plan(_layout(rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert re.findall(r"hashpartitioning\(pickup_datetime#\d+, (\d+)\)", plan) == ["200"]
