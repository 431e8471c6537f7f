"""Each query with a SQL statement of its result is compared with DuckDB running it."""

import pytest

from cabmetrics.plans import dashboard, demand, enrichment, loads, quality, serving
from oracle import assert_same_rows, duck

CASES = [
    (loads.pending_months_job, loads.PENDING_MONTHS_SQL),
    (loads.etl_month, loads.ETL_MONTH_SQL),
    (loads.rebuild_serving_table, loads.REBUILD_SERVING_TABLE_SQL),
    (loads.sink_partitioned_sorted, loads.SINK_PARTITIONED_SORTED_SQL),
    (enrichment.scan_trips_parquet, enrichment.SCAN_TRIPS_PARQUET_SQL),
    (enrichment.scan_merge_schema, enrichment.SCAN_MERGE_SCHEMA_SQL),
    (enrichment.scan_months, enrichment.SCAN_MONTHS_SQL),
    (enrichment.project_trip_columns, enrichment.PROJECT_TRIP_COLUMNS_SQL),
    (enrichment.enrich_trips, enrichment.ENRICH_TRIPS_SQL),
    (enrichment.sql_template, enrichment.ENRICH_TRIPS_SQL),
    (enrichment.conform_serving_schema, enrichment.CONFORM_SERVING_SCHEMA_SQL),
    (enrichment.join_pickup_zone, enrichment.JOIN_PICKUP_ZONE_SQL),
    (enrichment.join_dropoff_zone, enrichment.JOIN_DROPOFF_ZONE_SQL),
    (enrichment.pickup_date_of_trips, enrichment.PICKUP_DATE_SQL),
    (enrichment.trip_duration_of_trips, enrichment.TRIP_DURATION_MINUTES_SQL),
    (enrichment.hour_of_day_of_trips, enrichment.HOUR_OF_DAY_SQL),
    (serving.year_month_of_pickup, serving.YEAR_MONTH_SQL),
    (serving.scan_serving_table, serving.SCAN_SERVING_TABLE_SQL),
    (serving.dedup_latest_version, serving.DEDUP_LATEST_VERSION_SQL),
    (serving.dedup_audit, serving.DEDUP_AUDIT_SQL),
    (serving.filter_month, serving.FILTER_MONTH_SQL),
    (serving.filter_time_range, serving.FILTER_TIME_RANGE_SQL),
    (serving.filter_dimensions, serving.FILTER_DIMENSIONS_SQL),
    (serving.monthly_trip_count, serving.MONTHLY_TRIP_COUNT_SQL),
    (serving.version_history, serving.VERSION_HISTORY_SQL),
    (serving.partition_day_counts, serving.PARTITION_DAY_COUNTS_SQL),
    (serving.load_reconciliation, serving.LOAD_RECONCILIATION_SQL),
    (dashboard.total_trips, dashboard.TOTAL_TRIPS_SQL),
    (dashboard.average_trip_distance, dashboard.AVERAGE_TRIP_DISTANCE_SQL),
    (dashboard.total_fare_amount, dashboard.TOTAL_FARE_AMOUNT_SQL),
    (dashboard.average_fare_amount, dashboard.AVERAGE_FARE_AMOUNT_SQL),
    (dashboard.total_tip_amount, dashboard.TOTAL_TIP_AMOUNT_SQL),
    (dashboard.average_tip_amount, dashboard.AVERAGE_TIP_AMOUNT_SQL),
    (dashboard.total_revenue, dashboard.TOTAL_REVENUE_SQL),
    (dashboard.average_trip_duration, dashboard.AVERAGE_TRIP_DURATION_SQL),
    (dashboard.max_trip_distance, dashboard.MAX_TRIP_DISTANCE_SQL),
    (dashboard.min_trip_distance, dashboard.MIN_TRIP_DISTANCE_SQL),
    (dashboard.by_payment_type, dashboard.BY_PAYMENT_TYPE_SQL),
    (dashboard.by_hour_of_day, dashboard.BY_HOUR_OF_DAY_SQL),
    (dashboard.by_pickup_borough, dashboard.BY_PICKUP_BOROUGH_SQL),
    (dashboard.by_pickup_zone, dashboard.BY_PICKUP_ZONE_SQL),
    (dashboard.by_dropoff_borough, dashboard.BY_DROPOFF_BOROUGH_SQL),
    (dashboard.by_dropoff_zone, dashboard.BY_DROPOFF_ZONE_SQL),
    (dashboard.by_pickup_location_id, dashboard.BY_PICKUP_LOCATION_ID_SQL),
    (dashboard.by_dropoff_location_id, dashboard.BY_DROPOFF_LOCATION_ID_SQL),
    (dashboard.metrics_query, dashboard.METRICS_QUERY_SQL),
    (dashboard.metrics_timeseries, dashboard.METRICS_TIMESERIES_SQL),
    (dashboard.explore_all_dimensions, dashboard.EXPLORE_ALL_DIMENSIONS_SQL),
    (dashboard.dimension_leaderboard, dashboard.DIMENSION_LEADERBOARD_SQL),
    (dashboard.borough_hour_summary, dashboard.BOROUGH_HOUR_SUMMARY_SQL),
    (dashboard.zone_pair_flows, dashboard.ZONE_PAIR_FLOWS_SQL),
    (dashboard.top_routes, dashboard.TOP_ROUTES_SQL),
    (dashboard.daily_revenue_by_borough, dashboard.DAILY_REVENUE_BY_BOROUGH_SQL),
    (dashboard.filtered_metrics, dashboard.FILTERED_METRICS_SQL),
    (dashboard.stored_vs_final_measures, dashboard.STORED_VS_FINAL_MEASURES_SQL),
    (dashboard.hourly_demand_by_zone, dashboard.HOURLY_DEMAND_BY_ZONE_SQL),
    (dashboard.period_comparison, dashboard.PERIOD_COMPARISON_SQL),
    (demand.peak_trips_underway, demand.PEAK_TRIPS_UNDERWAY_SQL),
    (demand.busy_spells_by_zone, demand.BUSY_SPELLS_BY_ZONE_SQL),
    (serving.corrected_trips, serving.CORRECTED_TRIPS_SQL),
    (serving.restated_reports, serving.RESTATED_REPORTS_SQL),
    (serving.load_changes, serving.LOAD_CHANGES_SQL),
    (loads.strict_load, loads.STRICT_LOAD_SQL),
    (quality.file_quality_report, quality.FILE_QUALITY_REPORT_SQL),
    (quality.unmatched_location_ids, quality.UNMATCHED_LOCATION_IDS_SQL),
    (quality.validate_zone_lookup, quality.VALIDATE_ZONE_LOOKUP_SQL),
    (quality.days_touched_by_file, quality.DAYS_TOUCHED_BY_FILE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, duck(root)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sample, job, sql):
    root, con = sample
    got = job(spark, root).collect()
    assert_same_rows(got, con.execute(sql).fetchall())
