"""Estimates against exact answers computed by brute force on the same rows."""

import pytest
from pyspark.sql import functions as F

from cabmetrics.functions.time import year_month
from cabmetrics.operators.dedup import latest
from cabmetrics.plans import approx
from cabmetrics.plans.warehouse import Warehouse
from cabmetrics.schema import IDENTITY


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_dedup_audit_estimate_within_3_percent(spark, root):
    stored = Warehouse(spark, root).stored
    exact = dict(
        stored.select(*IDENTITY).distinct().groupBy(year_month("pickup_datetime").alias("m")).count().collect()
    )
    counts = dict(stored.groupBy(year_month("pickup_datetime")).count().collect())
    for r in approx.approx_dedup_audit(spark, root).collect():
        assert abs(r["unique_estimate"] - exact[r["month"]]) <= 0.03 * exact[r["month"]]
        assert r["stored"] == counts[r["month"]]
        assert r["duplicates_estimate"] == pytest.approx(r["stored"] - r["unique_estimate"])


def test_distinct_routes_within_3_percent(spark, root):
    final = latest(Warehouse(spark, root).stored)
    exact = dict(final.select("pickup_borough", "PULocationID", "DOLocationID").distinct().groupBy("pickup_borough").count().collect())
    got = approx.approx_distinct_routes(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r["routes_estimate"] - exact[r["pickup_borough"]]) <= 0.03 * exact[r["pickup_borough"]]


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_quantiles_are_group_values_of_the_right_rank(spark, root):
    final = latest(Warehouse(spark, root).stored)
    durations = {}
    for r in final.select("pickup_borough", "trip_duration").collect():
        durations.setdefault(r[0], []).append(r[1])
    for r in approx.approx_duration_quantiles_by_borough(spark, root).collect():
        vals = durations[r["pickup_borough"]]
        assert r["trips"] == len(vals)
        assert _rank_ok(vals, 0.5, r["p50_duration"]) and _rank_ok(vals, 0.9, r["p90_duration"])
    fares = {}
    for r in final.select("hour_of_day", "fare_amount").collect():
        fares.setdefault(r[0], []).append(r[1])
    for r in approx.approx_fare_quantiles_by_hour(spark, root).collect():
        vals = fares[r["hour_of_day"]]
        assert all(_rank_ok(vals, q, r[c]) for q, c in ((0.5, "p50_fare"), (0.9, "p90_fare"), (0.99, "p99_fare")))


def test_top_pickup_zones(spark, root):
    final = latest(Warehouse(spark, root).stored)
    n = final.count()
    exact = dict(final.groupBy("PULocationID").count().collect())
    got = approx.approx_top_pickup_zones(spark, root).collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    tenth = sorted(exact.values(), reverse=True)[9]
    listed = {r["PULocationID"] for r in got}
    for zone, c in exact.items():
        if c > tenth + 0.002 * n:
            assert zone in listed
    for r in got:
        assert abs(r["trips_estimate"] - exact[r["PULocationID"]]) <= 0.001 * n
    assert got[0]["PULocationID"] == 161


def test_zones_with_a_third_of_all_trips_stay_within_a_thousandth_of_the_total(spark):
    ids = spark.range(0, 12_000_000, numPartitions=8).withColumn("zone", F.col("id") % 12)
    trips = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("id"), approx.TOP_SKETCH_LG_K))
    estimates = [r.trips for r in ids.groupBy("zone").agg(trips.alias("trips")).collect()]
    assert len(estimates) == 12 and all(abs(n - 1_000_000) <= 0.001 * 3_000_000 for n in estimates)
