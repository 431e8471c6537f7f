"""Stored hourly summaries answer like the trips themselves, within their stated errors."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cabmetrics.functions.time import year_month
from cabmetrics.plans import sketches
from cabmetrics.plans.dashboard import final_rows

KEYS = ["month", "pickup_borough"]


def _close_in_rank(fares, value, q):
    fares = sorted(fares)
    n = len(fares)
    assert value in fares
    first, last = fares.index(value) + 1, n - fares[::-1].index(value)
    return last >= (q - 0.02) * n and first <= (q + 0.02) * n + 1


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_answers_are_within_their_errors(spark, data_dir, sample):
    root = f"{data_dir}/{sample}"
    exact = final_rows(spark, root).groupBy(year_month("tpep_pickup_datetime").alias("month"), "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("PULocationID", "DOLocationID").alias("routes"), F.collect_list("fare_amount").alias("fares")
    )
    want = {(r[0], r[1]): r for r in exact.collect()}
    got = sketches.rollup_sketches(spark, root).collect()
    assert {(r[0], r[1]) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        e = want[r[0], r[1]]
        assert r["total_trips_measure"] == e["trips"]
        assert abs(r["routes_estimate"] - e["routes"]) <= max(1, 0.05 * e["routes"])
        assert _close_in_rank(e["fares"], r["p50_fare"], 0.5) and _close_in_rank(e["fares"], r["p90_fare"], 0.9)


def test_any_hours_are_answered_without_the_trips(spark, data_dir, workdir):
    trips = final_rows(spark, f"{data_dir}/sf0.001")
    stored = sketches.write_summaries(sketches.hourly_summaries(trips, "payment_type"), f"{workdir}/s")
    night = sketches.answer(stored.where(F.hour("hour") < 6), quantiles={"median": 0.5}).first()
    assert night["total_trips_measure"] == trips.where(F.hour("tpep_pickup_datetime") < 6).count()
    none = stored.where(F.col("hour") < datetime(1990, 1, 1))
    assert sketches.answer(none, "payment_type", quantiles={"median": 0.5}).count() == 0
