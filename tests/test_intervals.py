"""Trips underway and busy spells, on made-up trips whose answers are plain to see, and by brute force."""

import random
from datetime import date, datetime, timedelta

import pytest

from cabmetrics.operators.intervals import busy_spells, peak_underway

TRIPS = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
T = datetime


@pytest.mark.parametrize(
    "trips, want",
    [
        ([], []),
        # one that ends as the other begins does not overlap it; backward and empty trips never run
        (
            [(T(2024, 1, 1, 8), T(2024, 1, 1, 9)), (T(2024, 1, 1, 9), T(2024, 1, 1, 10)), (T(2024, 1, 1, 9), T(2024, 1, 1, 9)),
             (T(2024, 1, 1, 9), T(2024, 1, 1, 7))],
            [(date(2024, 1, 1), 1, T(2024, 1, 1, 8))],
        ),
        # a trip of three days: the middle one has no other change
        (
            [(T(2024, 1, 1, 23), T(2024, 1, 3, 0, 10)), (T(2024, 1, 3, 0, 5), T(2024, 1, 3, 1))],
            [(date(2024, 1, 1), 1, T(2024, 1, 1, 23)), (date(2024, 1, 2), 1, T(2024, 1, 2)), (date(2024, 1, 3), 2, T(2024, 1, 3, 0, 5))],
        ),
        # ending at midnight leaves the next day empty
        ([(T(2024, 1, 1, 23), T(2024, 1, 2))], [(date(2024, 1, 1), 1, T(2024, 1, 1, 23))]),
        # the day begins with the most
        (
            [(T(2024, 1, 1, 22), T(2024, 1, 2, 1)), (T(2024, 1, 1, 23), T(2024, 1, 2, 2)), (T(2024, 1, 2, 1), T(2024, 1, 2, 3))],
            [(date(2024, 1, 1), 2, T(2024, 1, 1, 23)), (date(2024, 1, 2), 2, T(2024, 1, 2))],
        ),
    ],
)
def test_peak(spark, trips, want):
    got = peak_underway(spark.createDataFrame(trips, TRIPS)).orderBy("day").collect()
    assert [tuple(r) for r in got] == want


def test_peak_by_brute_force(spark):
    rng = random.Random(5)
    start = T(2024, 2, 27)
    trips = []
    for _ in range(300):
        begin = start + timedelta(minutes=10 * rng.randrange(900))
        trips.append((begin, begin + timedelta(minutes=10 * rng.choice([-1, 0, 1, 2, 5, 90, 400]))))
    want = {}
    for step in range(2000):
        at = start + timedelta(minutes=10 * step)
        n = sum(a <= at < b for a, b in trips)
        if n > want.get(at.date(), (0,))[0]:
            want[at.date()] = (n, at)
    got = peak_underway(spark.createDataFrame(trips, TRIPS)).collect()
    assert {r["day"]: (r["peak_trips"], r["peak_start"]) for r in got} == want


def test_spells_split_at_the_gap_and_run_over_midnight(spark):
    at = [T(2024, 1, 1, 23, 40), T(2024, 1, 1, 23, 40), T(2024, 1, 2, 0, 9, 59), T(2024, 1, 2, 0, 39, 59), T(2024, 1, 4)]
    rows = [(7, t) for t in at] + [(None, at[0]), (0, at[0])]
    trips = spark.createDataFrame(rows, "PULocationID int, tpep_pickup_datetime timestamp_ntz")
    got = busy_spells(trips).orderBy("PULocationID", "spell_start").collect()
    assert [tuple(r) for r in got] == [
        (None, at[0], at[0], 1), (0, at[0], at[0], 1), (7, at[0], at[2], 3), (7, at[3], at[3], 1), (7, at[4], at[4], 1),
    ]
    # a gap longer than a day joins over days without pickups
    long = busy_spells(trips.where("PULocationID = 7"), gap=timedelta(days=2)).collect()
    assert [tuple(r) for r in long] == [(7, at[0], at[4], 5)]
    assert busy_spells(trips.limit(0)).count() == 0
