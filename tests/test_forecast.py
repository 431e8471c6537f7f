"""Hourly forecasts learn from the past alone and follow the course of days and weeks."""

from datetime import datetime, timedelta

import pytest

from cabmetrics.operators.forecast import forecast_hours

CUTOFF = datetime(2013, 3, 4)
HOUR = timedelta(hours=1)
WEEK = timedelta(days=7)


def _trips(spark, rows):
    return spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, borough string")


def _forecast(spark, rows, horizon=WEEK, cutoff=CUTOFF):
    found = forecast_hours(_trips(spark, rows), "borough", cutoff, horizon).collect()
    return {(r["hour"], r["borough"]): (r["expected_trips"], r["actual_trips"]) for r in found}


def test_repeating_weeks_are_forecast_exactly(spark):
    # Three trips at eight on every day but Sunday, when there are none, and one at noon.
    day = timedelta(days=1)
    past = [CUTOFF - n * day for n in range(1, 57)]
    rows = [(d + 8 * HOUR + timedelta(minutes=m), b) for d in past if d.weekday() < 6 for m in (0, 20, 59) for b in ("A", None)]
    rows += [(d + 12 * HOUR, b) for d in past if d.weekday() < 6 for b in ("A", None)]
    got = _forecast(spark, rows)
    assert len(got) == 2 * 168
    for (hour, _), (expected, actual) in got.items():
        usual = {8: 3, 12: 1}.get(hour.hour, 0) if hour.weekday() < 6 else 0
        assert expected == pytest.approx(usual) and actual == 0


def test_later_trips_change_only_the_actual_number(spark):
    past = [(CUTOFF - n * 5 * HOUR, "A") for n in range(1, 300)] + [(datetime(1999, 1, 1), "old")]
    later = [(CUTOFF, "A"), (CUTOFF + HOUR, "A"), (CUTOFF + HOUR, "A"), (CUTOFF + HOUR, "new"), (CUTOFF + WEEK, "A")]
    before, after = _forecast(spark, past), _forecast(spark, past + later)
    assert {k: v[0] for k, v in before.items()} == {k: v[0] for k, v in after.items()}
    assert {k for _, k in after} == {"A", "old"}  # a group without a past is not forecast
    assert {k[0]: v[1] for k, v in after.items() if v[1]} == {CUTOFF: 1, CUTOFF + HOUR: 2}
    assert all(v[0] == 0 for k, v in after.items() if k[1] == "old")


@pytest.mark.parametrize("past", [[], [(CUTOFF - HOUR, "A")], [(CUTOFF - n * HOUR, "A") for n in range(1, 49)]])
def test_short_history(spark, past):
    got = _forecast(spark, past, horizon=24 * HOUR)
    assert len(got) == (24 if past else 0)
    if len(past) > 1:
        assert all(v[0] == pytest.approx(1) for v in got.values())
