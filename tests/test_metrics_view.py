from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cabmetrics.operators.enrich import enrich_for_serving
from cabmetrics.plans.metrics import MetricsView, UndeclaredFieldError, default_view
from cabmetrics.schema import SERVING_SCHEMA
from cabmetrics.sources.zones import zone_lookup


@pytest.fixture()
def rows(golden_trips, golden_zones):
    return enrich_for_serving(golden_trips, zone_lookup(golden_zones), version=1)


def test_view_declares_ten_measures_and_eight_dimensions():
    view = default_view()
    assert len(view.measures) == 10 and len(view.dimensions) == 8
    assert view.dimension("Pickup Location ID").column == "PULocationID"
    assert view.timeseries == "tpep_pickup_datetime" and view.smallest_time_grain == "hour"


def test_undeclared_fields_raise(rows):
    view = default_view()
    with pytest.raises(UndeclaredFieldError):
        view.query(rows, ["no_such_measure"])
    with pytest.raises(UndeclaredFieldError):
        view.query(rows, "*", ["vendor"])


def test_grain_finer_than_hour_raises(rows):
    with pytest.raises(ValueError):
        default_view().timeseries_query(rows, "minute")


def test_empty_input_gives_count_zero(spark):
    empty = spark.createDataFrame([], SERVING_SCHEMA)
    row = default_view().query(empty).first()
    assert row["total_trips_measure"] == 0
    assert all(row[m.name] is None for m in default_view().measures[1:])


def test_breakdowns_add_up(rows):
    view = default_view()
    total = view.query(rows, ["total_trips_measure"]).first()[0]
    explored = view.explore(rows)
    per_dim = explored.groupBy("dimension").agg(F.sum("total_trips_measure").alias("n")).collect()
    assert len(per_dim) == 8 and all(r["n"] == total for r in per_dim)
    ids = explored.where(F.col("dimension") == "Pickup Location ID").select("value").collect()
    assert sorted(r[0] for r in ids) == ["1", "2", "3", "99"]


def test_timeseries_buckets(rows):
    view = default_view()
    daily = view.timeseries_query(rows, "day", ["total_trips_measure"]).collect()
    assert {r[0] for r in daily} == {
        datetime(2012, 12, 31), datetime(2013, 1, 1), datetime(2013, 1, 2), datetime(2013, 1, 3), datetime(2013, 1, 31)
    }
    monthly = dict(tuple(r) for r in view.timeseries_query(rows, "month", ["total_trips_measure"]).collect())
    assert monthly == {datetime(2012, 12, 1): 1, datetime(2013, 1, 1): 6}
    weekly = view.timeseries_query(rows, "week", ["total_trips_measure"]).collect()
    assert all(r[0].weekday() == 0 for r in weekly)


def test_filters(rows):
    view = default_view()
    got = view.query(
        rows, ["total_trips_measure"], start=datetime(2013, 1, 1), end=datetime(2013, 1, 3),
        include={"pickup_borough": ["North"]}, exclude={"payment_type": ["2"]},
    ).first()[0]
    # plain, duplicate, corrected: North, payment 1, on 2013-01-01
    assert got == 3
    # a row exactly at the end is excluded, one exactly at the start included
    assert view.query(rows, ["total_trips_measure"], start=datetime(2013, 1, 3, 12), end=datetime(2013, 1, 3, 12, 0, 1)).first()[0] == 1
    assert view.query(rows, ["total_trips_measure"], start=datetime(2013, 1, 3, 11), end=datetime(2013, 1, 3, 12)).first()[0] == 0


def test_exclusion_keeps_null_unless_listed(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "payment_type string")
    from cabmetrics.operators.filters import filter_dimensions

    assert filter_dimensions(df, exclude={"payment_type": ["a"]}).count() == 2
    assert filter_dimensions(df, exclude={"payment_type": ["a", None]}).count() == 1
    assert filter_dimensions(df, include={"payment_type": ["a"]}).count() == 1
    assert filter_dimensions(df, include={"payment_type": [None]}).count() == 1


def test_top_breaks_ties_on_value(spark):
    df = spark.createDataFrame(
        [("b", 1.0), ("a", 1.0), ("c", 5.0), ("d", 0.5)],
        "pickup_zone string, total_amount double",
    )
    top = default_view().top(df, "pickup_zone", "total_revenue_measure", k=3).collect()
    assert [(r["pickup_zone"], r["rank"]) for r in top] == [("c", 1), ("a", 2), ("b", 3)]


def test_view_from_yaml_text():
    view = MetricsView.from_yaml(
        "timeseries: t\nsmallest_time_grain: day\ndimensions:\n  - column: x\nmeasures:\n  - name: n\n    expression: COUNT(*)\n"
    )
    assert view.dimension("x").name == "x" and view.measure("n").expression == "COUNT(*)"
    with pytest.raises(ValueError):
        view.timeseries_query(None, "hour")
