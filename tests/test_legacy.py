"""Zones are found from coordinates as a test of every area would find them."""

import random
from datetime import datetime

from cabmetrics.operators.areas import area_cells, with_area
from cabmetrics.plans.loads import appended_rows, load_legacy
from cabmetrics.sources.table import ServingTable
from cabmetrics.sources.zones import zone_lookup

AREAS = "area_id long, outline array<struct<x: double, y: double>>"
L_SHAPE = [(0.0, 0.0), (3.0, 0.0), (3.0, 1.0), (1.0, 1.0), (1.0, 3.0), (0.0, 3.0)]
NOTCH = [(1.0, 1.0), (3.0, 1.0), (3.0, 3.0), (1.0, 3.0), (1.0, 1.0)]  # closed
TRIANGLES = [[(-3.0, -1.0), (0.0, 0.0), (-1.0, 3.0)], [(0.0, 0.0), (-3.0, -1.0), (0.7, -2.3)]]
SHAPES = [L_SHAPE, NOTCH, *TRIANGLES]


def _winds_around(shape, x, y):
    """Whether the corners turn around the point, by summed quarter turns; not for points on a side."""
    turns = 0
    for (x1, y1), (x2, y2) in zip(shape, shape[1:] + shape[:1]):
        left = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        turns += (y1 <= y < y2 and left > 0) - (y2 <= y < y1 and left < 0)
    return turns != 0


def test_points_are_found_in_their_areas(spark):
    rng = random.Random(5)
    points = [(i, rng.uniform(-4, 4), rng.uniform(-4, 4)) for i in range(2000)] + [(2000, None, 1.0), (2001, 1.0, None)]
    cells, size = area_cells(spark.createDataFrame(list(enumerate(SHAPES)), AREAS))
    placed = with_area(spark.createDataFrame(points, "id int, px double, py double"), cells, size, "px", "py", to="area")
    got = {r["id"]: r["area"] for r in placed.collect()}
    want = {
        i: next((n for n, shape in enumerate(SHAPES) if x is not None and y is not None and _winds_around(shape, x, y)), None)
        for i, x, y in points
    }
    assert placed.count() == len(points) and got == want and set(want.values()) == {None, 0, 1, 2, 3}


def test_points_on_shared_sides_have_one_area(spark):
    shared = [(1.0, 1.0 + i / 7) for i in range(1, 14)] + [(1.0 + i / 7, 1.0) for i in range(1, 14)]
    shared += [(-3.0 * i / 97, -i / 97) for i in range(1, 97)]
    cells, size = area_cells(spark.createDataFrame(list(enumerate(SHAPES)), AREAS))
    placed = with_area(spark.createDataFrame(shared, "px double, py double"), cells, size, "px", "py", to="area")
    assert placed.count() == len(shared) and placed.where("area is null").isEmpty()


def test_no_areas(spark):
    cells, size = area_cells(spark.createDataFrame([], AREAS))
    placed = with_area(spark.createDataFrame([(1.0, 1.0)], "px double, py double"), cells, size, "px", "py", to="area")
    assert [tuple(r) for r in placed.collect()] == [(1.0, 1.0, None)]


def test_legacy_trips_are_appended(spark, workdir, golden_zones):
    trips = spark.createDataFrame(
        [
            ("2009-01-04 02:52:00", "2009-01-04 03:02:00", 2.6, 8.9, 0.0, 9.4, 0.5, 0.5, 2.0, 2.0, "CASH"),
            ("2009-01-04 02:52:00", "2009-01-04 03:02:00", 2.6, 8.9, 0.0, 9.4, 0.5, 0.5, 2.0, 2.0, "CASH"),
            ("2009-01-05 00:00:00", "n/a", 0.0, 1.0, None, 1.0, 50.0, 0.5, None, 2.0, " No Charge "),
            (None, None, None, None, None, None, None, None, None, None, "unknown"),
        ],
        "Trip_Pickup_DateTime string, Trip_Dropoff_DateTime string, Trip_Distance double, Fare_Amt double, Tip_Amt double,"
        " Total_Amt double, Start_Lon double, Start_Lat double, End_Lon double, End_Lat double, Payment_Type string",
    )
    areas = spark.createDataFrame([(1, L_SHAPE), (3, NOTCH)], AREAS)
    table = ServingTable(spark, f"{workdir}/t")
    table.create()
    result = load_legacy(trips, areas, zone_lookup(golden_zones), table, now=datetime(2024, 1, 1))
    rows = appended_rows(table, result.version).orderBy("tpep_pickup_datetime")
    got = [tuple(r) for r in rows.select("PULocationID", "DOLocationID", "payment_type", "trip_duration", "pickup_zone", "dropoff_borough").collect()]
    assert got == [(0, 0, "", 0.0, "", ""), *[(1, 3, "2", 10.0, "Harbor", "South")] * 2, (0, 0, "3", 0.0, "", "")]
    assert result.row_count == 4
