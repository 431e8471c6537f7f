"""Finding the area in which a point lies, by one join on grid cells.

Every area is listed under the grid cells that its bounding box touches, and a point is only
tested against the areas of its own cell. The cells are as large as an average area, so their
table stays small enough to broadcast for any usual set of zones, and points are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sides(outline: str) -> Column:
    """The sides of a polygon as (x1, y1, x2, y2), lower end first; level ones are left out.

    Neighbours compute the same crossing for the side they share, so a point on it has one area.
    """
    corners = F.col(outline)
    following = F.concat(F.slice(corners, 2, F.size(corners)), F.slice(corners, 1, 1))

    def side(a: Column, b: Column) -> Column:
        upward = a["y"] < b["y"]
        low, high = F.when(upward, a).otherwise(b), F.when(upward, b).otherwise(a)
        return F.struct(low["x"].alias("x1"), low["y"].alias("y1"), high["x"].alias("x2"), high["y"].alias("y2"))

    return F.filter(F.zip_with(corners, following, side), lambda s: s["y1"] < s["y2"])


def area_cells(areas: DataFrame) -> tuple[DataFrame, float]:
    """Areas listed under the grid cells they touch (``cell_x``, ``cell_y``, ``area_id``, ``sides``), and the cell size.

    ``areas`` has ``area_id`` and ``outline``, an array of corners (x, y) in order, closed or not.
    """
    boxed = areas.select(
        "area_id",
        _sides("outline").alias("sides"),
        *[
            pick(F.transform("outline", lambda corner: corner[axis])).alias(f"{name}_{axis}")
            for axis in ("x", "y")
            for name, pick in (("least", F.array_min), ("most", F.array_max))
        ],
    ).where(F.size("sides") > 0)
    extent = F.greatest(F.col("most_x") - F.col("least_x"), F.col("most_y") - F.col("least_y"))
    size = boxed.agg(F.avg(extent)).first()[0] or 1.0

    def touched(axis: str) -> Column:
        return F.explode(F.sequence(*[F.floor(F.col(f"{end}_{axis}") / size) for end in ("least", "most")]))

    cells = boxed.withColumn("cell_x", touched("x")).withColumn("cell_y", touched("y"))
    return cells.select("cell_x", "cell_y", "area_id", "sides"), size


def with_area(points: DataFrame, cells: DataFrame, size: float, x: str, y: str, to: str) -> DataFrame:
    """Add the area that holds the point (``x``, ``y``) as column ``to``; NULL outside all areas.

    ``cells`` and ``size`` come from :func:`area_cells`. A point in several overlapping areas gives
    a row for each. A missing coordinate lies in no area.
    """
    px, py = points[x], points[y]
    crossed = F.filter(
        "_sides",
        lambda s: (s["y1"] <= py)
        & (py < s["y2"])
        & (px < s["x1"] + (py - s["y1"]) * (s["x2"] - s["x1"]) / (s["y2"] - s["y1"])),
    )
    named = cells.toDF("_cell_x", "_cell_y", to, "_sides")
    here = (F.floor(px / size) == F.col("_cell_x")) & (F.floor(py / size) == F.col("_cell_y"))
    return points.join(named, here & (F.size(crossed) % 2 == 1), "left").drop("_cell_x", "_cell_y", "_sides")
