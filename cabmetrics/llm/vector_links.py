"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of one label are linked if their cosine reaches a threshold, that is, if their unit
vectors lie within epsilon. The unit vectors are turned to their principal axes, and a grid of
cells as wide as epsilon is laid over the leading ones. A vector meets those in its own cell and in
the next cell on the first axis. Within a meeting the vectors are sorted in grid order, and
intervals of the sorted sequence are joined recursively: two intervals whose boxes lie further
apart than epsilon are skipped, short ones are compared by their cosines in double precision.

Exact copies are one vector from here on, and count as links of each other. Vectors that are null or
zero, or hold a null or non-finite component, or have no label, are linked with nothing. Vectors
of different dimensions under one label are not compared. Rows without an id take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.components import connected_components
from cabmetrics.llm.meetings import arrange_meetings, meetings, roots
from cabmetrics.llm.units import released
from cabmetrics.sources.fs import scratch_dir

AXES = 8
BLOCK_ROWS = 4096
# Intervals this short are compared outright.
LEAF = 256


def _unit(batch: pa.Array) -> np.ndarray:
    """Vectors of one dimension, scaled to length 1."""
    rows = np.stack([np.array(v.as_py(), float) for v in batch])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal axes of the unit vectors in column ``embedding``, by dimension.

    Every task adds up its products; only their sums, one row per dimension and matrix row,
    reach the driver.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for rows in released(batches):
            sizes = np.array([len(v) for v in rows[0]])
            for size in np.unique(sizes).tolist():
                unit = _unit(rows[0].filter(pa.array(sizes == size)))
                sums[size] = sums.get(size, 0) + unit.T @ unit
        for size, total in sums.items():
            at = np.arange(size * size)
            yield pa.record_batch(
                [pa.array(np.full(len(at), size)), pa.array(at), pa.array(total.reshape(-1))],
                names=["size", "at", "value"],
            )

    summed = vectors.select("embedding").mapInArrow(products, "size long, at long, value double")
    rows = summed.groupBy("size", "at").agg(F.sum("value").alias("value")).toPandas()
    axes = {}
    for size, part in rows.groupby("size"):
        matrix = np.zeros(size * size)
        matrix[part["at"]] = part["value"]
        axes[int(size)] = np.linalg.eigh(matrix.reshape(size, size))[1][:, ::-1][:, :AXES]
    return axes


def grid_order_join(
    unit: np.ndarray, places: np.ndarray, due: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with at least the given cosine.

    ``places`` are the coordinates on the leading axes. ``due`` names the side of each row, -1
    where there are no sides; with sides, only rows of different sides are joined.
    """
    epsilon = np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    cells = np.floor(places / epsilon)
    order = np.lexsort(cells.T[::-1])
    unit, places, due = unit[order], places[order], due[order]
    left, right = [], []
    boxes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def box(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        if (start, stop) not in boxes:
            boxes[start, stop] = places[start:stop].min(axis=0), places[start:stop].max(axis=0)
        return boxes[start, stop]

    def join(a: tuple[int, int], b: tuple[int, int]) -> None:
        (low_a, high_a), (low_b, high_b) = box(*a), box(*b)
        gap = np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))
        if gap @ gap > epsilon * epsilon:
            return
        if a[1] - a[0] <= LEAF and b[1] - b[0] <= LEAF:
            near = unit[a[0] : a[1]] @ unit[b[0] : b[1]].T >= cosine
            near &= (due[a[0] : a[1], None] != due[b[0] : b[1]]) | (due[a[0] : a[1], None] < 0)
            i, j = np.nonzero(np.triu(near, 1) if a == b else near)
            left.append(i + a[0]), right.append(j + b[0])
            return
        if a == b:
            middle = (a[0] + a[1]) // 2
            first, second = (a[0], middle), (middle, a[1])
            join(first, first), join(first, second), join(second, second)
            return
        long, other = (a, b) if a[1] - a[0] >= b[1] - b[0] else (b, a)
        middle = (long[0] + long[1]) // 2
        join((long[0], middle), other), join((middle, long[1]), other)

    join((0, len(unit)), (0, len(unit)))
    return order[np.concatenate(left)] if left else order[:0], order[np.concatenate(right)] if right else order[:0]


def link_vectors(
    vectors: DataFrame,
    *,
    cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors linked directly) and ``component_id`` of every row."""
    spark = vectors.sparkSession
    source = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("embedding"),
        F.col(label_column).alias("label"),
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    usable = F.coalesce(usable, F.lit(False))
    valid = source.where(usable)
    groups = valid.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("leader"), F.count(F.lit(1)).alias("copies")
    )
    path = scratch_dir(spark, "distinct-vectors")
    groups.write.parquet(path)
    distinct = spark.read.parquet(path)

    axes = spark.sparkContext.broadcast(principal_axes(distinct))  # a few numbers per dimension
    epsilon = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9

    @F.arrow_udf("long")
    def first_cell(embeddings: pa.Array) -> pa.Array:
        sizes = np.array([len(v) for v in embeddings], np.int64)
        cells = np.zeros(len(sizes), np.int64)
        for size in np.unique(sizes).tolist():
            axis = axes.value[size][:, 0]
            cells[sizes == size] = np.floor(_unit(embeddings.filter(pa.array(sizes == size))) @ axis / epsilon)
        return pa.array(cells)

    # A vector is at home in its cell and a guest in the next one; guests only meet hosts.
    placed = (
        distinct.withColumn("home", first_cell("embedding"))
        .withColumn("guest", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("cell", F.xxhash64("label", F.size("embedding"), F.col("home") + F.col("guest")))
        .select("cell", "guest", "leader", "copies", "embedding")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in meetings(batches):
            ids, copies = rows["leader"].to_numpy(), rows["copies"].to_numpy()
            guest, block = rows["guest"].to_numpy().astype(bool), rows["block"].to_numpy()
            if guest.all():
                continue
            unit = _unit(rows["embedding"].combine_chunks())
            side = block if (block != block[0]).any() else np.full(len(block), -1)
            left, right = grid_order_join(unit, unit @ axes.value[unit.shape[1]], side, cosine)
            met = ~(guest[left] & guest[right])
            left, right = left[met], right[met]
            if not len(left):
                continue
            links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
            root = roots(len(ids), left, right)
            found = np.flatnonzero(links)
            yield pa.record_batch(
                [pa.array(ids[found]), pa.array(ids[root[found]]), pa.array(links[found].astype(np.int64))],
                names=["leader", "root", "links"],
            )

    met = arrange_meetings(placed, "cell", "leader", BLOCK_ROWS).mapInArrow(link, "leader long, root long, links long")
    path = scratch_dir(spark, "vector-links")
    met.write.parquet(path)
    found = spark.read.parquet(path)
    counts = found.groupBy("leader").agg(F.sum("links").alias("links"))
    connected = connected_components(found.select("leader", "root")).toDF("leader", "component_id")
    joined = (
        distinct.join(counts, "leader", "left").join(connected, "leader", "left")
        .select(
            "label", "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "leader").alias("component_id"),
        )
    )
    linked = valid.join(joined, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = source.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone)
