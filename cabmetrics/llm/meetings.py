"""Comparing the rows of a group with one another when a group may be of any size.

Rows of a large group are dealt into blocks, and every two blocks meet in a task of their own,
so no task holds more than two blocks and nothing is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.units import released


def arrange_meetings(rows: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Partition ``rows`` so that any two of a group meet in a run of equal ``meeting``.

    Adds ``meeting`` and ``block``; where a run holds rows of two blocks, only rows of different
    blocks are due to be compared, since rows of the same block meet elsewhere. Rows of a run
    are next to each other in their partition. ``group`` is a column of longs.
    """
    large = (
        rows.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > block_rows)
        .select(group, F.ceil(F.col("_rows") / block_rows).cast("int").alias("_blocks"))
    )
    blocks = F.coalesce(F.col("_blocks"), F.lit(1))
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    pair = F.xxhash64(group, F.least("block", "_other"), F.greatest("block", "_other"))
    return (
        rows.join(large, group, "left")
        .withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
        .withColumn("_other", other)
        .withColumn("meeting", F.when(F.col("_blocks").isNull(), F.col(group)).otherwise(pair))
        .drop("_blocks", "_other", group)
        .repartition("meeting")
        .sortWithinPartitions("meeting")
    )


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each meeting with at least two rows, whole."""
    held: list[pa.RecordBatch] = []
    for rows in released(batches):
        if not rows.num_rows:
            continue
        key = rows["meeting"].to_numpy()
        edges = np.r_[0, np.flatnonzero(key[1:] != key[:-1]) + 1, len(key)].tolist()
        if held and held[-1]["meeting"][0].as_py() != key[0]:
            yield from _whole(held)
            held = []
        for start, stop in zip(edges, edges[1:]):
            held.append(rows.slice(start, stop - start))
            if stop < len(key):
                yield from _whole(held)
                held = []
    yield from _whole(held)


def _whole(held: list[pa.RecordBatch]) -> Iterator[pa.Table]:
    if sum(part.num_rows for part in held) > 1:
        yield pa.Table.from_batches(held).combine_chunks()


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the first row that the links ``left`` - ``right`` connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
